"""Erasing customers who asked for it from every layer of the lake, while sales stay complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakemart import tables
from lakemart.functions.hashing import row_hash
from lakemart.plans.gold import read_gold, replace_gold
from lakemart.schemas import business_columns

ERASED = "ERASED"
SALES_TABLES = {"bronze_orders": "bronze/orders", "bronze_extract": "bronze/extract",
                "silver_orders": "silver/orders", "fact_sales": "gold/fact_sales"}
# The contacts name whom to erase, so they are the last to lose them.
PEOPLE_TABLES = {"bronze_customers": "bronze/customers", "silver_customers": "silver/customers",
                 "dim_customer": "gold/dim_customer", "bronze_contacts": "bronze/contacts"}
PATHS = SALES_TABLES | PEOPLE_TABLES


class ErasureIncomplete(RuntimeError):
    """A table still names an erased customer, or has lost sales."""


def store(spark: SparkSession, lake: str, name: str, rows: DataFrame, as_stored: bool = False) -> None:
    """Replace one of the eight tables below ``lake``; ``as_stored`` when its rows lie as the stored table's do."""
    folder, table = PATHS[name].split("/")
    path = f"{lake.rstrip('/')}/{folder}"
    if folder == "gold":
        replace_gold(spark, path, table, rows, by_date=as_stored)
    else:
        tables.replace(spark, rows, f"{path}/{table}")


def load(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """One of the eight tables below ``lake``."""
    folder, table = PATHS[name].split("/")
    path = f"{lake.rstrip('/')}/{folder}"
    return read_gold(spark, path, table) if folder == "gold" else tables.read(spark, f"{path}/{table}")


def to_erase(contacts: DataFrame) -> DataFrame:
    """The customer ids for which any contact record holds a request for erasure.

    Marked for broadcast: a short id for each request, so that no table is shuffled to look for them.
    """
    asked = F.col("erasure_requested_on").isNotNull() & F.col("customer_id").isNotNull() & (F.col("customer_id") != ERASED)
    return F.broadcast(contacts.where(asked).select("customer_id").distinct())


def mask_customers(sales: DataFrame, erased: DataFrame) -> DataFrame:
    """All rows of ``sales``, those of erased customers under the id ``ERASED``.

    A ``_row_hash`` is worked out anew for these, so that the next merge sees them unchanged.
    """
    found = F.col("__erased").isNotNull()
    marked = sales.join(F.broadcast(erased.select("customer_id", F.lit(True).alias("__erased"))), "customer_id", "left")
    masked = marked.withColumn("customer_id", F.when(found, ERASED).otherwise(F.col("customer_id")))
    if "_row_hash" in sales.columns:
        fresh = row_hash(business_columns(sales.columns))
        masked = masked.withColumn("_row_hash", F.when(found, fresh).otherwise(F.col("_row_hash")))
    return masked.select(*sales.columns)


def _rows_and_named(table: DataFrame, erased: DataFrame) -> tuple[int, int]:
    """Rows of the table, and those that name an erased customer; only the ids are read."""
    named = table.select("customer_id").join(F.broadcast(erased.select("customer_id", F.lit(True).alias("__erased"))), "customer_id", "left")
    return tuple(named.agg(F.count(F.lit(1)), F.count("__erased")).first())


def erase_customers(spark: SparkSession, lake: str) -> DataFrame:
    """Erase everyone whose stored contacts ask for it; returns what changed in each table.

    Sales keep all their rows and amounts under the id ``ERASED``. Customer records, contacts,
    all versions of the history and the dimension lose the customer's rows; rows without an id stay.

    A replaced table keeps its version before, so each table is replaced twice: after that
    neither version names an erased customer. The new version is checked in between, and
    ``ErasureIncomplete`` raised if it still does. A run that stopped midway is completed by
    running it again; a further run finds nobody and leaves the rows as they are.
    """
    erased = to_erase(load(spark, lake, "bronze_contacts"))
    report = []
    for name in PATHS:
        table = load(spark, lake, name)
        before, named = _rows_and_named(table, erased)
        is_sales = name in SALES_TABLES
        kept = mask_customers(table, erased) if is_sales else table.join(erased, "customer_id", "left_anti").select(*table.columns)
        store(spark, lake, name, kept, True)
        after, left = _rows_and_named(load(spark, lake, name), erased)
        if left or after != before - (0 if is_sales else named):
            raise ErasureIncomplete(f"{name}: {left} rows name an erased customer; {after} rows of {before} are left")
        store(spark, lake, name, load(spark, lake, name), True)
        report.append((name, before, named if is_sales else 0, 0 if is_sales else named))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_masked bigint, rows_removed bigint")
