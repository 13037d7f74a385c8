"""One night of the lake: land new deliveries, update silver, replace gold, log row counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakemart import tables
from lakemart.operators.merge import scd2_merge
from lakemart.operators.quality import clean
from lakemart.plans.gold import build_gold
from lakemart.schemas import CUSTOMER_COLUMNS
from lakemart.streaming.orders import SILVER_SCHEMA, merge_latest

BRONZE_TABLES = ["orders", "customers", "products"]


def _bronze(spark: SparkSession, lake: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{lake}/bronze/{name}").drop("run")


def _counts_before(spark: SparkSession, lake: str, run: int) -> dict[str, int]:
    """Rows of every table as the runs before this one left them."""
    if not tables.folder_exists(spark, f"{lake}/audit/run_log"):
        return {}
    earlier = run_log(spark, lake).where(F.col("run") < run)
    last = earlier.groupBy("table_name").agg(F.max_by("rows_after", "run").alias("rows"))
    return {r["table_name"]: r["rows"] for r in last.collect()}


def run_night(spark: SparkSession, lake: str, run: int, orders: DataFrame, customers: DataFrame,
              products: DataFrame, as_of: datetime) -> None:
    """Bring the lake up to date with the rows landed since the last run.

    * Bronze keeps each run's rows in a folder of its own.
    * The new order lines are merged into silver, the latest version of a line winning;
      the new customer records open and close versions of the customer history.
    * The five gold tables are replaced.
    * The row counts of all tables before and after go to the run log. They are counted while
      the tables are written; those before come from the log itself.

    A run that stopped midway is repeated under the same number: it lands and merges the
    same rows again, which changes nothing.
    """
    lake = lake.rstrip("/")
    before, after = _counts_before(spark, lake, run), {}

    for name, rows in zip(BRONZE_TABLES, (orders, customers, products)):
        rows, seen = tables.observed_rows(rows)
        rows.write.mode("overwrite").parquet(f"{lake}/bronze/{name}/run={run}")
        after[f"bronze_{name}"] = before.get(f"bronze_{name}", 0) + seen()

    def replace_silver(name: str, rows: DataFrame) -> None:
        rows, seen = tables.observed_rows(rows)
        tables.replace(spark, rows, f"{lake}/silver/{name}")
        after[f"silver_{name}"] = seen()

    landed = {name: spark.read.parquet(f"{lake}/bronze/{name}/run={run}") for name in ("orders", "customers")}
    silver_orders, silver_customers = f"{lake}/silver/orders", f"{lake}/silver/customers"
    lines = tables.read(spark, silver_orders, SILVER_SCHEMA) if tables.exists(spark, silver_orders) else None
    replace_silver("orders", merge_latest(lines, landed["orders"]))
    history = tables.read(spark, silver_customers) if tables.exists(spark, silver_customers) else None
    replace_silver("customers", scd2_merge(history, clean(landed["customers"], ["customer_id"]), ["customer_id"], as_of,
                                           compare=CUSTOMER_COLUMNS[1:]))

    after |= build_gold(spark, tables.read(spark, silver_orders, SILVER_SCHEMA), tables.read(spark, silver_customers),
                        _bronze(spark, lake, "products"), f"{lake}/gold", as_of)
    spark.createDataFrame([(name, before.get(name, 0), after[name]) for name in after],
                          "table_name string, rows_before bigint, rows_after bigint") \
        .coalesce(1).write.mode("overwrite").parquet(f"{lake}/audit/run_log/run={run}")


def run_log(spark: SparkSession, lake: str) -> DataFrame:
    """Row counts of every table before and after each run so far."""
    return spark.read.schema("table_name string, rows_before bigint, rows_after bigint, run int") \
        .parquet(f"{lake.rstrip('/')}/audit/run_log").select("run", "table_name", "rows_before", "rows_after")
