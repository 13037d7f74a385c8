"""The gold job: dimensions, the sales fact and daily KPIs, laid out, with reporting views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakemart import tables
from lakemart.operators import metrics, model
from lakemart.schemas import FACT_COLUMNS, FACT_SALES

GOLD_TABLES = ["dim_date", "dim_customer", "dim_product", "fact_sales", "kpi_daily_summary"]
REPORT_VIEWS = ["monthly_revenue", "customer_segments", "product_performance"]


def replace_gold(spark: SparkSession, gold_path: str, name: str, table: DataFrame, by_date: bool = False) -> int:
    """Replace a gold table, always in the same layout, and return its row count.

    * The fact has one partition per ``date_key``, sorted by ``customer_id`` so customer
      filters skip row groups. It is rebalanced on the date, so AQE splits a hot date over
      several tasks. ``by_date`` says that this is not needed: the rows of a date lie together
      already, as those read from the stored fact do.
    * Daily KPIs are in date order.

    Readers see the old table until the new one is complete (see ``tables.replace``).
    """
    partition_by = None
    if name == "kpi_daily_summary":
        # Counted after this step, which reads its input twice.
        table = table.repartitionByRange(F.col("date_key").asc_nulls_first()).sortWithinPartitions("date_key")
    rows, seen = tables.observed_rows(table)
    if name == "fact_sales":
        partition_by = "date_key"
        rows = (rows if by_date else rows.hint("rebalance", "date_key")).sortWithinPartitions("date_key", "customer_id")
    tables.replace(spark, rows, f"{gold_path.rstrip('/')}/{name}", partition_by)
    return seen()


def has_gold(spark: SparkSession, gold_path: str, name: str) -> bool:
    """True when the gold table has been stored."""
    return tables.exists(spark, f"{gold_path.rstrip('/')}/{name}")


def read_gold(spark: SparkSession, gold_path: str, name: str) -> DataFrame:
    """A gold table by name; the fact keeps its declared column order and types."""
    path = f"{gold_path.rstrip('/')}/{name}"
    if name == "fact_sales":
        return tables.read(spark, path, FACT_SALES).select(*FACT_COLUMNS)
    return tables.read(spark, path)


def build_gold(spark: SparkSession, silver_orders: DataFrame, customers: DataFrame,
               catalog: DataFrame, gold_path: str, as_of: datetime) -> dict:
    """Rebuild every gold table from silver and register the reporting views.

    * every table is replaced whole (see ``replace_gold``); ``customers`` is a customer history
      or its current records;
    * dates and KPIs are computed from the stored fact;
    * ``monthly_revenue``, ``customer_segments`` and ``product_performance``
      become temporary views over the gold tables.

    Returns the row count of each table, observed while writing. Running the
    job twice gives the same tables.
    """
    gold = gold_path.rstrip("/")
    counts = {"fact_sales": replace_gold(spark, gold, "fact_sales", model.fact_sales(silver_orders))}
    stored_fact = read_gold(spark, gold, "fact_sales")
    for name, table in {"dim_date": model.dim_date(stored_fact),
                        "dim_customer": model.dim_customer(customers),
                        "dim_product": model.dim_product(catalog),
                        "kpi_daily_summary": metrics.kpi_daily(stored_fact, as_of)}.items():
        counts[name] = replace_gold(spark, gold, name, table)
    register_views(spark, gold)
    return counts


def register_views(spark: SparkSession, gold_path: str) -> None:
    """Expose the three reporting queries as temporary views over the gold tables."""
    fact = read_gold(spark, gold_path, "fact_sales")
    dates = read_gold(spark, gold_path, "dim_date")
    customers = read_gold(spark, gold_path, "dim_customer")
    products = read_gold(spark, gold_path, "dim_product")
    metrics.monthly_revenue(fact, dates).createOrReplaceTempView("monthly_revenue")
    metrics.customer_segments(fact, customers).createOrReplaceTempView("customer_segments")
    metrics.product_performance(fact, products).createOrReplaceTempView("product_performance")
