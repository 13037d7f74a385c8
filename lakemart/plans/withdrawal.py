"""Taking back a faulty landed batch of order lines from every layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakemart import tables
from lakemart.operators import metrics, model
from lakemart.operators.quality import clean
from lakemart.plans.gold import read_gold, replace_gold
from lakemart.schemas import business_columns
from lakemart.session import run_folder

LAYERS = ("bronze/orders", "silver/transactions", "gold/fact_sales", "gold/kpi_daily_summary")


def build_order_tables(spark: SparkSession, orders: DataFrame, lake: str, as_of: datetime) -> None:
    """Bronze and silver order lines, the sales fact and daily KPIs, stored below ``lake``."""
    bronze, silver, gold = (f"{lake.rstrip('/')}/{layer}" for layer in (*LAYERS[:2], "gold"))
    tables.replace(spark, orders, bronze)
    landed = tables.read(spark, bronze)
    tables.replace(spark, clean(landed, ["transaction_id"], business_columns(landed.columns)), silver)
    replace_gold(spark, gold, "fact_sales", model.fact_sales(tables.read(spark, silver)))
    replace_gold(spark, gold, "kpi_daily_summary", metrics.kpi_daily(read_gold(spark, gold, "fact_sales"), as_of))


def withdraw_batch(spark: SparkSession, lake: str, batch_id: str, as_of: datetime) -> None:
    """Bring the tables of ``build_order_tables`` to the state they would have without a batch.

    Only lines whose surviving version came from the batch are worked out anew, from the
    other batches' rows, and only the days these lines touch get new KPIs. Facts of other
    days are copied as they lie. An unknown batch, or one withdrawn before, changes nothing.

    Silver still names the lines to restore until it is replaced, last of all, so a run
    that stopped midway is completed by running it again.
    """
    bronze, silver, gold = (f"{lake.rstrip('/')}/{layer}" for layer in (*LAYERS[:2], "gold"))
    landed = tables.read(spark, bronze)
    of_batch = F.col("_batch_id") == batch_id
    if not landed.where(of_batch).isEmpty():
        tables.replace(spark, landed.where(~F.coalesce(of_batch, F.lit(False))), bronze)
        landed = tables.read(spark, bronze)
    lines = tables.read(spark, silver)
    # Stored, so that Spark knows how few they are and needs not shuffle the tables they are looked up in.
    found = f"{run_folder(spark, 'withdrawn')}/lines"
    lines.where(of_batch).select("transaction_id", "date").write.parquet(found)
    withdrawn = spark.read.parquet(found)
    if withdrawn.isEmpty():
        return
    restored = clean(landed.join(withdrawn, "transaction_id", "left_semi").select(*landed.columns),
                     ["transaction_id"], business_columns(landed.columns))

    # Days are bounded by the calendar.
    days = F.broadcast(withdrawn.select("date").union(restored.select("date")).distinct())
    touched = F.col("date_key").eqNullSafe(F.col("date"))
    fact = read_gold(spark, gold, "fact_sales")
    changed = fact.join(days, touched, "left_semi").join(withdrawn.select("transaction_id"), "transaction_id", "left_anti") \
        .select(*fact.columns).unionByName(model.fact_sales(restored))
    replace_gold(spark, gold, "fact_sales", changed.hint("rebalance", "date_key").unionByName(fact.join(days, touched, "left_anti")), by_date=True)
    fresh = metrics.kpi_daily(read_gold(spark, gold, "fact_sales").join(days, touched, "left_semi"), as_of)
    others = read_gold(spark, gold, "kpi_daily_summary").join(days, touched, "left_anti")
    replace_gold(spark, gold, "kpi_daily_summary", others.unionByName(fresh))
    tables.replace(spark, lines.where(~F.coalesce(of_batch, F.lit(False))).unionByName(restored), silver)
