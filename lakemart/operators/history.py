"""Point-in-time questions answered from the type 2 customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lakemart.functions import money
from lakemart.functions.calendar import utc_midnight
from lakemart.schemas import CUSTOMER_COLUMNS


def snapshot_asof(history: DataFrame, moment) -> DataFrame:
    """The customer dimension as it stood at ``moment``."""
    t = F.lit(moment).cast("timestamp")
    valid = (F.col("_valid_from") <= t) & (F.col("_valid_to").isNull() | (F.col("_valid_to") > t))
    return history.where(valid).select(*CUSTOMER_COLUMNS)


def revenue_by_segment_asof(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly net revenue and sales by the segment each customer had when the sale happened.

    A sale takes the version valid at the start of its date (UTC); a sale
    before the customer's first version takes that first version; customers
    without a version fall under a null segment.

    Sales are reduced to one point per customer and day and put on one timeline
    with the starts of the customer's versions; each point takes the last version
    at or before it. A timeline is bounded by the calendar and the number of
    versions, however much a customer buys.
    """
    daily = (sales.where(F.col("date").isNotNull())
             .groupBy("customer_id", "date")
             .agg(F.sum("net").alias("net"), F.count(F.lit(1)).alias("sales")))
    versions = history.select("customer_id", F.col("_valid_from").alias("__t"), F.lit(0).alias("__kind"),
                              F.struct("segment").alias("__version"))
    points = daily.withColumns({"__t": utc_midnight("date"), "__kind": F.lit(1)})
    by_time = Window.partitionBy("customer_id").orderBy("__t", "__kind")
    until_now = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    version = F.coalesce(F.last("__version", ignorenulls=True).over(until_now),
                         F.first("__version", ignorenulls=True).over(whole))
    tagged = versions.unionByName(points, allowMissingColumns=True) \
        .withColumn("__valid", version).where(F.col("__kind") == 1)
    return (tagged.groupBy(F.trunc("date", "month").alias("month"), F.col("__valid.segment").alias("segment"))
            .agg(money.to_cents(F.sum("net")).alias("total_revenue"),
                 F.sum("sales").cast("long").alias("total_transactions")))


def segment_migrations(history: DataFrame) -> DataFrame:
    """Counts of consecutive versions whose segment changed, per (from, to) pair.

    Consecutive versions abut (one's ``_valid_to`` is the next one's
    ``_valid_from``), so they are paired with an equi-join on
    (customer_id, time) rather than a window over each customer.
    """
    older = history.select("customer_id", F.col("_valid_to").alias("__t"), F.col("segment").alias("from_segment"))
    newer = history.select("customer_id", F.col("_valid_from").alias("__t"), F.col("segment").alias("to_segment"))
    pairs = older.where(F.col("__t").isNotNull()).join(newer, ["customer_id", "__t"])
    moves = pairs.where(~F.col("from_segment").eqNullSafe(F.col("to_segment")))
    return moves.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("customer_id").alias("customers"))
