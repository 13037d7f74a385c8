"""Monthly books: what lands after a month's close is booked in the month it lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakemart import tables
from lakemart.functions import money
from lakemart.functions.calendar import utc_date
from lakemart.operators.dedup import latest_per_key


def month_bookings(orders: DataFrame) -> DataFrame:
    """Revenue booked at each month's close, per month of sale.

    ``booked_month`` is the month that closes, ``sale_month`` that of the order date. A line's
    revenue is booked in the month it lands. A later version books its revenue anew and takes
    back that of the version before, which may belong to another month of sale. Lines without
    a landing time count as landed in the first month. Months of sale whose revenue a close
    doesn't change are absent.
    """
    landed = F.trunc(utc_date("_ingestion_timestamp"), "month")
    first = orders.agg(F.min(landed)).first()[0]
    lines = orders.where("transaction_id IS NOT NULL").withColumn("booked_month", F.coalesce(landed, F.lit(first).cast("date"))) \
        .where("booked_month IS NOT NULL")
    versions = latest_per_key(lines, ["transaction_id", "booked_month"]).select(
        "transaction_id", "booked_month",
        F.struct(F.trunc("date", "month").alias("sale_month"), F.coalesce(money.net_revenue(), F.lit(0)).alias("net")).alias("new"))
    old = F.lag("new").over(Window.partitionBy("transaction_id").orderBy("booked_month"))
    taken_back = F.when(F.col("old").isNotNull(), F.struct(F.col("old.sale_month"), (-F.col("old.net")).alias("net")))
    entries = versions.withColumn("old", old).select("booked_month", F.inline(F.array_compact(F.array("new", taken_back))))
    booked = entries.groupBy("booked_month", "sale_month").agg(F.sum("net").alias("net")).where("net <> 0")
    return booked.select("booked_month", "sale_month", money.to_cents("net").alias("booked_revenue"))


def close_books(spark: SparkSession, bookings: DataFrame, path: str) -> DataFrame:
    """Store the bookings of the months closed since the last call, and return all books.

    Each month's bookings are written once, in a folder of their own. Books of months before the
    last one stored are never touched.
    """
    schema = "sale_month date, booked_revenue decimal(38,2), booked_month date"
    if tables.folder_exists(spark, path):
        last = spark.read.schema(schema).parquet(path).agg(F.max("booked_month")).first()[0]
        bookings = bookings if last is None else bookings.where(F.col("booked_month") > F.lit(last))
    bookings.repartition("booked_month").write.mode("append").partitionBy("booked_month").parquet(path)
    return spark.read.schema(schema).parquet(path).select("booked_month", "sale_month", "booked_revenue")
