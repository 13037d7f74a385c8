"""Audits of what landed: duplicate deliveries, late arrivals and stage row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from lakemart.functions.calendar import utc_date


def duplicate_delivery_report(feed: DataFrame, key: str = "transaction_id", batch: str = "_batch_id",
                              landed: str = "_ingestion_timestamp") -> DataFrame:
    """Per landing batch: rows, distinct and null keys, exact repeats and keys redelivered
    from a batch that landed earlier (batch time = latest landing time of its rows)."""
    # Dealt by key and batch, so that copies meet and no task holds more rows than its partition.
    whole = feed.repartition(key, batch).groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("__copies"))
    batches = whole.groupBy(batch).agg(
        F.max(landed).alias("batch_time"),
        F.sum("__copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("__distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__copies"))), F.lit(0)).cast("long").alias("null_keys"))
    pairs = whole.where(F.col(key).isNotNull()).select(batch, key).distinct() \
        .join(batches.select(batch, "batch_time"), batch)
    first_seen = F.min("batch_time").over(Window.partitionBy(key))
    keyed = pairs.withColumn("__first", first_seen).groupBy(batch).agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("batch_time") > F.col("__first")).alias("redelivered_keys"))
    out = batches.join(keyed, batch, "left")
    return out.select(batch, "batch_time", "row_count",
                      F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
                      "null_keys",
                      (F.col("row_count") - F.col("__distinct_rows")).cast("long").alias("exact_repeats"),
                      F.coalesce("redelivered_keys", F.lit(0)).cast("long").alias("redelivered_keys"))


def late_arrival_report(feed: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Per order date: lines, lines first landed more than ``lateness_days`` after it, and their share."""
    lines = feed.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.min("_ingestion_timestamp").alias("__first"), F.max("date").alias("date"))
    late = F.coalesce(F.datediff(utc_date("__first"), F.col("date")) > lateness_days, F.lit(False))
    per_date = lines.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"))
    return per_date.withColumn("late_share", F.col("late_lines").cast("double") / F.col("lines").cast("double"))


def profile_months(deliveries: dict[str, DataFrame], landed: str = "_ingestion_timestamp") -> DataFrame:
    """Per table, column and month of landing: rows, nulls, different values, and values never seen before.

    Audit columns, whose names start with an underscore, are left out. Rows without a landing time
    form the earliest month, which is null. All counts are exact: equal values of a month are
    combined before they are compared with earlier months.
    """
    def profile(name: str, table: DataFrame) -> DataFrame:
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                    for c in table.columns if not c.startswith("_")])).alias("cell")
        values = table.select(F.trunc(utc_date(landed), "month").alias("landed_month"), cells) \
            .groupBy("landed_month", "cell.column_name", "cell.value").agg(F.count("*").alias("n"))
        earlier = F.row_number().over(Window.partitionBy("column_name", "value").orderBy(F.col("landed_month").asc_nulls_first())) > 1
        known = F.col("value").isNotNull()
        return values.withColumn("earlier", earlier).groupBy("column_name", "landed_month").agg(
            F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_values"), F.count_if(known & ~F.col("earlier")).alias("new_values")) \
            .select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionAll, [profile(name, table) for name, table in deliveries.items()])
