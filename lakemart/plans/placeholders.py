"""Dimension members for sales whose customer or product has not been delivered yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakemart import tables


def with_placeholders(delivered: DataFrame, fact: DataFrame, key: str, previous: DataFrame | None = None) -> DataFrame:
    """A dimension that knows every non-null ``key`` of the fact.

    ``status`` is ``placeholder`` for members without a delivered record, whose other columns are
    null, ``completed`` for those that were placeholders in an earlier version and have their record
    now, and else ``delivered``. A placeholder that no sale names any more is gone.
    """
    missing = fact.where(F.col(key).isNotNull()).select(key).distinct().join(delivered.select(key), key, "left_anti")
    rows = delivered.withColumn("status", F.lit("delivered"))
    if previous is not None:
        waited = previous.where("status IN ('placeholder', 'completed')").select(key, F.lit(True).alias("__waited"))
        rows = delivered.join(waited, key, "left").select(
            *delivered.columns, F.when(F.col("__waited"), "completed").otherwise("delivered").alias("status"))
    return rows.unionByName(missing.withColumn("status", F.lit("placeholder")), allowMissingColumns=True)


def replace_dimension(spark: SparkSession, delivered: DataFrame, fact: DataFrame, key: str, path: str) -> DataFrame:
    """Bring the stored dimension at ``path`` up to date, placeholders included, and return it."""
    previous = tables.read(spark, path) if tables.exists(spark, path) else None
    tables.replace(spark, with_placeholders(delivered, fact, key, previous), path)
    return tables.read(spark, path)
