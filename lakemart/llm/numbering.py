"""Numbering rows in a global order without one task seeing them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from lakemart.session import storage_root


def numbered(rows: DataFrame, order: Sequence[Column], within: str | None = None) -> DataFrame:
    """``rows`` with their ``position`` from 0 in ``order``, and the ``total`` they are numbered among.

    With ``within`` the rows of each value of that column are numbered by themselves, nulls
    as one value. Ranges of the order are sorted separately; only their row counts meet, one
    row for each range and value. Rows equal in ``order`` get positions of their own.
    """
    storage_root(rows.sparkSession)
    groups = [F.col(within)] if within else []
    keys = [*[g.asc_nulls_first() for g in groups], *order]
    # Finding the ranges reads the rows twice, so they are computed first.
    placed = (rows.checkpoint().repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("__at", F.monotonically_increasing_id()).checkpoint()
              .withColumn("__range", F.shiftright("__at", 33)))
    ranges = placed.groupBy("__range", *[g.alias("__within") for g in groups]).agg(F.min("__at").alias("__first"), F.count("*").alias("__rows"))
    group = Window.partitionBy(*["__within" for _ in groups])
    ranges = ranges.withColumns({"total": F.sum("__rows").over(group),
                                 "__before": F.sum("__rows").over(group.orderBy("__range")) - F.col("__rows")}) \
        .withColumnRenamed("__range", "__of")
    same = F.col("__range") == F.col("__of")
    for g in groups:
        same = same & g.eqNullSafe(F.col("__within"))
    return placed.join(ranges, same).select(
        *rows.columns, (F.col("__at") - F.col("__first") + F.col("__before")).alias("position"), "total")
