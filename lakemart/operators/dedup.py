"""Keep the latest delivered version of each key."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from lakemart import tables

# Rows take about twelve times their stored size once they are sorted in memory.
STORED_BYTES_PER_TASK = 16 * 1024 ** 2


def partitions_needed(df: DataFrame) -> int | None:
    """The number of partitions for sorting ``df``, when those of the session's shuffles would grow too large for a task."""
    needed = math.ceil(tables.stored_bytes(df) / STORED_BYTES_PER_TASK)
    return needed if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def deal_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with all rows of a key in one partition, none of which grows with the table."""
    needed = partitions_needed(df)
    return df.repartition(needed, *keys) if needed else df.repartition(*keys)


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "_ingestion_timestamp",
                   tiebreak: list[str] | None = None) -> DataFrame:
    """One row per distinct key (null counting as one value), every column unchanged.

    The survivor has the greatest ``order_col`` (null oldest); ties go to the row
    greatest on ``tiebreak`` compared left to right, null lowest, text by code
    point. ``tiebreak`` defaults to the remaining columns in table order, so the
    result never depends on input order or partitioning.

    Written as ``max(struct(order_col, tiebreak...))`` per key. Spark sorts the rows for
    such a maximum, so they are dealt by key first: they are sorted once, a partition at a
    time. Few keys repeat within one file, so combining before that would save little and
    hold whole files in memory.
    """
    if not keys:
        raise ValueError("at least one key column is required")
    rest = tiebreak if tiebreak is not None else [c for c in df.columns if c not in keys and c != order_col]
    ranked = [order_col] + [c for c in rest if c != order_col]
    others = [c for c in df.columns if c not in keys and c not in ranked]
    winner = F.max(F.struct(*ranked, *others)).alias("__winner")
    out = deal_by_key(df, keys).groupBy(*keys).agg(winner)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"__winner.{c}").alias(c) for c in ranked + others]) \
        .select(*df.columns)
