"""Physical layouts that let Parquet min/max statistics skip files: date clustering and Z-order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lakemart import tables
from lakemart.operators.dedup import partitions_needed

ROWS_PER_FILE = 1_000_000
BUCKET_BITS = 6   # a Z-order column is cut into at most 2 ** 6 buckets
SAMPLE_ROWS = 200 * 2 ** BUCKET_BITS   # rows, about, from which the buckets are cut


def cluster_by(df: DataFrame, column: str, files: int | None = None, tiebreak: list[str] | None = None) -> DataFrame:
    """Rows range-partitioned on ``column`` and sorted within each partition.

    Every output file then covers a contiguous, non-overlapping range (files
    may share a boundary value) and nulls sit together at the start. Range
    bounds come from Spark's distributed sample, not from the driver. The
    ``tiebreak`` columns (for example the key) extend the range key so one
    very frequent value can still be cut over several files. Without
    ``files`` the shuffle partition count applies and AQE merges small ranges; a table too
    large for that many tasks is cut into more.
    """
    files = files or partitions_needed(df)
    keys = [F.col(column).asc_nulls_first()] + [F.col(c) for c in (tiebreak or [])]
    ranged = df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def rewrite_clustered(spark: SparkSession, df: DataFrame, path: str, column: str,
                      files: int | None = None, tiebreak: list[str] | None = None) -> None:
    """Write ``df`` unpartitioned to ``path`` laid out by ``cluster_by``."""
    cluster_by(df, column, files, tiebreak).write.mode("overwrite").parquet(path)


def _bucket_starts(df: DataFrame, columns: list[str]) -> dict[str, list]:
    """Per column the least value of each of at most ``2 ** BUCKET_BITS`` buckets that hold about equally many rows.

    One random sample of about ``SAMPLE_ROWS`` rows serves all columns. Buckets steer only where
    rows are stored, so a sample is enough at any table size.
    """
    share = min(1.0, SAMPLE_ROWS / max(1, df.count()))
    sample = df.select(*columns).sample(share, seed=0).collect()
    starts = {}
    for name in columns:
        values = sorted(row[name] for row in sample if row[name] is not None)
        starts[name] = sorted({values[k * len(values) >> BUCKET_BITS] for k in range(2 ** BUCKET_BITS)}) if values else []
    return starts


def _by_bucket(column: Column, starts: list, values: list) -> Column:
    """The entry of ``values`` for the bucket a value falls in, found by halving; null goes to the first."""
    if len(values) == 1:
        return F.lit(values[0]).cast("long")
    middle = len(values) // 2
    return F.when(column >= F.lit(starts[middle]), _by_bucket(column, starts[middle:], values[middle:])) \
        .otherwise(_by_bucket(column, starts[:middle], values[:middle]))


def z_value(df: DataFrame, columns: list[str]) -> Column:
    """Bit-interleaved Z-value of the columns' bucket numbers."""
    z, buckets = F.lit(0).cast("long"), _bucket_starts(df, columns)
    for offset, name in enumerate(reversed(columns)):
        starts = buckets[name]
        spread = [sum((n >> bit & 1) << (bit * len(columns) + offset) for bit in range(BUCKET_BITS))
                  for n in range(max(1, len(starts)))]
        z = z + _by_bucket(F.col(name), starts, spread)
    return z


def zorder_partitions(df: DataFrame, partition_col: str, columns: list[str],
                      rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rows of a stored table arranged so that, per partition value, few files cover narrow
    ranges of ``columns``.

    Each partition gets ``ceil(rows / rows_per_file)`` files, but no more than it has: its
    rows are cut, in order of the Z-value, into that many slices of about equal row counts.
    """
    if partition_col in columns:
        raise ValueError("the partition column cannot be a Z-order column")
    part = F.col(partition_col)
    files = (df.select(part.alias("__of"), F.input_file_name().alias("__file"))
             .groupBy("__of").agg(F.count_distinct("__file").alias("__before")))
    placed = df.withColumn("__z", z_value(df, columns))
    # Rows per Z-value: a partition has at most 2 ** (BUCKET_BITS * columns) of them.
    whole = Window.partitionBy("__part")
    cells = (placed.groupBy(part.alias("__part"), "__z").agg(F.count(F.lit(1)).alias("__n"))
             .withColumns({"__rows": F.sum("__n").over(whole), "__upto": F.sum("__n").over(whole.orderBy("__z"))}))
    counted = cells.join(files, F.col("__part").eqNullSafe(F.col("__of")))
    wanted = F.least(F.ceil(F.col("__rows") / rows_per_file), F.col("__before"))
    middle = F.col("__upto") - F.col("__n") / 2
    slices = counted.withColumn("__slice", F.floor(middle * wanted / F.col("__rows")))
    # Broadcast: at most one number per file written, and none for a partition that becomes one file.
    cuts = (slices.where("__slice > 0").groupBy("__part", "__slice").agg(F.min("__z").alias("__from"))
            .groupBy("__part").agg(F.collect_list("__from").alias("__cuts")))
    sliced = placed.join(F.broadcast(cuts), part.eqNullSafe(F.col("__part")), "left").withColumn(
        "__slice", F.size(F.filter(F.coalesce("__cuts", F.array().cast("array<long>")), lambda cut: cut <= F.col("__z"))))
    return sliced.repartition(partition_col, "__slice").sortWithinPartitions(partition_col, "__slice", "__z") \
        .select(*df.columns)


def rewrite_zordered(spark: SparkSession, path: str, partition_col: str, columns: list[str],
                     rows_per_file: int = ROWS_PER_FILE) -> None:
    """Compact each partition of the table at ``path`` and Z-order it on ``columns``, in place.

    The table is one kept by ``tables.replace``. Rows are unchanged; no partition gets more
    files than it had.
    """
    arranged = zorder_partitions(tables.read(spark, path), partition_col, columns, rows_per_file)
    tables.replace(spark, arranged, path, partition_by=partition_col)
