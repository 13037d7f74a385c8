"""Relational databases: landing a source query as Parquet and loading a warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakemart.operators.quality import ContractViolation


def extract_to_parquet(spark: SparkSession, url: str, source_query: str, bronze_path: str,
                       properties: dict | None = None, partition_column: str | None = None,
                       lower_bound=None, upper_bound=None, num_partitions: int | None = None) -> DataFrame:
    """Run ``source_query`` over JDBC and land the result as Parquet in ``bronze_path``.

    Re-running replaces the landed files. With ``partition_column`` and bounds
    the query is read by ``num_partitions`` parallel range queries instead of
    one connection.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("dbtable", f"({source_query}) src")
                  .option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions or 8))
    else:
        reader = reader.option("query", source_query)
    reader.load().write.mode("overwrite").parquet(bronze_path)
    return spark.read.parquet(bronze_path)


def length_violations(df: DataFrame, lengths: dict[str, int]) -> DataFrame:
    """Per declared VARCHAR column, the number of values longer than its length (one pass)."""
    cols = [c for c in lengths if c in df.columns]
    counts = df.agg(*[F.count_if(F.length(F.col(c)) > lengths[c]).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', {lengths[c]}, `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column, max_length, violations)")


def export_to_warehouse(df: DataFrame, url: str, table: str, lengths: dict[str, int],
                        properties: dict | None = None, mode: str = "append") -> None:
    """Check declared column lengths, then bulk-load ``df`` into a warehouse table over JDBC.

    Nothing is loaded when a value is too long. A second export appends again.
    """
    bad = [r.asDict() for r in length_violations(df, lengths).collect() if r["violations"]]
    if bad:
        raise ContractViolation(f"values exceed declared lengths: {bad}", bad)
    types = ", ".join(f"{c} VARCHAR({n})" for c, n in lengths.items() if c in df.columns)
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("createTableColumnTypes", types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
