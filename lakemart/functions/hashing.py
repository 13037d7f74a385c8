"""Change-detection hash over a record's business columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lakemart.schemas import business_columns

HASH_SEPARATOR = "||"
NULL_TEXT = "NULL"


def row_hash(columns: list[str]) -> Column:
    """Lower-case hex MD5 of the columns as text joined by ``||``, null as ``NULL``.

    Dates render as YYYY-MM-DD and decimals with all scale digits, which is
    Spark's cast to string. A null and the text NULL hash alike.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in columns]
    return F.md5(F.concat_ws(HASH_SEPARATOR, *parts))


def with_row_hash(df: DataFrame, columns: list[str] | None = None, name: str = "_row_hash") -> DataFrame:
    """Append ``_row_hash`` over ``columns`` (default: the non-underscore columns in table order)."""
    cols = columns if columns is not None else business_columns(df.columns)
    return df.withColumn(name, row_hash(cols))

