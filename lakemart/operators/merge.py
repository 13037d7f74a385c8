"""Type 1 and type 2 merges expressed as joins (Parquet tables have no MERGE)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window, functions as F

from lakemart.functions.hashing import row_hash
from lakemart.schemas import business_columns


def validate_merge_parameters(keys, scd_type) -> tuple[list[str], str]:
    """Keys as a non-empty list of non-empty names and the SCD type as "1" or "2"."""
    if isinstance(keys, str):
        keys = keys.split(",")
    keys = [k.strip() for k in (keys or [])]
    if not keys or any(not k for k in keys):
        raise ValueError(f"key list must name at least one column and no empty name: {keys!r}")
    scd = str(scd_type).strip()
    if scd not in ("1", "2"):
        raise ValueError(f"scd_type must be 1 or 2, got {scd_type!r}")
    return keys, scd


def scd1_merge(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: matched keys take the source row (even if unchanged), new keys are inserted,
    target-only keys stay. With no target the source becomes the table.

    The source must be unique and non-null on the keys (see ``quality.clean``).
    """
    if target is None:
        return source
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def _open(df: DataFrame, as_of) -> DataFrame:
    return df.withColumns({
        "_valid_from": F.lit(as_of).cast("timestamp"),
        "_valid_to": F.lit(None).cast("timestamp"),
        "_is_current": F.lit(True),
    })


def scd2_initial_load(source: DataFrame, as_of: datetime) -> DataFrame:
    """Every source row open and current from ``as_of``."""
    return _open(source, as_of)


def scd2_merge(target: DataFrame | None, source: DataFrame, keys: list[str], as_of: datetime,
               compare: list[str] | None = None, insert_changed: bool = True) -> DataFrame:
    """Merge a delivery into a type 2 history at ``as_of``.

    Current rows are matched on ``keys``. A matched row whose ``compare``
    columns (default: the source's business columns) differ, null equal only
    to null, is closed at ``as_of`` and its successor opened from ``as_of``;
    an equal row is left alone; an unmatched source row is opened; closed
    history and target-only keys stay. ``insert_changed=False`` closes changed
    rows without opening successors, which then open on the next merge.

    One full outer join of the current rows with the source; each joined row
    emits its one or two versions.
    """
    if target is None:
        return scd2_initial_load(source, as_of)
    compare = compare or [c for c in business_columns(source.columns) if c not in keys]
    history = target.where(~F.col("_is_current"))
    current = target.where(F.col("_is_current"))
    cols = target.columns
    src = source.select(*[F.col(c).alias(f"__s_{c}") for c in source.columns], F.lit(True).alias("__in_s"))
    cur = current.withColumn("__in_c", F.lit(True))
    joined = cur.join(src, [F.col(k) == F.col(f"__s_{k}") for k in keys], "full_outer")
    in_c = F.coalesce(F.col("__in_c"), F.lit(False))
    in_s = F.coalesce(F.col("__in_s"), F.lit(False))
    differ = F.lit(False)
    for c in compare:
        differ = differ | ~F.col(c).eqNullSafe(F.col(f"__s_{c}"))
    changed = in_c & in_s & differ
    ts = F.lit(as_of).cast("timestamp")
    old = F.struct(*[
        (F.when(changed, ts).otherwise(F.col(c)) if c == "_valid_to" else
         F.when(changed, F.lit(False)).otherwise(F.col(c)) if c == "_is_current" else F.col(c)).alias(c)
        for c in cols])
    new = F.struct(*[
        (ts if c == "_valid_from" else F.lit(None).cast("timestamp") if c == "_valid_to" else
         F.lit(True) if c == "_is_current" else
         F.col(f"__s_{c}") if c in source.columns else F.lit(None)).alias(c)
        for c in cols])
    emit_new = in_s & (~in_c | (changed & F.lit(insert_changed)))
    versions = F.filter(F.array(F.when(in_c, old), F.when(emit_new, new)), lambda v: v.isNotNull())
    merged = joined.select(F.explode(versions).alias("v")).select("v.*")
    return history.unionByName(merged)


def replay_history(deliveries: DataFrame, keys: list[str], order_col: str = "_ingestion_timestamp",
                   compare: list[str] | None = None) -> DataFrame:
    """The type 2 history obtained by merging every delivery in landing order.

    Equivalent to one ``scd2_merge`` per distinct ``order_col`` value, ascending,
    each at ``as_of`` = that value: per key, rows landed at the same time reduce
    to the greatest; a row opens a version when its business columns differ from
    the row before; a version is valid until the next one opens. Rows with a null
    key are dropped.

    The first step combines before the shuffle, so the window over a key sees at
    most one row per landing time, however often the key is delivered.
    """
    df = deliveries.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    compare = compare or [c for c in business_columns(df.columns) if c not in keys]
    rest = [c for c in df.columns if c not in keys and c != order_col]
    steps = df.groupBy(*keys, order_col).agg(F.max(F.struct(*rest)).alias("__r")).select(*keys, order_col, "__r.*")
    in_order = Window.partitionBy(*keys).orderBy(F.col(order_col).asc_nulls_first())
    values = F.struct(*compare)
    versions = steps.withColumn("__before", F.lag(values).over(in_order)).where(~values.eqNullSafe(F.col("__before")))
    return versions.select(
        *df.columns,
        row_hash(business_columns(df.columns)).alias("_row_hash"),
        F.col(order_col).alias("_valid_from"),
        F.lead(order_col).over(in_order).alias("_valid_to"),
    ).withColumn("_is_current", F.col("_valid_to").isNull())
