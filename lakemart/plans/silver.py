"""The silver job: deduplicate bronze, drop null keys, hash, and merge type 1 or type 2."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakemart import tables
from lakemart.functions.hashing import with_row_hash
from lakemart.operators.dedup import latest_per_key
from lakemart.operators.merge import scd1_merge, scd2_merge, validate_merge_parameters
from lakemart.operators.quality import drop_null_keys
from lakemart.schemas import business_columns


def build_silver(spark: SparkSession, bronze: DataFrame, target_path: str, keys, scd_type="1",
                 as_of: datetime | None = None, hash_columns: list[str] | None = None) -> dict:
    """Scan all of bronze, keep the latest row per key, drop null keys, add ``_row_hash``,
    and merge into the silver table at ``target_path`` (created when missing).

    Returns the row counts before and after deduplication and of the table
    written, observed during the write rather than by extra scans.
    """
    keys, scd = validate_merge_parameters(keys, scd_type)
    if scd == "2" and as_of is None:
        raise ValueError("a type 2 merge needs as_of")
    observed, bronze_rows = tables.observed_rows(bronze)
    deduped, deduplicated_rows = tables.observed_rows(latest_per_key(observed, keys))
    source = with_row_hash(drop_null_keys(deduped, keys), hash_columns or business_columns(bronze.columns))
    target = tables.read(spark, target_path) if tables.exists(spark, target_path) else None
    if scd == "1":
        merged = scd1_merge(target, source, keys)
    else:
        merged = scd2_merge(target, source, keys, as_of)
    merged, silver_rows = tables.observed_rows(merged)
    tables.replace(spark, merged, target_path)
    return {"bronze_rows": bronze_rows(), "deduplicated_rows": deduplicated_rows(), "silver_rows": silver_rows()}
