"""End to end: silver for one table, all of gold, then the warehouse export."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lakemart import tables
from lakemart.operators.changes import apply_changes, table_changes
from lakemart.operators.dedup import latest_per_key
from lakemart.operators.quality import column_report, declared_rows, drop_null_keys, warehouse_rows
from lakemart.plans.gold import GOLD_TABLES, build_gold, read_gold
from lakemart.plans.silver import build_silver


def bronze_to_warehouse(spark: SparkSession, bronze_orders: DataFrame, bronze_customers: DataFrame,
                        catalog: DataFrame, root: str, keys, scd_type, as_of: datetime,
                        export=None) -> DataFrame:
    """Run silver (orders), gold and export in order, stopping at the first failed stage.

    ``export(table, rows)`` loads one gold table into the warehouse, called once all of
    them meet the warehouse's declarations; without one the stage only checks these.
    Returns one row per stage attempted: stage, status and detail.
    """
    root = root.rstrip("/")
    stages = []

    def attempt(name, step):
        try:
            detail = step()
            stages.append((name, "succeeded", str(detail)))
            return True
        except Exception as exc:
            stages.append((name, "failed", f"{type(exc).__name__}: {str(exc).splitlines()[0][:500]}"))
            return False

    silver_path = f"{root}/silver/transactions"
    ok = attempt("silver", lambda: build_silver(spark, bronze_orders, silver_path, keys, scd_type, as_of))
    if ok:
        customers = latest_per_key(drop_null_keys(bronze_customers, ["customer_id"]), ["customer_id"])
        ok = attempt("gold", lambda: build_gold(spark, tables.read(spark, silver_path), customers, catalog,
                                                 f"{root}/gold", as_of))
    if ok:
        def export_step():
            checked = {name: warehouse_rows(read_gold(spark, f"{root}/gold", name), name) for name in GOLD_TABLES}
            if export is not None:
                for name, rows in checked.items():
                    export(name, rows)
            return "exported" if export is not None else "contract checked; no warehouse configured"
        attempt("export", export_step)
    return spark.createDataFrame(stages, "stage string, status string, detail string")


def release_tables(spark: SparkSession, gold: dict[str, DataFrame], path: str) -> DataFrame:
    """Store, ready for loading, the gold tables that meet the warehouse's declarations.

    Writes the violations per column of every table to ``<path>/report`` and returns them,
    then each table without any to ``<path>/<table>``, cast to its declared types. A
    refused table is logged and leaves what was released before in place.
    """
    path = path.rstrip("/")
    report = reduce(DataFrame.unionAll, [column_report(table, name) for name, table in gold.items()])
    report.coalesce(1).write.mode("overwrite").parquet(f"{path}/report")
    report = spark.read.parquet(f"{path}/report")
    for name, accepted in report.select("table_name", "accepted").distinct().collect():
        if accepted:
            declared_rows(gold[name], name).write.mode("overwrite").parquet(f"{path}/{name}")
        else:
            logging.getLogger(__name__).warning("%s refused: it breaks the warehouse's declarations", name)
    return report


def update_exported_copy(spark: SparkSession, current: DataFrame, copy_path: str, changes_path: str,
                         key: str) -> DataFrame:
    """Bring the copy of a table that was last exported up to date, and return what changed.

    The changes are stored first, for the next load, and then applied to the copy.
    """
    copy = tables.read(spark, copy_path)
    table_changes(copy, current, key).write.mode("overwrite").parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    tables.replace(spark, apply_changes(copy, changes, key), copy_path)
    return changes
