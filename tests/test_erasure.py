"""Erased customers leave every layer and every stored file, while sales keep their rows and amounts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from lakemart.functions.hashing import with_row_hash
from lakemart.operators.metrics import kpi_daily
from lakemart.operators.model import fact_sales
from lakemart.plans import erasure
from lakemart.schemas import ORDER_FEED
from tests.test_lasting_tables import AS_OF, line

# All customers, contacts and requests here are made up for the test.
ASKED = dt.date(2024, 2, 1)
SALES = [line("T1", 1, 1, customer="C1"), line("T2", 1, 1, customer="C2"), line("T3", 2, 2, customer=None), line("T4", 2, 2, customer="C1"),
         line("T5", None, None, customer="c1"), line("T2", 1, 1, customer="C2")]
CONTACTS = [("C1", None), ("C1", ASKED), ("C2", None), (None, ASKED), ("C9", ASKED), ("C9", ASKED)]


def build(spark, lake, sales=SALES, contacts=CONTACTS):
    orders = spark.createDataFrame(sales, ORDER_FEED)
    people = spark.createDataFrame([("C1", "Ann"), ("C1", "Anne"), ("C2", "Bo"), (None, "?")], "customer_id string, customer_name string")
    stored = {"bronze_orders": orders, "bronze_extract": orders.select(F.col("transaction_id").alias("order_id"), "customer_id"),
              "silver_orders": with_row_hash(orders), "fact_sales": fact_sales(orders), "bronze_customers": people,
              "silver_customers": with_row_hash(people), "dim_customer": people,
              "bronze_contacts": spark.createDataFrame(contacts, "customer_id string, erasure_requested_on date")}
    for name, rows in stored.items():
        erasure.store(spark, lake, name, rows)


def contents(spark, lake):
    return {name: Counter(map(tuple, erasure.load(spark, lake, name).collect())) for name in erasure.PATHS}


def test_customers_are_erased_and_sales_stay(spark, scratch):
    build(spark, scratch)
    revenue = kpi_daily(erasure.load(spark, scratch, "fact_sales"), AS_OF).select("date_key", "total_revenue", "total_transactions").collect()
    report = {r.table_name: tuple(r)[1:] for r in erasure.erase_customers(spark, scratch).collect()}
    assert report == dict.fromkeys(erasure.SALES_TABLES, (6, 2, 0)) | dict.fromkeys(erasure.PEOPLE_TABLES, (4, 0, 2)) | {"bronze_contacts": (6, 0, 4)}
    masked = [row if row[3] != "C1" else (*row[:3], "ERASED", *row[4:]) for row in SALES]
    expected = with_row_hash(spark.createDataFrame(masked, ORDER_FEED))
    assert Counter(map(tuple, erasure.load(spark, scratch, "silver_orders").collect())) == Counter(map(tuple, expected.collect()))
    after = kpi_daily(erasure.load(spark, scratch, "fact_sales"), AS_OF).select("date_key", "total_revenue", "total_transactions").collect()
    assert after == revenue


def test_no_stored_file_names_an_erased_customer(spark, scratch):
    build(spark, scratch)
    build(spark, scratch)  # both versions of every table hold them now
    erasure.erase_customers(spark, scratch)
    files = f"read_parquet('{scratch}/**/*.parquet', union_by_name = true, hive_partitioning = false)"
    assert duckdb.sql(f"SELECT DISTINCT customer_id FROM {files} ORDER BY ALL").fetchall() == [("C2",), ("ERASED",), ("c1",), (None,)]


def test_a_second_run_changes_nothing(spark, scratch):
    build(spark, scratch)
    erasure.erase_customers(spark, scratch)
    once = contents(spark, scratch)
    assert all(r.rows_masked == r.rows_removed == 0 for r in erasure.erase_customers(spark, scratch).collect())
    assert contents(spark, scratch) == once


def test_a_stopped_run_is_completed_by_the_next(spark, scratch, monkeypatch):
    build(spark, scratch)
    whole, writes = erasure.store, []

    def stopping(*args):
        writes.append(args[2])
        if len(writes) == 8:
            raise OSError("stopped")
        whole(*args)

    monkeypatch.setattr(erasure, "store", stopping)
    with pytest.raises(OSError):
        erasure.erase_customers(spark, scratch)
    monkeypatch.setattr(erasure, "store", whole)
    erasure.erase_customers(spark, scratch)
    assert not any("C1" in row for table in contents(spark, scratch).values() for row in table)


def test_a_table_that_still_names_someone_fails(spark, scratch, monkeypatch):
    build(spark, scratch)
    monkeypatch.setattr(erasure, "mask_customers", lambda sales, erased: sales)
    with pytest.raises(erasure.ErasureIncomplete):
        erasure.erase_customers(spark, scratch)


def test_empty_tables(spark, scratch):
    build(spark, scratch, sales=[], contacts=[])
    assert [r.rows_before for r in erasure.erase_customers(spark, scratch).collect()] == [0, 0, 0, 0, 4, 4, 4, 0]


def test_sales_are_masked_without_a_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        erased = erasure.to_erase(spark.createDataFrame(CONTACTS, "customer_id string, erasure_requested_on date"))
        plan = erasure.mask_customers(spark.createDataFrame(SALES, ORDER_FEED), erased)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
