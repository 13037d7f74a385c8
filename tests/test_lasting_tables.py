"""Stored tables brought up to date from what changed: withdrawn batches, exports, nightly runs, final days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lakemart import tables
from lakemart.operators.metrics import cohort_retention, products_bought_together
from lakemart.plans import nightly, warehouse, withdrawal
from lakemart.plans.gold import build_gold
from lakemart.plans.silver import build_silver
from lakemart.schemas import CUSTOMER_FEED, FACT_SALES, ORDER_FEED

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def line(key, day, landed, batch="b1", quantity=1, customer="C1", order="O1", product="P1"):
    """An order line; ``day`` and ``landed`` are days of January 2024."""
    at = lambda d: None if d is None else dt.date(2024, 1, d)
    time = None if landed is None else dt.datetime(2024, 1, landed, 12, tzinfo=dt.timezone.utc)
    return (key, order, at(day), customer, product, quantity, Decimal("2.00"), None, None, None, None, time, "f", batch)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_an_exported_copy_follows_the_current_table(spark, scratch):
    kind = "k string, v int"
    tables.replace(spark, spark.createDataFrame([("a", 1), ("b", 1)], kind), f"{scratch}/copy")
    current = spark.createDataFrame([("b", 2)], kind)
    update = lambda: rows(warehouse.update_exported_copy(spark, current, f"{scratch}/copy", f"{scratch}/changes", "k"))
    assert update() == [("delete", "a", 1), ("update", "b", 2)]
    assert rows(tables.read(spark, f"{scratch}/copy")) == [("b", 2)]
    assert update() == []


def test_a_withdrawn_batch_leaves_every_layer_as_without_it(spark, scratch):
    good = [line("t1", 1, 2), line("t2", None, 2), line("t3", 3, 9, "b3"), line(None, 3, 3)]
    bad = [line("t1", 2, 5, "bad", 7), line("t2", 2, 6, "bad"), line("t3", 3, 4, "bad"), line("t4", 8, 8, "bad")]
    withdrawal.build_order_tables(spark, spark.createDataFrame(good, ORDER_FEED), f"{scratch}/good", AS_OF)
    withdrawal.build_order_tables(spark, spark.createDataFrame(good + bad, ORDER_FEED), f"{scratch}/all", AS_OF)
    for batch in ("bad", "bad", "unknown"):
        withdrawal.withdraw_batch(spark, f"{scratch}/all", batch, AS_OF)
        for layer in withdrawal.LAYERS:
            assert rows(tables.read(spark, f"{scratch}/all/{layer}")) == rows(tables.read(spark, f"{scratch}/good/{layer}"))


def test_a_withdrawal_stopped_midway_is_completed_by_the_next(spark, scratch, monkeypatch):
    feed = [line("t1", 1, 2), line("t1", 2, 5, "bad", 7)]
    withdrawal.build_order_tables(spark, spark.createDataFrame(feed, ORDER_FEED), scratch, AS_OF)
    replace = tables.replace

    def fails_at_kpis(session, df, path, *args):
        if path.endswith("kpi_daily_summary"):
            raise OSError("stopped")
        replace(session, df, path, *args)

    monkeypatch.setattr(tables, "replace", fails_at_kpis)
    with pytest.raises(OSError):
        withdrawal.withdraw_batch(spark, scratch, "bad", AS_OF)
    monkeypatch.setattr(tables, "replace", replace)
    withdrawal.withdraw_batch(spark, scratch, "bad", AS_OF)
    assert [r.date for r in tables.read(spark, f"{scratch}/silver/transactions").collect()] == [dt.date(2024, 1, 1)]
    assert [r.date_key for r in tables.read(spark, f"{scratch}/gold/kpi_daily_summary").collect()] == [dt.date(2024, 1, 1)]


def test_a_night_without_deliveries_changes_no_count(spark, scratch):
    orders = spark.createDataFrame([line("t1", 1, 2), line("t1", 1, 3), line(None, 1, 2)], ORDER_FEED)
    time = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    customers = spark.createDataFrame([("C1", "Ada", "Home", None, None, None, None, time, "f", "b")], CUSTOMER_FEED)
    products = spark.createDataFrame([("P1", "Pen", "Office", "Pens", None, time)],
                                     "product_id string, product_name string, category string, sub_category string, "
                                     "brand string, _ingestion_timestamp timestamp")
    nightly.run_night(spark, scratch, 1, orders, customers, products, AS_OF)
    nightly.run_night(spark, scratch, 2, orders.limit(0), customers.limit(0), products.limit(0), AS_OF)
    log = {(r.run, r.table_name): (r.rows_before, r.rows_after) for r in nightly.run_log(spark, scratch).collect()}
    assert log[1, "bronze_orders"] == (0, 3) and log[1, "silver_orders"] == (0, 1) and log[1, "fact_sales"] == (0, 1)
    assert all(log[2, name] == (log[1, name][1],) * 2 for run, name in log if run == 1)


def test_only_tables_without_violations_are_released(spark, scratch):
    fact = dict.fromkeys(FACT_SALES.names) | {"transaction_id": "t" * 51}
    gold = {
        "dim_product": spark.createDataFrame([("P1", "Pen", None, None, None)], "product_id string, product_name string, "
                                             "category string, sub_category string, brand string"),
        "fact_sales": spark.createDataFrame([tuple(fact.values())], FACT_SALES).drop("discount"),
    }
    report = {(r.table_name, r.column_name): r[2:] for r in warehouse.release_tables(spark, gold, scratch).collect()}
    assert report["dim_product", "brand"] == (0, 0, True)
    assert report["fact_sales", "transaction_id"] == (0, 1, False)
    assert report["fact_sales", "quantity"] == (1, 0, False) and report["fact_sales", "discount"] == (0, 0, False)
    assert tables.folder_exists(spark, f"{scratch}/dim_product")
    assert not tables.folder_exists(spark, f"{scratch}/fact_sales")


def test_retention_and_baskets_by_hand(spark):
    sales = spark.createDataFrame(
        [("C1", dt.date(2023, 12, 31), Decimal("1.005")), ("C1", dt.date(2024, 2, 1), None), ("C2", dt.date(2023, 12, 1), None),
         ("C3", dt.date(2024, 2, 9), Decimal(3)), (None, dt.date(2024, 2, 9), Decimal(9)), ("C3", None, Decimal(9))],
        "customer_id string, date_key date, net_revenue decimal(38,6)")
    december, february = dt.date(2023, 12, 1), dt.date(2024, 2, 1)
    assert rows(cohort_retention(sales)) == sorted([
        (december, 0, 2, 2, 1.0, Decimal("1.01")), (december, 2, 1, 2, 0.5, None), (february, 0, 1, 1, 1.0, Decimal("3.00"))],
        key=repr)
    lines = spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "B"), ("2", "a"), ("3", "c"), (None, "c"), ("3", None)],
                                  "order_id string, product_id string")
    assert rows(products_bought_together(lines)) == [("B", "a", 1, 1, 2, 1.5)]


def test_silver_and_gold_from_nothing(spark, scratch):
    nothing = spark.createDataFrame([line("T1", 1, 1)], ORDER_FEED).where("quantity > 1")
    assert set(build_silver(spark, nothing, f"{scratch}/silver", ["transaction_id"]).values()) == {0}
    customers = spark.createDataFrame([], CUSTOMER_FEED)
    products = spark.createDataFrame([], "product_id string, product_name string, category string, sub_category string, brand string, _ingestion_timestamp timestamp")
    counts = build_gold(spark, tables.read(spark, f"{scratch}/silver"), customers, products, f"{scratch}/gold", AS_OF)
    assert set(counts.values()) == {0}


def test_facts_of_untouched_days_are_copied_without_a_shuffle(spark, scratch, monkeypatch):
    """A withdrawal deals anew only the rows of days that the batch touched."""
    lines = [line(f"T{k}", k % 9 + 1, 1, batch="B1" if k else "B2") for k in range(40)]
    withdrawal.build_order_tables(spark, spark.createDataFrame(lines, ORDER_FEED), scratch, AS_OF)
    stored, whole = {}, withdrawal.replace_gold
    monkeypatch.setattr(withdrawal, "replace_gold", lambda *args, **more: stored.setdefault(args[2], more) is None or whole(*args, **more))
    withdrawal.withdraw_batch(spark, scratch, "B2", AS_OF)
    assert stored["fact_sales"] == {"by_date": True}
    assert withdrawal.read_gold(spark, f"{scratch}/gold", "fact_sales").count() == 39
