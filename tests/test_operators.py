"""Operator edge cases and laws on small rows built by the tests (odd rows included)."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from lakemart import tables
from lakemart.functions import money
from lakemart.functions.hashing import with_row_hash
from lakemart.functions.shipping import ship_date
from lakemart.operators import audit, dedup, history, merge, metrics, model, quality, serving
from lakemart.operators.dedup import latest_per_key
from lakemart.schemas import CUSTOMER_FEED, ORDER_FEED

T1, T2, T3 = datetime(2024, 1, 1), datetime(2024, 2, 1), datetime(2024, 3, 1)


def exact_cents(n: Decimal, c: int) -> Decimal:
    with localcontext() as ctx:
        ctx.prec = 80
        return (n / Decimal(c)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 15, 10 ** 15), st.integers(1, 10 ** 7)), min_size=1, max_size=20))
def test_cents_quotient_is_exact(spark, pairs):
    rows = [(Decimal(u).scaleb(-6), c) for u, c in pairs]
    df = spark.createDataFrame(rows, "n decimal(38,6), c long")
    got = [r[0] for r in df.select(money.cents_quotient("n", "c")).collect()]
    assert got == [exact_cents(n, c) for n, c in rows]


def test_money_types_and_null_discount(spark):
    df = spark.createDataFrame([(3, Decimal("3.35"), None), (None, Decimal("1.00"), Decimal("0.1"))],
                               "quantity int, unit_price decimal(12,2), discount decimal(5,4)")
    out = df.select(money.gross_revenue().alias("g"), money.net_revenue().alias("n"))
    assert dict(out.dtypes) == {"g": "decimal(23,2)", "n": "decimal(38,6)"}
    assert [tuple(r) for r in out.collect()] == [(Decimal("10.05"), Decimal("10.050000")), (None, None)]


def test_order_economics_books_each_step(spark):
    silver = spark.createDataFrame([("t1", 3, Decimal("3.35"), Decimal("0.10"), Decimal("0.10"))],
                                   "transaction_id string, quantity int, unit_price decimal(12,2), "
                                   "discount decimal(5,4), profit_margin decimal(5,4)")
    r = model.order_economics(silver).collect()[0]
    assert (r.gross_revenue, r.net_revenue, r.profit) == (Decimal("10.05"), Decimal("9.05"), Decimal("0.91"))


def test_row_hash_matches_known_value_and_ignores_audit(spark):
    df = spark.createDataFrame([("C1", "Ann", None, "x"), ("C1", "Ann", "NULL", "y")],
                               "a string, b string, c string, _audit string")
    hashes = [r._row_hash for r in with_row_hash(df).collect()]
    assert hashes == ["b6f064f3be382f912a3ea10692beecf1"] * 2


ORDERS = ("transaction_id string, v string, n int, _ingestion_timestamp timestamp")


def test_latest_per_key_order_rules(spark):
    rows = [("k1", "a", 1, T1), ("k1", "b", 1, T2), ("k1", "z", 1, None),        # latest landing wins
            ("k2", "a", 5, T1), ("k2", "b", 1, T1), ("k2", None, 9, T1),         # tie: greatest next column
            (None, "a", 1, T1), (None, "b", 1, T1),                                # null key is one key
            ("k3", "a", 1, T1), ("k3", "a", 1, T1)]                                # exact repeats collapse
    expected = {("k1", "b", 1, T2), ("k2", "b", 1, T1), (None, "b", 1, T1), ("k3", "a", 1, T1)}
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, ORDERS).repartition(3)
        assert {tuple(r) for r in latest_per_key(df, ["transaction_id"]).collect()} == expected


def test_drop_null_keys_any_null(spark):
    df = spark.createDataFrame([("a", "b"), (None, "b"), ("a", None), ("", "")], "k1 string, k2 string")
    assert sorted(tuple(r) for r in quality.drop_null_keys(df, ["k1", "k2"]).collect()) == [("", ""), ("a", "b")]
    with pytest.raises(ValueError):
        quality.drop_null_keys(df, [])


def test_merge_parameters_are_validated():
    assert merge.validate_merge_parameters("a, b", 2) == (["a", "b"], "2")
    for keys, scd in [([], "1"), ([""], "1"), (["a"], "3"), (["a"], "")]:
        with pytest.raises(ValueError):
            merge.validate_merge_parameters(keys, scd)


def test_scd1_merge_upserts_and_is_idempotent(spark):
    schema = "id string, v string"
    target = spark.createDataFrame([("a", "1"), ("b", "1")], schema)
    source = spark.createDataFrame([("b", "2"), ("c", "2")], schema)
    once = merge.scd1_merge(target, source, ["id"])
    twice = merge.scd1_merge(once, source, ["id"])
    assert sorted(map(tuple, once.collect())) == [("a", "1"), ("b", "2"), ("c", "2")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    assert merge.scd1_merge(None, source, ["id"]) is source


def _customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_FEED)


def _c(cid, name, seg, ts, batch="b"):
    # a customer record made up for the test
    return (cid, name, seg, "East", "Ashcombe", "Varrow", "Veldmark", ts, "/f", batch)


def test_scd2_merge_closes_and_opens(spark):
    d1 = with_row_hash(_customers(spark, [_c("c1", "Ann", "Consumer", T1), _c("c2", "Bo", None, T1),
                                          _c("c3", "Cy", "Corporate", T1)]))
    d2 = with_row_hash(_customers(spark, [_c("c1", "Ann", "Corporate", T2), _c("c2", "Bo", "NULL", T2),
                                          _c("c3", "Cy", "Corporate", T2), _c("c4", "Di", None, T2)]))
    hist = merge.scd2_merge(merge.scd2_initial_load(d1, T1), d2, ["customer_id"], T2,
                            compare=CUSTOMER_FEED.fieldNames()[1:7])
    rows = {(r.customer_id, r._valid_from, r._valid_to, r._is_current, r.segment) for r in hist.collect()}
    assert rows == {("c1", T1, T2, False, "Consumer"), ("c1", T2, None, True, "Corporate"),
                    ("c2", T1, T2, False, None), ("c2", T2, None, True, "NULL"),
                    ("c3", T1, None, True, "Corporate"), ("c4", T2, None, True, None)}
    # close-only mode defers successors to the next merge of the same delivery
    close_only = merge.scd2_merge(merge.scd2_initial_load(d1, T1), d2, ["customer_id"], T2,
                                  compare=CUSTOMER_FEED.fieldNames()[1:7], insert_changed=False)
    current = {r.customer_id for r in close_only.where("_is_current").collect()}
    assert current == {"c3", "c4"}
    replayed = merge.scd2_merge(close_only, d2, ["customer_id"], T3, compare=CUSTOMER_FEED.fieldNames()[1:7],
                                insert_changed=False)
    opened = {(r.customer_id, r._valid_from) for r in replayed.where("_is_current").collect()}
    assert opened == {("c1", T3), ("c2", T3), ("c3", T1), ("c4", T2)}


def _replay_by_merges(spark, feed):
    """Brute force: one merge per distinct landing time, in order."""
    feed = feed.where(F.col("customer_id").isNotNull())
    hist = None
    for (t,) in feed.select("_ingestion_timestamp").distinct().orderBy("_ingestion_timestamp").collect():
        step = quality.clean(feed.where(F.col("_ingestion_timestamp") == t), ["customer_id"])
        hist = merge.scd2_merge(hist, step, ["customer_id"], t, compare=CUSTOMER_FEED.fieldNames()[1:7])
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    return hist


def test_replay_history_equals_one_merge_per_landing_time(spark):
    rows = [_c("c1", "Ann", "Consumer", T1), _c("c1", "Ann", "Consumer", T2, "b2"),
            _c("c1", "ANN", "Consumer", T3), _c("c2", "Bo", None, T1), _c("c2", "Bo", "NULL", T2),
            _c("c2", "Bo", None, T3), _c("c3", "Cy", "A", T2), _c("c3", "Cy", "B", T2),
            _c(None, "Nobody", "A", T1), _c("c4", " Di ", "Home Office", T3)]
    feed = _customers(spark, rows)
    brute = _replay_by_merges(spark, feed)
    fast = merge.replay_history(feed, ["customer_id"])
    cols = brute.columns
    assert sorted(map(tuple, fast.select(*cols).collect()), key=str) == \
        sorted(map(tuple, brute.collect()), key=str)
    current = fast.where("_is_current").groupBy("customer_id").count().collect()
    assert all(r["count"] == 1 for r in current)


def test_snapshot_and_segment_migrations(spark):
    feed = _customers(spark, [_c("c1", "Ann", "Consumer", T1), _c("c1", "Ann", "Corporate", T2),
                              _c("c1", "Ann", "Corporate", T3), _c("c2", "Bo", None, T1), _c("c2", "Bo", "A", T3)])
    hist = merge.replay_history(feed, ["customer_id"])
    snap = {(r.customer_id, r.segment) for r in history.snapshot_asof(hist, datetime(2024, 2, 15)).collect()}
    assert snap == {("c1", "Corporate"), ("c2", None)}
    moves = {tuple(r) for r in history.segment_migrations(hist).collect()}
    assert moves == {("Consumer", "Corporate", 1, 1), (None, "A", 1, 1)}


def test_revenue_asof_uses_segment_at_sale_time(spark):
    feed = _customers(spark, [_c("c1", "Ann", "Consumer", datetime(2024, 1, 10)),
                              _c("c1", "Ann", "Corporate", datetime(2024, 1, 20))])
    hist = merge.replay_history(feed, ["customer_id"])
    sales = spark.createDataFrame(
        [("c1", date(2024, 1, 5), Decimal("1")), ("c1", date(2024, 1, 10), Decimal("2")),
         ("c1", date(2024, 1, 25), Decimal("4")), ("zz", date(2024, 1, 25), Decimal("8")),
         (None, date(2024, 1, 25), Decimal("16"))], "customer_id string, date date, net decimal(38,6)")
    out = {(r.segment, r.total_revenue, r.total_transactions)
           for r in history.revenue_by_segment_asof(sales, hist).collect()}
    assert out == {("Consumer", Decimal("3.00"), 2), ("Corporate", Decimal("4.00"), 1), (None, Decimal("24.00"), 2)}


FACT = "transaction_id string, date_key date, customer_id string, net_revenue decimal(38,6)"


def test_sales_pages_cover_every_row_once(spark):
    rows = [(f"t{i:03d}", date(2024, 1, 1 + i % 5) if i % 7 else None, "c", Decimal(i)) for i in range(123)]
    fact = spark.createDataFrame(rows, FACT)
    seen = []
    for page in range(1, 5):
        seen += [r.transaction_id for r in serving.sales_page(fact, "c", page, 50).collect()]
    assert sorted(seen) == sorted(r[0] for r in rows) and len(seen) == len(set(seen))
    assert seen == [r[0] for r in sorted(rows, key=lambda r: (r[1] is None, -r[1].day if r[1] else 0, r[0]))]
    first = serving.sales_page(fact, "c", 1, 50).collect()
    assert first[0].date_key == date(2024, 1, 5) and first[-1].date_key is not None
    info = serving.sales_page_info(fact, "c", 3, 50).collect()[0]
    assert (info.total, info.total_pages) == (123, 3)
    assert serving.sales_page_info(fact, "nobody", 1, 50).collect()[0].total_pages == 0
    for bad in [(0, 50), (1, 0), (1, 501)]:
        with pytest.raises(ValueError):
            serving.sales_page(fact, "c", *bad)


def test_kpi_date_range_bounds(spark):
    kpis = spark.createDataFrame([(date(2024, 1, d), 1, 1, Decimal(1), Decimal(1), Decimal(0), T1) for d in (1, 2, 3)]
                                 + [(None, 1, 1, Decimal(1), Decimal(1), Decimal(0), T1)],
                                 "date_key date, total_transactions long, unique_customers long, "
                                 "total_revenue decimal(38,2), avg_order_value decimal(38,2), "
                                 "total_discounts decimal(38,2), _computed_at timestamp")
    days = lambda s, e: [r.date_key.day for r in metrics.kpi_date_range(kpis, s, e).collect()]
    assert days("2024-01-02", "2024-01-03") == [3, 2]
    assert days("", "2024-01-02") == [2, 1]
    assert days("2024-01-03", "2024-01-01") == []
    assert len(metrics.kpi_date_range(kpis, None, None).collect()) == 4


def test_kpi_refresh_keeps_departed_dates_and_adds_null_rows(spark):
    schema = "date_key date, total_transactions long, unique_customers long, total_revenue decimal(38,2), " \
             "avg_order_value decimal(38,2), total_discounts decimal(38,2), _computed_at timestamp"
    stored = spark.createDataFrame([(date(2024, 1, 1), 1, 1, None, None, None, T1), (None, 1, 1, None, None, None, T1),
                                    (date(2024, 1, 2), 1, 1, None, None, None, T1)], schema)
    fresh = spark.createDataFrame([(date(2024, 1, 2), 5, 5, None, None, None, T2), (None, 2, 2, None, None, None, T2)],
                                  schema)
    out = {(r.date_key, r.total_transactions) for r in metrics.kpi_refresh(stored, fresh).collect()}
    assert out == {(date(2024, 1, 1), 1), (None, 1), (date(2024, 1, 2), 5), (None, 2)}


def test_ship_date_exact_modes(spark):
    df = spark.createDataFrame([(date(2024, 1, 1), "Second Class", 1), (date(2024, 1, 1), "second class", 0),
                                (date(2024, 1, 1), "Same Day ", 0), (None, "Same Day", 0), (date(2024, 1, 1), None, 2),
                                (date(2024, 1, 1), "Same Day", None)],
                               "date date, ship_mode string, handling_days int")
    assert [r[0] for r in df.select(ship_date()).collect()] == [date(2024, 1, 5), None, None, None, None, None]


def test_dim_product_brand_from_first_word(spark):
    cat = spark.createDataFrame([("p1", "Nimbrel One 37", "D", "S", None, T1), ("p1", "Nimbrel Two", "D", "S", None, T2),
                                 ("p2", "   ", "D", "S", None, T1), ("p3", None, "D", "S", None, T1),
                                 ("p4", "Ferro Arc", "D", "S", "Brandx", T1)],
                                "product_id string, product_name string, category string, sub_category string, "
                                "brand string, _ingestion_timestamp timestamp")
    out = {r.product_id: (r.product_name, r.brand) for r in model.dim_product(cat).collect()}
    assert out == {"p1": ("Nimbrel Two", "Nimbrel"), "p2": ("   ", None), "p3": (None, None),
                   "p4": ("Ferro Arc", "Brandx")}


EXTRACT = ("order_id string, order_date string, ship_date string, ship_mode string, customer_id string, "
           "product_id string, quantity string, unit_price string, discount string, gross_revenue string, "
           "net_revenue string, profit string")


def test_fact_contract_report_and_enforce(spark):
    fact = spark.createDataFrame([("t" * 51, None, "c", "p", 1, Decimal("1.00"), None,
                                   Decimal("1000000000000.00"), Decimal("1.00"))],
                                 "transaction_id string, date_key date, customer_id string, product_id string, "
                                 "quantity int, unit_price decimal(12,2), discount decimal(5,4), "
                                 "net_revenue decimal(38,6), gross_revenue decimal(23,2)")
    report = {(r.rule, r.column): r.violations for r in quality.fact_contract_report(fact).collect()}
    assert report[("not_null", "date_key")] == 1 and report[("max_length_50", "transaction_id")] == 1
    assert report[("fits_14_2", "net_revenue")] == 1 and report[("fits_14_2", "gross_revenue")] == 0
    assert len(report) == 13
    with pytest.raises(quality.ContractViolation):
        quality.enforce([{"rule": k[0], "column": k[1], "violations": v} for k, v in report.items()])


def test_warehouse_rows_cast_fill_defaults_and_refuse(spark):
    kpis = spark.createDataFrame([(date(2024, 1, 1), 3, 2, Decimal("10.005"), Decimal("3.3"), None)],
                                 "date_key date, total_transactions long, unique_customers long, "
                                 "total_revenue decimal(38,6), avg_order_value decimal(38,6), total_discounts decimal(38,6)")
    row = quality.warehouse_rows(kpis, "kpi_daily_summary").first()
    assert row.total_revenue == Decimal("10.01") and row.total_discounts is None and row._computed_at is not None
    too_many = kpis.withColumn("total_transactions", F.lit(2 ** 31))
    with pytest.raises(quality.ContractViolation, match="fits_int.total_transactions.=1"):
        quality.warehouse_rows(too_many, "kpi_daily_summary")
    products = spark.createDataFrame([("p" * 51, None, None, None, None), (None, "x", None, None, None)],
                                     "product_id string, product_name string, category string, sub_category string, "
                                     "brand string")
    found = {(r.rule, r.column): r.violations for r in quality.contract_report(products, "dim_product").collect()}
    assert found[("not_null", "product_id")] == found[("max_length_50", "product_id")] == 1


def test_top_customers_with_unknown_keeps_strangers(spark):
    fact = spark.createDataFrame([("t1", None, "c1", Decimal("5")), ("t2", None, "zz", Decimal("9")),
                                  ("t3", None, None, Decimal("99")), ("t4", None, "c2", Decimal("5"))], FACT)
    customers = spark.createDataFrame([("c1", "Ann", None), ("c2", "Bo", "Consumer")],
                                      "customer_id string, customer_name string, segment string")
    out = [tuple(r) for r in serving.top_customers_with_unknown(fact, customers, 10).collect()]
    assert out == [("zz", "", "", Decimal("9.00"), 1), ("c1", "Ann", "", Decimal("5.00"), 1),
                   ("c2", "Bo", "Consumer", Decimal("5.00"), 1)]
    known = [r.customer_id for r in serving.top_customers(fact, customers, 1).collect()]
    assert known == ["c1"]
    with pytest.raises(ValueError):
        serving.top_customers(fact, customers, 101)


@pytest.mark.parametrize("seed", [1, 2])
def test_replay_history_of_frequent_deliveries_matches_merges(spark, seed):
    from datetime import timedelta
    rng = random.Random(seed)
    base = datetime(2024, 5, 1, 10, 0, 0)
    rows = []
    for i in range(40):
        # deliveries made up for the test: few customers, values flipping, times within minutes
        ts = base + timedelta(seconds=rng.choice(range(0, 600, 7)))
        rows.append(_c(f"c{rng.randint(1, 3)}", rng.choice(["Ann", "ANN"]), rng.choice(["A", "B", None, "NULL"]),
                       ts, f"b{i}"))
    feed = _customers(spark, rows)
    brute = sorted(map(tuple, _replay_by_merges(spark, feed).collect()), key=str)
    fast = merge.replay_history(feed, ["customer_id"])
    assert sorted(map(tuple, fast.collect()), key=str) == brute


@pytest.mark.parametrize("seed", [3, 4])
def test_revenue_asof_matches_brute_force(spark, seed):
    from datetime import timedelta
    rng = random.Random(seed)
    base = datetime(2024, 1, 1)
    # customer deliveries and sales made up for the test
    deliveries = [_c(f"c{rng.randint(1, 3)}", "N", rng.choice(["A", "B", None]),
                     base + timedelta(hours=rng.randint(0, 24 * 20)), f"b{i}") for i in range(25)]
    hist = merge.replay_history(_customers(spark, deliveries), ["customer_id"])
    versions = [(r.customer_id, r._valid_from, r._valid_to, r.segment) for r in hist.collect()]
    sales = [(rng.choice(["c1", "c2", "c3", "c9", None]), (base + timedelta(days=rng.randint(-3, 25))).date(),
              Decimal(rng.randint(1, 999)).scaleb(-2)) for _ in range(60)]

    def segment_at(cid, d):
        t = datetime(d.year, d.month, d.day)
        mine = sorted(v for v in versions if v[0] == cid)
        for _, start, end, seg in mine:
            if start <= t and (end is None or t < end):
                return seg
        return mine[0][3] if mine and t < mine[0][1] else None

    expected = Counter()
    counts = Counter()
    for cid, d, net in sales:
        key = (d.replace(day=1), segment_at(cid, d))
        expected[key] += net
        counts[key] += 1
    df = spark.createDataFrame(sales, "customer_id string, date date, net decimal(38,6)")
    got = {(r.month, r.segment): (r.total_revenue, r.total_transactions)
           for r in history.revenue_by_segment_asof(df, hist).collect()}
    assert got == {k: (v.quantize(Decimal("0.01")), counts[k]) for k, v in expected.items()}


@pytest.mark.parametrize("job", [lambda feed: latest_per_key(feed, ["transaction_id"]), audit.duplicate_delivery_report])
def test_tasks_hold_one_partition_of_rows_and_never_a_whole_file(spark, job):
    """Rows are dealt by key before anything sorts or groups them."""
    feed = spark.createDataFrame([], ORDER_FEED)
    plan = job(feed)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > max(plan.rindex(step) for step in ("Sort", "Aggregate"))


def test_partitions_of_latest_versions_grow_with_the_stored_rows(spark, scratch, monkeypatch):
    """A session with few shuffle partitions still sorts a large table in small parts."""
    rows = [(f"T{k % 300}", k) for k in range(900)]
    spark.createDataFrame(rows, "transaction_id string, _ingestion_timestamp long").write.parquet(f"{scratch}/a b=1/feed")
    feed = spark.read.parquet(f"{scratch}/a b=1/feed")
    monkeypatch.setattr(dedup, "STORED_BYTES_PER_TASK", math.ceil(tables.stored_bytes(feed) / 20))
    latest = latest_per_key(feed, ["transaction_id"])
    assert latest.rdd.getNumPartitions() == 20 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(tuple, latest.collect())) == sorted((f"T{k}", 600 + k) for k in range(300))
