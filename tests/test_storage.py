"""Writers and layouts: round trips, partition pruning, file ranges, evolving appends, estimates."""

from __future__ import annotations

import glob
import os
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakemart import jobs, tables
from lakemart.operators import dedup, metrics, model
from lakemart.sources import layout
from tests.conftest import data_dir, duckdb_rows
from lakemart.operators import gold_sql


def _fact(spark, scale="sf0.001"):
    return model.fact_sales(model.silver_orders(tables.landed(spark, data_dir(scale), "order_feed")))


def _column(file, name):
    return pq.ParquetFile(file).read(columns=[name]).column(0).to_pylist()


def _files(path):
    return [f for f in glob.glob(f"{path}/**/*.parquet", recursive=True)]


def test_cluster_by_date_gives_disjoint_file_ranges(spark, scratch):
    fact = _fact(spark)
    path = f"{scratch}/clustered"
    layout.rewrite_clustered(spark, fact, path, "date_key", files=6)
    ranges = []
    for f in _files(path):
        dates = _column(f, "date_key")
        assert dates == sorted(dates, key=lambda d: (d is not None, d))  # sorted, nulls first
        non_null = [d for d in dates if d is not None]
        if non_null:
            ranges.append((non_null[0], non_null[-1]))
    ranges.sort()
    for (a_lo, a_hi), (b_lo, b_hi) in zip(ranges, ranges[1:]):
        assert a_hi <= b_lo
    null_files = [f for f in _files(path) if None in _column(f, "date_key")]
    assert len(null_files) <= 1
    assert Counter(map(tuple, spark.read.parquet(path).collect())) == Counter(map(tuple, fact.collect()))


def _rows_per_file(path):
    """Per partition folder of a replaceable table: each current file's customers and products."""
    version = {"a": "_a", "b": "_b"}[open(f"{path}/_current", "rb").read()[-1:].decode()]
    out = {}
    for f in _files(f"{path}/{version}"):
        out.setdefault(os.path.basename(os.path.dirname(f)), []).append(
            (_column(f, "customer_id"), _column(f, "product_id")))
    return out


def test_zorder_keeps_rows_and_never_adds_files(spark, scratch):
    fact = _fact(spark)
    path = f"{scratch}/z"
    # several files per partition before the rewrite
    tables.replace(spark, fact.repartition(4), path, partition_by="date_key")
    before = _rows_per_file(path)
    layout.rewrite_zordered(spark, path, "date_key", ["customer_id", "product_id"])
    after = _rows_per_file(path)
    assert all(len(after[k]) <= len(before[k]) for k in before)
    customers = lambda files: sum(len(set(c)) for fs in files.values() for c, _ in fs)
    assert customers(after) <= customers(before)
    got = Counter(map(tuple, tables.read(spark, path).select(*fact.columns).collect()))
    assert got == Counter(map(tuple, fact.collect()))


def test_zorder_cuts_a_large_partition_into_equal_files_of_narrow_ranges(spark, scratch):
    # made-up sales of one day: ids with a long common prefix and long distinguishing parts
    sale = F.xxhash64("id")
    rows = spark.range(20000).select(
        F.lit("2024-01-01").cast("date").alias("date_key"),
        F.format_string("CUSTOMER-%012d", F.pmod(sale, F.lit(1000))).alias("customer_id"),
        F.format_string("PRODUCT-%012d", F.pmod(F.shiftright(sale, 20), F.lit(1000))).alias("product_id"))
    path = f"{scratch}/day"
    tables.replace(spark, rows.repartition(8), path, partition_by="date_key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        layout.rewrite_zordered(spark, path, "date_key", ["customer_id", "product_id"], rows_per_file=5000)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    (files,) = _rows_per_file(path).values()
    assert len(files) == 4
    for customers, products in files:
        assert 4000 < len(customers) < 6000
        assert len(set(customers)) < 600 and len(set(products)) < 600   # of 1000 each


def test_a_failed_replacement_leaves_the_table(spark, scratch):
    path = f"{scratch}/t"
    for n in (1, 2, 3):
        tables.replace(spark, spark.range(n), path)
    broken = tables.read(spark, path).withColumn("id", F.when(F.col("id") == 2, F.raise_error("stop")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stop"):
        tables.replace(spark, broken, path)
    assert tables.read(spark, path).count() == 3
    tables.replace(spark, tables.read(spark, path).where("id > 0"), path)
    assert sorted(r.id for r in tables.read(spark, path).collect()) == [1, 2]


def test_zorder_rejects_partition_column(spark):
    with pytest.raises(ValueError):
        layout.zorder_partitions(_fact(spark), "date_key", ["date_key", "customer_id"])


def test_approx_unique_customers_within_tolerance(spark):
    folder = data_dir("sf0.01")
    est = {r.date_key: r.approx_customers for r in jobs.approx_unique_customers_daily(spark, folder).collect()}
    _, exact = duckdb_rows(folder, f"""SELECT date_key, count(DISTINCT customer_id) FROM ({gold_sql.FACT_SALES})
        WHERE date_key IS NOT NULL AND customer_id IS NOT NULL GROUP BY ROLLUP (date_key)""")
    assert len(est) == len(exact)
    for d, n in exact:
        assert abs(est[d] - n) <= max(2 if n < 40 else 0, 0.05 * n), (d, est[d], n)


def test_approx_percentiles_are_values_near_target_rank(spark):
    folder = data_dir("sf0.01")
    out = {r.category: r for r in jobs.approx_revenue_percentiles(spark, folder).collect()}
    _, rows = duckdb_rows(folder, f"""SELECT p.category, CAST(f.net_revenue AS DOUBLE)
        FROM ({gold_sql.FACT_SALES}) f JOIN ({gold_sql.DIM_PRODUCT}) p USING (product_id)
        WHERE f.net_revenue IS NOT NULL""")
    by_cat = {}
    for c, v in rows:
        by_cat.setdefault(c, []).append(v)
    for c, values in by_cat.items():
        values.sort()
        n = len(values)
        assert out[c].lines == n
        for q, got in ((0.5, out[c].p50), (0.9, out[c].p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_gold_job_tables_and_views(spark, scratch):
    from collections import Counter as C
    from lakemart.operators import merge
    from lakemart.plans.gold import build_gold, read_gold
    folder = data_dir("sf0.001")
    silver = model.silver_orders(tables.landed(spark, folder, "order_feed"))
    history = merge.replay_history(tables.landed(spark, folder, "customer_feed"), ["customer_id"])
    catalog = tables.landed(spark, folder, "product_catalog")
    counts = build_gold(spark, silver, history, catalog, f"{scratch}/gold", datetime(2025, 1, 1))
    again = build_gold(spark, silver, history, catalog, f"{scratch}/gold", datetime(2025, 1, 1))
    assert counts == again and set(counts) == {"dim_date", "dim_customer", "dim_product", "fact_sales",
                                               "kpi_daily_summary"}
    same = lambda a, b: C(map(tuple, a.collect())) == C(map(tuple, b.collect()))
    assert same(spark.table("monthly_revenue"), jobs.monthly_revenue(spark, folder))
    assert same(spark.table("customer_segments"), jobs.customer_segments(spark, folder))
    assert same(spark.table("product_performance"), jobs.product_performance(spark, folder))
    dates = read_gold(spark, f"{scratch}/gold", "dim_date")
    fact = read_gold(spark, f"{scratch}/gold", "fact_sales")
    assert same(metrics.weekday_revenue_profile(fact, dates), jobs.weekday_revenue_profile(spark, folder))
    assert same(model.star_join(fact, dates, read_gold(spark, f"{scratch}/gold", "dim_customer"),
                                read_gold(spark, f"{scratch}/gold", "dim_product")), jobs.star_join(spark, folder))
    kpi = read_gold(spark, f"{scratch}/gold", "kpi_daily_summary")
    assert kpi.count() == counts["kpi_daily_summary"]


def test_a_large_table_is_clustered_in_more_ranges(spark, scratch, monkeypatch):
    spark.range(4000).selectExpr("id", "id % 50 AS day").write.parquet(f"{scratch}/rows")
    stored = spark.read.parquet(f"{scratch}/rows")
    monkeypatch.setattr(dedup, "STORED_BYTES_PER_TASK", tables.stored_bytes(stored) / 20)
    assert layout.cluster_by(stored, "day", tiebreak=["id"]).rdd.getNumPartitions() == 20
