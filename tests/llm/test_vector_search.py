"""Exact search against sorting all scores."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemart.llm import vector_search


def plain_search(rows, k, scale):
    whole = {key: [math.floor(x * scale) for x in vector] for key, vector in rows}
    for query in (key for key in whole if key % 5 == 0):
        found = sorted((-sum(a * b for a, b in zip(whole[query], other)), key) for key, other in whole.items() if key != query)
        yield from ((query, n + 1, key, -score) for n, (score, key) in enumerate(found[:k]))


@pytest.mark.parametrize("scale, block", [(64, 1 << 14), (64, 16), (10**6, 16)])
def test_matches_sorting_all_scores(spark, monkeypatch, scale, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    draw = np.random.default_rng(1)
    # a third of the vectors are equal, so ties reach far beyond the last rank
    rows = [(k, [0.5, -0.25, 1.0] if k % 3 == 0 else draw.normal(size=3).tolist()) for k in range(120)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = vector_search.exact_top_k(table, F.col("vec_id") % 5 == 0, k=7, scale=scale)
    assert sorted(map(tuple, got.collect())) == sorted(plain_search(rows, 7, scale))


def test_missing_values_and_short_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (5, None), (6, [1.0, None]), (7, [nan, 1.0]), (8, [inf, 1.0]), (None, [1.0, 1.0]), (9, [3.0]), (3, []), (3, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit("other"))
    asks = F.col("vec_id") % 5 == 0
    got = vector_search.exact_top_k(table, asks, scale=1)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 3, 3), (0, 2, 9, 3), (0, 3, 3, 0)]
    assert vector_search.exact_top_k(table.where("false"), asks).count() == 0
    assert vector_search.exact_top_k(table.where("vec_id = 9"), asks).count() == 0
