"""Targets equal repeated resharing; what is taken meets them in whole copies."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lakemart.llm import mixing


def reshared(sizes: dict[str | None, int], weights=(5, 2, 1), share=1.5, most=2) -> dict[str | None, float]:
    """Targets by handing the excess on until no source is above its limit."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    targets, open_, rest = {}, set(order), share * sum(sizes.values())
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return targets | {s: level * weight[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        rest -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


def test_taken_words_meet_reshared_targets(documents, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 16)
    draw = random.Random(4)
    sources = {"a": 300, "B": 40, "b": 40, "é": 20, "\U0001f600": 9, "￮": 9, None: 30}
    rows = [(k, " ".join("w" * draw.randint(1, 60)), "en", s) for k, s in enumerate(s for s, n in sources.items() for _ in range(n))]
    found = mixing.mix_sources(documents(*rows)).collect()
    assert sorted(r.id for r in found) == [r[0] for r in rows]
    sizes = {s: sum(r.size for r in found if r.source == s) for s in sources}
    targets = reshared(sizes)
    for source in sources:
        own = [r for r in found if r.source == source]
        assert all(r.source_size == sizes[source] and r.target == pytest.approx(targets[source]) for r in own)
        assert abs(sum(r.copies * r.size for r in own) - targets[source]) <= max(r.size for r in own)
        assert all(0 <= r.copies <= 2 for r in own)
    again = mixing.mix_sources(documents(*rows[::-1]).repartition(5)).collect()
    assert {r.id: r.copies for r in again} == {r.id: r.copies for r in found}


@pytest.mark.parametrize("group", [64, 2048])
def test_small_documents_make_up_for_one_far_larger_than_the_rest(documents, monkeypatch, group):
    monkeypatch.setattr(mixing, "GROUP", group)
    rows = [(k, "w " * (3000 if k == 0 else 3 + k % 5)) for k in range(1000)]
    found = mixing.mix_sources(documents(*rows), share=1.25).collect()
    assert abs(sum(r.copies * r.size for r in found) - found[0].target) <= 3


def test_rounding_is_fair(documents):
    """Over many seeds a document is copied as often as its source's target asks."""
    import numpy as np
    sizes, copies = np.array([50, 40, 30, 20, 10]), np.array([0.3, 1.3, 0.3, 1.3, 0.3])
    draws = np.random.default_rng(1).random((4000, 5))
    rounded = np.array([mixing.round_pairs(copies, sizes, d) for d in draws])
    assert rounded @ sizes == pytest.approx(copies @ sizes)
    assert rounded.mean(0) == pytest.approx(copies, abs=0.04)


def test_texts_without_words_and_repeated_rows(documents):
    rows = documents((1, None), (1, " \n"), (None, "a b"), (2, "a b", "en", "s"), (2, "a b", "en", "s")).withColumn("size", F.lit("x")).withColumn("copies", F.lit(1))
    found = mixing.mix_sources(rows).collect()
    assert sorted(r.size for r in found) == [0, 0, 2, 2, 2]
    assert all(r.copies == 0 for r in found if r.size == 0)


def test_no_documents(documents):
    assert mixing.mix_sources(documents()).collect() == []
