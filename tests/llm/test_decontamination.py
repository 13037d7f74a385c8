"""Benchmark passages are found with up to two of 13 words replaced, and nothing else is."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lakemart.llm import decontamination as dc


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("aeioubdfgklmnprst", k=6)) for _ in range(count)]


@pytest.fixture
def benchmark(spark):
    rows = [(1, " ".join(words(1, 40))), (2, " ".join(words(2, 13))), (3, " ".join(words(3, 9))), (4, "the end"), (5, None), (None, ""), (6, " ".join(words(1, 40)))]
    return spark.createDataFrame(rows, "item_id long, text string")


def found(documents, benchmark, *texts):
    rows = dc.find_passages(documents(*enumerate(texts)), benchmark).orderBy("doc_id").collect()
    return [[tuple(p) for p in r.passages] for r in rows]


def test_passages_are_placed(documents, benchmark):
    around = words(9, 30)
    whole = " ".join([*around, *words(1, 40), *around]).upper()
    part = "\n".join([*around, *words(1, 40)[20:35]])
    texts = [whole, part, " ".join(words(3, 9)), " ".join(words(3, 8)), "the end", None, "", " ".join(around)]
    assert found(documents, benchmark, *texts) == [
        [(1, 30, 40, 40), (6, 30, 40, 40)], [(1, 30, 15, 15), (6, 30, 15, 15)], [(3, 0, 9, 9)], [], [], [], [], []]


def plain_search(text: str, items: dict[int, str]) -> set[int]:
    """Items of which the text holds a stretch with few enough replaced words, by trying every place."""
    held, own = set(), text.lower().split()
    for item, sought in items.items():
        sought = sought.lower().split()
        width = min(len(sought), 13)
        allowed = 2 if width == 13 else 1 if width >= 8 else 0
        places = [(i, j) for i in range(len(own) - width + 1) for j in range(len(sought) - width + 1)]
        if width >= 4 and any(sum(a != b for a, b in zip(own[i:i + width], sought[j:j + width])) <= allowed for i, j in places):
            held.add(item)
    return held


def test_matches_a_search_of_every_place(spark, documents):
    draw = random.Random(8)
    items = {k: " ".join(words(100 + k, n)) for k, n in enumerate([3, 4, 5, 7, 8, 9, 12, 13, 14, 30])}
    texts = []
    for k in range(150):
        passage = items[k % 10].split()
        for at in draw.sample(range(len(passage)), min(len(passage), draw.randint(0, 3))):
            passage[at] = "other"
        texts.append(" ".join([*words(k, draw.randint(0, 9)), *passage, *words(k + 500, 5)]))
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert [{p[0] for p in row} for row in found(documents, table, *texts)] == [plain_search(text, items) for text in texts]


def test_every_pair_of_replaced_words_is_tolerated(documents, benchmark):
    texts = []
    for a in range(13):
        for b in range(a + 1, 13):
            changed = words(2, 13)
            changed[a] = changed[b] = "other"
            texts.append(" ".join(["before", *changed, "after"]))
    assert [[(p[0], p[3]) for p in row] for row in found(documents, benchmark, *texts)] == [[(2, 11)]] * len(texts)


def test_a_crowded_filter_changes_nothing(documents, benchmark, monkeypatch):
    texts = [" ".join(words(1, 20)), " ".join(words(7, 300)), " ".join([*words(8, 300), *words(3, 9)])]
    expected = [[(1, 0, 20, 20), (6, 0, 20, 20)], [], [(3, 300, 9, 9)]]
    assert found(documents, benchmark, *texts) == expected
    monkeypatch.setattr(dc, "FILTER_BITS", 6)
    assert found(documents, benchmark, *texts) == expected


def test_contaminated_documents_go_and_the_others_stay_whole(documents, benchmark):
    rows = documents((1, " ".join(words(1, 20))), (None, " ".join(words(2, 13))), (None, None), (3, "clean"), (3, "clean")).withColumn("passages", F.lit("own"))
    kept = dc.drop_contaminated(rows, benchmark)
    assert kept.columns == rows.columns
    assert sorted((r.doc_id or 0, r.text or "", r.passages) for r in kept.collect()) == [(0, "", "own"), (3, "clean", "own"), (3, "clean", "own")]


def test_no_documents_and_no_benchmark(documents, benchmark):
    assert dc.find_passages(documents(), benchmark).collect() == []
    assert dc.drop_contaminated(documents((1, "a")), benchmark.limit(0)).count() == 1
