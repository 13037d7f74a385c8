"""Near-duplicate groups equal those of a search over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemart.llm import near_duplicates as nd
from lakemart.operators.components import connected_components

WORD = re.compile("[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingle_set(text: str | None, width: int) -> frozenset:
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[k:k + width]) for k in range(len(words) - width + 1))


def groups_by_all_pairs(texts: dict[int, str | None], width: int, hundredths: int) -> dict[int, int]:
    sets = {k: shingle_set(t, width) for k, t in texts.items()}
    root = {k: k for k in texts}
    ids = sorted(texts)
    for a in ids:
        for b in ids:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= hundredths * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def copies_with_edits(seed: int) -> dict[int, str | None]:
    """Texts, most of them edited copies on both sides of the threshold."""
    draw = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in "bdfgklmn" for b in ("a", "e", "ilo", "Ou", "é")]
    texts: list[str | None] = []
    for _ in range(12):
        words = draw.choices(vocabulary, k=draw.choice([4, 30, 200]))
        for _ in range(8):
            copy = [draw.choice(vocabulary) if draw.random() < draw.choice([0, 0.01, 0.03]) else w for w in words]
            texts.append(draw.choice([" ", "\n", "\t "]).join(copy))
    texts += [None, "", " \n ", "one", "ONE", "two words", "one", "no break"]
    draw.shuffle(texts)
    return dict(enumerate(texts, 5))


@pytest.mark.parametrize("width, threshold, block", [(3, 0.85, 3000), (5, 0.8, 3000), (3, 0.85, 5)])
def test_groups_equal_those_of_all_pairs(documents, monkeypatch, width, threshold, block):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(nd, "BUCKET_DOCUMENTS", block)
    texts = copies_with_edits(seed=width)
    rows = nd.near_duplicates(documents(*texts.items()), width=width, threshold=threshold).collect()
    assert {r.id: r.component for r in rows} == groups_by_all_pairs(texts, width, round(100 * threshold))
    assert {r.id: r.n_shingles for r in rows} == {k: len(shingle_set(t, width)) for k, t in texts.items()}


def test_texts_that_share_half_their_words_form_no_block(documents, monkeypatch):
    draw, blocks = random.Random(5), []
    common = [f"w{draw.random()}" for _ in range(100)]
    texts = {k: " ".join(common + [f"own{k}x{n}" for n in range(100 if k else 5)]) for k in range(300)}
    texts[301] = texts[0] + " more"
    search = nd._links_in_blocks
    monkeypatch.setattr(nd, "_links_in_blocks", lambda texts, found, *more: blocks.append(found) or search(texts, found, *more))
    groups = {r.id: r.component for r in nd.near_duplicates(documents(*texts.items())).collect()}
    assert groups == {k: k for k in texts} | {301: 0}
    assert sorted(r.id for r in blocks[0].collect()) == [0, 301]


def test_missing_and_repeated_ids_and_columns_of_the_same_names(documents):
    rows = documents((None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f"), (9, None))
    rows = rows.withColumn("component", F.lit("x")).withColumn("id", F.lit(0)).withColumn("size", F.lit(1))
    found = sorted(((r.id, r.component) for r in nd.near_duplicates(rows).collect()), key=str)
    assert found == [(2, 2), (3, 2), (3, 2), (9, 9), (None, None)]


def test_no_documents(documents):
    assert nd.near_duplicates(documents()).collect() == []


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(10, 300)] + [(5, 6), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(10, 301), 10), 5: 5, 6: 5}


def test_odd_sketches_tell_near_pairs_from_distant_ones():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2**63, 2000, dtype=np.uint64)
    near, far = base.copy(), base.copy()
    near[:100], far[:1200] = draw.integers(0, 2**63, 100, dtype=np.uint64), draw.integers(0, 2**63, 1200, dtype=np.uint64)
    values = np.concatenate([base, near, far])
    samples = nd.min_hashes(values, np.array([0, 2000, 4000, 6000]), nd.BAND_ROWS * nd.band_count(0.85))
    sketches = nd.odd_sketches(samples)
    differing = [int(np.bitwise_count(sketches[0] ^ s).sum()) for s in sketches]
    assert differing[0] == 0 and differing[1] <= nd.sketch_limit(0.85) < differing[2]
