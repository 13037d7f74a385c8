"""Repeated strings are removed exactly as a table of all strings says."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakemart.llm import substring_dedup as sd


def expected(texts: list[bytes]) -> Counter:
    counts = Counter(t[k:k + sd.LENGTH] for t in texts for k in range(len(t) - sd.LENGTH + 1))
    out = Counter()
    for text in texts:
        gone = [False] * len(text)
        for k in range(len(text) - sd.LENGTH + 1):
            if counts[text[k:k + sd.LENGTH]] > 1:
                gone[k:k + sd.LENGTH] = [True] * sd.LENGTH
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)] += 1
    return out


@pytest.mark.parametrize("chunk", [4 << 20, 3000])
def test_removal_equals_a_table_of_all_strings(documents, monkeypatch, chunk):
    monkeypatch.setattr(sd, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(sd, "BUCKET_BYTES", chunk * 2)
    draw = random.Random(2)
    piece = lambda n: "".join(draw.choices("abcdé \n", k=n))
    passages = [piece(n) for n in (330, 360, 380, 500, 900)]
    texts = ["".join(draw.choice([piece(draw.randint(0, 300)), draw.choice(passages)]) for _ in range(draw.randint(0, 6))) for _ in range(40)]
    texts += [texts[0] + "x", texts[1], texts[1], None, "", "a" * 399, "b" * 400, "c" * 401, "ab" * 700, passages[3], "one"]
    rows = documents(*[(k // 2 if k % 7 else None, t) for k, t in enumerate(texts)]).withColumn("chunk", F.lit("x"))
    found = sd.remove_repeats(rows).collect()
    assert Counter((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected([(t or "").encode() for t in texts])


def test_texts_with_similar_hashes_stay(documents):
    """The rolling hashes of both texts of a pair agree in 40 bits after mixing, which must not make them copies."""
    pairs = [(587498, 2239411), (3282172, 5509361), (1526089, 4158124)]
    rows = documents(*((n, str(n).zfill(sd.LENGTH)) for pair in pairs for n in pair))
    assert [r.n_removed for r in sd.remove_repeats(rows).collect()] == [0] * 6


def test_any_two_places_meet_on_the_cover():
    cover = sd.difference_cover()
    assert {int(a - b) % sd.PERIOD for a in cover for b in cover} == set(range(sd.PERIOD))


def test_no_documents(documents):
    assert sd.remove_repeats(documents()).collect() == []
