"""Resampling towards a target, against a plain version that reads one text at a time."""

from __future__ import annotations

import hashlib
import math
import re
from zlib import crc32

import pytest

from lakemart.llm.importance import hashed_features, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_buckets(text: str | None, longest: int) -> list[int]:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return [crc32(" ".join(words[i:i + n]).encode()) % 100 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_ranks_match_a_plain_version(spark, longest):
    texts = [None, "", "\x00\x00 .", "Ünï code ÄÖ x1", "a " * 300, "one two three", *(f"word{k} the cat {k % 5} SAT on it" for k in range(60))]
    rows = [(k, text, "other") for k, text in enumerate(texts)] + [(7, texts[7], "a repeated row")]
    target = ["the cat sat", None, "Ünï"]
    got = resample(spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3),
                   spark.createDataFrame([(t,) for t in target], "text string"), least_words=4, buckets=100, longest=longest)

    corpus, wanted = [0] * 100, [0] * 100
    for counts, column in ((corpus, [r[1] for r in rows]), (wanted, target)):
        for text in column:
            for bucket in plain_buckets(text, longest):
                counts[bucket] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + 100) / ((c + 1) * (sum(wanted) + 100)))) for c, t in zip(corpus, wanted)]
    expected = []
    for key, text, _ in rows:
        buckets = plain_buckets(text, longest)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        luck = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((luck + 0.5) / 2**32)))
        expected.append((key, len(buckets), weight, score, len(plain_buckets(text, 1)) >= 4))
    drawn = sorted((r for r in expected if r[4]), key=lambda r: (-r[3], r[0]))
    drawn = drawn[:len(drawn) * 10 // 100]
    assert sorted(map(tuple, got.select("id", "n_features", "weight", "score").collect())) == sorted(r[:4] for r in expected)
    ranked = got.where("rank IS NOT NULL").orderBy("rank").collect()
    assert [(r.rank, r.id) for r in ranked] == [(n + 1, r[0]) for n, r in enumerate(drawn)]


def test_runs_of_words_end_with_their_text():
    words, owner, _ = hashed_features([b"a b", b"", b"c"], 100, 2)
    assert words.tolist() == [2, 0, 1] and owner.tolist() == [0, 0, 2, 0]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
    one = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    assert [(r.id, r.n_features, r.rank) for r in resample(one, none).collect()] == [(None, 2, None)]
