"""Closed syncmers equal a plain search and need no Python on the executors."""

from __future__ import annotations

import random
import struct

import xxhash

from lakemart.llm.fingerprints import INNER, RUN, fingerprint, likeness, syncmers


def plain_hash(values: list[int], seed: int = 42) -> int:
    for value in values:
        seed = xxhash.xxh64_intdigest(struct.pack("<q", value), seed % 2**64)
    return seed - 2**64 if seed >= 2**63 else seed


def plain_anchors(text: str) -> list[int]:
    words = [xxhash.xxh64_intdigest(w.encode(), 42) for w in text.split()]
    words = [w - 2**64 if w >= 2**63 else w for w in words]
    anchors = []
    for k in range(len(words) - RUN + 1):
        run = words[k:k + RUN]
        inner = [plain_hash(run[i:i + INNER]) for i in range(RUN - INNER + 1)]
        if min(inner) in (inner[0], inner[-1]):
            anchors.append(plain_hash(run))
    return anchors or [plain_hash(words)] * bool(words)


def test_anchors_equal_a_plain_search(documents):
    draw = random.Random(6)
    texts = {k: " ".join(f"é{draw.randint(0, 9)}" for _ in range(n)) for k, n in enumerate([0, 1, 7, 8, 9, 30, 200])}
    found = {r.doc_id: r.a for r in documents(*texts.items()).select("doc_id", syncmers("text").alias("a")).collect()}
    assert found == {k: plain_anchors(text) for k, text in texts.items()}


def test_anchors_depend_on_their_own_words_only(documents):
    draw = random.Random(3)
    words = lambda n: [f"w{draw.randint(0, 99)}" for _ in range(n)]
    passage = words(60)
    texts = [" ".join(passage), " ".join([*words(30), *passage, *words(30)]), "\n ".join(passage), " ".join(passage[:30] + words(30)), " ".join(words(60))]
    rows = documents(*enumerate(texts)).select("doc_id", syncmers("text").alias("anchors"))
    found = {r.doc_id: r.anchors for r in rows.collect()}
    assert found[0] == found[2] and len(found[0]) >= (60 - RUN) / (RUN - INNER + 1)
    inner = [found[1][k:k + len(found[0])] for k in range(len(found[1]))]
    assert found[0] in inner
    pairs = rows.alias("a").join(rows.alias("b")).where("a.doc_id = 0").select("b.doc_id", likeness("a.anchors", "b.anchors").alias("near"))
    near = {r.doc_id: r.near for r in pairs.collect()}
    assert near[0] == near[2] == 1 and near[4] == 0 and 0.2 < near[3] < 0.8


def test_every_run_has_an_anchor_nearby(documents):
    """Of the runs that share an inner run, the one that starts or ends with the smallest is an anchor."""
    text = " ".join(f"v{k}" for k in range(500))
    assert documents((1, text)).select(syncmers("text").alias("a")).first().a.__len__() >= 493 // (RUN - INNER + 1)


def test_short_and_missing_texts(documents):
    rows = documents((1, None), (2, ""), (3, " \n"), (4, "one"), (5, " one\t")).orderBy("doc_id")
    plan = rows.select(fingerprint(syncmers("text")).alias("f"))
    prints = [r.f for r in plan.collect()]
    assert prints[:3] == [""] * 3 and prints[3] == prints[4] != ""
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()


def test_unrelated_short_texts_differ(documents):
    texts = [" ".join(f"t{n}x{k}x{w}" for w in range(n)) for n in range(RUN, 14) for k in range(10)]
    prints = [r.f for r in documents(*enumerate(texts)).select(fingerprint(syncmers("text")).alias("f")).collect()]
    assert "" not in prints and len(set(prints)) == len(texts)
