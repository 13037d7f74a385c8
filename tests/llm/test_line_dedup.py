"""Line deduplication equals a plain count over all lines."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from lakemart.llm.line_dedup import drop_repeated_lines

BLANK = " \t\n\x0b\x0c\r"
ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(texts: dict[int, str | None], length: int = 40, least: int = 5) -> dict[int, tuple[str, int, int]]:
    holders = defaultdict(set)
    key = lambda line: line.strip(BLANK).translate(ASCII_LOWER)
    for k, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    out = {}
    for k, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < length or len(holders[key(x)]) < least or max(holders[key(x)]) == k]
        out[k] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def random_texts(seed: int, count: int) -> dict[int, str | None]:
    draw = random.Random(seed)
    common = ["This line is found in very many of the documents.", "é" * 39, "é" * 40, "x" * 39 + " ", "Short line."]
    texts: dict[int, str | None] = {}
    for k in range(count):
        lines = [draw.choice([*common, "", " ", f"only here {k} " * 5]) for _ in range(draw.randint(0, 9))]
        lines = [draw.choice(["", "  ", "\t"]) + draw.choice([str, str.upper])(x) + draw.choice(["", "\r", " "]) for x in lines]
        texts[k * 3] = "\n".join(lines)
    return texts | {1: None, 2: "", 4: "\n", 5: "\n\n" + common[0], 7: common[0] + "\n"}


def check(documents, texts):
    rows = drop_repeated_lines(documents(*texts.items())).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == expected(texts)
    assert len(rows) == len(texts)


def test_lines_equal_a_plain_count(documents):
    check(documents, random_texts(seed=1, count=60))


def test_a_line_in_every_document_is_split_over_ranges(documents):
    check(documents, {k: "The same line of text stands in all of these documents." for k in range(400)})


def test_repeated_and_missing_ids_and_columns_of_the_same_names(documents):
    line = "A line that is held by exactly five documents here."
    rows = documents((1, line), (1, line), (2, line), (3, line + "\nown"), (None, line), (4, line), (None, None))
    rows = rows.withColumn("n_lines", F.lit("x")).withColumn("line", F.lit(1)).withColumn("keep", F.lit(2)).withColumn("id", F.lit(3))
    found = drop_repeated_lines(rows)
    assert set(found.columns) == {*rows.columns, "n_dropped"}
    texts = sorted((r.doc_id or 0, r.text) for r in found.collect())
    assert texts == [(0, ""), (0, ""), (1, ""), (1, ""), (2, ""), (3, "own"), (4, line)]


def test_no_documents(documents):
    assert drop_repeated_lines(documents()).collect() == []
