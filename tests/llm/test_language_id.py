"""The language model predicts held-out texts and has a defined answer for any text."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from lakemart.llm.language_id import BUCKETS, predict_language, train

SYLLABLES = {"aa": ["tion", "the", "ing", "er"], "bb": ["sch", "ung", "ß", "ein"], "cc": ["ção", "ль", "да", "не"]}


def sample(seed: int, count: int):
    draw = random.Random(seed)
    for k in range(count):
        lang = draw.choice(list(SYLLABLES))
        yield k, " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(draw.randint(1, 40))), lang


def test_held_out_texts_are_recognised(documents):
    model = train(documents(*sample(1, 200), (900, None, "aa"), (901, "text without language"), (902, "", "bb")))
    held_out = documents(*sample(2, 200))
    rows = held_out.select("lang", predict_language(held_out, model).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in rows) >= 198
    assert all(0 <= r.found.score <= 1 for r in rows)


def test_texts_without_letters_are_unknown(documents):
    model = train(documents(*sample(1, 50)))
    texts = documents((1, None), (2, ""), (3, "12 *** \n"), (4, "ß"), (None, "the " * 50_000)).withColumn("lang", F.lit(5))
    rows = texts.orderBy("doc_id").select(predict_language(texts, model).alias("found")).collect()
    assert [r.found.lang for r in rows] == ["aa", "und", "und", "und", "bb"]


def test_no_training_rows(documents):
    model = train(documents((1, "text")))
    rows = documents((1, "text"), (2, None))
    assert [tuple(r.found) for r in rows.select(predict_language(rows, model).alias("found")).collect()] == [("und", 0.0)] * 2


def test_large_languages_are_sampled(documents):
    full, part = (train(documents(*sample(1, 300)), most_rows=n) for n in (10_000, 20))
    assert full.languages == part.languages
    rows = documents(*sample(3, 100))
    assert rows.where(predict_language(rows, part)["lang"] == F.col("lang")).count() >= 95


def test_predictions_equal_counting_character_runs(documents):
    draw = random.Random(4)
    alphabets = {"x": "abcdeé ", "y": "defghé ", "z": "ghiaéß "}
    text = lambda lang, n: "".join(draw.choices(alphabets[lang], k=n))
    runs = lambda t: [t.lower()[k:k + n] for n in (1, 2, 3) for k in range(len(t) - n + 1)]
    learned = [(k, text(lang, 120), lang) for k, lang in enumerate("xyz" * 5)]
    asked = [(k, text(draw.choice("xyz"), draw.randint(4, 40)) + "e") for k in range(200)]
    counts = {lang: Counter(run for _, t, own in learned if own == lang for run in runs(t)) for lang in "xyz"}
    share = lambda lang, run: math.log((counts[lang][run] + 0.5) / (sum(counts[lang].values()) + 0.5 * BUCKETS))
    expected = {k: max("xyz", key=lambda lang: sum(share(lang, run) for run in runs(t))) for k, t in asked}
    rows = documents(*asked)
    found = rows.select("doc_id", predict_language(rows, train(documents(*learned)))["lang"].alias("lang")).collect()
    assert sum(expected[r.doc_id] != r.lang for r in found) <= 2  # different runs rarely share a bucket
