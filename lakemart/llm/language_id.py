"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from lakemart.llm.textbytes import BASE, arrow_rows, byte_blocks, mix

BUCKETS = 1 << 15
LONGEST_GRAM = 3
EVIDENCE = 200
UNKNOWN = "und"


def grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, bucket of every n-gram, row offsets), one per n-gram length.

    Letters are lower-cased. An n-gram that would run into the next text has bucket
    ``BUCKETS``, which counts for nothing.
    """
    for first, data, offsets in byte_blocks(pc.utf8_lower(texts)):
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
        rows = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        hashes = np.zeros(len(points), np.uint64)
        for size in range(1, LONGEST_GRAM + 1):
            hashes = (hashes[:len(points) - size + 1] + points[size - 1:]) * np.uint64(BASE)
            buckets = np.full(len(points), BUCKETS, np.int64)
            buckets[:len(hashes)] = mix(hashes, seed=size) % np.uint64(BUCKETS)
            for back in range(1, size):
                over = rows[1:] - back
                buckets[over[over >= rows[:-1]]] = BUCKETS
            yield first, buckets, rows


@dataclass
class Model:
    """Languages and, for each bucket, the logarithm of its share of a language's n-grams."""

    languages: list[str]
    log_shares: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Most likely language (its number) and its probability for each text.

        The probability is that of ``EVIDENCE`` n-grams of the text's average kind, or of
        all if there are fewer: n-grams overlap, so counting all of a long text's would
        make every answer certain.
        """
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for first, buckets, rows in grams(texts):
            here = slice(first, first + len(rows) - 1)
            for language, shares in enumerate(self.log_shares):
                total = np.concatenate([[0], np.cumsum(shares[buckets])])
                sums[here, language] += total[rows[1:]] - total[rows[:-1]]
            real = np.concatenate([[0], np.cumsum(buckets < BUCKETS)])
            counts[here] += real[rows[1:]] - real[rows[:-1]]
        sums *= np.minimum(1, EVIDENCE / np.maximum(counts, 1))[:, None]
        odds = np.exp(sums - sums.max(1, keepdims=True))
        best = odds.argmax(1)
        return best, odds[np.arange(len(best)), best] / odds.sum(1)


def train(labelled: DataFrame, language_column: str = "lang", text_column: str = "text", most_rows: int = 20_000) -> Model:
    """Fit a model on rows with a known language.

    A language with more than ``most_rows`` rows is fitted on about that many, chosen by
    a hash of the text. Rows with a null language or text are left out. All languages
    count as equally likely beforehand. The model takes 256 KB per language and is built
    on the driver from sums made by the tasks.
    """
    rows = labelled.select(F.col(language_column).cast("string").alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    per_language = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    chance = F.pmod(F.xxhash64("text"), F.lit(2**30)) / 2**30
    sample = rows.join(F.broadcast(per_language), "lang").where(chance * F.col("rows") < most_rows).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            codes = batch["lang"].dictionary_encode()
            for number, language in enumerate(codes.dictionary.to_pylist()):
                texts = batch["text"].filter(pc.equal(codes.indices, number))
                total = counts.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
                for _, buckets, _ in grams(texts):
                    total += np.bincount(buckets, minlength=BUCKETS + 1)
        for language, total in counts.items():
            used = np.flatnonzero(total[:BUCKETS])
            yield arrow_rows(lang=[language] * len(used), bucket=used, n=total[used])

    sums = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    log_shares = np.zeros((len(languages), BUCKETS + 1))
    for number, language in enumerate(languages):
        own = sums[sums["lang"] == language]
        counts = np.full(BUCKETS, 0.5)
        counts[own["bucket"]] += own["n"]
        log_shares[number, :BUCKETS] = np.log(counts / counts.sum())
    return Model(languages, log_shares)


def predict_language(documents: DataFrame, model: Model, text: str | Column = "text") -> Column:
    """The language of each text as a struct of ``lang`` and ``score`` (0 to 1).

    A text that is null or has no letter, or any text if the model knows no language, is
    ``und`` with score 0. Whole texts are read.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string, score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = known.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(known.value.languages).take(pa.array(best)), pa.array(score)], ["lang", "score"])

    predict = predict.asNondeterministic()  # else a filter on the result would run the model twice
    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)
