"""Drawing the documents whose words resemble those of a target collection.

A text's features are its runs of one to ``longest`` words, hashed into buckets. A bucket
that is more frequent in the target than in the corpus has a positive gain. A document's
weight is the mean gain of its features; a random number that depends on its id alone is
added, and the highest sums are drawn, which samples without replacement by weight.

Texts are searched many at a time: they are joined by a separator that no word can hold, one
pass of a regular expression finds all words, and the places where texts end tell which
runs of words would cross from one text into the next.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakemart.llm.numbering import numbered
from lakemart.llm.textbytes import arrow_rows, byte_blocks
from lakemart.session import storage_root

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # ASCII letters and digits, and all beyond ASCII
SEPARATOR = b"\x00"


def hashed_features(texts: list[bytes], buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of every text; and for each feature of any text, which text it is of and its bucket."""
    ends = np.cumsum([len(text) + len(SEPARATOR) for text in texts])
    words, starts = [], array("q")
    for found in WORD.finditer(SEPARATOR.join(texts).lower()):
        words.append(found[0])
        starts.append(found.start())
    owner = np.searchsorted(ends, np.frombuffer(starts, np.int64), "right") if words else np.zeros(0, np.int64)
    codes, owners, hashed = [crc32(word) for word in words], [], []
    for length in range(1, longest + 1):
        last = owner[length - 1:]
        first = owner[:len(last)]
        owners.append(first[first == last])
        hashed.append(np.array(codes, np.int64)[first == last] % buckets)
        codes = [crc32(word, crc32(b" ", code)) for word, code in zip(words[length:], codes)]
    return np.bincount(owner, minlength=len(texts)), np.concatenate(owners), np.concatenate(hashed)


def _searched(column: pa.Array, buckets: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for first, data, offsets in byte_blocks(column):
        yield first, *hashed_features([data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], buckets, longest)


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, hashed in _searched(batch.column(0), buckets, longest):
                total += np.bincount(hashed, minlength=buckets)
        some = np.flatnonzero(total)
        yield arrow_rows(bucket=some, n=total[some])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select(text_column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target, one feature added to each."""
    corpus_share, target_share = (target + 1.0) * (corpus.sum() + len(corpus)), (corpus + 1.0) * (target.sum() + len(target))
    return np.floor(1000 * np.log(corpus_share / target_share)).astype(np.int64)


def resample(documents: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             percent: int = 10, least_words: int = 20, buckets: int = 10_000, longest: int = 1, seed: int = 2024) -> DataFrame:
    """Weight, score and rank of every document.

    Returns ``id``, ``n_features``, ``weight``, ``score`` and ``rank``. Of the documents
    with at least ``least_words`` words, ``percent`` in a hundred are drawn and ranked from
    1; the rank of the others is null. Equal scores are ranked by id.

    A null or empty text has no features and weight 0. Rows that repeat an id count each. A
    null id is drawn like an empty one. ``target`` needs ``text_column`` alone; an empty
    target leaves only the corpus's own frequencies.
    """
    storage_root(documents.sparkSession)
    gains = bucket_gains(bucket_counts(documents, text_column, buckets, longest),
                         bucket_counts(target, text_column, buckets, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for first, words, owner, hashed in _searched(texts, buckets, longest):
                n = np.bincount(owner, minlength=len(words))
                total = np.zeros(len(words), np.int64)
                np.add.at(total, owner, gains[hashed])
                yield arrow_rows(id=ids.slice(first, len(words)), words=words, n_features=n, weight=total // np.maximum(n, 1))

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    luck = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 2.0**32)))
    weighed = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")) \
        .mapInArrow(weigh, "id long, words long, n_features long, weight long") \
        .withColumn("score", F.col("weight") + luck).checkpoint()
    enough = F.col("words") >= least_words
    ranked = numbered(weighed.where(enough), [F.col("score").desc(), F.col("id").asc_nulls_last()])
    drawn = F.col("position") < F.floor(F.col("total") * percent / 100)
    columns = ["id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(drawn, F.col("position") + 1).alias("rank")) \
        .union(weighed.where(~enough).select(*columns, F.lit(None).cast("long")))
