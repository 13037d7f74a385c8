"""Finding benchmark passages in training documents, also with some words replaced.

Spaced seeds hash a run of words with some positions left out, so a replaced word at
such a position goes unseen. The three masks below are chosen so that of any 13 words in
a row with at most two of them replaced, at least one mask hits. Shorter items are searched
as a whole; those of 8 words or more by either half, so that one word may be replaced.

Seeds of documents and benchmark meet in a join, so both may be of any size. A filter of fixed
size keeps nearly all of the documents' seeds out of it. Around every hit the words of document
and benchmark item are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakemart.llm.textbytes import BASE, byte_blocks, mix, word_hashes
from lakemart.session import run_folder

PASSAGE_WORDS = 13
REPLACED = 2
HALVED_ITEM = 8
SHORTEST_ITEM = 4
SPACED = ((0, 1, 2, 6, 7, 9, 10), (0, 1, 2, 3, 7, 8, 9), (0, 1, 3, 4, 5, 6, 7))
# Runs as long as a short item or half of one.
MASKS = (*SPACED, *(tuple(range(n)) for n in range(SHORTEST_ITEM, HALVED_ITEM)))
FILTER_BITS = 27  # the filter takes 2**27 bits, 16 MB, whatever the size of the benchmark
MATCH = "array<struct<item:long, first_word:long, n_words:long, n_equal:long>>"
SEEDS = "array<struct<seed:long, at:long>>"


def seeds(hashes: np.ndarray, rows: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every place where ``mask`` fits into a row, and these places."""
    span = mask[-1]
    ends = np.repeat(rows[1:], np.diff(rows))
    at = np.flatnonzero(np.arange(len(hashes)) + span < ends)
    out = np.full(len(at), len(mask) + 64 * span, np.uint64)
    for offset in mask:
        out = (out + hashes[at + offset]) * np.uint64(BASE)
    return mix(out), at


def item_seeds(hashes: np.ndarray, rows: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The seeds by which mask ``number`` finds the items, and their places."""
    mask, sizes = MASKS[number], np.diff(rows)
    values, at = seeds(hashes, rows, mask)
    row = np.searchsorted(rows, at, "right") - 1
    size, place = sizes[row], at - rows[row]
    if number < len(SPACED):
        fits = size >= PASSAGE_WORDS
    else:
        half = size // 2
        halves = ((place == 0) & (half == len(mask))) | ((place == half) & (size - half == len(mask)))
        fits = np.where(size < HALVED_ITEM, size == len(mask), halves & (size < PASSAGE_WORDS))
    return values[fits], at[fits]


def filter_shifts(bits: int) -> tuple[int, int, int]:
    """Where in a seed its three places in the filter of 2**bits bits are read."""
    return 64 - bits, 32 - bits // 2, 0


def _with_seeds(texts: DataFrame, find) -> DataFrame:
    """Keys, word hashes and seeds of the texts in which ``find`` sees any; it takes hashes and row offsets."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_blocks(batch["text"]):
                hashes, rows = word_hashes(data, offsets)
                values, at = (np.concatenate(x) for x in zip(*find(hashes, rows)))
                order = np.argsort(at, kind="stable")
                values, at = values[order], at[order]
                row = np.searchsorted(rows, at, "right") - 1
                held, starts = np.unique(row, return_index=True)
                pairs = pa.StructArray.from_arrays([pa.array(values.view(np.int64)), pa.array(at - rows[row])], ["seed", "at"])
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(first + held)),
                     pa.array([hashes[rows[r]:rows[r + 1]].tobytes() for r in held], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.append(starts, len(at)), pa.int32()), pairs)], ["key", "words", "seeds"])

    return texts.mapInArrow(search, f"key string, words binary, seeds {SEEDS}")


def _seed_filter(items: DataFrame, bits: int) -> np.ndarray:
    """A bitmap that has the three bits of every benchmark seed set; its size doesn't depend on the items."""
    places = [F.shiftrightunsigned("seed", shift).bitwiseAND(F.lit((1 << bits) - 1)) + 1 for shift in filter_shifts(bits)]
    set_bits = items.select(F.inline("seeds")).select(F.explode(F.array(*places)).alias("place"))
    parts = set_bits.groupBy(F.bitmap_bucket_number("place").alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    out = np.zeros((max(1, (1 << bits) >> 15), 4096), np.uint8)
    for part in parts:
        out[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return out.reshape(-1)


def compare(document: np.ndarray, item: np.ndarray, size: int) -> tuple[int, int, int] | None:
    """First word, words and equal words of the longest passage that two aligned stretches share.

    ``size`` is the number of words of the whole item.
    """
    equal = document[:len(item)] == item[:len(document)]
    width = min(PASSAGE_WORDS, size)
    sums = np.concatenate([[0], np.cumsum(equal)])
    replaced = REPLACED if width == PASSAGE_WORDS else int(width >= HALVED_ITEM)
    near = np.flatnonzero(sums[width:] - sums[:-width] >= width - replaced)
    if not len(near):
        return None
    runs = np.split(near, np.flatnonzero(np.diff(near) > width) + 1)
    first, last = max(((int(r[0]), int(r[-1]) + width) for r in runs), key=lambda r: r[1] - r[0])
    alike = np.flatnonzero(equal[first:last])  # a passage starts and ends with an equal word
    return first + int(alike[0]), int(alike[-1] - alike[0]) + 1, len(alike)


@F.arrow_udf(StructType([StructField(name, LongType()) for name in ("first", "n_words", "n_equal")]))
def _compared(documents: pa.Array, items: pa.Array, sizes: pa.Array) -> pa.Array:
    words = lambda value: np.frombuffer(value.as_buffer(), np.uint64)
    found = (compare(words(d), words(i), n.as_py()) for d, i, n in zip(documents, items, sizes))
    return pa.array([f and dict(zip(("first", "n_words", "n_equal"), f)) for f in found],
                    pa.struct([(name, pa.int64()) for name in ("first", "n_words", "n_equal")]))


def _matches(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``key`` and ``passages`` of every different text that holds any, as a stored table.

    Its size is known when it is read, so Spark sends it to the documents if it is small, and
    else deals both by key.
    """
    spark, folder = texts.sparkSession, run_folder(texts.sparkSession, "passages")
    benchmark = benchmark.where("text IS NOT NULL").withColumn("key", F.md5("text"))
    every_mask = lambda hashes, rows: [item_seeds(hashes, rows, number) for number in range(len(MASKS))]
    _with_seeds(benchmark.select("key", "text").dropDuplicates(["key"]), every_mask).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")

    bits = FILTER_BITS
    known = spark.sparkContext.broadcast(_seed_filter(items, bits))
    # Runs of words are looked up only if the benchmark has items that short.
    shortest = items.agg(F.min(F.octet_length("words"))).first()[0]
    masks = MASKS if shortest is not None and shortest < 8 * PASSAGE_WORDS else SPACED

    def likely_seeds(hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for mask in masks:
            values, at = seeds(hashes, rows, mask)
            for shift in filter_shifts(bits):
                place = (values >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
                likely = (known.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                values, at = values[likely], at[likely]
            yield values, at

    _with_seeds(texts.where("text IS NOT NULL"), likely_seeds).dropDuplicates(["key"]).write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")

    places = items.select(F.col("key").alias("item_key"), F.inline("seeds")).withColumnRenamed("at", "place")
    shifts = documents.select("key", F.inline("seeds")).join(places, "seed") \
        .select("key", "item_key", (F.col("at") - F.col("place")).alias("shift")).distinct()
    start, skipped = F.greatest("shift", F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    size = F.octet_length("item_words")
    aligned = shifts.join(items.select(F.col("key").alias("item_key"), F.col("words").alias("item_words")), "item_key") \
        .join(documents.select("key", "words"), "key") \
        .select("key", "item_key", start.alias("start"), (size / 8).cast("long").alias("size"),
                F.substring("words", (8 * start + 1).cast("int"), size).alias("document"),
                F.substring("item_words", (8 * skipped + 1).cast("int"), size).alias("item_part"))
    found = aligned.select("key", "item_key", "start", _compared("document", "item_part", "size").alias("found")).where("found IS NOT NULL")
    longest = F.max(F.struct(F.col("found.n_words"), (-F.col("start") - F.col("found.first")).alias("before"), F.col("found.n_equal")))
    named = found.join(benchmark.select(F.col("key").alias("item_key"), "item").distinct(), "item_key") \
        .groupBy("key", "item").agg(longest.alias("best"))
    passage = F.struct("item", (-F.col("best.before")).alias("first_word"), "best.n_words", "best.n_equal")
    named.groupBy("key").agg(F.sort_array(F.collect_list(passage)).cast(MATCH).alias("passages")).write.parquet(f"{folder}/matches")
    return spark.read.parquet(f"{folder}/matches").withColumnRenamed("key", "__text_key")


def _keyed(documents: DataFrame, benchmark: DataFrame, text_column: str, item_column: str, item_text_column: str) -> tuple[DataFrame, DataFrame]:
    """The documents with a key of their text, and the matches by that key."""
    keyed = documents.withColumn("__text_key", F.md5(F.col(text_column)))
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text"))
    return keyed, _matches(keyed.select(F.col("__text_key").alias("key"), F.col(text_column).alias("text")), items)


def find_passages(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``documents`` with the benchmark passages in each text, as column ``passages``.

    A passage is a stretch of the text in which any 13 words in a row agree with the item
    but for at most two replaced words; words are split at ASCII white space and compared
    with A-Z lower-cased. An item of 8 to 12 words must occur whole but for one replaced word,
    one of 4 to 7 words exactly; shorter ones are everyday phrases and match nothing. ``passages`` lists ``item``,
    ``first_word``, ``n_words`` and ``n_equal`` of each item's longest passage, and is empty for a null or
    clean text. It replaces a column of that name.
    """
    keyed, matches = _keyed(documents, benchmark, text_column, item_column, item_text_column)
    own = [c for c in documents.columns if c != "passages"]
    found = keyed.select("__text_key", *(f"`{c}`" for c in own)).join(matches, "__text_key", "left")
    return found.select(*(f"`{c}`" for c in own), F.coalesce("passages", F.array().cast(MATCH)).alias("passages"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents without any benchmark passage, with their own columns."""
    keyed, matches = _keyed(documents, benchmark, text_column, "item_id", "text")
    return keyed.join(matches, "__text_key", "left_anti").drop("__text_key")
