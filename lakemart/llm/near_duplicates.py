"""Near-duplicate documents by MinHash bands, odd sketches and exact word-shingle sets.

A document's set holds its distinct shingles of ``width`` words (A-Z lower-cased, split
at ASCII white space). Two documents are linked when their sets' intersection is at
least ``threshold`` of their union; linked documents form a group.

1. One pass over the texts gives every document its set's size and digest, MinHash values
   combined into bands, and an odd sketch: a bitmap in which each of its MinHash values
   flips one bit. The differing bits of two sketches tell how many values differ.
2. Documents with equal sets are represented by the smallest id. Representatives that
   share a band are candidates. Enough bands are taken that a pair at the threshold
   shares none of them with a probability of at most ``MISSED``.
3. The sketches of those that share a band are compared, which rules out distant pairs: texts
   that have many words in common share bands too, and would hold each other's groups together.
4. What remains is gathered into blocks by its connected components, where the full sets
   decide.

A band or a component with too many documents for one task is cut up, and every two of its
parts meet in a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakemart.operators.components import connected_components
from lakemart.llm.textbytes import arrow_rows, byte_blocks, mix, shingles, word_hashes
from lakemart.session import storage_root

MISSED = 1e-7
BAND_ROWS = 6
SKETCH_WORDS = 16
BLOCK_DOCUMENTS = 3000
BUCKET_DOCUMENTS = 20_000


def band_count(threshold: float) -> int:
    """Bands needed to keep the chance of missing a pair at the threshold below MISSED."""
    return math.ceil(math.log(MISSED) / math.log1p(-threshold**BAND_ROWS))


def distinct_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, their sorted distinct shingles, offsets of the rows)."""
    for first, data, offsets in byte_blocks(texts):
        values, rows = shingles(*word_hashes(data, offsets), width)
        sets = [np.unique(values[a:b]) for a, b in zip(rows[:-1], rows[1:])]
        yield first, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def min_hashes(values: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values for each non-empty set, one row per set."""
    factors = mix(np.arange(count, dtype=np.uint64), seed=2) | np.uint64(1)
    out = np.empty((len(offsets) - 1, count), np.uint64)
    for k, factor in enumerate(factors):
        out[:, k] = np.minimum.reduceat(values * factor, offsets[:-1])
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the MinHash values: one bit per value, flipped each time it is hit."""
    place = mix(samples + np.arange(samples.shape[1], dtype=np.uint64), seed=3) % np.uint64(64 * SKETCH_WORDS)
    bits = np.zeros((len(samples), SKETCH_WORDS), np.uint64)
    rows = np.arange(len(samples))
    for column in place.T:
        bits[rows, (column >> np.uint64(6)).astype(np.intp)] ^= np.uint64(1) << (column & np.uint64(63))
    return bits


def sketch_limit(threshold: float) -> int:
    """Most differing bits that a linked pair's sketches can have, but for a chance of about 1e-9."""
    samples = BAND_ROWS * band_count(threshold)
    differing = samples * (1 - threshold)
    return math.ceil(2 * (differing + 6 * math.sqrt(differing * threshold)))


def signatures(documents: DataFrame, width: int, threshold: float) -> DataFrame:
    """Per document: set size, set digest (two integers), bands and odd sketch."""
    bands = band_count(threshold)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for first, values, offsets in distinct_sets(texts, width):
                sizes = np.diff(offsets)
                some = np.flatnonzero(sizes)
                high, low = np.zeros((2, len(sizes)), np.int64)
                keys, sketches = np.zeros((len(sizes), bands), np.int64), np.zeros((len(sizes), SKETCH_WORDS), np.uint64)
                if len(some):
                    starts = offsets[:-1][some]
                    high[some], low[some] = (np.add.reduceat(mix(values, seed), starts).view(np.int64) for seed in (4, 5))
                    samples = min_hashes(values, np.append(starts, len(values)), bands * BAND_ROWS)
                    key = np.tile(np.arange(bands, dtype=np.uint64), (len(some), 1))
                    for k in range(BAND_ROWS):
                        key = mix(key + samples[:, k::BAND_ROWS], seed=6)
                    keys[some], sketches[some] = key.view(np.int64), odd_sketches(samples)
                yield arrow_rows(
                    id=ids.slice(first, len(sizes)), size=sizes, high=high, low=low,
                    **{name: pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * rows.shape[1], rows.view(np.int64).ravel())
                       for name, rows in (("bands", keys), ("sketch", sketches))})

    return documents.mapInArrow(sign, "id long, size long, high long, low long, bands array<long>, sketch array<long>")


def may_link(sizes: np.ndarray, sketches: np.ndarray, a: np.ndarray | int, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which documents ``b`` the sizes and sketches allow to be linked to ``a``."""
    differing = np.bitwise_count(sketches[b] ^ sketches[a]).sum(1, dtype=np.int64)
    small, large = np.minimum(sizes[b], sizes[a]), np.maximum(sizes[b], sizes[a])
    return (differing <= sketch_limit(threshold)) & (100 * small >= round(100 * threshold) * large)


def spanning_links(documents: np.ndarray, linked_to: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join up each group of linked documents, and nothing else.

    ``linked_to`` tells which of several documents are linked to one. The search goes from
    document to linked document and looks only at those not yet reached, so a group of many
    alike documents takes few comparisons.
    """
    left = documents
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            linked = linked_to(at, left)
            for other in linked:
                yield at, other
            queue.extend(linked)
            left = left[~np.isin(left, linked)]


def search_buckets(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Pairs of documents of one bucket that their sketches allow to be linked; rows come sorted by ``bucket``."""
    rest = None
    for batch in chain(filter(len, batches), [None]):
        known = [b for b in (rest, batch) if b is not None]
        if not known:
            return
        rows = pa.Table.from_batches(known).combine_chunks()
        buckets, rest = rows["bucket"].to_numpy(), None
        if batch is not None:  # the last bucket may go on
            cut = int(np.searchsorted(buckets, buckets[-1]))
            rest = rows.slice(cut).to_batches()[0]
            rows, buckets = rows.slice(0, cut), buckets[:cut]
        ids, sizes = rows["id"].to_numpy(), rows["size"].to_numpy()
        sketches = rows["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)
        edges = np.concatenate([[0], np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, [len(buckets)]])
        count = np.diff(edges)
        a = edges[:-1][count == 2]
        a = a[may_link(sizes, sketches, a, a + 1, threshold)]
        found = [np.stack([a, a + 1], 1)]
        near = lambda at, left: left[may_link(sizes, sketches, at, left, threshold)]
        for start, n in zip(edges[:-1][count > 2], count[count > 2]):
            found.append(np.array(list(spanning_links(np.arange(start, start + n), near)), np.int64).reshape(-1, 2))
        pairs = ids[np.concatenate(found)]
        if len(pairs):
            yield arrow_rows(a=pairs[:, 0], b=pairs[:, 1])


class Block:
    """Full shingle sets of some documents, to be searched for links."""

    def __init__(self, ids: np.ndarray, sets: list[np.ndarray], threshold: float) -> None:
        self.ids, self.sets, self.threshold = ids, sets, threshold
        self.sizes = np.array([len(s) for s in sets])
        starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.sketches = odd_sketches(min_hashes(np.concatenate(sets), starts, BAND_ROWS * band_count(threshold)))

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that join up every group of linked documents (see ``spanning_links``)."""
        for a, b in spanning_links(np.arange(len(self.ids)), self.linked_to):
            yield int(self.ids[a]), int(self.ids[b])

    def linked_to(self, at: int, left: np.ndarray) -> np.ndarray:
        near = left[may_link(self.sizes, self.sketches, at, left, self.threshold)]
        if not len(near):
            return near
        pool = np.concatenate([self.sets[x] for x in near])
        place = np.minimum(np.searchsorted(self.sets[at], pool), self.sizes[at] - 1)
        shared = np.add.reduceat(self.sets[at][place] == pool, np.cumsum(self.sizes[near]) - self.sizes[near], dtype=np.int64)
        return near[100 * shared >= round(100 * self.threshold) * (self.sizes[near] + self.sizes[at] - shared)]


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Set size and group of every document.

    Returns ``id``, ``n_shingles`` and ``component``, the smallest id reachable over links
    (its own if it has none). A text with fewer than ``width`` words has all of them as
    its one shingle; a null, empty or blank text has no shingle and no link. Rows that
    repeat an id each give a row. A null id stays null, and its row joins no group.
    ``threshold`` is taken in whole hundredths. Other columns are ignored.
    """
    storage_root(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = signatures(texts, width, threshold).checkpoint()

    alike = ["high", "low", "size"]
    first = (signed.where("size > 0 and id is not null").groupBy(*alike)
             .agg(F.min("id").alias("first"), F.min(F.struct("id", "bands", "sketch")).alias("sample")))
    firsts = first.select(*alike, "first", "sample").checkpoint()
    blocks = connected_components(_alike_in_bands(firsts, threshold))

    links = _links_in_blocks(texts, blocks.checkpoint(), width, threshold)
    groups = connected_components(links).select(F.col("id").alias("first"), "component")
    grouped = firsts.join(groups, "first", "left").select(*alike, F.coalesce("component", "first").alias("component"))
    return (signed.select("id", *alike).join(grouped, alike, "left")
            .select("id", F.col("size").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")))


def _alike_in_bands(firsts: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` of representatives that share a band and that their sketches allow to be linked."""
    banded = firsts.select(F.col("first").alias("id"), F.explode("sample.bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1") \
        .select("band", F.ceil(F.col("n") / BUCKET_DOCUMENTS).alias("parts"))
    placed = _meeting(banded.join(shared, "band"), "band")
    rows = (placed.join(firsts.select(F.col("first").alias("id"), "size", "sample.sketch"), "id")
            .select(F.xxhash64("band", "x", "y").alias("bucket"), "id", "size", "sketch"))
    return rows.repartition("bucket").sortWithinPartitions("bucket") \
        .mapInArrow(lambda batches: search_buckets(batches, threshold), "a long, b long")


def _meeting(rows: DataFrame, group: str) -> DataFrame:
    """``id`` and ``group`` once for every other of the group's ``parts`` that the row's own part meets, as ``x``, ``y``."""
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (rows.select("id", group, part.alias("part"), other.alias("other"))
            .select("id", group, F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")))


def _links_in_blocks(texts: DataFrame, blocks: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links between the documents of each block, as columns ``a`` and ``b``."""
    parts = (blocks.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("parts")))
    placed = _meeting(blocks.join(parts, "component"), "component")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets = [], []
        for batch in batches:
            ids.append(batch["id"].to_numpy())
            for _, values, offsets in distinct_sets(batch["text"], width):
                sets += np.split(values, offsets[1:-1])
        found = list(Block(np.concatenate(ids), sets, threshold).links())
        if found:
            a, b = zip(*found)
            yield arrow_rows(a=a, b=b)

    return (placed.join(texts, "id").groupBy("component", "x", "y").applyInArrow(search, "a long, b long"))
