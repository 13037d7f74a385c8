"""Removing long byte strings that occur more than once, within a text or across texts.

Whether a string of ``LENGTH`` bytes occurs twice is a question about neighbours in the
sorted order of all suffixes. That order is never held whole. Suffixes are dealt to
buckets by a hash of their first bytes and each bucket is sorted by itself, twice:

1. First only the suffixes at a difference cover are sorted, 16 places of every 181. Of
   any two places, one of the next 181 steps leads both onto the cover, so two equal long
   strings have an equal cover sample at the same step. Samples rank as unique or shared.
2. Strings without a shared sample are unique, which settles most of the corpus. The
   remaining ones are told apart by all their bytes.

Texts that have a copy go as a whole. They are told apart by 128 bits of a cryptographic
hash, asked as two halves, so no text goes because its hash resembles another's.

Texts are dealt to chunks of a few megabytes once. A chunk sends every distinct hash to
its bucket once and gets back one bit for each, so a string in a third of all texts
costs a bucket no more than one entry a chunk.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakemart.llm.textbytes import Rolling, arrow_rows, byte_blocks

LENGTH = 400
PERIOD = 181
SAMPLE = LENGTH - PERIOD + 1
CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
HALVES = ("texts, first half", "texts, second half")
CODE_BYTES = {"samples": 5, "strings": 7} | dict.fromkeys(HALVES, 8)
TEXT_BUCKET_SHARE = 16  # whole texts have few hashes: so many times fewer buckets
ANSWER = "chunk long, step string, bucket long, shared binary, first binary"


def difference_cover(r: int = 2) -> np.ndarray:
    """6r + 4 places of a period of 24r² + 36r + 13 whose differences give every number of it."""
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return np.concatenate([[0], np.cumsum(steps)])


class Chunk:
    """Some whole texts, one after the other, in an order that depends on them alone."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.combine_chunks().sort_by([("id", "ascending"), ("copy", "ascending")])
        self.ids = rows["id"]
        texts = rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string())
        _, self.data, self.offsets = next(byte_blocks(texts, limit=2**62))
        self.hashes = Rolling(self.data)
        self.sizes = np.diff(self.offsets)

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the cover samples, and their hashes."""
        long = np.flatnonzero(self.sizes >= LENGTH)
        periods = -(-self.sizes[long] // PERIOD)
        within = np.arange(periods.sum()) - np.repeat(np.cumsum(periods) - periods, periods)
        starts = (np.repeat(self.offsets[long], periods) + within * PERIOD)[:, None] + difference_cover()
        starts = starts[starts + SAMPLE <= np.repeat(self.offsets[long + 1], periods)[:, None]]
        return starts, self.hashes.ranges(starts, starts + SAMPLE)

    def texts(self) -> tuple[np.ndarray, np.ndarray]:
        """The long texts, and both halves of the hash of each."""
        long = np.flatnonzero(self.sizes >= LENGTH)
        digests = [hashlib.blake2b(self.data[self.offsets[k]:self.offsets[k + 1]], digest_size=16).digest() for k in long]
        return long, np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T

    def candidates(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts with a copy, and starts and hashes of all strings with a shared sample.

        Of equal texts, which go as a whole, only the first asks for its strings.
        """
        starts, hashes = self.samples()
        shared, _ = read_answers(hashes, answers, "samples")
        long, halves = self.texts()
        both = [read_answers(half, answers, step) for half, step in zip(halves, HALVES)]
        copied, later = np.zeros((2, len(self.sizes)), bool)
        copied[long] = both[0][0] & both[1][0]
        later[long] = ~(both[0][1] | both[1][1])
        marks = np.zeros(len(self.data) + 1, np.int32)
        marks[starts[shared] + 1] = 1
        before = np.cumsum(marks)
        at = np.flatnonzero(before[np.minimum(np.arange(len(self.data)) + PERIOD, len(self.data))] > before[:-1])
        row = np.searchsorted(self.offsets, at, "right") - 1
        at = at[(at + LENGTH <= self.offsets[row + 1]) & ~later[row]]
        return copied, at, self.hashes.ranges(at, at + LENGTH)

    def removed(self, answers: pa.Table) -> np.ndarray:
        """Which bytes lie in a string that also starts elsewhere."""
        copied, at, hashes = self.candidates(answers)
        at = at[read_answers(hashes, answers, "strings")[0]]
        edges = np.zeros(len(self.data) + 1, np.int32)
        edges[at] += 1
        edges[at + LENGTH] -= 1
        return (np.cumsum(edges[:-1]) > 0) | np.repeat(copied, self.sizes)


def bucket_bits(step: str, buckets: int) -> int:
    """How many leading bits of a hash name its bucket."""
    return max(1, buckets // TEXT_BUCKET_SHARE if step in HALVES else buckets).bit_length() - 1


def questions(chunk: int, step: str, hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The distinct hashes in order, cut up by bucket, each hash as a few bytes."""
    distinct = np.unique(hashes)
    bits, width = bucket_bits(step, buckets), CODE_BYTES[step]
    bounds = np.searchsorted(distinct, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    codes = ((distinct << np.uint64(bits)) >> np.uint64(64 - 8 * width)).view(np.uint8).reshape(-1, 8)[:, :width]
    parts = [(bucket, part.tobytes()) for bucket, part in enumerate(np.split(codes, bounds)) if len(part)]
    return arrow_rows(chunk=pa.array([chunk] * len(parts), pa.int64()), step=pa.array([step] * len(parts), pa.string()),
                      bucket=pa.array([b for b, _ in parts], pa.int64()), codes=pa.array([c for _, c in parts], pa.binary()))


def sort_bucket(rows: pa.Table) -> pa.Table:
    """One bit per hash: does another chunk have it too; and is this the first chunk that has it."""
    rows = rows.sort_by("chunk")
    width = CODE_BYTES[rows["step"][0].as_py()]
    parts = [np.frombuffer(c.as_py(), np.uint8).reshape(-1, width) for c in rows["codes"]]
    codes = np.zeros((sum(map(len, parts)), 8), np.uint8)
    codes[:, :width] = np.concatenate(parts)
    codes = codes.view(np.uint64).ravel()
    order = np.argsort(codes, kind="stable")
    fresh = np.concatenate([[True], codes[order[1:]] != codes[order[:-1]]])
    shared, first = np.zeros((2, len(codes)), bool)
    shared[order] = ~fresh | np.append(~fresh[1:], False)
    first[order] = fresh
    ends = np.cumsum([len(p) for p in parts])[:-1]
    bits = lambda flags: pa.array([np.packbits(part).tobytes() for part in np.split(flags, ends)], pa.binary())
    return rows.select(["chunk", "step", "bucket"]).append_column("shared", bits(shared)).append_column("first", bits(first))


def read_answers(hashes: np.ndarray, answers: pa.Table, step: str) -> tuple[np.ndarray, np.ndarray]:
    """For each hash asked: does it occur elsewhere; and is this its first occurrence."""
    distinct, index, place, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    shared, first = np.zeros((2, len(distinct)), bool)
    rows = sorted((r for r in answers.to_pylist() if r["step"] == step), key=lambda r: r["bucket"])
    if rows:
        bits = bucket_bits(step, answers["buckets"][0].as_py())
        own = distinct >> np.uint64(64 - bits) if bits else np.zeros(len(distinct), np.uint64)
        for row in rows:
            low, high = np.searchsorted(own, np.array([row["bucket"], row["bucket"] + 1], np.uint64))
            for flags, name in ((shared, "shared"), (first, "first")):
                flags[low:high] = np.unpackbits(np.frombuffer(row[name], np.uint8), count=high - low)
    earliest = np.zeros(len(hashes), bool)
    earliest[index] = True
    return (shared | (count > 1))[place], first[place] & earliest


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What stays of every text when each byte of a repeated 400-byte string is removed.

    Texts are taken as UTF-8 bytes, a null as none. A string counts as repeated if it also
    starts at another place of any text, the same one included; overlaps count, and all
    strings are judged on the texts as given. Returns ``id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept`` (the other bytes; a character may be
    cut). There is one row per row of ``documents``, also for missing or repeated ids.
    """
    size = documents.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    chunks, buckets = max(1, math.ceil(size / CHUNK_BYTES)), 1 << max(0, math.ceil(math.log2(max(1, size / BUCKET_BYTES))))
    copy = F.xxhash64(text_column)
    texts = documents.select(F.pmod(F.xxhash64(id_column, copy), F.lit(chunks)).alias("chunk"),
                             F.col(id_column).cast("long").alias("id"), copy.alias("copy"), F.col(text_column).alias("text"))
    asked = "chunk long, step string, bucket long, codes binary"

    def ask_samples(rows: pa.Table) -> pa.Table:
        number, chunk = rows["chunk"][0].as_py(), Chunk(rows)
        asked_for = [("samples", chunk.samples()[1]), *zip(HALVES, chunk.texts()[1])]
        return pa.Table.from_batches([questions(number, step, hashes, buckets) for step, hashes in asked_for])

    def ask_strings(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = rows["chunk"][0].as_py()
        return pa.Table.from_batches([questions(chunk, "strings", Chunk(rows).candidates(answers)[2], buckets)])

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(rows)
        gone = chunk.removed(answers)
        before = np.concatenate([[False], gone[:-1]])
        before[chunk.offsets[:-1][chunk.sizes > 0]] = False
        counts = [np.concatenate([[0], np.cumsum(x)]) for x in (gone, gone & ~before)]
        removed, spans = (c[chunk.offsets[1:]] - c[chunk.offsets[:-1]] for c in counts)
        kept = [chunk.data[a:b][~gone[a:b]].tobytes() for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:])]
        return pa.table({"id": chunk.ids, "n_bytes": chunk.sizes, "n_removed": removed, "n_spans": spans, "kept": pa.array(kept, pa.binary())})

    def sorted_buckets(questions: DataFrame) -> DataFrame:
        return questions.groupBy("step", "bucket").applyInArrow(sort_bucket, ANSWER).withColumn("buckets", F.lit(buckets))

    samples = sorted_buckets(texts.groupBy("chunk").applyInArrow(ask_samples, asked))
    strings = sorted_buckets(texts.groupBy("chunk").cogroup(samples.groupBy("chunk")).applyInArrow(ask_strings, asked))
    return (texts.groupBy("chunk").cogroup(samples.union(strings).groupBy("chunk"))
            .applyInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary"))
