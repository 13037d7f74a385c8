"""Removing lines that many documents repeat, such as licences, menus and sign-offs.

Line keys are hashed, range-partitioned and sorted by key, then by document from the
newest id down, so the first document of a key is the one that keeps the line. The
ranges also cut through a very common line, so no task gets more of it than of the rest;
for the few keys that cross a range's edge, the counts of their ranges are added up. What
goes back to the documents is a compressed bitmap of the lines to keep, never the text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from lakemart.llm.textbytes import LOWER, Rolling, SPACES, arrow_rows, byte_blocks, mix
from lakemart.session import storage_root

NO_ID = -2**63
KEY = ["high", "low", "id", "copy", "line"]


def _identity(id_column: str, text_column: str) -> list[Column]:
    """What tells a document's rows apart, also where an id is missing or repeated."""
    return [F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text_column).alias("copy")]


def line_keys(texts: pa.Array, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, line number and hash (two columns) of every line whose key has ``least`` code points."""
    for first, data, offsets in byte_blocks(texts):
        breaks = np.flatnonzero(data == 0x0A)
        starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        row = np.searchsorted(offsets, starts, "right") - 1
        if len(breaks):  # a break that ends a text opens an empty last line, not one of the next text
            keep = np.concatenate([[True], starts[1:] != starts[:-1]])
            starts, row = starts[keep], row[keep]
        inside = row < len(offsets) - 1
        starts, row = starts[inside], row[inside]
        ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], offsets[row + 1])
        solid = np.flatnonzero(~SPACES[data])
        left, right = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
        some = right > left
        starts, row, left, right = starts[some], row[some], solid[left[some]], solid[right[some] - 1] + 1
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)])
        long = points[right] - points[left] >= least
        starts, row, left, right = starts[long], row[long], left[long], right[long]
        line = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[row])
        hashes = Rolling(LOWER[data]).ranges(left, right)
        yield first + row, line, np.stack([hashes, mix(hashes + (right - left).astype(np.uint64), seed=8)])


def repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   least_length: int = 40, least_documents: int = 5) -> DataFrame:
    """Keep-bitmaps of the documents that lose lines: columns ``id``, ``copy``, ``keep``.

    ``keep`` is a zlib-compressed bit per line up to the last lost one, 1 for a line that
    stays; ``id`` and ``copy`` (a hash of the text) identify the document.
    """
    storage_root(documents.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = batch["id"].to_numpy(), batch["copy"].to_numpy()
            for row, line, hashes in line_keys(batch["text"], least_length):
                high, low = hashes.view(np.int64)
                yield arrow_rows(high=high, low=low, id=ids[row], copy=copies[row], line=line)

    lines = (documents.select(*_identity(id_column, text_column), F.col(text_column).alias("text"))
             .mapInArrow(find, "high long, low long, id long, copy long, line long"))
    ranges = (lines.repartitionByRange("high", "low", F.desc("id"))
              .sortWithinPartitions("high", "low", F.desc("id"), "copy", "line").checkpoint())

    def groups(batches: Iterator[pa.RecordBatch]):
        """The rows of a range as arrays, the first row of each key and its documents."""
        batches = list(batches)
        if not sum(b.num_rows for b in batches):
            return None
        rows = [np.concatenate([b[c].to_numpy() for b in batches]) for c in KEY]
        high, low, ids = rows[:3]
        key = np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
        starts = np.flatnonzero(key)
        held = np.add.reduceat(key | np.concatenate([[True], ids[1:] != ids[:-1]]), starts, dtype=np.int64)
        return rows, starts, held

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := groups(batches):
            (high, low, ids, *_), starts, held = found
            at = np.unique([0, len(starts) - 1])
            yield arrow_rows(high=high[starts[at]], low=low[starts[at]], top=ids[starts[at]], held=held[at])

    # At most two keys for each range reach the driver.
    crossing = (ranges.mapInArrow(edges, "high long, low long, top long, held long").groupBy("high", "low")
                .agg(F.max("top").alias("top"), F.sum("held").alias("held"), F.count("*").alias("ranges"))
                .where("ranges > 1").collect())
    whole = {(r.high, r.low): (r.top, r.held) for r in crossing}

    def lost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := groups(batches):
            (high, low, ids, copies, lines), starts, held = found
            top = ids[starts]
            for at in {0, len(starts) - 1}:
                top[at], held[at] = whole.get((high[starts[at]], low[starts[at]]), (top[at], held[at]))
            sizes = np.diff(np.append(starts, len(ids)))
            gone = np.repeat(held >= least_documents, sizes) & (ids != np.repeat(top, sizes))
            yield arrow_rows(id=ids[gone], copy=copies[gone], line=lines[gone])

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for lines in batch["lines"]:
                lines = lines.values.to_numpy()
                bits = np.ones(8 * (lines.max() // 8 + 1), bool)
                bits[lines] = False
                keep.append(zlib.compress(np.packbits(bits).tobytes()))
            yield arrow_rows(id=batch["id"], copy=batch["copy"], keep=pa.array(keep, pa.binary()))

    return (ranges.mapInArrow(lost, "id long, copy long, line long").groupBy("id", "copy")
            .agg(F.collect_set("line").alias("lines")).mapInArrow(bitmaps, "id long, copy long, keep binary"))


def kept_lines(text: str | None, keep: bytes | None) -> tuple[str, int, int]:
    """The text without its lost lines, its number of lines, and of those lost."""
    text = text or ""
    if keep is None:
        return text, text.count("\n") + 1, 0
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
    kept = [line for k, line in enumerate(lines) if k >= len(bits) or bits[k]]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def _cut_text():
    """``kept_lines`` for columns."""
    @F.arrow_udf("struct<text:string, n_lines:long, n_dropped:long>")
    def cut(texts: pa.Array, keep: pa.Array) -> pa.Array:
        kept, lines, dropped = zip(*(kept_lines(text.as_py(), bits.as_py()) for text, bits in zip(texts, keep)))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(lines), pa.array(dropped)], ["text", "n_lines", "n_dropped"])

    return cut.asNondeterministic()  # else a filter on the new text would cut it twice


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        least_length: int = 40, least_documents: int = 5) -> DataFrame:
    """``documents`` with repeated lines removed from the text, and two counts of lines.

    Lines are split at a line feed and compared without white space at their ends and
    with A-Z lower-cased. A line of at least ``least_length`` code points that at least
    ``least_documents`` ids hold stays only in the largest of these ids, there as often as
    it occurs. Text that becomes empty stays as an empty text.

    The columns ``n_lines`` (before) and ``n_dropped`` are added, replacing any of that
    name. A null text counts as one empty line and becomes empty. Rows without an id count
    as one document below all others; rows that repeat an id count once and lose the same
    lines.
    """
    maps = repeated_lines(documents, id_column, text_column, least_length, least_documents)
    own = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("own")
    cut = (documents.select(own, *_identity(f"`{id_column}`", f"`{text_column}`")).join(maps, ["id", "copy"], "left")
           .select("own", _cut_text()(F.col("own")[text_column], "keep").alias("cut")))
    others = [F.col("own")[c].alias(c) if c != text_column else F.col("cut.text").alias(c)
              for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return cut.select(*others, "cut.n_lines", "cut.n_dropped")
