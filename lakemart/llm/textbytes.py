"""Vectorised hashing of whole text columns inside Arrow functions.

Texts are read as UTF-8 bytes straight from the Arrow buffers, about a megabyte at a
time, so no Python string is made per word and memory stays bounded. Hashes depend on
content only, never on the process, the machine or the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    h = h ^ np.uint64((seed * 0xD6E8FEB86659FD93) % 2**64)
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xBF58476D1CE4E5B9)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(32))


def byte_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows as (first row, bytes, row offsets); a null is an empty text.

    A run ends before the row that would take it over ``limit`` bytes; a longer row is
    a run of its own.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, BLOCK_BYTES + 1)
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        return self.up, self.down


POWERS = Powers()


class Rolling:
    """Hashes of any byte ranges of one block, from a single pass over its bytes."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = POWERS.upto(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * up[:len(data)], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the words, and for each row the index of its first word.

    A word is a maximal run of bytes other than ASCII white space. The third array has
    one more entry than there are rows.
    """
    solid = np.concatenate([[False], ~SPACES[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = solid[:-1], solid[1:]
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, A-Z lower-cased, and for each row the index of its first word."""
    starts, ends, rows = words(data, offsets)
    return Rolling(LOWER[data]).ranges(starts, ends), rows


def shingles(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``width`` words of a row, and for each row the index of its first.

    A row with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(rows)
    each = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(each)])
    row = np.repeat(np.arange(len(counts)), each)
    at = np.arange(first[-1]) - first[row] + rows[row]
    out = np.zeros(len(at), np.uint64)
    length = np.minimum(counts, width)[row]
    for k in range(width):
        inside = k < length
        value = hashes[np.where(inside, at + k, 0)] if len(hashes) else out
        out = np.where(inside, (out + value) * np.uint64(BASE), out)
    return mix(out, seed=1), first


def arrow_rows(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()], list(columns))
