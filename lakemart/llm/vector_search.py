"""The exact nearest vectors by inner product, found by narrowing down score histograms.

Every query is scored against every vector, block against block. Scores are not kept. A
first pass counts them in a coarse histogram per query; the counts of all blocks together
tell which bin holds the k-th highest score. Where more than a few vectors lie at or above
that bin, the next pass counts within it, down to single scores. The last pass returns the
vectors that reach the bound found, of which few are left to be ranked.

A block counts its bins from the top and stops after the one that holds its own k-th
score, since the k-th score of all can't be lower.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from lakemart.llm.textbytes import arrow_rows
from lakemart.session import storage_root

BLOCK = 1 << 14       # vectors of a block
TOGETHER = 1 << 8     # queries scored at once
BIN_BITS = 8
SLACK = 8             # a bound is fine enough when at most so many times k vectors reach it


def whole_numbers(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def matrix(vectors: pa.ChunkedArray, width: int, kind: type) -> np.ndarray:
    """One row per vector, filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), kind)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def scores(queries: pa.Table, vectors: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Inner products of a few queries at a time with all vectors; the least long for a query itself."""
    sides = [table["vector"].combine_chunks() for table in (queries, vectors)]
    width = max(int(np.diff(side.offsets.to_numpy()).max()) for side in sides)
    largest = math.prod(int(np.abs(side.flatten().to_numpy().astype(np.int64)).max(initial=0)) for side in sides) * width
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64  # exact in any case
    a, b = (matrix(table["vector"], width, kind) for table in (queries, vectors))
    asked, ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
    for start in range(0, len(a), TOGETHER):
        part = slice(start, min(start + TOGETHER, len(a)))
        found = (a[part] @ b.T).astype(np.int64)
        found[asked[part, None] == ids] = np.iinfo(np.int64).min
        yield part, found


def count_scores(queries: pa.Table, vectors: pa.Table, k: int) -> pa.RecordBatch:
    """The highest bins of every query that together hold its ``k`` best scores in this block."""
    ids, lows, shifts = (queries[name].to_numpy() for name in ("id", "low", "shift"))
    out, bins = [], 1 << BIN_BITS
    for part, found in scores(queries, vectors):
        low = lows[part, None]
        place = np.where(found < low, -1, np.minimum((np.maximum(found, low) - low) >> shifts[part, None], bins - 1))
        keys = place + 1 + np.arange(len(place))[:, None] * (bins + 1)
        counts = np.bincount(keys.ravel(), minlength=len(place) * (bins + 1)).reshape(len(place), -1)[:, :0:-1]
        before = np.cumsum(counts, 1) - counts
        row, column = np.nonzero((counts > 0) & (before < k))
        out.append((ids[part][row], bins - 1 - column, counts[row, column]))
    id_, bin_, n = map(np.concatenate, zip(*out))
    return arrow_rows(id=id_, bin=bin_, n=n)


def best_of_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.RecordBatch:
    """The ``k`` best vectors of this block that reach a query's bound, ties to smaller ids."""
    vectors = vectors.sort_by("id")
    asked, lows, ids, out = queries["id"].to_numpy(), queries["low"].to_numpy(), vectors["id"].to_numpy(), []
    for part, found in scores(queries, vectors):
        row, column = np.nonzero(found >= lows[part, None])
        order = np.lexsort((-found[row, column], row))  # stable: equal scores stay in the order of ids
        row, column = row[order], column[order]
        first = np.searchsorted(row, row)
        kept = np.arange(len(row)) - first < k
        out.append((asked[part][row[kept]], ids[column[kept]], found[row[kept], column[kept]]))
    query, id_, score = map(np.concatenate, zip(*out))
    return arrow_rows(query=query, id=id_, score=score)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
                id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row where ``is_query`` holds.

    Components count as whole numbers (see ``whole_numbers``), so scores are exact; they must
    fit a long. Returns ``query``, ``rank`` from 1, ``id`` and ``score``; equal scores are
    ranked by id. A query never finds rows of its own id. With fewer other rows it gets them
    all.

    Rows without an id, or whose vector is null or holds a null or non-finite component, take
    no part. Vectors of unequal length are compared over the components both have. Of
    query rows that repeat an id, the one with the greatest vector asks; other rows that
    repeat an id are each found.
    """
    storage_root(vectors.sparkSession)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), whole_numbers(F.col(vector_column), scale).alias("vector"),
                            is_query.alias("asks")).where("id IS NOT NULL AND vector IS NOT NULL") \
        .withColumns({"norm": F.sqrt(squares), "part": F.rand(0)}).checkpoint()
    size = usable.agg(F.count("*").alias("rows"), F.max("norm").alias("norm"), F.count_if("asks").alias("queries")).first()
    parts, blocks = max(1, math.ceil(size["rows"] / BLOCK)), max(1, math.ceil(size["queries"] / BLOCK))
    found_by = usable.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                             F.floor(F.col("part") * parts).cast("int").alias("part"), "id", "vector")

    def search(queries: DataFrame, find, schema: str) -> DataFrame:
        """``find`` over every block of queries and every part of the vectors."""
        asking = queries.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                                F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "id", "vector", "low", "shift")

        def one(asked: pa.Table, others: pa.Table) -> pa.Table:
            if not len(asked) or not len(others):
                return pa.table({name: pa.array([], pa.int64()) for name in schema.replace(" long", "").split(", ")})
            return pa.Table.from_batches([find(asked, others, k)])

        return asking.groupBy("block", "part").cogroup(found_by.groupBy("block", "part")).applyInArrow(one, schema)

    bound = F.ceil(F.col("norm") * (size["norm"] or 0.0)) + 1  # no score is larger
    bits = F.greatest(F.lit(0), F.ceil(F.log2(2.0 * bound + 1)).cast("int") - BIN_BITS)
    queries = usable.where("asks").groupBy("id").agg(F.max("vector").alias("vector"), F.max_by("norm", "vector").alias("norm")) \
        .select("id", "vector", (-bound).cast("long").alias("low"), bits.alias("shift"), F.lit(False).alias("settled")).checkpoint()
    from_top = Window.partitionBy("id").orderBy(F.desc("bin"))
    while not (open_queries := queries.where("NOT settled")).isEmpty():
        counts = search(open_queries, count_scores, "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        # The highest bin with which at least k vectors are counted; without one, all vectors are wanted.
        kth = (counts.withColumn("reached", F.sum("n").over(from_top)).where(F.col("reached") >= k)
               .groupBy("id").agg(F.max(F.struct("bin", "reached")).alias("kth")))
        narrowed = open_queries.join(kth, "id", "left").select(
            "id", "vector", (F.col("low") + F.coalesce(F.expr("shiftleft(kth.bin, shift)"), F.lit(0))).alias("low"),
            F.greatest(F.lit(0), F.col("shift") - BIN_BITS).alias("shift"),
            (F.col("kth").isNull() | (F.col("shift") == 0) | (F.col("kth.reached") <= SLACK * k)).alias("settled"))
        queries = queries.where("settled").union(narrowed).checkpoint()

    best = search(queries, best_of_block, "query long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return best.select("query", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
