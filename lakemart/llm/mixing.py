"""Mixing documents of several sources to target weights, by pivotal rounding.

Each document should be copied a fractional number of times. Pivotal rounding settles
two documents at a time: it moves words from one to the other, in either direction with
the probability that keeps both expectations, until one of them has a whole number of
copies. The words taken from a source so stay as they were, but for one document left at
the end, mostly a large one. It is rounded, and smaller documents make up for the difference.

Large documents are settled first, so that all others can make up for what these leave.
The others are paired within many small groups; what each leaves over goes up a tree of
groups until one group per source remains.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lakemart.llm.textbytes import mix
from lakemart.session import storage_root

GROUP = 2048
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most_copies: float) -> DataFrame:
    """Target words per source: columns ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size`` per document. Sources in code-point order, null
    last, take ``weights`` in turn and split ``share`` of all words by them. No source
    gets more than ``most_copies`` times its words; what it can't take goes to the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*map(F.lit, weights))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    full = F.lit(most_copies) * F.col("source_size")
    by_need = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    # Sources that fill up first come first: one is full if an equal split of the rest by weight would exceed it.
    rest = F.col("all") - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    level = rest / (F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    return (totals.withColumn("weight", F.element_at(cycle, (turn % len(weights) + 1).cast("int"))).withColumn("full", full)
            .withColumn("all", F.lit(share) * F.sum("source_size").over(Window.partitionBy()))
            .withColumn("weights", F.sum("weight").over(Window.partitionBy()))
            .withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < F.col("full"))
            .withColumn("settled", F.max(F.when(F.col("open"), F.col("level"))).over(Window.partitionBy()))
            .select("source", "source_size",
                    F.when(F.col("open"), F.least("full", F.col("settled") * F.col("weight"))).otherwise(F.col("full")).alias("target")))


def round_pairs(copies: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Settle all documents but one, keeping the sum of ``copies * sizes``."""
    copies, a = copies.copy(), None
    for b in np.flatnonzero(copies % 1):
        if a is not None:
            low_a, low_b = math.floor(copies[a]), math.floor(copies[b])
            to_a = min((low_a + 1 - copies[a]) * sizes[a], (copies[b] - low_b) * sizes[b])
            to_b = min((copies[a] - low_a) * sizes[a], (low_b + 1 - copies[b]) * sizes[b])
            moved = to_a if draws[b] * (to_a + to_b) < to_b else -to_b
            for k, words in ((a, moved), (b, -moved)):
                copies[k] += words / sizes[k]
                if abs(copies[k] - round(copies[k])) * sizes[k] < 1e-6:
                    copies[k] = round(copies[k])
        a = b if copies[b] % 1 else a if a is not None and copies[a] % 1 else None
    return copies


def round_all(copies: np.ndarray, sizes: np.ndarray, draws: np.ndarray, most: int) -> np.ndarray:
    """Settle all documents. What the last one leaves is made up for by the others, larger ones first."""
    whole = round_pairs(copies, sizes, draws)
    whole = np.floor(whole) + (draws < whole % 1)
    missing = float(copies @ sizes - whole @ sizes)
    for k in np.argsort(-sizes, kind="stable"):
        step = math.copysign(1, missing)
        if 0 <= whole[k] + step <= most and abs(missing - step * sizes[k]) < abs(missing):
            whole[k] += step
            missing -= step * sizes[k]
    return whole


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most_copies: int = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id``, ``source``, ``size`` (words), ``source_size``, ``target`` and
    ``copies``, a whole number from 0 to ``most_copies``. See ``source_targets`` for the
    targets. Texts without words have size 0 and no copies. A null source is a source of
    its own. Rows that repeat an id are documents of their own. The result depends on the
    rows and ``seed`` only.
    """
    storage_root(documents.sparkSession)
    sizes = documents.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).cast("string").alias("source"),
                             F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, share, most_copies).checkpoint()
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    wanted = sizes.alias("s").join(targets.alias("t"), same).select("id", "s.source", "size", "source_size", "target")

    def settle(last: bool) -> Callable[[pa.Table], pa.Table]:
        def run(rows: pa.Table) -> pa.Table:
            ids = rows["id"].fill_null(0).to_numpy()
            order = np.lexsort((ids, -rows["size"].to_numpy()))  # like sizes meet
            rows = rows.take(order)
            draws = mix(ids[order].view(np.uint64) + np.arange(len(ids), dtype=np.uint64), seed=9 + seed) / 2.0**64
            copies, words = rows["copies"].to_numpy(), rows["size"].to_numpy()
            copies = round_all(copies, words, draws, most_copies) if last else round_pairs(copies, words, draws)
            return rows.select(["id", "source", "size"]).append_column("copies", pa.array(copies))
        return run

    schema = "id long, source string, size long, copies double"
    # A source has fewer than GROUP documents that hold more than one GROUP-th of its words.
    large = F.col("size") * GROUP > F.col("source_size")
    settled = (wanted.where(large).withColumn("copies", F.col("target") / F.col("source_size"))
               .groupBy("source").applyInArrow(settle(last=True), schema).checkpoint())
    taken = settled.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("large"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    rest = F.greatest(F.lit(0.0), F.col("target") - F.coalesce("taken", F.lit(0.0))) / (F.col("source_size") - F.coalesce("large", F.lit(0)))
    left = wanted.where(~large).join(taken, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "id", "source", "size", F.when(F.col("size") > 0, F.least(F.lit(float(most_copies)), rest)).otherwise(0.0).alias("copies"))
    groups = max(1, math.ceil(sizes.count() / GROUP))
    while True:
        place = F.pmod(F.xxhash64("id", "size", F.lit(seed)), F.lit(groups))
        step = (left.withColumn("place", place).groupBy("source", "place")
                .applyInArrow(settle(last=groups == 1), schema).checkpoint())
        whole = F.col("copies") == F.floor("copies")
        settled, left = settled.union(step.where(whole)), step.where(~whole)
        if groups == 1:
            break
        groups = math.ceil(groups / GROUP)
    return (settled.alias("s").join(targets.alias("t"), same)
            .select("id", "s.source", "size", "source_size", "target", F.col("copies").cast("long").alias("copies")))
