"""A Merkle manifest: one hash that commits to a whole table, and a short proof for every row.

Every tree pairs neighbours, level by level; a last node without a neighbour is hashed by
itself. The rows of each group form a tree, and the roots of these trees form another.

A tree grows by appending. Subtrees that are complete but have no neighbour yet stay open;
every node below them holds the part of its witness known so far. When two open subtrees of
one height meet, they become one, and each root extends the witnesses below the other. Rows
are dealt to aligned blocks of ``2 ** HEIGHT`` neighbours, each grown by one task. A block's root
has the height that it would have in the whole tree, so the roots are appended in the same
way, and what they learn extends the witnesses of their blocks.

A witness is a list of steps from a leaf to the root: ``<`` or ``>`` and the hash of the
neighbour to the left or right, or ``=`` where there is none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from lakemart.llm.numbering import numbered

HEIGHT = 13


def leaf_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: per value its length in bytes, a colon and its text, or ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to; null if either is."""
    other = lambda step: F.substring(step, 2, 64)
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(
        F.when(F.startswith(step, F.lit("<")), F.concat(other(step), node)).otherwise(F.concat(node, other(step))), 256))


class Tree:
    """A tree that grows leaf by leaf, with a witness for each leaf."""

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        self.open: list[tuple[int, int, str]] = []  # height, first leaf and root of every open subtree

    def append(self, leaf: str) -> None:
        self.open.append((0, len(self.witnesses), leaf))
        self.witnesses.append([])
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            self._join()

    def close(self, height: int = 0) -> str:
        """The root once no more leaves come, at ``height`` or above."""
        while len(self.open) > 1 or self.open[-1][0] < height:
            if len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
                self._join()
                continue
            own, first, root = self.open.pop()
            self._extend(first, len(self.witnesses), "=")
            self.open.append((own + 1, first, hashlib.sha256(root.encode()).hexdigest()))
        return self.open[0][2]

    def _join(self) -> None:
        height, middle, right = self.open.pop()
        _, first, left = self.open.pop()
        self._extend(first, middle, ">" + right)
        self._extend(middle, len(self.witnesses), "<" + left)
        self.open.append((height + 1, first, hashlib.sha256((left + right).encode()).hexdigest()))

    def _extend(self, first: int, last: int, step: str) -> None:
        for witness in self.witnesses[first:last]:
            witness.append(step)


def _grown(rows: pa.Table, height: int) -> tuple[pa.Table, Tree, str]:
    """The rows of one block in order, and their tree. Only the one block of a small tree stops below its full height."""
    rows, tree = rows.sort_by("position"), Tree()
    for node in rows["node"].to_pylist():
        tree.append(node)
    return rows, tree, tree.close(height if rows["total"][0].as_py() > 1 << height else 0)


def _roots(nodes: DataFrame, height: int) -> DataFrame:
    """The root of every block, to be appended to the next tree up."""
    def grow(rows: pa.Table) -> pa.Table:
        rows, _, root = _grown(rows, height)
        above = {"position": rows["position"][0].as_py() >> height, "total": -(-rows["total"][0].as_py() >> height), "node": root}
        return pa.table({"tree": rows["tree"][:1], **{name: [value] for name, value in above.items()}})

    return nodes.select("tree", "position", "total", "node").groupBy("tree", F.shiftright("position", height)) \
        .applyInArrow(grow, f"tree {nodes.schema['tree'].dataType.simpleString()}, position long, total long, node string")


def _witnessed(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``nodes`` with whole witnesses, and with all else that ``above`` says about their blocks."""
    said = [f for f in above.schema.fields if f.name not in ("tree", "position", "total", "node", "witness")]

    def extend(rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows, tree, _ = _grown(rows, height)
        for f in said:
            rows = rows.append_column(f.name, pa.array(upper[f.name].to_pylist() * len(rows), upper[f.name].type))
        rest = upper["witness"][0].as_py()
        return rows.append_column("witness", pa.array([own + rest for own in tree.witnesses], pa.list_(pa.string())))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*nodes.schema.fields, *said])
    return nodes.groupBy("tree", F.shiftright("position", height)).cogroup(above.groupBy("tree", "position")) \
        .applyInArrow(extend, f"{schema}, witness array<string>")


def _levels(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, those of the blocks of these, and so on to the roots of the trees."""
    levels, largest = [nodes], nodes.agg(F.max("total")).first()[0] or 0
    while len(levels) == 1 or largest > 1:
        levels.append(_roots(levels[-1], height).checkpoint())
        largest = -(-largest >> height)
    return levels


def _down(levels: list[DataFrame], known: DataFrame, height: int) -> DataFrame:
    for level in reversed(levels):
        known = _witnessed(level, known, height)
    return known


def manifest(leaves: DataFrame, order_column: str = "doc_id", group_column: str = "lang", height: int = HEIGHT) -> DataFrame:
    """``leaves`` with the ``subroot`` of their group, the ``root`` of all and their ``witness``.

    ``leaves`` has a ``leaf`` hash (see ``leaf_hash``) beside other columns; columns named like
    the three added ones are replaced. A group's leaves are in the order of ``order_column``,
    equal ones by their hash, nulls first. Groups are in the order of ``group_column``, a null
    group first. A group of one leaf has it as its subroot. An empty table stays empty.
    A task grows blocks of ``2 ** height`` leaves; the result is the same for any.
    """
    named = leaves.select(F.struct(*leaves.columns).alias("row"), F.col(group_column).alias("tree"), F.col("leaf").alias("node"))
    *groups, subroots = _levels(numbered(named, [F.col(f"row.{order_column}").asc_nulls_first(), F.col("node").asc()], within="tree")
                                .checkpoint(), height)
    heads = numbered(subroots.select("tree", "node"), [F.col("tree").asc_nulls_first()]) \
        .select(F.lit(0).alias("tree"), "position", "total", "node", F.col("tree").alias("group"))
    *tops, top = _levels(heads.checkpoint(), height)
    known = _down(tops, top.select("tree", "position", F.col("node").alias("root"), F.array().cast("array<string>").alias("witness")), height)
    known = known.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"),
                         F.col("node").alias("subroot"), "root", "witness").checkpoint()
    added = ["subroot", "root", "witness"]
    return _down(groups, known, height).select(*[F.col(f"row.{c}").alias(c) for c in leaves.columns if c not in added], *added)
