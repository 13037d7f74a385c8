"""The manifest against trees built level by level on lists."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from lakemart.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    witnesses, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k, leaves in enumerate(below):
            other = k ^ 1
            step = "=" if other >= len(nodes) else ("<" if k % 2 else ">") + nodes[other]
            for leaf in leaves:
                witnesses[leaf].append(step)
        nodes = [digest("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)]
        below = [sum(below[k:k + 2], []) for k in range(0, len(below), 2)]
    return nodes[0], witnesses


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 8, 11, 16])
def test_a_growing_tree_knows_every_witness(count):
    leaves, tree = [digest(str(k)) for k in range(count)], manifest.Tree()
    for leaf in leaves:
        tree.append(leaf)
    assert (tree.close(), tree.witnesses) == plain_tree(leaves)


def test_trees_over_many_blocks_match_plain_ones(spark):
    # groups of 1, 5, 16, 17 and 70 rows: one to four levels of blocks; a missing group, and an extra column of an added name
    sizes = {None: 5, "a": 70, "b": 1, "c": 16, "é": 17}
    rows = [(k, lang, digest(f"{lang} {k}"), "old") for lang, n in sizes.items() for k in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, root string").repartition(5)
    got = {(r.lang, r.doc_id): r for r in manifest.manifest(table, height=2).withColumn("folded", manifest.fold(F.col("leaf"), F.col("witness"))).collect()}
    trees = {lang: plain_tree([digest(f"{lang} {k}") for k in range(n)]) for lang, n in sizes.items()}
    root, heads = plain_tree([subroot for subroot, _ in trees.values()])
    assert len(got) == len(rows)
    for (lang, (subroot, witnesses)), head in zip(trees.items(), heads):
        for k, witness in enumerate(witnesses):
            row = got[lang, k]
            assert (row.subroot, row.root, row.folded, row.witness) == (subroot, root, root, witness + head)


def test_missing_values_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "x", None), (1, "x", "ä"), (1, "x", "ä")], "doc_id long, lang string, text string")
    leaves = table.withColumn("leaf", manifest.leaf_hash([F.col("doc_id"), F.col("text")]))
    rows = manifest.manifest(leaves).withColumn("folded", manifest.fold(F.col("leaf"), F.col("witness"))).collect()
    assert sorted(r.leaf for r in rows) == sorted([digest("--"), *[digest("1:12:ä")] * 2])
    assert {r.folded for r in rows} == {r.root for r in rows} and len({r.root for r in rows}) == 1
    assert manifest.manifest(leaves.where("false")).count() == 0
