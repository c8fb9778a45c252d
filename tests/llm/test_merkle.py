"""Hash trees and proofs against a plain recursive version."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from learnlens.llm.merkle import fold, proof_digest, prove, record_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root and, per leaf, its siblings from the leaf up."""
    nodes, at, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = range(i // fanout * fanout, min(i // fanout * fanout + fanout, len(nodes)))
            siblings[leaf] += [nodes[j] for j in run if j != i]
        nodes = [sha("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
        at = [i // fanout for i in at]
    return nodes[0], siblings


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    """(id, leaf, subroot, root, digest of the proof) of (id, lang, leaf) rows."""
    names = sorted({r[1] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: sorted((r for r in rows if r[1] == n), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for n in names}
    found = {n: tree([r[2] for r in trees[n]], fanout) for n in names}
    root, upper = tree([found[n][0] for n in names], fanout)
    return [(r[0], r[2], found[n][0], root, sha("".join(below + up)))
            for n, up in zip(names, upper) for r, below in zip(trees[n], found[n][1])]


@pytest.mark.parametrize("fanout, height, sizes", [
    (2, 2, {"en": 37, "de": 4, None: 1, "": 5, "é": 16}), (3, 1, {"en": 29, "de": 3, "fr": 10}), (2, 3, {"en": 1}), (4, 1, {None: 17})])
def test_proofs_equal_a_recursive_tree(spark, fanout, height, sizes):
    rows = [(i if i % 9 else None, lang, sha(f"{lang} {i // 2}")) for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").withColumn("root", F.lit("clash"))
    found = prove(table, fanout=fanout, height=height).select(
        "row.doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")), fold(F.col("leaf"), F.col("proof")), "row.root")
    got = found.collect()
    assert sorted(map(repr, (tuple(r)[:5] for r in got))) == sorted(map(repr, expected(rows, fanout)))
    assert all(r[5] == r[3] and r[6] == "clash" for r in got)


def test_changed_leaf_does_not_verify(spark):
    rows = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), record_digest(F.col("id")).alias("leaf"))
    wrong = fold(F.sha2(F.lit("other"), 256), F.col("proof"))
    assert prove(rows, height=2).where(wrong == F.col("root")).count() == 0


def test_record_digest_marks_nulls_and_lengths(spark):
    row = spark.createDataFrame([(7, None, "é:", "")], "a long, b string, c string, d string")
    assert row.select(record_digest(*map(F.col, "abcd"))).first()[0] == sha("1:7-3:é:0:")


def test_no_rows_give_no_proofs(spark):
    assert prove(spark.createDataFrame([], "doc_id long, lang string, leaf string")).count() == 0
