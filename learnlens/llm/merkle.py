"""A hash tree over the rows of a dataset, with a proof for every row.

Rows are cut into aligned blocks of consecutive leaves. Each block hashes its own
small tree. Then blocks exchange roots in rounds, as in a butterfly network: in round
r, the blocks whose numbers differ in digit r alone (to the base ``fanout``) meet, and
each of them hashes their common parent. After the last round every block has the root
and all upper levels of its rows' proofs, so nothing is sent back down the tree.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlens.llm.tables import written

PROOF = "array<struct<left: string, right: string>>"
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def record_digest(*values: Column) -> Column:
    """Hex SHA-256 of values, each written as its byte count, a colon and its text, or ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.left, step.right)), ""), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, a row's number within its ``tree``, and ``size``, the tree's number of rows.

    Rows are sorted over all tasks by value ranges, so one tree may hold most of them.
    """
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    keys = ["tree", *order]
    rows = written(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("part"), place.alias("at")), "ordered_leaves")
    runs = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    runs = runs.select("tree", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                       F.sum("n").over(whole).alias("size"))
    return rows.join(runs, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _levels(nodes: list[str], fanout: int, height: int | None) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over some nodes and, per level, what stands left and right of each node in its run.

    Stops after ``height`` levels or, if None, at a single node.
    """
    levels = []
    while len(levels) < height if height is not None else len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        levels.append([("".join(run[:j]), "".join(run[j + 1:])) for run in runs for j in range(len(run))])
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes[0], levels


def _exchange(nodes: DataFrame, fanout: int) -> DataFrame:
    """Each block's root (``node``) and path, after as many rounds as the largest tree needs.

    ``nodes``: tree, block, blocks (their number in the tree), node. Empty blocks fill up
    every tree to a power of ``fanout``, so that all groups that meet are small and none lacks a partner.
    """
    powers = [fanout ** i for i in range(63) if fanout ** i < 1 << 62]
    full = F.array_min(F.filter(F.array(*map(F.lit, powers)), lambda p: p >= F.col("blocks")))
    most = nodes.agg(F.max("blocks")).first()[0] or 1
    nodes = nodes.withColumn("at", F.explode(F.sequence("block", full - 1, "blocks"))).select(
        "tree", "blocks", "at", F.when(F.col("at") == F.col("block"), F.col("node")).alias("node"),
        F.array().cast(PROOF).alias("path"))
    for step in (p for p in powers if p < most):
        digit = F.floor(F.col("at") / step) % fanout
        met = nodes.groupBy("tree", "blocks", (F.col("at") - digit * step).alias("mates")).agg(
            F.array_sort(F.collect_list(F.struct("at", "node", "path"))).alias("all"))
        met = met.select("tree", "blocks", "all", F.explode("all").alias("own"))

        def beside(test):
            return F.array_join(F.transform(F.filter("all", test), lambda m: m.node), "")

        taken = F.struct(beside(lambda m: m.at < F.col("own.at")).alias("left"), beside(lambda m: m.at > F.col("own.at")).alias("right"))
        # Smaller trees are done already; a part of a tree without any row has no digest.
        grows = (F.col("blocks") > step) & F.exists("all", lambda m: m.node.isNotNull())
        nodes = met.select("tree", "blocks", F.col("own.at").alias("at"),
                           F.when(grows, F.sha2(beside(lambda m: F.lit(True)), 256)).otherwise(F.col("own.node")).alias("node"),
                           F.when(grows, F.concat("own.path", F.array(taken))).otherwise(F.col("own.path")).alias("path"))
    return nodes.where("at < blocks").withColumnRenamed("at", "block")


def prove(rows: DataFrame, leaf: str = "leaf", tree: str = "lang", order: str = "doc_id", fanout: int = 2,
          height: int = 13) -> DataFrame:
    """Hash all rows into one root and give each row its proof.

    ``leaf`` names a column with each row's hex digest. Leaves with the same value of ``tree``
    stand in ascending ``order``; while there are several nodes, every ``fanout`` consecutive ones become one,
    the last of them also if fewer are left. The roots of the trees, null first, then in order of their
    names' bytes, are joined likewise. A block has ``fanout ** height`` leaves.

    Returns ``row`` (a struct of all columns of ``rows``, so any names are fine; pass small columns,
    not texts), ``leaf``, ``subroot``, ``root`` and ``proof``, the siblings level by level. Null orders
    come first and equal ones follow their digests; equal rows have one leaf each. No rows give no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = written(rows.select(name.alias("tree"), F.col(order).alias("rank"), F.col(leaf).alias("leaf"),
                                 F.monotonically_increasing_id().alias("line"), F.struct("*").alias("row")), "leaves")
    block = fanout ** height
    leaves = written(_placed(leaves, ["rank", "leaf", "line"]).select(
        "tree", F.floor(F.col("place") / block).alias("block"), F.ceil(F.col("size") / block).alias("blocks"),
        (F.col("place") % block).alias("place"), "leaf", "row"), "placed_leaves")

    def grown(part: pa.Table) -> tuple[pa.Table, str, list]:
        part = part.sort_by("place")
        return part, *_levels(part["leaf"].to_pylist(), fanout, height if part["blocks"][0].as_py() > 1 else None)

    def block_root(part: pa.Table) -> pa.Table:
        return part.select(["tree", "block", "blocks"]).slice(0, 1).append_column("node", pa.array([grown(part)[1]]))

    nodes = leaves.drop("row").groupBy("tree", "block").applyInArrow(
        block_root, "tree string, block long, blocks long, node string")
    nodes = written(_exchange(written(nodes, "block_roots"), fanout), "tree_paths")
    tops = nodes.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    tops = written(_placed(tops, ["name"]), "tree_roots")
    names = tops.select("name", F.col("place").alias("block"))
    tops = _exchange(tops.select("tree", F.col("place").alias("block"), F.col("size").alias("blocks"), "node"), fanout)
    tops = tops.join(names, "block").select(F.col("name").alias("tree"), F.col("node").alias("root"), F.col("path").alias("top"))
    paths = nodes.join(tops, "tree").select("tree", "block", F.col("node").alias("subroot"), "root", F.concat("path", "top").alias("path"))

    def proofs(part: pa.Table, path: pa.Table) -> pa.Table:
        part, _, levels = grown(part)
        upper = [[(s["left"], s["right"])] for s in path["path"][0].as_py()]
        # All steps of the block once, and for each leaf the numbers of its own steps.
        steps = [s for level in levels + upper for s in level]
        first = np.cumsum([0, *map(len, levels + upper)])[:-1]
        powers = np.array([fanout ** i for i in range(len(levels))] + [block] * len(upper), dtype=np.int64)
        own = first + np.arange(len(part))[:, None] // powers
        steps = pa.StructArray.from_arrays([pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)], fields=list(_STEP))
        proof = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * own.shape[1], pa.int32()), steps.take(pa.array(own.ravel())))
        same = pa.array(np.zeros(len(part), dtype=np.int64))
        return pa.table({"row": part["row"], "leaf": part["leaf"], "subroot": path["subroot"].take(same),
                         "root": path["root"].take(same), "proof": proof})

    fields = leaves.schema["row"].dataType.simpleString()
    return leaves.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInArrow(
        proofs, f"row {fields}, leaf string, subroot string, root string, proof {PROOF}")
