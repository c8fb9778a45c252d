"""Exact top-k inner products in three phases with a uniform threshold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlens.llm.tables import written

def whole_vector(vector: Column, scale: int = 1024) -> Column:
    """Components as floor(scale * x); null if the vector or a component is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _blocks(rows: DataFrame, name: str, count: int) -> DataFrame:
    """Pack (id, v) rows into ``count`` numbered blocks of one vector length; ids ascend, each once with its least vector."""
    def pack(key: tuple, part: pa.Table) -> pa.Table:
        ids, v = part["id"].to_numpy(), part["v"].combine_chunks().flatten().to_numpy().reshape(len(part), -1)
        order = np.argsort(ids, kind="stable")
        if (np.diff(ids[order]) == 0).any():
            order = np.lexsort((*v.T[::-1], ids))
        order = order[np.append(True, np.diff(ids[order]) != 0)]
        kind = next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= v.min() and v.max() <= np.iinfo(t).max)
        return pa.table({name: [key[0].as_py()], "dim": pa.array([v.shape[1]], pa.int32()), f"{name}_ids": [ids[order].tobytes()],
                         f"{name}_values": [v[order].astype(kind).tobytes()]})

    return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).alias(name), F.size("v").alias("dim")).applyInArrow(
        pack, f"{name} long, dim int, {name}_ids binary, {name}_values binary")


def _matrix(ids: bytes, values: bytes, dim: int) -> tuple[np.ndarray, np.ndarray]:
    known = np.frombuffer(ids, np.int64)
    return known, np.frombuffer(values, f"i{len(values) // (len(known) * dim)}").reshape(-1, dim)


def _exact_type(q: np.ndarray, c: np.ndarray) -> type:
    """The fastest number type that is exact here: no sum of products exceeds the product of both vectors' lengths."""
    longest = [np.sqrt(np.square(x, dtype=np.float64).sum(axis=1).max(initial=1)) for x in (q, c)]
    return np.float32 if longest[0] * longest[1] < 2 ** 24 - 1 else np.float64 if longest[0] * longest[1] < 2 ** 52 else np.int64


def _best(at: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, at))
    order = order[np.arange(len(at)) - np.searchsorted(at[order], at[order]) < k]
    return at[order], ids[order], scores[order]


def search_block(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int, parts: int,
                 tile: tuple[int, int] = (128, 1024)) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """For some queries at a time, the k best candidates: (query ids, ids, scores, number of whole scores computed).

    Candidates come in ascending order of their ids, a tile at a time, so a later one must beat the cutoff to count.
    """
    kind = _exact_type(q, c)
    cuts = [s for s in np.array_split(np.arange(q.shape[1]), parts) if len(s)]
    c_lists = [np.ascontiguousarray(c[:, s].T, dtype=kind) for s in cuts]
    space = np.empty((len(cuts), tile[0] * tile[1]), kind)
    for start in range(0, len(q), tile[0]):
        mine = q_ids[start:start + tile[0]]
        q_lists = [q[start:start + tile[0], s].astype(kind) for s in cuts]
        best, computed = (np.zeros(0, np.int64),) * 3, 0
        cutoff = np.full(len(mine), -2 ** 62)
        for first in range(0, len(c), tile[1]):
            ids = c_ids[first:first + tile[1]]
            lists = space[:, :len(mine) * len(ids)].reshape(len(cuts), len(mine), len(ids))
            for out, a, b in zip(lists, q_lists, c_lists):
                np.matmul(a, b[:, first:first + tile[1]], out=out)
            if not first:
                # Phase one: whole scores of each list's best entries. The query itself may be one of them.
                most = min(k + 1, len(ids))
                top = np.concatenate([np.argpartition(-x, most - 1, axis=1)[:, :most] for x in lists], axis=1)
                at = np.unique(top + np.arange(len(mine))[:, None] * len(ids))
                at = at[mine[at // len(ids)] != ids[at % len(ids)]]
                scores = lists.reshape(len(cuts), -1)[:, at].sum(axis=0).astype(np.int64)
                cutoff = _cutoffs(*_best(at // len(ids), ids[at % len(ids)], scores, k), len(mine), k) - 1
            # Phase two: a score above the cutoff needs a part above the cutoff's share.
            at = np.flatnonzero(lists.max(axis=0) >= (-(-(cutoff + 1) // len(cuts))).astype(kind)[:, None])
            # Phase three: the whole scores of these entries.
            scores = sum(x.ravel()[at] for x in lists).astype(np.int64)
            computed += len(at)
            at, scores = (x[scores > cutoff[at // len(ids)]] for x in (at, scores))
            found = at // len(ids), ids[at % len(ids)], scores
            other = mine[found[0]] != found[1]
            if other.any():
                best = _best(*[np.concatenate((x, y[other])) for x, y in zip(best, found)], k)
            cutoff = _cutoffs(*best, len(mine), k)
        yield mine[best[0]], best[1], best[2], computed


def _cutoffs(at: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int, k: int) -> np.ndarray:
    """The k-th best score of each query; far below all scores if fewer are known."""
    cutoff = np.full(count, -2 ** 62)
    last = np.flatnonzero(np.arange(len(at)) - np.searchsorted(at, at) == k - 1)
    cutoff[at[last]] = scores[last]
    return cutoff


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, parts: int = 4, block: int = 131_072) -> DataFrame:
    """The k highest inner products of each query with all other vectors, ties to the smaller id.

    ``vectors`` has ``id`` (long) and ``v`` (array of long); rows with a null in either and vectors without
    components take no part, a repeated id counts once, with its least vector, and only vectors of one length are compared.

    Components are dealt into ``parts`` lists of partial scores. Phase one gathers
    each list's best k entries and their whole scores; the k-th best is a safe
    cutoff. In phase two, a vector that reaches the cutoff must reach cutoff / parts
    in some list, so only such entries are collected. Phase three adds up their parts
    and keeps those that reach the cutoff, which rises with every better score.

    Blocks of queries travel to large blocks of candidates, so no task holds more than one of each, and traffic stays at
    one copy of the queries for every ``block`` candidates.
    """
    rows = written(vectors.where(F.col("id").isNotNull() & (F.size("v") > 0)), "vectors")
    n, asked = rows.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    n, asked = max(1, -(-n // block)), max(1, -(-asked // max(1, block // 16)))
    queries = written(_blocks(rows.where(is_query), "query", asked), "query_blocks")
    # Merged, not broadcast: the join's tasks then share out the candidates.
    pairs = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))).join(
        _blocks(rows, "block", n).hint("merge"), ["block", "dim"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                sides = [x for name in ("query", "block") for x in _matrix(row[f"{name}_ids"], row[f"{name}_values"], row["dim"])]
                for found in search_block(*sides, k, parts):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found[:3]], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(find, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
