"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlens.llm.components import connected_components
from learnlens.llm.tables import join_groups, written

_PIECE = 100_000


def fingerprint(text: str | None, size: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of a text's shingles of ``size`` words, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(size, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1].tolist()
    ends, digest = ends[size - 1:].tolist(), xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _PIECE):
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[at:at + _PIECE], ends[at:at + _PIECE])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprint(text: Column, size: int = 4) -> Column:
    """The fingerprint of each whole text as a long with the same bits."""
    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.array([fingerprint(t, size) for t in batch], dtype=np.uint64).view(np.int64))

    return run(text)


def segments(count: int) -> list[tuple[int, int]]:
    """First bit and width of ``count`` nearly equal segments of 64 bits."""
    cuts = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _mask(first: int, width: int) -> int:
    return ((1 << width) - 1) << first


def chain_masks(max_bits: int) -> list[int]:
    """Bits that a pair surely shares at the start of some chain, two masks for each segment.

    With one segment more than ``max_bits``, the segments lie on a ring, and a pair within
    the distance has a place from where every chain of n segments differs in at most n - 1 bits.
    So the first segment is equal, and the second differs in one bit at most, which leaves one of its halves equal.
    """
    ring = segments(max_bits + 1)
    out = []
    for i, (first, width) in enumerate(ring):
        nxt, wide = ring[(i + 1) % len(ring)]
        half = wide // 2
        out += [_mask(first, width) | _mask(nxt, half), _mask(first, width) | _mask(nxt + half, wide - half)]
    return out


def _within(x: np.ndarray, chain: np.ndarray, max_bits: int) -> np.ndarray:
    """Which differences keep every longer chain's budget from a start segment, and then the whole distance."""
    ring = segments(max_bits + 1)
    ok = np.ones(x.shape, dtype=bool)
    for length in range(2, min(4, max_bits + 1)):
        masks = np.array([sum(_mask(*ring[(i + j) % len(ring)]) for j in range(length)) for i in range(len(ring))], dtype=np.uint64)
        ok &= np.bitwise_count(x & masks[chain]) < length
    ok[ok] = np.bitwise_count(x[ok]) <= max_bits
    return ok


def _small(sizes: np.ndarray, prints: np.ndarray, chain: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs, as positions, of many small buckets that lie one after another."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    later = ends - np.arange(len(prints)) - 1
    a = np.repeat(np.arange(len(prints)), later)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later)
    ok = _within(prints[a] ^ prints[b], np.repeat(chain, sizes)[a], max_bits)
    return a[ok], b[ok]


def _large(prints: np.ndarray, chain: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that span the connected parts of one large bucket, at most one for each member."""
    open_, found = np.ones(len(prints), dtype=bool), [(np.zeros(0, int), np.zeros(0, int))]
    while open_.any():
        front = np.array([np.argmax(open_)])
        open_[front] = False
        while len(front):
            rest = np.flatnonzero(open_)
            near = _within(prints[front[:64], None] ^ prints[rest], np.array(chain), max_bits)
            new = near.any(axis=0)
            found.append((front[near.argmax(axis=0)[new]], rest[new]))
            open_[rest[new]] = False
            front = np.concatenate((front[64:], rest[new]))
    return tuple(np.concatenate(x) for x in zip(*found))


def similar_fingerprints(prints: DataFrame, max_bits: int = 4, block: int = 1024) -> DataFrame:
    """Links between fingerprints at ``max_bits`` or fewer differing bits, enough to span every group.

    ``prints`` has distinct ``bits`` (long) and a number ``node`` for each. Fingerprints
    meet in buckets of equal chain starts. A bucket beyond ``block`` members is dealt into
    blocks that meet pairwise, so a task holds two blocks at a time, and a bucket
    gives at most one link for each member and meeting. Returns pairs of nodes (``a``, ``b``).
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in chain_masks(max_bits)]
    keys = F.array(*[F.struct(F.lit(i).alias("chain"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)])
    rows = prints.select("bits", "node", F.explode(keys).alias("k")).select("bits", "node", "k.*")
    sizes = rows.groupBy("chain", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block)
    mine = F.pmod(F.xxhash64("bits"), blocks)
    rows = rows.join(sizes, ["chain", "key"]).select("chain", "key", "bits", "node", mine.alias("mine"), F.explode(
        F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    meetings = rows.groupBy("chain", "key", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y")).agg(
        F.collect_list("bits").alias("bits"), F.collect_list("node").alias("nodes"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["bits"].map(len).to_numpy()
            few = size <= 8
            out = []
            if few.any():
                part = batch[few]
                bits, nodes = np.concatenate(list(part["bits"])), np.concatenate(list(part["nodes"]))
                a, b = _small(size[few], bits.astype(np.int64).view(np.uint64), part["chain"].to_numpy() // 2, max_bits)
                out.append((nodes[a], nodes[b]))
            for row in batch[~few].itertuples():
                a, b = _large(np.asarray(row.bits, dtype=np.int64).view(np.uint64), row.chain // 2, max_bits)
                out.append((row.nodes[a], row.nodes[b]))
            yield pd.DataFrame({"a": np.concatenate([x[0] for x in out]), "b": np.concatenate([x[1] for x in out])})

    return meetings.select("chain", "bits", "nodes").mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document with its fingerprint and the smallest key it reaches over links between near fingerprints.

    Texts without words, null ones included, have fingerprint zero and link like any
    other. Rows with a null key have a fingerprint but only join the component of others.
    Returns ``key``, ``bits`` (long) and ``component_id``.
    """
    prints = written(docs.select(F.col(key), with_fingerprint(F.col(text), size).alias("bits")), "fingerprints")
    same = written(prints.groupBy("bits").agg(F.min(key).alias("node"), F.count(F.lit(1)).alias("rows")), "equal_fingerprints")
    groups = connected_components(similar_fingerprints(same.where("node is not null").select("bits", "node"), max_bits))
    placed = written(same.join(groups, "node", "left").select(
        "bits", "rows", F.coalesce("component", "node").alias("component_id")), "near_fingerprints")
    return join_groups(prints, placed, "bits", "rows", key).drop("rows")
