"""Exact deduplication by recipes: the ordered identifiers of a text's content-defined chunks."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.llm.tables import join_groups, written

_BLANKS = b" \t\n\x0b\x0c\r"
# A random-looking number for each byte value, by a multiplicative rule.
_GEAR = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
_PIECE = 1 << 22


def normalised(text: str | None) -> bytes:
    """The text's bytes without blanks, tabs and line ends; empty for null."""
    return (text or "").encode().translate(None, _BLANKS)


def split_chunks(data: bytes, mean: int = 2048) -> list[bytes]:
    """Cut where a hash of the last eight bytes meets a pattern, about every ``mean`` bytes.

    Equal passages are cut alike wherever they stand. Pieces of four million bytes bound the memory and the longest chunk.
    """
    out = []
    for start in range(0, len(data), _PIECE):
        part = data[start:start + _PIECE]
        h = _GEAR[np.frombuffer(part, dtype=np.uint8)]
        for k in (1, 2, 4):
            h[k:] = h[k:] + (h[:-k] << np.uint32(k))
        cuts = [0, *(np.flatnonzero(h >> np.uint32(8) & np.uint32(mean - 1) == 0) + 1).tolist(), len(part)]
        out += [part[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]
    return out


def chunk_store(docs: DataFrame, text: str, seed: int) -> DataFrame:
    """Every different chunk of all texts once, with its identifier (``chunk_id``, ``chunk``).

    Copies fall away before the shuffle, first in each batch and then in each task.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                found = list({c for t in set(batch[text].iloc[start:start + 1000]) for c in split_chunks(normalised(t))})
                yield pd.DataFrame({"chunk_id": [xxhash.xxh3_128_digest(c, seed) for c in found], "chunk": found})

    return docs.select(text).mapInPandas(run, "chunk_id binary, chunk binary").distinct()


def verified_seed(docs: DataFrame, text: str) -> int:
    """A hash seed under which no two different chunks of these texts share an identifier."""
    for seed in itertools.count():
        shared = chunk_store(docs, text, seed).groupBy("chunk_id").count().where("count > 1")
        if shared.isEmpty():
            return seed


def recipes(docs: DataFrame, key: str, text: str, seed: int) -> DataFrame:
    """Per row: key, code points of the text, SHA-256 of its normalised bytes, and its chunk identifiers in order."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for k, t in zip(batch[key], batch[text]):
                data = normalised(t)
                rows.append((k, len(t or ""), hashlib.sha256(data).hexdigest(),
                             b"".join(xxhash.xxh3_128_digest(c, seed) for c in split_chunks(data))))
            yield pd.DataFrame(rows, columns=[key, "n_points", "text_sha256", "recipe"]).astype({key: "Int64"})

    return docs.select(F.col(key).cast("long").alias(key), text).mapInPandas(
        run, f"{key} long, n_points long, text_sha256 string, recipe binary")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which row stands for each group of texts that are equal but for white space.

    The row with the most code points stays, then the smallest key. Chunks are
    deduplicated first, which proves that their identifiers tell them apart; after that only the
    short recipes move. Null counts as an empty text; rows that repeat a key count as one
    document when kept or dropped. Returns ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    made = written(recipes(docs, key, text, verified_seed(docs, text)), "recipes")
    first = F.min(F.struct((-F.col("n_points")).alias("n"), F.col(key).alias("key"))).alias("first")
    groups = written(made.groupBy("recipe").agg(first, F.count(F.lit(1)).alias("group_size")).select(
        "recipe", F.col("first.key").alias("keep_id"), "group_size"), "recipe_groups")
    return join_groups(made, groups, "recipe", "group_size", key).select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
