"""Which tokens of two tokenizers cover the same bytes of a text.

Tokens of both tokenizers are byte ranges. Every token points to the token that overlaps
it and ends farthest to the right; following these pointers, twice as far in each round,
all tokens between two common boundaries arrive at the same last token, which labels
their group. All texts of a part of the corpus are labelled together.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.llm.byte_pairs import tokenizer_file
from learnlens.llm.tables import written

# The byte-level tokenizer's way to cut a text before merging, fixed by its vocabulary's format.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RESULT = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "n_best": "long", "count_sum": "long",
           "groups_sha256": "string"}


class Tokens(NamedTuple):
    """Token ids of several texts in a row, the byte at which each token ends, and each text's number of tokens."""

    ids: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class TokenizerPair:
    """A byte-level tokenizer (A) and a sentence-piece one (B), and the bytes of their tokens."""

    def __init__(self, ranks: str, pieces: str):
        import sentencepiece
        import tiktoken

        with open(ranks, "rb") as f:
            known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.a = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=known, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a_bytes = [b""] * (1 + max(known.values()))
        for token, rank in known.items():
            self.a_bytes[rank] = token
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in known]) for known in (self.a_bytes, self.b_bytes))


    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Both tokenizers' ids of every text, 2 bytes each; none if the text is empty or a tokenizer changes its characters."""
        out = []
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            whole = (" " + text).encode() if text else b""
            a = array("H", self.a.encode_ordinary(" " + text) if text else [])
            same = b"".join(map(self.b_bytes.__getitem__, b)) == whole and int(self.a_sizes[a].sum()) == len(whole)
            out.append((a.tobytes(), array("H", b).tobytes()) if same else (b"", b""))
        return out


@functools.cache
def tokenizer_pair(ranks: str, pieces: str) -> TokenizerPair:
    """The tokenizers, loaded once in a worker process."""
    return TokenizerPair(ranks, pieces)


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all overlapping pairs of two rows of ranges that cover the same bytes without gaps."""
    # Two ascending runs: a stable sort merges them in one pass.
    cuts = np.sort(np.concatenate((a_ends, b_ends)), kind="stable")
    cuts = cuts[np.append(cuts[1:] != cuts[:-1], True)[:len(cuts)]]
    return np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)


def last_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For all tokens of A, then of B: the place of the last A token of their group."""
    # The token that holds another one's last byte ends farthest to the right of those that overlap it.
    to_b, to_a = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    closed = b_ends[to_b] == a_ends if len(a_ends) else np.zeros(0, dtype=bool)
    next_token = np.concatenate((np.where(closed, np.arange(len(a_ends)), len(a_ends) + to_b), to_a))
    while True:
        farther = next_token[next_token]
        if (farther == next_token).all():
            return next_token
        next_token = farther


@functools.cache
def _numbers(most: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of 0 to ``most`` as rows of bytes with one place to spare, and their lengths."""
    text = [str(i).encode() for i in range(most + 1)]
    width = len(text[-1]) + 1
    return np.frombuffer(b"".join(t.ljust(width) for t in text), dtype=np.uint8).reshape(-1, width), np.array([len(t) for t in text])


def group_texts(a: Tokens, b: Tokens, last: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Per text, its groups as ``a1,a2|b1;a3|b2,b3`` in decimal ids, and its number of groups."""
    n, side = len(a.ids), np.repeat([0, 1], [len(a.ids), len(b.ids)])
    order = np.argsort(last, kind="stable")
    ids, side, last = np.concatenate((a.ids, b.ids))[order], side[order], last[order]
    text = np.repeat(np.arange(len(a.counts)), a.counts)[last] if n else last
    digits, lengths = _numbers(1 << 16)
    shown, size = digits[ids], lengths[ids]
    mark = np.full(len(ids), ord(","), dtype=np.uint8)
    new_group = np.append(last[1:] != last[:-1], True)[:len(ids)]
    mark[np.append(side[1:] > side[:-1], False)[:len(ids)] & ~new_group] = ord("|")
    mark[new_group] = ord(";")
    shown[np.arange(len(ids)), size] = mark
    flat = shown[np.arange(shown.shape[1]) <= size[:, None]].tobytes()
    ends = np.append(0, np.cumsum(np.bincount(text, size + 1, minlength=len(a.counts)))).astype(int)
    return [flat[i:max(i, j - 1)] for i, j in zip(ends, ends[1:])], np.bincount(text[new_group], minlength=len(a.counts))


def _tokens(ids: list[bytes], sizes: np.ndarray) -> Tokens:
    found = np.frombuffer(b"".join(ids), dtype=np.uint16)
    return Tokens(found, np.cumsum(sizes[found]), np.array([len(i) // 2 for i in ids]))


def align(docs: DataFrame, text: str = "text", ranks: str | None = None, pieces: str | None = None,
          batch_bytes: int = 4_000_000) -> DataFrame:
    """Align both tokenizations of every whole text, and weigh each pair of linked ids by its number of texts.

    Two tokens are linked where their byte ranges overlap. A pair's count is the number of texts in
    which the two ids are linked anywhere. Texts that are null or empty, or that a tokenizer does not
    give back, have no tokens.

    Returns ``row`` (a struct of the other columns of ``docs``) and ``n_a``, ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose count is the highest of their A id), ``count_sum`` (over links) and
    ``groups_sha256`` (of the groups' ids; '' without tokens). Repeated rows are texts of their own.

    Texts are handled in parts of about ``batch_bytes``. A part asks for the count of each of its distinct pairs
    once, so what is shuffled is far smaller than the links.
    """
    files = ranks or tokenizer_file(name="byte_bpe_50k.tiktoken"), pieces or tokenizer_file(name="piece_bpe_32k.model")
    rest = F.struct(*[F.col(c) for c in docs.columns if c != text] or [F.lit(None).cast("int").alias("empty")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, part, size = tokenizer_pair(*files), TaskContext.get().partitionId() << 32, 0
        packed = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                found, parts = pair.encode(rows["text"].to_pylist()), []
                for a, b in found:
                    parts.append(part)
                    size += len(a) + len(b)
                    if size > batch_bytes:
                        part, size = part + 1, 0
                yield pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.int64()), "row": rows["row"],
                                                  **{k: pa.array([packed(f[i]) for f in found], pa.binary()) for i, k in enumerate("ab")}})

    named = docs.select(rest.alias("row"), F.col(text).alias("text"))
    coded = written(named.mapInArrow(encode, f"part long, row {named.schema['row'].dataType.simpleString()}, a binary, b binary"), "token_pairs")

    def links(rows: pa.Table) -> tuple[Tokens, Tokens, np.ndarray, np.ndarray]:
        """Tokens of both sides, each link's text, and its two ids as one number."""
        pair = tokenizer_pair(*files)
        unpack = zstandard.ZstdDecompressor().decompress
        a, b = (_tokens(list(map(unpack, rows[k].to_pylist())), sizes) for k, sizes in (("a", pair.a_sizes), ("b", pair.b_sizes)))
        at_a, at_b = overlaps(a.ends, b.ends)
        return a, b, np.repeat(np.arange(len(rows)), a.counts)[at_a], a.ids[at_a].astype(np.int64) << 16 | b.ids[at_b]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].to_numpy()
            starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])).tolist() if len(parts) else []
            for i, j in zip(starts, [*starts[1:], len(parts)]):
                _, _, owner, ids = links(pa.Table.from_batches([batch.slice(i, j - i)]))
                ids, n = np.unique(np.unique(owner << 32 | ids) & 0xFFFFFFFF, return_counts=True)
                yield pa.RecordBatch.from_pydict({"part": np.full(len(ids), parts[i]), "ids": ids, "n": n})

    # Texts of a part lie together in the files, so its links are counted without a shuffle.
    asked = written(coded.select("part", "a", "b").mapInArrow(count, "part long, ids long, n long"), "linked_ids")
    counts = written(asked.groupBy("ids").agg(F.sum("n").alias("n")), "link_counts")
    best = counts.groupBy(F.shiftright("ids", 16).alias("a")).agg(F.max("n").alias("most"))
    counts = counts.join(best, F.shiftright("ids", 16) == F.col("a")).select("ids", "n", (F.col("n") == F.col("most")).alias("best"))
    told = asked.select("part", "ids").join(counts, "ids").select("part", "ids", "n", "best")

    def describe(rows: pa.Table, told: pa.Table) -> pa.Table:
        a, b, owner, ids = links(rows)
        told = told.sort_by("ids")
        at = np.searchsorted(told["ids"].to_numpy(), ids)
        n, best = told["n"].to_numpy()[at], told["best"].to_numpy()[at]
        groups, n_groups = group_texts(a, b, last_tokens(a.ends, b.ends))

        def total(values: np.ndarray | None) -> np.ndarray:
            return np.bincount(owner, values, minlength=len(rows)).astype(np.int64)

        sums = np.zeros(len(rows), dtype=np.int64)
        np.add.at(sums, owner, n)
        return pa.table({"row": rows["row"], "n_a": a.counts, "n_b": b.counts, "n_groups": n_groups, "n_links": total(None),
                         "n_best": total(best), "count_sum": sums,
                         "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in groups]})

    schema = ", ".join(f"{k} {v}" for k, v in _RESULT.items())
    return coded.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(
        describe, f"row {coded.schema['row'].dataType.simpleString()}, {schema}")
