"""Byte-pair encoding through a minimal acyclic transducer of frequent words, and decoding.

The automaton shares the suffixes of its words. Each transition adds a number, and
the sum along a word is the word's place in sorted order, which leads to its ids.
Words outside the lexicon are merged pair by pair, with the same result.
"""

from __future__ import annotations

import functools
import json
import os
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.llm.byte_pairs import ChunkIds, tokenizer_file
from learnlens.llm.tables import written

# The pre-tokenizer's pattern and its printable stand-ins for bytes, fixed by the tokenizer file's format.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_NO_PAIR = np.iinfo(np.int64).max
_STAND_IN = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}


class PairMerger:
    """The merges and vocabulary of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        byte = {c: b for b, c in _STAND_IN.items()}
        self.first = [vocab[_STAND_IN[b]] for b in range(256)]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[a], vocab[b]] = rank, vocab[a + b]
        ranked = sorted((a << 32 | b, rank, i) for (a, b), (rank, i) in self.merges.items())
        self.pair_keys, self.pair_ranks = (np.array([r[k] for r in ranked], dtype=np.int64) for k in (0, 1))
        self.made = np.array([i for _, i in sorted(self.merges.values())], dtype=np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.bytes[i] = token.encode() if token in self.special else bytes(byte[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def merge(self, piece: bytes) -> list[int]:
        """Merge the adjacent pair of lowest rank, leftmost first, until none is left."""
        ids = [self.first[b] for b in piece]
        found = self.merges.get
        while len(ids) > 1:
            best = min((m for m in map(found, zip(ids, ids[1:])) if m), default=None)
            if best is None:
                break
            out, i, last = [], 0, len(ids) - 1
            while i <= last:
                if i < last and found((ids[i], ids[i + 1])) == best:
                    out.append(best[1])
                    i += 2
                else:
                    out.append(ids[i])
                    i += 1
            ids = out
        return ids

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NO_PAIR)

    def merge_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` for many pieces side by side: all ids in a row, and the number of ids of each piece."""
        ids = np.array(self.first)[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner, done = np.repeat(np.arange(len(pieces)), np.array([len(p) for p in pieces], dtype=int)), []
        rank = np.full(len(ids), _NO_PAIR)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inside] = self._ranks(ids[inside], ids[inside + 1])
        while len(ids):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            live = best != _NO_PAIR
            if not live.all():
                done.append((owner[~live], ids[~live]))
                ids, owner, rank, best = ids[live], owner[live], rank[live], best[live]
            hit = rank == best
            if (hit[1:] & hit[:-1]).any():
                # Neighbouring pairs overlap in a run of one symbol: from the left, every other one is merged.
                place = np.arange(len(hit))
                first = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
                hit &= (place - first) % 2 == 0
            at = np.flatnonzero(hit)
            ids[at] = self.made[rank[at]]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            at -= np.arange(len(at))
            near = np.concatenate((at, at[at > 0] - 1))
            rank[near] = _NO_PAIR
            near = near[near + 1 < len(ids)]
            near = near[owner[near] == owner[near + 1]]
            rank[near] = self._ranks(ids[near], ids[near + 1])
        owner, ids = (np.concatenate([d[k] for d in done] or [np.zeros(0, np.int64)]) for k in (0, 1))
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(pieces))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """``encode`` for many short texts, as packed 4-byte ids."""
        pieces, count, out = [], [], {}
        for i, t in enumerate(texts):
            if self.split.search(t):
                out[i] = np.array(self.encode(t), dtype="<u4").tobytes()
                found = []
            else:
                found = [t] if t.isalpha() or t[:1] == " " and t[1:].isalpha() else _PIECES.findall(t)
            count.append(len(found))
            pieces += found
        ids, sizes = self.merge_all([p.encode() for p in pieces])
        packed, ends = ids.astype("<u4").tobytes(), 4 * np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(np.array(count, dtype=int)))]
        ends = ends.tolist()
        return [out.get(i, packed[a:b]) for i, (a, b) in enumerate(zip(ends, ends[1:]))]

    def encode(self, text: str) -> list[int]:
        """Ids of any text: special tokens first, then pieces, each merged exactly."""
        ids, at = [], 0
        for m in self.split.finditer(text):
            ids += self._plain(text[at:m.start()])
            ids.append(self.special[m[0]])
            at = m.end()
        return ids + self._plain(text[at:])

    def _plain(self, text: str) -> list[int]:
        return [i for p in _PIECES.findall(text) for i in self.merge(p.encode())]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")


def build_automaton(words: list[bytes]) -> dict[str, np.ndarray]:
    """Minimal automaton of sorted distinct words: transitions keyed by state * 256 + byte.

    Words are added in order; once a word leaves a branch, the branch's states are
    replaced by equal ones built before, so equal suffixes are stored once.
    """
    states: list[tuple[tuple[tuple[int, int], ...], bool]] = []
    register: dict = {}
    counts: list[int] = []
    # The states along the last word: finished transitions, and whether a word ends here.
    path: list[list] = [[[], False]]
    last = b""

    def settle(keep: int) -> None:
        while len(path) > keep + 1:
            moves, final = path.pop()
            state = (tuple(moves), final)
            if state not in register:
                register[state] = len(states)
                states.append(state)
                counts.append(final + sum(counts[t] for _, t in moves))
            path[-1][0].append((last[len(path) - 1], register[state]))

    for word in words:
        same = len(os.path.commonprefix([word, last]))
        settle(same)
        path += [[[], False] for _ in word[same:]]
        path[-1][1] = True
        last = word
    settle(0)
    states.append((tuple(path[0][0]), path[0][1]))
    keys, targets, adds = [], [], []
    for s, (moves, final) in enumerate(states):
        skipped = int(final)
        for byte, t in moves:
            keys.append(s * 256 + byte)
            targets.append(t)
            adds.append(skipped)
            skipped += counts[t]
    order = np.argsort(np.array(keys, dtype=np.int64), kind="stable")
    return {"keys": np.array(keys, dtype=np.int64)[order], "targets": np.array(targets, dtype=np.int64)[order],
            "adds": np.array(adds, dtype=np.int64)[order], "final": np.array([f for _, f in states], dtype=np.int64)}


def look_up(automaton: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """Each word's place in the lexicon, or -1; all words walk the automaton together."""
    place = np.zeros(len(words), dtype=np.int64)
    if not len(automaton["keys"]):
        return place - 1
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    starts = np.cumsum(lengths) - lengths
    state = np.full(len(words), len(automaton["final"]) - 1)
    live, step = np.flatnonzero(lengths), 0
    while len(live):
        key = state[live] * 256 + data[starts[live] + step]
        at = np.minimum(np.searchsorted(automaton["keys"], key), len(automaton["keys"]) - 1)
        hit = automaton["keys"][at] == key
        place[live[~hit]], state[live[~hit]] = -1, -1
        live, at = live[hit], at[hit]
        place[live] += automaton["adds"][at]
        state[live] = automaton["targets"][at]
        step += 1
        live = live[lengths[live] > step]
    return np.where((state >= 0) & (automaton["final"][state] == 1), place, -1)


def frequent_words(docs: DataFrame, text: str = "text", most: int = 50_000, longest: int = 64) -> list[str]:
    """Up to ``most`` of the commonest words between blanks, counted over all texts; at most ``longest`` characters each.

    The least count that keeps within ``most`` is found first, from the number of words per range of counts, so
    that only the chosen words travel to the driver.
    """
    word = F.explode(F.split(F.col(text), " ", -1)).alias("word")
    counts = written(docs.select(word).where(F.length("word").between(1, longest)).groupBy("word").count(), "word_counts")
    level = F.floor(F.log("count") * 16)
    floor, room = None, most
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).collect(), reverse=True):
        room -= row.n
        if room < 0:
            break
        floor = row.level
    return [r.word for r in counts.where(level >= floor).collect()] if floor is not None else []


def publish_lexicon(spark: SparkSession, words: list[str], tokenizer: str) -> str:
    """Compile words, each with a blank in front, and hand the file to all executors; returns its name."""
    merger = PairMerger(tokenizer)
    entries = sorted((" " + w).encode() for w in set(words))
    ids = [np.frombuffer(x, dtype="<u4") for x in merger.encode_all([w.decode() for w in entries])]
    arrays = build_automaton(entries) | {
        "ids": np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64),
        "ends": np.cumsum([0, *map(len, ids)], dtype=np.int64)}
    # Eight lengths, then the arrays, all as 8-byte integers, so that the file can be mapped as it is.
    names = sorted(arrays)
    folder = tempfile.mkdtemp(prefix="lexicon-")
    path = os.path.join(folder, f"{os.path.basename(folder)}.bin")
    np.concatenate([np.array([len(arrays[n]) for n in names]), *(arrays[n] for n in names)]).astype("<i8").tofile(path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def mapped_lexicon(path: str) -> dict[str, np.ndarray]:
    """The arrays of a lexicon file, mapped into memory and shared by all processes of a machine."""
    data = np.memmap(path, dtype="<i8", mode="r")
    names = ["adds", "ends", "final", "ids", "keys", "targets"]
    cuts = np.cumsum([len(names), *data[:len(names)]])
    return {n: data[a:b] for n, a, b in zip(names, cuts, cuts[1:])}


@functools.cache
def _merger(tokenizer: str) -> PairMerger:
    return PairMerger(tokenizer)


@functools.cache
def _chunk_ids(lexicon: str, tokenizer: str) -> ChunkIds:
    arrays, merger = mapped_lexicon(SparkFiles.get(lexicon)), _merger(tokenizer)

    def encode(new: list[str]) -> list:
        places = look_up(arrays, [w.encode() for w in new]).tolist()
        unseen = iter(merger.encode_all([w for w, p in zip(new, places) if p < 0]))
        return [next(unseen) if p < 0 else arrays["ids"][arrays["ends"][p]:arrays["ends"][p + 1]].astype("<u4").tobytes()
                for p in places]

    return ChunkIds(encode)


def transcode(docs: DataFrame, describe: Callable[[np.ndarray, str], tuple], schema: str, text: str = "text",
              tokenizer: str | None = None, most: int = 50_000) -> DataFrame:
    """Encode every whole text and decode its ids again.

    The lexicon holds the ``most`` commonest words of these texts. Returns the rows of ``docs`` with one
    added struct, ``coded``: what ``describe`` makes, in the columns of ``schema``, of a text's ids and of the
    text decoded from them. Null texts are empty.
    """
    path = tokenizer or tokenizer_file()
    lexicon = publish_lexicon(docs.sparkSession, frequent_words(docs, text, most), path)
    columns = [c.split()[0] for c in schema.split(", ")]

    @F.pandas_udf(schema)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, vocabulary = _chunk_ids(lexicon, path), _merger(path)
        for batch in batches:
            rows = []
            for start in range(0, len(batch), 256):
                for raw in encoder.ids(list(batch.iloc[start:start + 256])):
                    ids = np.frombuffer(raw, dtype="<u4")
                    rows.append(describe(ids, vocabulary.decode(ids)))
            yield pd.DataFrame(rows, columns=columns)

    return docs.withColumn("coded", run(text))
