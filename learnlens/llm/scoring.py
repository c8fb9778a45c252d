"""Scoring documents with a recurrent language model and with token frequencies."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.llm.recurrent import RecurrentModel
from learnlens.llm.tables import written

# The end of a text counts as a token; no word is the empty string.
END = b""
_LONGEST = 64


def words(text: str | None) -> list[bytes]:
    """Words of a text, A-Z in lower case, with the end behind them."""
    return [*(text or "").encode().lower().split(), END]


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each token occurs in all texts (``token`` as bytes, ``c``)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for t in batch[text]:
                found.update(words(t))
                if len(found) > 300_000:
                    yield pd.DataFrame({"token": list(found), "c": list(found.values())})
                    found.clear()
        yield pd.DataFrame({"token": list(found), "c": list(found.values())})

    return docs.select(text).mapInPandas(run, "token binary, c long").groupBy("token").agg(F.sum("c").alias("c"))


@dataclass
class Lexicon:
    """The commonest tokens, most frequent first, with the totals of all training tokens.

    The first ``known`` tokens are those that the recurrent model tells apart.
    """

    tokens: list[bytes]
    counts: np.ndarray
    known: int
    total: int
    types: int

    def numbers(self) -> dict[bytes, int]:
        return {t: i for i, t in enumerate(self.tokens)}

    @property
    def others(self) -> float:
        """Weight of all tokens that the model does not tell apart, one unseen token included."""
        return float(self.total - self.counts[:self.known].sum() + self.types - min(self.known, len(self.tokens)) + 1)


def common_tokens(counts: DataFrame, most: int = 200_000, known: int = 4096) -> Lexicon:
    """Collect at most ``most`` tokens: all above the least count that keeps within the bound.

    Tokens of over 64 bytes stay outside, so the size has a fixed bound.
    """
    total = counts.agg(F.sum("c"), F.count("c")).first()
    level = F.floor(F.log(F.col("c")) * 16)
    short = counts.where(F.length("token") <= _LONGEST)
    floor, room = None, most
    for row in sorted(short.groupBy(level.alias("l")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        floor = row.l
    rows = short.where(level >= floor).collect() if floor is not None else []
    rows.sort(key=lambda r: (-r.c, bytes(r.token)))
    return Lexicon([bytes(r.token) for r in rows], np.array([r.c for r in rows], dtype=np.int64), known, total[0] or 0, total[1])


def _numbered(text: str | None, numbers: dict[bytes, int], other: int) -> np.ndarray:
    return np.array([min(numbers.get(w, other), other) for w in words(text)], dtype=np.int64)


def _passages(ids: np.ndarray, end: int, size: int, share: int, most: int = 8) -> Iterator[tuple[int, list[int]]]:
    """Passages of ``size`` tokens from all over a text, each with the token ahead: one for every ``share`` tokens, at most ``most``."""
    parts = min(most, -(-len(ids) // share))
    places = (np.arange(parts) + np.random.default_rng(len(ids)).random(parts)) / parts
    for start in (places * max(1, len(ids) - size + 1)).astype(int).tolist():
        # Short texts run on into themselves, as one short text follows another.
        yield int(ids[start - 1]) if start else end, np.resize(ids[start:start + size], size).tolist()


def side_by_side(texts: list[np.ndarray], end: int, lanes: int, least: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of some texts, one text after another, cut into equally long lanes (time by lane).

    Also the token ahead of each lane, and where texts start. There are at most ``lanes``, of ``least``
    tokens or more if there are as many. Lanes overlap by a few tokens where the length does not divide evenly.
    """
    stream, starts = np.concatenate(texts), np.zeros(sum(map(len, texts)), dtype=bool)
    starts[np.cumsum([0, *map(len, texts[:-1])])] = True
    lanes = max(1, min(lanes, len(stream) // least))
    steps = -(-len(stream) // lanes)
    at = np.arange(lanes) * (len(stream) - steps) // max(1, lanes - 1)
    place = at + np.arange(steps)[:, None]
    return stream[place], np.where(starts[at], end, stream[at - 1]), starts[place]


def train(docs: DataFrame, lexicon: Lexicon, text: str = "text", key: str = "doc_id", first_rows: int = 2000,
          epochs: int = 3, size: int = 64, share: int = 512, lanes: int = 32) -> RecurrentModel:
    """Learn the recurrent model from all training documents.

    A first model learns on the driver from about ``first_rows`` documents, picked by a hash of
    their keys, with one passage of ``size`` tokens for every ``share`` tokens. Then every task takes it
    further on every token of its own documents, and the tasks' models are averaged by the number of
    their tokens, a few at a time, so nothing on the driver grows with the corpus.
    """
    counts = np.zeros(lexicon.known)
    counts[:min(lexicon.known, len(lexicon.counts))] = lexicon.counts[:lexicon.known] + 1
    model, numbers = RecurrentModel.from_counts(counts, lexicon.others), lexicon.numbers()
    n = docs.count()
    if not n:
        return model
    # Passages leave the tasks as token numbers, so the sample's size is bounded whatever the texts' lengths.
    chosen = F.pmod(F.xxhash64(key), F.lit(1 << 30)) < F.lit(min(1.0, first_rows / n) * (1 << 30))
    context, known = docs.sparkSession.sparkContext, lexicon.known
    shared, end = context.broadcast(numbers), min(numbers.get(END, known), known)

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t in batch[text]:
                yield pd.DataFrame(_passages(_numbered(t, shared.value, known), end, size, share), columns=["ahead", "tokens"])

    rows = docs.where(chosen).select(text).mapInPandas(sample, "ahead long, tokens array<long>").toPandas()
    rng = np.random.default_rng(5)
    if len(rows):
        tokens, ahead = np.stack(list(rows["tokens"])).T, rows["ahead"].to_numpy()
        for epoch in range(epochs):
            for at in np.array_split(rng.permutation(len(ahead)), -(-len(ahead) // lanes)):
                model.learn(tokens[:, at], ahead[at], rate=0.1 / (1 + epoch))
    start = context.broadcast((model.packed(), {k: v.shape for k, v in model.a.items()}))

    def further(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mine, seen, shapes = None, 0, start.value[1]
        for batch in batches:
            mine = mine or RecurrentModel({k: np.zeros(s, np.float32) for k, s in shapes.items()}).unpacked(start.value[0])
            for at in range(0, len(batch), 500):
                texts = [_numbered(t, shared.value, known) for t in batch[text].iloc[at:at + 500]]
                tokens, ahead, first = side_by_side(texts, end, 4 * lanes, size)
                mine.learn(tokens, ahead, rate=0.01, first=first)
                seen += sum(map(len, texts))
        if mine:
            yield pd.DataFrame({"weight": [float(seen)], "model": [mine.packed()]})

    def average(part: pd.DataFrame) -> pd.DataFrame:
        weight = part["weight"].sum()
        mean = sum(np.frombuffer(m, dtype="<f4") * (w / weight) for m, w in zip(part["model"], part["weight"]))
        return pd.DataFrame({"weight": [weight], "model": [mean.astype("<f4").tobytes()]})

    schema = "weight double, model binary"
    models = written(docs.select(text).mapInPandas(further, schema), "task_models")
    while (n := models.count()) > 1:
        group = F.pmod(F.xxhash64("model"), F.lit(-(-n // 16))).alias("g")
        models = written(models.groupBy(group).applyInPandas(average, schema), "mean_models")
    return model.unpacked(models.first().model)


def score_documents(docs: DataFrame, training, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under token frequencies and under the recurrent model.

    ``training`` is the condition for rows to learn from. Tokens that the recurrent model does not
    tell apart get its probability of any such token, shared out by their frequencies, one
    unseen token included; so both scores are over the same tokens and sum to one.
    Counts of rare words are joined, not broadcast. Null texts are empty: just an end. Rows that repeat
    a key must repeat its text. Returns ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.
    """
    counts = written(count_tokens(docs.where(training), text), "token_counts")
    lexicon = common_tokens(counts)
    model = train(docs.where(training), lexicon, text, key)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((lexicon, model.a))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon, arrays = shared.value
        numbers, mine, known = lexicon.numbers(), RecurrentModel(arrays), lexicon.known
        logs, missing = np.append(np.log10(lexicon.counts + 1.0), 0.0), len(lexicon.tokens)
        end = min(numbers.get(END, known), known)
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part, texts, rows = batch.iloc[start:start + 2000], [], []
                for k, t in zip(part[key], part[text]):
                    tokens = words(t)
                    ids = np.array([numbers.get(w, missing) for w in tokens], dtype=np.int64)
                    rare = Counter(w for w, i in zip(tokens, ids.tolist()) if i == missing) if (ids == missing).any() else {}
                    other = ids >= min(known, missing)
                    rows.append((k, len(ids), int((ids < missing).sum()), int(other.sum()), float(logs[ids[other]].sum()),
                                 float(logs[ids].sum()), list(rare), list(rare.values())))
                    texts.append(np.where(ids == missing, known, np.minimum(ids, known)))
                out = pd.DataFrame(rows, columns=["key", "n_tokens", "n_known", "n_other", "other_logs", "logs", "rare", "times"])
                yield out.assign(model=mine.score(texts, end))

    first = written(docs.select(key, text).mapInPandas(
        run, "key long, n_tokens long, n_known long, n_other long, other_logs double, logs double, "
             "rare array<binary>, times array<long>, model double"), "first_scores")
    rare = first.select("key", F.explode(F.arrays_zip("rare", "times")).alias("r")).select(
        "key", F.col("r.rare").alias("token"), F.col("r.times").alias("times")).distinct()
    more = rare.join(counts, "token").groupBy("key").agg(
        F.sum("times").alias("known_rare"), F.sum(F.col("times") * F.log10(F.col("c") + 1)).alias("rare_logs"))
    logs, n = F.coalesce("rare_logs", F.lit(0.0)), F.col("n_tokens")
    every = float(np.log10(lexicon.total + lexicon.types + 1))
    return first.join(more, "key", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("known_rare", F.lit(0))).alias("n_known"),
        F.lit(lexicon.total).cast("long").alias("train_tokens"), (F.col("logs") + logs - n * every).alias("base_score"),
        (F.col("model") + F.col("other_logs") + logs - F.col("n_other") * float(np.log10(lexicon.others))).alias("score"))
