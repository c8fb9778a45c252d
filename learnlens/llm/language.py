"""Language identification with averaged hashed subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
# ASCII bytes that are no letters all count as one blank.
_FOLDED = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)
_PIECE = 1 << 20


def subwords(text: str, buckets: int) -> Iterator[np.ndarray]:
    """Hash buckets of all byte 3-grams and 4-grams of a text, word boundaries included.

    Long texts come in pieces of a million bytes, so memory stays bounded.
    """
    raw = _FOLDED[np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8)]
    raw = raw[np.concatenate(([True], (raw[1:] != 32) | (raw[:-1] != 32)))]
    for start in range(0, max(1, len(raw) - 3), _PIECE):
        b = raw[start:start + _PIECE + 3].astype(np.uint32)
        three = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
        four = three[:-1] ^ (b[3:] * np.uint32(0x27D4EB2F) + np.uint32(0x165667B1))
        if start + _PIECE + 3 < len(raw):
            three = three[:_PIECE]
        yield np.concatenate((three, four)) * np.uint32(0x2C1B3C6D) >> np.uint32(33 - buckets.bit_length())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Subword embeddings, softmax weights, and the calibrated temperature and rejection bound."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """What to average over subwords, and what then gives the logits: the narrower order of products."""
        if len(self.languages) <= self.embeddings.shape[1]:
            return self.embeddings @ self.weights, np.eye(len(self.languages), dtype=np.float32)
        return self.embeddings, self.weights

    def probabilities(self, text: str, table: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        values, after = table or self.table()
        total, n = np.zeros(values.shape[1]), 0
        for h in subwords(text, len(self.embeddings)):
            total += values.take(h, axis=0).sum(axis=0, dtype=np.float64)
            n += len(h)
        return _softmax(total / max(n, 1) @ after / self.temperature)


def fit(texts: list[str], langs: list[str], buckets: int = 1 << 16, dim: int = 16, epochs: int = 5,
        rate: float = 0.5, reject_below: float = 0.5, seed: int = 7) -> LanguageModel:
    """Train by stochastic gradient descent, then calibrate on every tenth example, which training leaves out.

    Calibration picks the temperature with the least log loss, so that a probability of 0.7
    is right about seven times in ten. A text is rejected if its best language has less than
    ``reject_below``: at 0.5, when it is more likely wrong than right.
    """
    names = sorted(set(langs))
    if not names:
        return LanguageModel([], np.zeros((buckets, dim), np.float32), np.zeros((dim, 0), np.float32))
    rng = np.random.default_rng(seed)
    emb = rng.uniform(-1 / dim, 1 / dim, (buckets, dim)).astype(np.float32)
    w = np.zeros((dim, len(names)), np.float32)
    y = np.array([names.index(x) for x in langs])
    grams = [np.unique(np.concatenate(list(subwords(t, buckets))), return_counts=True) for t in texts]
    order = rng.permutation(len(texts))
    held, learn = (order[::10], np.delete(order, slice(None, None, 10))) if len(order) >= 100 else (order, order)
    steps, done = epochs * len(learn), 0
    for _ in range(epochs):
        for i in rng.permutation(learn):
            u, c = grams[i]
            share = (c / c.sum()).astype(np.float32)
            hidden = share @ emb[u]
            wrong = _softmax(hidden @ w)
            wrong[y[i]] -= 1
            step = np.float32(rate * (1 - done / steps))
            back = w @ wrong
            w -= step * np.outer(hidden, wrong)
            # Each subword holds a small share of the average, so its step is scaled by the number of subwords.
            emb[u] -= step * np.outer(share * min(len(u), 50), back)
            done += 1
    logits = np.array([(grams[i][1] / grams[i][1].sum()) @ emb[grams[i][0]] @ w for i in held])
    truth = y[held]
    loss = {t: -np.log(_softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in np.geomspace(0.2, 5, 33)}
    temperature = float(min(loss, key=loss.get))
    return LanguageModel(names, emb, w, temperature, reject_below)


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    per_language: int = 2500, snippet: int = 400) -> LanguageModel:
    """Fit a model of every label on a sample of the labelled rows.

    At most about ``per_language`` rows of each label are used, picked by a hash of the key. Each gives one passage
    of up to ``snippet`` characters, of varied length and place, so the model
    also learns short texts. Rows without label or letters are left out.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).where(
        F.col("l").isNotNull() & F.col("t").isNotNull())
    counts = rows.groupBy("l").count()
    share = F.pmod(F.xxhash64("k"), F.lit(1 << 30)) / float(1 << 30)
    size = F.least(F.length("t"), (20 + F.pmod(F.xxhash64("k", F.lit(1)), F.lit(snippet - 19))).cast("int"))
    start = 1 + F.pmod(F.xxhash64("k", F.lit(2)), (F.length("t") - size + 1).cast("long")).cast("int")
    sample = (rows.join(F.broadcast(counts), "l").where(share * F.col("count") < per_language)
              .select("k", "l", F.substring(F.col("t"), start, size).alias("t")).toPandas().sort_values(["k", "l", "t"]))
    sample = sample[np.array([bool(_LETTER.search(t)) for t in sample["t"]], dtype=bool)]
    return fit(list(sample["t"]), list(sample["l"]))


def predict_language(model: LanguageModel, text: Column) -> Column:
    """A struct (lang, score, accepted) for the whole of each text.

    Null texts and texts without a letter get ``und``, score 0 and are not
    accepted. Otherwise the language is one that the model knows, and accepted
    says whether its calibrated probability reaches the model's bound.
    """
    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = model.table()
        for batch in batches:
            out = []
            for t in batch:
                if t is None or not model.languages or not _LETTER.search(t):
                    out.append((UNDETERMINED, 0.0, False))
                else:
                    p = model.probabilities(t, table)
                    i = int(p.argmax())
                    out.append((model.languages[i], float(p[i]), bool(p[i] >= model.reject_below)))
            yield pd.DataFrame(out, columns=["lang", "score", "accepted"])

    return predict(text)
