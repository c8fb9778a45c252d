"""The corpus pipeline's stages on small rows made up for the test, with missing and repeated ids."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, number long, mix int, coded string"
STAGES = dict(corpus_pipeline.STAGES)


def frame(spark, rows):
    """Rows of (doc_id, text, lang, source) with columns whose names the stages use themselves."""
    return spark.createDataFrame([(*r, len(r[1] or ""), "r", 5, 6, "c") for r in rows], SCHEMA).repartition(2)


def words(seed, n=60):
    return " ".join(random.Random(seed).choices([f"word{i}" for i in range(500)], k=n))


@pytest.mark.parametrize("name", list(STAGES))
def test_stage_of_an_empty_table(spark, name):
    docs = frame(spark, [(1, "x", "en", "a")]).limit(0)
    found = STAGES[name](spark, docs, "")
    assert found.count() == 0 and (name == "tokens" or found.columns == docs.columns)


def test_language_keeps_clear_texts(spark):
    kinds = {"aa": "the and with of".split(), "bb": "und der nicht das".split()}
    made = [(i % 50, " ".join(random.Random(i).choices(kinds[k], k=12)), k, "s") for i in range(200) for k in [("aa", "bb")[i % 2]]]
    odd = [(None, made[0][1], None, None), (1, None, "aa", "s"), (2, "", "bb", "s"), (None, "12 !!", "aa", "s")]
    found = corpus_pipeline.known_language(spark, frame(spark, made + odd), "").collect()
    assert sorted(map(str, (r.text for r in found))) == sorted(t for _, t, *_ in made + odd[:1])


def test_copies_go_row_by_row(spark):
    """A text is lost only if a copy of it stays, though ids repeat or are missing."""
    a, b, c = words(1), words(2), words(3)
    docs = frame(spark, [(1, a, "en", "s"), (1, b, "en", "s"), (2, a, "en", "s"), (3, c, "en", "s"), (3, c, "en", "s"),
                         (None, a + " ", "en", "s"), (None, words(4), None, None), (None, None, "en", "s"), (7, "", "en", "s")])
    found = corpus_pipeline.without_copies(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(r.text or "" for r in found.collect()) == sorted(["", a + " ", b, c, words(4)])


def test_near_copies_go_row_by_row(spark):
    long = words(5, 3000)
    docs = frame(spark, [(1, long, "en", "s"), (1, words(6), "en", "s"), (None, long + " end", "en", "s"), (None, words(7), "en", "s")])
    found = corpus_pipeline.without_near_copies(spark, docs, "")
    texts = [r.text for r in found.collect()]
    assert found.columns == docs.columns and len(texts) == 3 and {words(6), words(7)} < set(texts)


def test_mix_repeats_whole_rows(spark):
    made = [(i, words(i, 5 + i), "en", ("a", "b", None)[i % 3]) for i in range(60)] + [(None, "x", "en", "a"), (70, None, "en", "a")]
    docs = frame(spark, made)
    found = corpus_pipeline.mixed_sources(spark, docs, "")
    sizes = docs.agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    taken = [len(r.text.split()) for r in found.collect()]
    assert found.columns == docs.columns and abs(sum(taken) - 1.5 * sizes) < 0.02 * sizes


def test_tokens_of_every_row(spark):
    docs = frame(spark, [(1, "some words", "en", "s"), (1, "some words", "en", "s"), (None, "größer", None, None), (2, None, "en", "s")])
    found = sorted((r.decoded_chars, r.n_tokens, len(np.frombuffer(r.ids, "<u4"))) for r in corpus_pipeline.tokens(spark, docs, "").collect())
    assert [f[0] for f in found] == [0, 6, 10, 10] and all(n == m for _, n, m in found)
