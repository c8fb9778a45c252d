"""Token ids against the tokenizers library, the transducer's parts, and record files."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlens.llm import records, transducer
from learnlens.llm.byte_pairs import ChunkIds, chunks, library_ids, tokenizer_file

# Odd texts made up for the test.
TEXTS = ["", " ", "  two  blanks ", "it's\n\nnew\tline ", "a<|endoftext|> b<|endoftext|>", "aaaaaaa aaaa", "naïve Ünï 北京 12345!!",
         " nbsp em \x1cfs x", "don't we'll I'M", "z" * 5000, "end\n", None]


def library(texts):
    from tokenizers import Tokenizer
    return [e.ids for e in Tokenizer.from_file(tokenizer_file()).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def random_texts(n):
    r = random.Random(4)
    return ["".join(r.choice(["the", " ", " ", "ing", "é", "1", "\n", "'s", "Q", "ß", ".", "tion", "  "]) for _ in range(r.randrange(60)))
            for _ in range(n)]


def test_chunked_ids_equal_the_library():
    texts = TEXTS + random_texts(300)
    found = [np.frombuffer(b, "<u4").tolist() for b in library_ids(tokenizer_file()).ids(texts)]
    assert found == library(texts)
    assert all(" ".join(chunks(t)) == t for t in texts if t)


def test_every_token_and_long_white_space_equal_the_library():
    texts = [t.decode(errors="ignore") for t in transducer.PairMerger(tokenizer_file()).bytes]
    texts += ["a" + " \n" * 600_000 + "b", "a" + " " * 1_200_000]
    assert [np.frombuffer(b, "<u4").tolist() for b in library_ids(tokenizer_file()).ids(texts)] == library(texts)


def test_texts_are_encoded_whole_unless_chunks_are_remembered():
    def seen(most):
        given = []
        found = ChunkIds(lambda texts: given.extend(texts) or [t.encode() for t in texts], most).ids(["a b b", None, "b"])
        assert found == [b"a b b", b"", b"b"]
        return sorted(given)

    assert seen(0) == ["", "a b b", "b"]
    assert seen(9) == ["", " b", "a", "b"]


def test_merges_equal_the_library_and_decode_back():
    merger, texts = transducer.PairMerger(tokenizer_file()), [t or "" for t in TEXTS + random_texts(300)]
    expected = library(texts)
    assert [merger.encode(t) for t in texts] == expected
    assert [np.frombuffer(b, "<u4").tolist() for b in merger.encode_all(texts)] == expected
    assert [merger.decode(np.array(i, dtype=int)) for i in expected] == texts


def test_automaton_finds_exactly_its_words_and_shares_suffixes():
    words = sorted({f"{a}{b}".encode() for a in ("", "re", "un", "pre") for b in ("", "do", "doing", "seeing", "being")})
    automaton = transducer.build_automaton(words)
    assert transducer.look_up(automaton, words).tolist() == list(range(len(words)))
    assert (transducer.look_up(automaton, [b"d", b"doingx", b"x", b"predoin"]) == -1).all()
    assert len(automaton["final"]) < len({w[i:] for w in words for i in range(len(w) + 1)}) + 5
    assert (transducer.look_up(transducer.build_automaton([]), [b"a", b""]) == -1).all()


def test_transcode_keeps_columns_and_round_trips(spark):
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    out = transducer.transcode(rows, lambda ids, text: (ids.tolist(), text), "ids array<long>, decoded string", most=3)
    found = {r.doc_id: (r.coded.ids, r.coded.decoded, r.ids) for r in out.collect()}
    assert found == {i: (x, t or "", "clash") for i, (x, t) in enumerate(zip(library(TEXTS), TEXTS))}


def test_records_read_back_in_key_order(spark, tmp_path):
    docs = spark.createDataFrame([(7 * i % 12, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(5)
    path = tokenizer_file()
    index = records.write_records(docs, str(tmp_path / "r"), lambda: library_ids(path).ids)
    some = index.orderBy(F.rand(1))
    out = records.read_records(some, str(tmp_path / "r"), lambda b: (np.frombuffer(b, "<u4").tolist(),), "ids array<long>")
    start, expected = 0, []
    for k, t in sorted((7 * i % 12, t) for i, t in enumerate(TEXTS)):
        ids = [*library([t])[0], 2]
        expected.append((k, start, ids))
        start += len(ids)
    assert sorted((r.doc_id, r.start, r.ids) for r in out.collect()) == expected
    empty = records.write_records(docs.limit(0), str(tmp_path / "e"), lambda: library_ids(path).ids)
    assert empty.count() == 0


def test_damage_is_noticed(tmp_path):
    data = bytearray(records.frame(b"abcd"))
    for at in (0, 9, 13, len(data) - 1):
        bad = data.copy()
        bad[at] ^= 1
        (tmp_path / "f").write_bytes(bad)
        with open(tmp_path / "f", "rb") as f, pytest.raises(ValueError):
            records.read_frame(f, 0)


def test_frequent_words_are_the_commonest_within_the_bound(spark):
    texts = [" ".join(f"w{i}" for i in range(40) for _ in range(2 ** (i // 8))) for _ in range(3)]
    rows = spark.createDataFrame([(t,) for t in [*texts, None, "", "  ", "x" * 99]], "text string")
    assert sorted(transducer.frequent_words(rows, most=20)) == sorted(f"w{i}" for i in range(24, 40))
    assert transducer.frequent_words(rows, most=3) == [] and len(transducer.frequent_words(rows)) == 40
