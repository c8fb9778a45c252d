"""Aligned tokens of two tokenizers against plain loops. The texts are made up for the test."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from learnlens.llm.alignment import align, last_tokens, overlaps, tokenizer_pair
from learnlens.llm.byte_pairs import tokenizer_file

TEXTS = ["", None, "a", "The tokenizers disagree here, unquestionably.", "naïve 北京 ☃ 12345", "two  blanks\n\nand\ttabs ", " leading",
         "<|endoftext|> <s> </s> <unk> <0x41>", "ﬁ ligature", "▁ mark", "The tokenizers disagree here, unquestionably.", "é" * 300, "\u0000 null"]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """The result of ``align`` from token lists, byte by byte."""
    from tokenizers import Tokenizer

    pair = tokenizer_pair(tokenizer_file(name="byte_bpe_50k.tiktoken"), tokenizer_file(name="piece_bpe_32k.model"))
    library = Tokenizer.from_file(tokenizer_file())
    library.encode_special_tokens = True
    found, counts = [], collections.Counter()
    for text in texts:
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        owners = [[i for i, t in enumerate(ids) for _ in known[t]] for ids, known in ((a, pair.a_bytes), (b, pair.b_bytes))]
        joined = [b"".join(known[t] for t in ids) for ids, known in ((a, pair.a_bytes), (b, pair.b_bytes))]
        if not text or joined != [(" " + text).encode()] * 2:
            found.append(([], [], set(), []))
            continue
        links, groups, start = set(zip(*owners)), [], 0
        for end in range(1, len(owners[0]) + 1):
            if end == len(owners[0]) or all(o[end] != o[end - 1] for o in owners):
                groups.append([list(dict.fromkeys(o[start:end])) for o in owners])
                start = end
        found.append((a, b, links, groups))
        counts.update({(a[i], b[j]) for i, j in links})
    best = collections.defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    out = []
    for a, b, links, groups in found:
        shown = ";".join("|".join(",".join(str(ids[i]) for i in places) for ids, places in zip((a, b), g)) for g in groups)
        n = [(counts[a[i], b[j]], best[a[i]]) for i, j in links]
        out.append((len(a), len(b), len(groups), len(links), sum(x == y for x, y in n), sum(x for x, _ in n),
                    hashlib.sha256(shown.encode()).hexdigest() if shown else ""))
    return out


def test_alignment_equals_plain_loops(spark):
    r = random.Random(3)
    texts = TEXTS + ["".join(r.choice(["the", " ", "ing", "é", "1", "\n", "'s", "Q", ".", "tion", " un"]) for _ in range(r.randrange(80)))
                     for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_a", F.lit("clash"))
    expected = plain_alignment(texts)
    assert sum(e[0] == 0 for e in expected) < 20
    for size in (4_000_000, 300):
        found = align(rows, batch_bytes=size).orderBy("row.doc_id").collect()
        assert [tuple(f)[1:] for f in found] == expected
        assert {f.row.n_a for f in found} == {"clash"}


def test_pointers_end_at_common_boundaries():
    a, b = np.array([2, 5, 6, 9, 12]), np.array([1, 3, 6, 7, 8, 12])
    assert last_tokens(a, b).tolist() == [2, 2, 2, 4, 4, 2, 2, 2, 4, 4, 4]
    assert list(zip(*(x.tolist() for x in overlaps(a, b)))) == [(0, 0), (0, 1), (1, 1), (1, 2), (2, 2), (3, 3), (3, 4), (3, 5), (4, 5)]


def test_no_texts(spark):
    assert align(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert align(spark.createDataFrame([(None,)], "text string")).first().groups_sha256 == ""
