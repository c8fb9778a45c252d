"""Licence notices against a brute-force search with edit distances. All texts are made up for the test."""

from __future__ import annotations

import random

from learnlens.llm.notices import BASE_NOTICES, FURTHER_NOTICES, NoticeFinder, find_notices, plain_words


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def cheapest(notice: list[str], words: list[str]) -> int:
    """Fewest wrong characters that turn whole words into a notice whose marked words stand as they are."""
    marked = [i for i, w in enumerate(notice) if w[0] == "="]
    if not marked:
        return distance(" ".join(notice), " ".join(words))
    at = marked[0]
    before, after = " ".join(notice[:at]), notice[at + 1:]
    costs = [distance(before + " " * bool(before), " ".join(words[:i]) + " " * bool(i)) + rest(after, words[i + 1:])
             for i, w in enumerate(words) if w == notice[at][1:]]
    return min(costs, default=99)


def rest(notice: list[str], words: list[str]) -> int:
    return cheapest(notice, words) if notice and words else 99 if notice or words else 0


def test_finder_equals_brute_force():
    r, notices = random.Random(1), [*BASE_NOTICES, "=gnu =general public license", "redistribution and use in source"]
    finder = NoticeFinder(notices)
    for _ in range(150):
        words = r.choice(notices).replace("=", "")
        for _ in range(r.randrange(5)):
            i = r.randrange(len(words))
            words = words[:i] + r.choice(["", "x", " ", words[i] + "e"]) + words[i + 1:]
        words = plain_words(f"{r.choice(['', 'under the', 'a'])} {words} {r.choice(['', '2', 'version 2', 'b'])}")
        listed = words.split()
        expected = {i for i, n in enumerate(notices) for a in range(len(listed)) for b in range(a + 1, min(len(listed), a + 9) + 1)
                    if cheapest(n.split(), listed[a:b]) <= finder.edits[i]}
        assert {p.notice for p in finder.find(words)} == expected, words


def test_counts_labels_and_spans(spark):
    texts = ["", None, "no notice here", "Released under the MIT License.\nÜ Under the  mit-license!", "CC BY-NC 4.0, cc by nd",
             "Licensed under the Apache Licence, Version 2.0", "Apache License, Version 1.1", "under the bsd license",
             "the GNU General Public License, version 3", "x " * 50_000 + "under the MIT license"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: r.f for r in rows.select("id", find_notices(rows.text).alias("f")).collect()}
    got = {i: (f.n_words, f.n_base, f.first_word, f.last_word, f.base_labels, f.labels) for i, f in found.items()}
    assert got == {0: (0, 0, None, None, "", ""), 1: (0, 0, None, None, "", ""), 2: (3, 0, None, None, "", ""),
                   3: (10, 2, 1, 6, "mit", "mit"), 4: (8, 1, 0, 0, "cc-by-nc", "cc-by-nc"), 5: (8, 0, None, None, "", "apache-2"),
                   6: (5, 0, None, None, "", ""), 7: (4, 0, None, None, "", ""), 8: (7, 0, None, None, "", "gpl"),
                   9: (50_004, 1, 50_000, 50_000, "mit", "mit")}
    assert [texts[3][p.start:p.end] for p in found[3].places] == ["under the MIT License", "Under the  mit-license"]
    assert (found[5].places[0].edits, found[5].score, found[2].score) == (1, 1 - 1 / 24, 0)
    assert set(FURTHER_NOTICES.values()) >= {"gpl", "bsd"}
