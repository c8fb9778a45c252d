"""Short licence notices in texts, found even if a few characters are wrong.

A notice with k wrong characters, cut into k + 1 pieces, keeps at least one piece
whole. So all pieces of all notices are searched at once, and only where one stands
does a bounded-error pattern check the text around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of digits, letters and characters beyond ASCII; "=" marks words that must stand as they are,
# since another word in their place would name another licence.
BASE_NOTICES = {"under the =mit license": "mit", "=apache license version =2": "apache-2", "=cc =by =nc": "cc-by-nc"}
FURTHER_NOTICES = {
    "permission is hereby granted free of charge to any person": "mit",
    "creative commons attribution =noncommercial": "cc-by-nc",
    "redistribution and use in source and binary forms": "bsd",
    "=gnu =general public license": "gpl",
    "=gnu =lesser general public license": "lgpl",
    "=mozilla public license": "mpl",
}
SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
          "places array<struct<label: string, notice: string, word: long, start: long, end: long, edits: int>>")

_OTHER = bytes(b for b in range(128) if not chr(b).isalnum())
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _OTHER, bytes(range(97, 123)) + b" " * len(_OTHER))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Place(NamedTuple):
    """Where a notice stands in a text of plain words: first and last character, and wrong characters."""

    start: int
    end: int
    edits: int
    notice: int


def plain_words(text: str) -> str:
    """The words of a text, A-Z in lower case, with one blank between two words."""
    return b" ".join(text.encode().translate(_PLAIN).split()).decode()


def _pattern(notice: str, edits: int) -> regex.Pattern:
    """A notice with up to ``edits`` wrong characters in each part between the words that must be whole."""
    parts = regex.split(r"(=[^ ]+)", notice)
    fixed = [rf"(?<![^ ]){regex.escape(p[1:])}(?![^ ])" if p[:1] == "=" else f"(?:{regex.escape(p)}){{e<={edits}}}" for p in parts if p]
    return regex.compile(f"(?b)(?<![^ ]){''.join(fixed)}(?![^ ])")


class NoticeFinder:
    """Finds notices with up to one wrong character for every ``per_edit`` of their characters."""

    def __init__(self, notices: list[str], per_edit: int = 10):
        import ahocorasick

        self.texts = [n.replace("=", "") for n in notices]
        self.edits = [len(t) // per_edit for t in self.texts]
        self.patterns = [_pattern(n, k) for n, k in zip(notices, self.edits)]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (text, k) in enumerate(zip(self.texts, self.edits)):
            cuts = [len(text) * j // (k + 1) for j in range(k + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((i, b - 1))
        self.pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.pieces.add_word(piece, owners)
        self.pieces.make_automaton()

    def find(self, words: str) -> list[Place]:
        """All places of all notices in plain words, the best one where several overlap for one notice."""
        def whole(start: int, end: int) -> bool:
            return words[end:end + 1] in ("", " ") and (not start or words[start - 1] == " ")

        starts = {(i, at - offset) for at, owners in self.pieces.iter(words) for i, offset in owners}
        exact = {(i, start) for i, start in starts if start >= 0 and words.startswith(self.texts[i], start)
                 and whole(start, start + len(self.texts[i]))}
        found = {Place(start, start + len(self.texts[i]), 0, i) for i, start in exact}
        for i, start in starts - exact:
            k = self.edits[i]
            if not k or any((i, start + d) in exact for d in range(-k, k + 1)):
                continue
            # One character more on both sides shows whether the words end there.
            first = max(start - k - 1, 0)
            match = self.patterns[i].search(words[first:start + len(self.texts[i]) + k + 1])
            if match and sum(match.fuzzy_counts) <= k and whole(first + match.start(), first + match.end()):
                found.add(Place(first + match.start(), first + match.end(), sum(match.fuzzy_counts), i))
        return sorted(found)


def find_notices(text: Column, base: dict[str, str] | None = None, further: dict[str, str] | None = None) -> Column:
    """A struct with the notices of a whole text; null texts are empty.

    ``base`` notices (word sequence: label) count where they stand exactly: ``n_base`` places, of which
    ``first_word`` and ``last_word`` are the smallest and largest first words, and ``base_labels``. ``labels``
    adds those of inexact places and of ``further`` notices. ``places`` lists every place with its span in the
    text's characters and its wrong characters; ``score`` is the share of right ones in the best place, 0 without any.
    """
    base = BASE_NOTICES if base is None else base
    known = base | (FURTHER_NOTICES if further is None else further)
    notices, labels = list(known), list(known.values())

    def describe(finder: NoticeFinder, text: str) -> tuple:
        words = plain_words(text)
        n_words, places = words.count(" ") + bool(words), finder.find(words)
        if not places:
            return n_words, 0, None, None, "", "", 0.0, []
        first = [words.count(" ", 0, p.start) for p in places]
        last = [a + words.count(" ", p.start, p.end) for a, p in zip(first, places)]
        spans = [m.span() for _, m in zip(range(max(last) + 1), _WORD.finditer(text))]
        exact = [(w, labels[p.notice]) for w, p in zip(first, places) if p.edits == 0 and p.notice < len(base)]
        listed = [{"label": labels[p.notice], "notice": finder.texts[p.notice], "word": a, "start": spans[a][0], "end": spans[b][1],
                   "edits": p.edits} for a, b, p in zip(first, last, places)]
        return (n_words, len(exact), min(exact)[0] if exact else None, max(exact)[0] if exact else None,
                ",".join(sorted({name for _, name in exact})), ",".join(sorted({p["label"] for p in listed})),
                max(1 - p.edits / len(finder.texts[p.notice]) for p in places), listed)

    columns = [c.split()[0] for c in SCHEMA.split(", ")[:8]]

    @F.pandas_udf(SCHEMA)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(notices)
        for batch in batches:
            rows = pd.DataFrame([describe(finder, t or "") for t in batch], columns=columns)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return run(text)
