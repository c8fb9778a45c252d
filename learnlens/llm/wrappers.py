"""Main text of web pages by wrapper induction over the pages of each host."""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, takewhile

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.llm.reputation import host_of
from learnlens.llm.tables import join_groups, written

# Comments, elements whose content is no markup, declarations, and tags with their attributes.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|object|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_BLOCK = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th
thead tr ul""".split())
_CONTAINERS = set("html body div section main article center table tbody tr td".split())
_SECTIONS = set("html body div section main article center".split())
_NOT_TEXT = set("aside button dialog footer head menu nav search select".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = {"article", "main", "h1"}
# Names of the parts that visitors write: they vary from page to page, as an article does.
_VISITORS = set("""comment comments comment-list commentlist comments-area comments-section disqus disqus_thread respond""".split())
# Words in class, id or role that often name the parts around an article.
_AROUND = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
cookies disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo related respond share sharing sidebar
signup social sponsor sponsored subscribe toolbar widget""".split())
_HEAD_WORDS = {"header", "masthead"}
# An opening tag ends these open elements, up to the nearest list or table.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_HOLDERS = {"ul", "ol", "dl", "table"}
# Characters of a menu's entry at most.
_LONGEST_ENTRY = 60
# Levels of a page's tree that are aligned one by one.
_DEEPEST = 60
# What two nodes with the same text count for; more than any page has nodes.
_SAME = 1 << 32


def _is_around(tag: str, attributes: str) -> bool:
    """Whether an element holds no text of the page's own, whatever the host's other pages have."""
    if tag in _NOT_TEXT:
        return True
    names = {x for m in _NAMES.finditer(attributes) for x in m[1].lower().strip("\"'").split()} if tag in _CONTAINERS | _HOLDERS else set()
    return bool(names & _VISITORS) and tag not in ("html", "body", "main", "article")


def _is_hinted(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element's name speaks for template; headers do so only outside of an article."""
    if tag == "header" and not inside:
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    names = {w for m in _NAMES.finditer(attributes) for w in re.findall("[a-z]+", m[1].lower())}
    return bool(names & (_AROUND if inside else _AROUND | _HEAD_WORDS)) and not names & {"has", "no", "with"}


def _label(tag: str, attributes: str) -> str:
    """A container's tag with the letters of its class and id, which tell it from its neighbours."""
    names = "".join(m[1] for m in _NAMES.finditer(attributes)) if tag in _CONTAINERS else ""
    return tag + "." + re.sub("[^a-z]+", "-", names.lower()).strip("-") if names else tag


def _tag(label: str) -> str:
    return label.partition(".")[0]


def _without_forms(blocks: list[tuple], forms: list[int | None]) -> list[tuple]:
    """Leave out the text of forms, but not of one that wraps the page: it holds the article or half of all text."""
    sizes, wraps = Counter(), set()
    for (path, text, _), form in zip(blocks, forms):
        sizes[form] += len(text)
        if form is not None and any(_tag(x) in _ARTICLE for x in path[path.index("form"):]):
            wraps.add(form)
    kept = {f for f, n in sizes.items() if f is None or f in wraps or 2 * n >= sizes.total()}
    return [b for b, f in zip(blocks, forms) if f in kept]


def text_blocks(page: str | None) -> list[tuple[tuple[str, ...], str, bool]]:
    """The blocks of text of a page in order, each with the labels of the block elements around it.

    The last value says whether a name around the block speaks for template. Text within menus, small forms,
    visitors' comments and the like is left out. White space inside a block is one blank.
    """
    forms: list[int | None] = []
    blocks, run, stack, at = [], [], [], 0
    page = page or ""

    def flush() -> None:
        text = " ".join("".join(run).split())
        run.clear()
        if text and not any(s[1] for s in stack):
            blocks.append((tuple(s[2] for s in stack if s[0] in _BLOCK), text, any(s[3] for s in stack)))
            forms.append(next((s[4] for s in stack if s[0] == "form"), None))

    def close(n: int) -> None:
        flush()
        del stack[n:]

    def add(part: str) -> None:
        if part:
            run.append(html.unescape(part) if "&" in part else part)

    for m in _MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            run.append(" ")
        elif m[2]:
            place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if place is not None:
                close(place)
            elif tag in _BLOCK:
                flush()
        elif tag:
            around = _is_around(tag, m[4])
            hinted = _is_hinted(tag, m[4], any(s[0] in ("article", "main") for s in stack))
            if tag == "body" and any(s[0] == "head" for s in stack):
                close(next(i for i, s in enumerate(stack) if s[0] == "head"))
            if tag in _BLOCK or around or hinted and tag not in _VOID:
                if tag in _BLOCK and any(s[0] == "p" for s in stack):
                    close(max(i for i, s in enumerate(stack) if s[0] == "p"))
                for i in range(len(stack) - 1, -1, -1) if tag in _ENDS else ():
                    if stack[i][0] in _HOLDERS:
                        break
                    if stack[i][0] in _ENDS[tag]:
                        close(i)
                flush()
                if tag not in _VOID and not m[4].endswith("/"):
                    stack.append((tag, around, _label(tag, m[4]), hinted, at))
    add(page[at:])
    flush()
    return _without_forms(blocks, forms)


def _mark(path: tuple[str, ...], text: str) -> int:
    return xxhash.xxh3_64_intdigest("/".join(path) + "\n" + text) - (1 << 63)


def _layout(paths: list[tuple[str, ...]]) -> int:
    """A number for the sections that hold a page's text; its paragraphs, lists and tables do not matter."""
    sections = {"/".join(takewhile(lambda x: _tag(x) in _SECTIONS, p)) for p in paths}
    return xxhash.xxh3_64_intdigest("\n".join(sorted(sections))) - (1 << 63)


def outline(blocks: list[tuple[tuple[str, ...], str, bool]]) -> str:
    """A page's blocks without their texts: place, mark of place and text, and whether a name speaks for template."""
    return json.dumps([("/".join(p), _mark(p, t), int(hinted)) for p, t, hinted in blocks], separators=(",", ":"))


@lru_cache(maxsize=64)
def tree(outlined: str) -> tuple:
    """The tree of an outline: a node is (label, children), a leaf is (label, mark).

    Neighbouring blocks share the nodes that their places have in common. What lies deeper than ``_DEEPEST``
    nodes becomes part of the leaf's label.
    """
    root: tuple = ("", [])
    for place, mark, _ in json.loads(outlined):
        labels = place.split("/", _DEEPEST)
        node = root
        for label in labels[:-1]:
            last = node[1][-1] if node[1] else None
            if last is None or last[0] != label or isinstance(last[1], int):
                last = (label, [])
                node[1].append(last)
            node = last
        node[1].append((labels[-1], mark))
    return root


def match(a: tuple, b: tuple) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the best way to pair nodes of equal labels, in order and below paired parents.

    Returns its score and the marks of the paired leaves. Each pair counts 1, and leaves with the same text count
    ``_SAME`` more, so that fixed texts find each other before anything else is paired.
    """
    if a[0] != b[0]:
        return 0, []
    if len(a[1]) > len(b[1]):
        score, pairs = match(b, a)
        return score, [(x, y) for y, x in pairs]
    left, right = a[1], b[1]
    leaf = np.array([isinstance(y[1], int) for y in right], dtype=bool)
    labels = np.array([y[0] if f else "" for y, f in zip(right, leaf)], dtype=object)
    marks = np.array([y[1] if f else 0 for y, f in zip(right, leaf)], dtype=np.int64)
    best, inner = np.zeros((len(left) + 1, len(right) + 1), dtype=np.int64), {}
    for i, x in enumerate(left):
        if isinstance(x[1], int):
            gain = (leaf & (labels == x[0])) * (1 + _SAME * (marks == x[1]))
        else:
            gain = np.zeros(len(right), dtype=np.int64)
            for j in np.flatnonzero(~leaf):
                if right[j][0] == x[0]:
                    inner[i, j] = match(x, right[j])
                    gain[j] = inner[i, j][0]
        best[i + 1, 1:] = np.maximum.accumulate(np.maximum(best[i, 1:], best[i, :-1] + gain))
    pairs, i, j = [], len(left), len(right)
    while i and j:
        if best[i, j] == best[i - 1, j]:
            i -= 1
        elif best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += inner[i, j][1] if (i, j) in inner else [(left[i][1], right[j][1])]
    return 1 + int(best[-1, -1]), pairs


def _constant(page: str, models: list[str]) -> set[int]:
    """Marks of a page's leaves that meet the same text when the page is aligned with each of the models."""
    return {x for model in models for x, y in match(tree(page), tree(model))[1] if x == y}


def _grouped(outlines: DataFrame, least_pages: int) -> DataFrame:
    """One row per host and layout, with the group whose pages its pages are compared with.

    That is the layout's own pages if there are ``least_pages`` of them, else the host's pages of all layouts,
    and for a host with one page the pages of that layout which are alone on other hosts.
    """
    kinds = written(outlines.groupBy("kind").agg(F.first("host").alias("host"), F.first("layout").alias("layout"), F.sum("rows").alias(
        "rows"), F.count(F.lit(1)).alias("pages")), "layouts")
    hosts = written(kinds.groupBy("host").agg(F.sum("pages").alias("host_pages")), "hosts")
    alone = F.col("host_pages") < 2
    group = F.when(F.col("pages") >= least_pages, F.col("kind")).when(alone, F.xxhash64("layout")).otherwise(F.xxhash64("host"))
    return written(join_groups(kinds, hosts, "host", "host_pages", "kind").select(
        "kind", "host", "rows", "pages", alone.alias("alone"), group.alias("group")), "page_groups")


def learn_wrappers(pages: DataFrame, html_column: str, fixed_share: float = 0.8, least_pages: int = 5, models: int = 3) -> DataFrame:
    """What each host's pages have in common: marks of fixed texts.

    ``pages`` has ``host`` and the html. The trees of a group's different pages (see ``_grouped``) are aligned with
    those of up to ``models`` of them, drawn at random. A node whose text stays the same on at least ``fixed_share``
    of the pages is template, if these are ``least_pages`` or more. Where a name speaks for template too, half of two
    or more pages are enough. Only outlines of pages are shuffled.
    Returns ``host``, ``pages``, ``alone`` (the host has no second page) and ``fixed``.
    """
    def outlined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_blocks(p) for p in batch[html_column]]
            yield pd.DataFrame({"host": batch["host"], "layout": [_layout([b[0] for b in blocks]) for blocks in found],
                                "outline": [outline(blocks) for blocks in found]})

    outlines = pages.select("host", html_column).mapInPandas(outlined, "host string, layout long, outline string")
    outlines = written(outlines.groupBy("host", "layout", F.xxhash64("outline").alias("page")).agg(
        F.first("outline").alias("outline"), F.count(F.lit(1)).alias("rows")).withColumn("kind", F.xxhash64("host", "layout")), "outlines")
    kinds = _grouped(outlines, least_pages)
    members = written(join_groups(outlines.where("outline != '[]'").select("kind", "page", "outline"), kinds.select(
        "kind", "pages", "group"), "kind", "pages", "page"), "group_pages")
    # The page with the least hash of each part is as good as a random one.
    drawn = members.groupBy("group", F.pmod("page", F.lit(models)).alias("part")).agg(
        F.min_by("outline", "page").alias("model"), F.count(F.lit(1)).alias("n"))
    drawn = written(drawn.groupBy("group").agg(F.collect_list("model").alias("models"), F.sum("n").alias("different")).where(
        "different > 1"), "model_pages")

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for group, page, chosen in zip(batch["group"], batch["outline"], batch["models"]):
                same = _constant(page, list(chosen))
                found.update({(group, mark, hinted) for _, mark, hinted in json.loads(page) if mark in same})
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["group", "mark", "hinted", "n"])

    compared = join_groups(members, drawn, "group", "different", "page").where("models is not null")
    often = compared.select("group", "outline", "models").mapInPandas(align, "group long, mark long, hinted long, n long").groupBy(
        "group", "mark").agg(F.sum("n").alias("n"), F.max("hinted").alias("hinted")).where("n > 1")
    enough = (F.col("different") >= least_pages) & (F.col("n") >= fixed_share * F.col("different")) | (
        (F.col("hinted") == 1) & (2 * F.col("n") >= F.col("different")))
    fixed = often.join(drawn.select("group", "different"), "group").where(enough).groupBy("group").agg(
        F.collect_list("mark").alias("marks"), F.first("different").alias("different"))
    found = join_groups(kinds, written(fixed, "fixed_texts"), "group", "different", "kind")
    return written(found.groupBy("host").agg(F.sum("rows").alias("pages"), F.first("alone").alias("alone"), F.array_distinct(
        F.flatten(F.collect_set("marks"))).alias("fixed")), "wrappers")


def _in_article(path: tuple[str, ...]) -> bool:
    return any(_tag(x) in ("article", "main") for x in path)


def _list_around(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path to the outermost list around a block outside of an article; empty if there is none."""
    at = next((i for i, x in enumerate(path) if x in ("ul", "ol")), None)
    return () if at is None or _in_article(path) else path[:at + 1]


def content(page: str | None, fixed: set[int], alone: bool = False) -> str:
    """The page's varying text: that of its article or main elements if they hold most of it, else all of it.

    A list of short entries of which half or more are fixed is a menu, and its other entries go too. On a page that is
    ``alone`` on its host, names decide what varies: blocks whose names speak for template go if a longer one is left.
    """
    blocks = []
    for around, group in groupby(text_blocks(page), key=lambda b: _list_around(b[0])):
        group = list(group)
        varying = [b for b in group if _mark(*b[:2]) not in fixed]
        if not around or 2 * len(varying) > len(group) or any(len(b[1]) > _LONGEST_ENTRY for b in varying):
            blocks += varying
    inside = [b for b in blocks if _in_article(b[0])]
    if inside and sum(len(b[1]) for b in inside) >= sum(len(b[1]) for b in blocks if not b[2] and not _in_article(b[0])):
        blocks = inside
    elif alone and max((len(b[1]) for b in blocks if not b[2]), default=0) > max((len(b[1]) for b in blocks if b[2]), default=0):
        blocks = [b for b in blocks if not b[2]]
    return "\n\n".join(b[1] for b in blocks)


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page: its blocks in order, joined by blank lines.

    Null or empty pages give an empty text; pages without a host share the empty one. Returns ``key``, ``url``, ``text``.
    """
    rows = pages.select(F.col(key), F.col(url), F.col(html_column).alias("html"), host_of(F.col(url)).alias("host"))
    wrappers = learn_wrappers(rows, "html")

    @F.pandas_udf("string")
    def run(page: pd.Series, fixed: pd.Series, alone: pd.Series) -> pd.Series:
        return pd.Series([content(p, set() if f is None else set(f), bool(a)) for p, f, a in zip(page, fixed, alone)], dtype=object)

    placed = join_groups(rows, wrappers, "host", "pages", key)
    return placed.select(key, url, run("html", "fixed", "alone").alias("text"))
