"""Document operators against brute force, on small rows made up for the test."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from learnlens.llm import chunk_recipes, components, language, mixing, reputation, scoring, simhash, top_k, wrappers

SCHEMA = "doc_id long, text string, lang string, source string, size long, bits string, key string"


@pytest.fixture(scope="module")
def rows():
    r, words = random.Random(1), [f"w{i}" for i in range(400)]
    out = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "One  "), (5, "on e"), (6, "x" * 70_000), (7, "x" * 70_000 + " ")]
    for i in range(8, 140):
        text = r.choices(words, k=r.randrange(1, 300))
        if i % 5 == 0:
            text = out[r.randrange(8, i)][1].split() if i > 20 else text
            if i % 10 == 0:
                text[len(text) // 2] = "changed"
        out.append((i, " ".join(text)))
    return [(i, t, ("en", "de", None)[i % 3], (None, "b", "a", "ä")[i % 4], 1, "clash", None) for i, t in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    expected = {(i, min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    found = chunk_recipes.exact_duplicates(docs).drop("text_sha256").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(rows)
    assert chunk_recipes.exact_duplicates(docs.limit(0)).count() == 0


def test_chunks_are_cut_by_content():
    data = random.Random(2).randbytes(200_000)
    plain, moved = chunk_recipes.split_chunks(data), chunk_recipes.split_chunks(b"inserted" + data)
    assert b"".join(plain) == data and len(set(plain) - set(moved)) <= 1


def test_near_duplicates(docs, rows):
    prints = {i: simhash.fingerprint(t) for i, t, *_ in rows}
    near = {i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4} for i in prints}
    expected = {}
    for i in sorted(prints):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in expected:
                expected[j] = i
                todo += near[j]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == expected
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_bits():
    words = "a b c d e f b c d e".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(7)]
    assert simhash.fingerprint("A b\tc d e f b c d e ") == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3.5)
    assert simhash.fingerprint("a b") == xxhash.xxh64_intdigest(b"a b", 42) and simhash.fingerprint(None) == 0


def test_crowded_buckets_lose_no_link(spark):
    """Many fingerprints around a few centres: more than a block holds, with all links found."""
    r = random.Random(3)
    bits = list({c ^ sum(1 << b for b in r.sample(range(64), r.randrange(5))) for c in (0, 2 ** 63 - 1, 0x5555 << 20) for _ in range(150)})
    made = spark.createDataFrame([(b - (1 << 64) if b >> 63 else b, i) for i, b in enumerate(bits)], "bits long, node long")
    links = simhash.similar_fingerprints(made, 4, block=40)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    parent = list(range(len(bits)))
    for i, a in enumerate(bits):
        for j in range(i):
            if (a ^ bits[j]).bit_count() <= 4 and parent[i] != parent[j]:
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    assert [found.get(i, i) for i in range(len(bits))] == parent


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 80), (80, 80)], "a long, b long")
    assert {tuple(r) for r in components.connected_components(chain).collect()} == {(i, 0) for i in range(1, 51)} | {(90, 80)}


def test_mix_reaches_targets(docs, rows):
    out = mixing.mix(docs).collect()
    again = {r.doc_id: r.mix.copies for r in mixing.mix(docs.repartition(5)).collect()}
    assert {r.doc_id: r.mix.copies for r in out} == again and all(0 <= c <= 2 for c in again.values())
    sizes, taken, target = Counter(), Counter(), {}
    for r in out:
        assert r.mix.size == len((r.text or "").encode().split()) and r.bits == "clash"
        sizes[r.source] += r.mix.size
        taken[r.source] += r.mix.size * r.mix.copies
        target[r.source] = r.mix.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    free = {s: target[s] / w for s, w in zip(("a", "b", "ä", None), (5, 2, 1, 5)) if target[s] < 2 * sizes[s] - 1e-6}
    assert len({round(x, 3) for x in free.values()}) == 1
    assert all(abs(taken[s] - target[s]) <= 2 for s in sizes)
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("slice_rows", [20, 10_000])
def test_mix_is_a_pareto_sample_filled_up(spark, monkeypatch, slice_rows):
    """Against the same sampling done one document after another, and against the best sum that can be reached."""
    monkeypatch.setattr(mixing, "_BUCKET_ROWS", slice_rows)
    r = random.Random(12)
    made = [(i, " ".join("w" * int(r.paretovariate(0.8) * 3 % 500)), "ab"[i % 3 > 0], 7) for i in range(150)] + [(None, "x y", "a", 7)] * 2
    table = spark.createDataFrame(made, "doc_id long, text string, source string, mix int")
    out = mixing.mix(table).collect()
    assert len(out) == len(made) and out[0].__fields__ == ["doc_id", "text", "source", "mix"]
    plan = mixing.inclusion(*_sizes(table), most=2.0, lean=0.1).collect()
    for source in plan:
        mine = [x for x in out if x.source == source.source_key[1:] and x.mix.size]
        chances = {n: (c.copies, c.chance) for n, c in source.classes.items()}
        assert len({c + p for c, p in chances.values()}) > 1 or source.target == 2 * source.source_size
        taken = sum(x.mix.size * x.mix.copies for x in mine)
        sums = {0}
        for x in mine:
            copies, chance = chances[x.mix.size.bit_length()]
            assert x.mix.copies - copies in ((0, 1) if chance else (0,))
            sums |= {s + x.mix.size for s in sums} if chance else set()
        certain = sum(x.mix.size * chances[x.mix.size.bit_length()][0] for x in mine)
        assert abs(taken - source.target) <= min(abs(certain + s - source.target) for s in sums) + 1
        if slice_rows > len(made):
            hashes = spark.createDataFrame([(x.doc_id,) for x in mine], "k long").select(F.xxhash64(F.lit(11), "k")).collect()
            order = []
            for x, (h,) in zip(mine, hashes):
                u, (copies, p) = (((h % 2 ** 64) >> 11) + 0.5) / 2 ** 53, chances[x.mix.size.bit_length()]
                order += [(u / (1 - u) * (1 - p) / p, x.doc_id or -1, x.mix.size, x.mix.copies > copies)] if p else []
            rest, wrong = source.rest, 0
            for _, _, size, more in sorted(order):
                wrong += more != (size <= rest)
                rest -= size * (size <= rest)
            # One more document and one exchange close the sum.
            assert wrong <= 3


def _sizes(table):
    sizes = table.select("source", mixing._source_key(F.col("source")).alias("source_key"), mixing.n_words(F.col("text")).alias("size"))
    return sizes, mixing.source_targets(sizes, (5, 2, 1), 1.5, 2.0)


def test_scores(docs, rows):
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    found = {r.doc_id: r for r in scoring.score_documents(docs, training).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t, *_ in rows}
    counts = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, t in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in counts for w in t), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in t)) and r.score < 0
    assert scoring.score_documents(docs.limit(0), training).count() == 0


def test_scores_learn_from_whole_texts(spark):
    """An order of words that comes only after each text's first 100 tokens is learned."""
    r = random.Random(4)
    made = [(i, " ".join(r.choices("ab", k=100) + ["a", "b"] * 300)) for i in range(400)] + [(400, " ".join(["a", "b"] * 100))]
    rows = spark.createDataFrame(made, "doc_id long, text string").repartition(2)
    last = scoring.score_documents(rows, F.col("doc_id") < 400).where("doc_id = 400").first()
    assert last.score > 0.5 * last.base_score


def test_lanes_hold_every_token():
    for sizes in ([1], [70, 1, 400, 3], [5000, 2], [9] * 300):
        texts = np.split(np.arange(sum(sizes)), np.cumsum(sizes)[:-1])
        tokens, ahead, first = scoring.side_by_side(texts, -1, 7)
        assert set(tokens.ravel()) == set(range(sum(sizes))) and tokens.size < sum(sizes) + 7
        assert set(tokens[first]) == {t[0] for t in texts}
        assert all(a == (-1 if f else t - 1) for a, f, t in zip(ahead, first[0], tokens[0]))


def test_recurrent_model_learns_order_and_sums_to_one():
    text = np.tile(np.arange(8), 400)
    model = scoring.RecurrentModel.from_counts(np.full(8, 400.0), 1.0, width=4, hidden=8)
    before = model.score([text], 7)[0]
    for _ in range(20):
        model.learn(text.reshape(-1, 64).T, np.full(50, 7), rate=0.1)
    assert model.score([text], 7)[0] > 0.2 * before
    alone = [model.score([t], 7)[0] for t in (text[:5], text[:300])]
    assert model.score([text[:5], text[:300]], 7, lanes=1, window=16) == pytest.approx(alone, rel=1e-4)
    h = np.ones((1, 8), np.float32)
    assert sum(np.exp(model.log_probabilities(h, np.array([y])))[0] for y in range(9)) == pytest.approx(1, rel=1e-4)


def test_language(spark):
    r = random.Random(6)
    kinds = {"aa": ["the", "and", "with", "of"], "bb": ["und", "der", "für", "nicht"]}
    made = [(i, " ".join(r.choices(kinds[k], k=9)), k) for i in range(200) for k in [("aa", "bb")[i % 2]]]
    model = language.learn_languages(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    odd = [(-1, None, "aa"), (-2, "12 !!", "bb"), (-3, "", None), (-4, "für " * 400_000, None)]
    out = spark.createDataFrame(made + odd, "doc_id long, text string, lang string").select(
        "doc_id", "lang", language.predict_language(model, F.col("text")).alias("p")).collect()
    assert all(r.p.lang == r.lang and r.p.accepted for r in out if r.doc_id >= 0)
    assert {r.doc_id: (r.p.lang, r.p.accepted) for r in out if r.doc_id < 0} == {
        -1: ("und", False), -2: ("und", False), -3: ("und", False), -4: ("bb", True)}


def test_every_label_is_learned(spark):
    made = spark.createDataFrame([(i, f"word{i % 210}", f"l{i % 210}") for i in range(420)], "doc_id long, text string, lang string")
    assert len(language.learn_languages(made).languages) == 210


def test_top_k(spark):
    r = np.random.default_rng(1)
    made = [(i, [float(x) for x in r.integers(-3, 4, 6) / 4]) for i in range(90)] + [
        (90, None), (91, [None] * 6), (92, [float("nan")] * 6), (93, [float("inf")] * 6), (94, []), (100, [])]
    v = {i: np.floor(1024 * np.array(x)) for i, x in made[:90]}
    rows = spark.createDataFrame(made, "id long, x array<float>").select("id", top_k.whole_vector(F.col("x")).alias("v"))
    found = sorted(tuple(r) for r in top_k.top_k(rows, F.col("id") % 10 == 0, k=7, block=16).collect())
    assert found == [(q, n + 1, -i, int(s)) for q in range(0, 90, 10) for n, (s, i) in enumerate(
        sorted(((v[q] @ v[i], -i) for i in v if i != q), reverse=True)[:7])]
    assert top_k.top_k(rows.limit(0), F.col("id") % 10 == 0).count() == 0


def test_search_block_computes_few_whole_scores():
    r = np.random.default_rng(2)
    for scale in (1, 2 ** 14, 2 ** 17):
        v = np.floor(1024 * r.normal(0, 0.125, (6000, 64))).astype(np.int64) * scale
        v[3000:3400] = v[7]
        ids, scores = np.arange(6000), v[:200] @ v.T
        scores[ids[:200], ids[:200]] = -2 ** 62
        found = list(top_k.search_block(ids[:200], v[:200], ids, v, 10, 4))
        order = np.argsort(-scores, axis=1, kind="stable")[:, :10]
        assert (np.concatenate([f[1] for f in found]).reshape(-1, 10) == order).all()
        assert (np.concatenate([f[2] for f in found]).reshape(-1, 10) == np.take_along_axis(scores, order, 1)).all()
        assert sum(f[3] for f in found) < scores.size / 2


def test_urls(spark):
    urls = ["http://A.Good.com/x?y", "https://good.com", "http://bad.org/en/1#top", "nothing", None] + ["http://w.worse.org/a"] * 30
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = pages.where("page_id > 6").select("page_id", F.lit(True).alias("bad")).union(pages.where("page_id = 2").select(
        "page_id", F.lit(False)))
    out = {r.page_id: r for r in reputation.judge_urls(pages, [("allow", "com/"), ("block", "good.com/x")], labels).collect()}
    assert (out[0].host, out[0].path, out[0].rule, out[0].verdict) == ("a.good.com", "/x", "good.com/x", "block")
    assert (out[1].path, out[1].rule, out[3].host, out[4].host, out[5].verdict) == ("", None, "", "", "block")
    assert len(out) == len(urls)


# Two made-up page layouts, one without article tags.
PLAIN = """<body><div id=top><ul><li>Home<li>About {i}</ul></div><div class="cookie-notice">We use cookies</div><div class=box><h1>Title
{i}</h1><p>First &amp; {i} <b>bold</b><br>line<p>{long}</div><div class=comments><p>Nice {i}!</p></div><div>All rights reserved</div></body>"""


def test_wrappers(spark):
    long = [f"story {i} " * 30 for i in range(12)]
    made = [(i, "http://h.example/", PLAIN.format(i=i, long=t)) for i, t in enumerate(long)]
    made += [(50, None, None), (51, "x", ""), (52, "http://one.example", "<article><header><h1>A</h1></header><p>B<form>C</form></article><nav>D")]
    out = {r.page_id: r.text for r in wrappers.extract_text(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert out == {i: f"Title {i}\n\nFirst & {i} bold line\n\n{t.strip()}" for i, t in enumerate(long)} | {50: "", 51: "", 52: "A\n\nB"}


def page_texts(spark, pages):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in wrappers.extract_text(rows).orderBy("page_id").collect()]


def test_text_beside_the_largest_part_of_a_page_stays(spark):
    page = "<div id=content><h1>Title {i}</h1><div class=lead>Lead {i}</div><div class=text>{long}</div><table><tr><th>Head {i}</table></div>"
    made = [("http://h.example/", page.format(i=i, long=f"story {i} " * 30)) for i in range(6)]
    assert page_texts(spark, made) == [f"Title {i}\n\nLead {i}\n\n{(f'story {i} ' * 30).strip()}\n\nHead {i}" for i in range(6)]


def test_notices_of_each_layout_go(spark):
    """Two layouts of half the pages each, and a short page without their notices."""
    layouts = ["<div class=one><p>Story {i}</p><p>All rights reserved</div>", "<div class=two><p>Report {i}</p><p>Printed on paper</div>"]
    made = [("http://h.example/", layouts[i % 2].format(i=i)) for i in range(12)] + [("http://h.example/", "<p>Gone")]
    assert page_texts(spark, made) == [f"{('Story', 'Report')[i % 2]} {i}" for i in range(12)] + ["Gone"]


def test_names_and_forms_lose_no_article_text(spark):
    pages = ['<article><p>A</p><img class="banner" src=x><p>B</p></article>',
             '<article><h2 id="social-impact">C</h2><section id="related-work"><p>D</p></section></article>',
             "<head><title>T</title><body><form id=f><div>E</div><div>F</div></form>"]
    assert page_texts(spark, [(f"http://{i}.example/", p) for i, p in enumerate(pages)]) == ["A\n\nB", "C\n\nD", "E\n\nF"]


def test_tree_matching_finds_the_best_pairs():
    """Against all ways to pair two small random trees."""
    r = random.Random(8)

    def brute(a, b):
        if a[0] != b[0] or isinstance(a[1], int) != isinstance(b[1], int):
            return 0
        if isinstance(a[1], int):
            return 1 + wrappers._SAME * (a[1] == b[1])

        def rest(i, j):
            if i == len(a[1]) or j == len(b[1]):
                return 0
            here = brute(a[1][i], b[1][j])
            return max(rest(i + 1, j), rest(i, j + 1), here + rest(i + 1, j + 1) if here else 0)
        return 1 + rest(0, 0)

    def page():
        places = [("body",), ("body", "div"), ("body", "div", "p"), ("body", "ul", "li"), ("p",)]
        return wrappers.tree(wrappers.outline([(r.choice(places), r.choice("abc"), False) for _ in range(r.randrange(7))]))

    for _ in range(300):
        a, b = page(), page()
        score, pairs = wrappers.match(a, b)
        assert score == brute(a, b) and sum(x == y for x, y in pairs) == score // wrappers._SAME
    deep = wrappers.tree(wrappers.outline([(("div",) * 5000, "x", False)]))
    assert wrappers.match(deep, deep)[0] > wrappers._SAME


def test_page_alone_on_its_host(spark):
    """Header, sidebar and newsletter form go without a second page to compare with; shared notices by other hosts' pages."""
    page = ("<body><div class=site-header><h2>Site {i}</h2></div><div class=content><h2>Title {i}</h2><p>Story {i} of some length</p></div>"
            "<div class=box>Made with a kit</div><div class=sidebar><h3>Recent {i}</h3></div><form><p>Letters {i}</p><input></form>")
    made = [(f"http://h{i}.example/", page.format(i=i)) for i in range(6)]
    made.append(("http://other.example/", "<div class=widget>All of the text</div>"))
    assert page_texts(spark, made) == [f"Title {i}\n\nStory {i} of some length" for i in range(6)] + ["All of the text"]


def test_moved_text_is_no_template(spark):
    """A text that stands in another order than its neighbours on most pages still meets itself on the models."""
    made = [("http://h.example/", "".join(f"<p>{x}</p>" for x in (["Notice"] + [f"Part {i} {j}" for j in range(i % 4)]))) for i in range(12)]
    assert page_texts(spark, made) == ["\n\n".join(f"Part {i} {j}" for j in range(i % 4)) for i in range(12)]
