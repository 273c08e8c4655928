"""Spelling variants, whitening and url rules against plain versions on small tables with odd rows."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from valora.llm import spelling, urlfilter, whitening


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(occurrences, letters, count, times):
    words = {w: n for w, n in Counter(w for w in occurrences if w and len(w) >= letters).items() if n >= count}
    near = {w: [v for v in words if v != w and one_edit_apart(v, w)] for w in words}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= times * words[w]:
            forms[w] = best
    rows = set()
    for w in words:
        root = w
        while root in forms:
            root = forms[root]
        rows.add((w, words[w], len(near[w]), forms.get(w), words.get(forms.get(w)), root))
    return rows


def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL", 20)
    draw = random.Random(5)
    # Few letters make many anagrams and chains of forms; some words are long, or hold letters beyond a-z.
    vocabulary = ["".join(draw.choice("abc") for _ in range(draw.choice([3, 4, 4, 5, 5, 6]))) for _ in range(150)]
    vocabulary += ["éabc", "àabc", "𝔘abc", "a" * 3000, "a" * 3001, "ab", ""]
    occurrences = [w for w in vocabulary for _ in range(int(6 ** draw.uniform(0, 3)))] + ["a" * 3000, "a" * 3001, None]
    draw.shuffle(occurrences)
    words = spark.createDataFrame([(w,) for w in occurrences], "word string")
    found = spelling.group_variants(words, 3, 2, 5).select("word", "n", "n_near", "form", "form_n", "root").collect()
    expected = plain_variants(occurrences, 3, 2, 5)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert any(r.form and r.root != r.form for r in found)


def test_words_of_documents_keep_accents_and_skip_nulls(spark):
    docs = spark.createDataFrame([(1, "ÉTÉ Été, x2y"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.document_words(docs).collect()] == ["ÉtÉ", "Été", "x", "y"]
    assert spelling.group_variants(spelling.document_words(docs)).count() == 0


@pytest.mark.parametrize("dim, components", [(3, 5), (40, 6)])
def test_whitening_equals_a_full_decomposition(spark, dim, components):
    rng = np.random.default_rng(dim)
    vectors = rng.standard_normal((300, dim)) * np.linspace(3, 1, dim)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)] + [
        (900, None, 0), (901, [], 0), (902, [float("nan")] + [0.0] * (dim - 1), 0), (903, [None] * dim, 0), (904, [1.0], 0),
        (905, [float("inf")] * dim, 0), (906, [1e300] * dim, 0)]
    docs = spark.createDataFrame(rows, "vec_id long, v array<double>, x long")
    white, model = whitening.whitened(docs, "v", components, offset=1_000_000)
    found = {r.row.vec_id: r for r in white.collect()}
    assert sorted(found) == list(range(300)) and found[5].row.x == 5

    grid = np.floor(vectors * 64).astype(np.int64) + 1_000_000
    centred = grid - grid.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ axes[:, ::-1] / np.sqrt(variances[::-1]))[:, :components]
    measured = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(np.abs(measured), np.abs(expected), atol=1e-8)
    assert np.allclose(model.variances, variances[::-1][:components], rtol=1e-12)
    assert found[3].deviation == int(np.square(300 * grid[3] - grid.sum(axis=0)).sum())
    assert whitening.identity_error(white, 300, measured.shape[1]) < 1e-9


def test_whitening_of_equal_vectors_and_of_none(spark):
    docs = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, v array<double>")
    rows, model = whitening.whitened(docs, "v", 2)
    assert [(r.deviation, r.whitened) for r in rows.collect()] == [(0, []), (0, [])] and model.n == 2
    rows, model = whitening.whitened(docs.limit(0), "v", 2)
    assert rows.count() == 0 and model is None


# Made-up sites.
RULES = [("allow", "org", "/"), ("block", "bad.org", "/x"), ("block", "com", "/ads/"), ("allow", "ok.com", "/ads/")]


def test_verdicts_pass_to_aliases_unless_one_is_allowed(spark):
    links = [("http://a.net/1", "http://b.com/ads/1"), ("http://c.net/", "http://a.net/1#part"),
             ("http://d.net/", "http://b.com/ads/2"), ("http://d.net/", "http://e.org/"), (None, "http://f.net/"),
             ("http://f.net/", "http://f.net/")]
    urls = {"http://a.net/1#top": "block None", "http://c.net/": "block None", "http://d.net/": "allow None",
            "http://B.COM/ads/1?q=/": "block com/ads/", "http://ok.com/ads/": "allow ok.com/ads/",
            "http://sub.bad.org/x/y": "block bad.org/x", "http://notbad.org/x": "allow org/", "http://org": "allow None",
            "no address": "allow None", "": "allow None", None: "allow None", "http://f.net/": "allow None"}
    pages = spark.createDataFrame([(u, 1) for u in urls] * 2, "url string, host int")
    found = urlfilter.judge_urls(pages, spark.createDataFrame(RULES, urlfilter.RULES),
                                 spark.createDataFrame(links, "source string, target string")).collect()
    assert len(found) == 2 * len(urls)
    assert {r.row.url: f"{r.verdict} {r.rule}" for r in found} == urls
    assert {r.row.url: (r.host, r.path) for r in found}["http://B.COM/ads/1?q=/"] == ("b.com", "/ads/1")
    none = urlfilter.judge_urls(pages.limit(0), spark.createDataFrame([], urlfilter.RULES),
                                spark.createDataFrame([], "source string, target string"))
    assert none.count() == 0


def test_links_declared_in_a_page_head(spark):
    heads = {
        "<link rel=\"stylesheet\" href='/s.css'><link href='/a?x=1&amp;y=2' rel='canonical'>": "https://h.net/a?x=1&y=2",
        "<META HTTP-EQUIV=refresh CONTENT='0; URL=//other.net/'>": "https://other.net/",
        "<link rel=canonical href=next.html>": "https://h.net/dir/next.html",
        "<!-- <link rel=canonical href=/no> --><meta name=x content='0;url=/no'>": None,
        "</head><body><link rel=canonical href=/no>": None, "<!--" * 50_000: None}
    pages = spark.createDataFrame([("https://h.net/dir/page", h) for h in heads] + [(None, "<link rel=canonical href=/a>"), ("u", None)],
                                  "url string, html string")
    found = [r.target for r in urlfilter.declared_links(pages).collect()]
    assert sorted(found) == sorted(t for t in heads.values() if t)


def test_one_edit_on_all_short_words():
    words = ["".join(w) for n in (2, 3) for w in itertools.product("ab", repeat=n)]
    for a, b in itertools.product(words, words):
        if 0 <= len(b) - len(a) <= 1:
            codes = [np.array([[ord(c) for c in w]]) for w in (a, b)]
            assert bool(spelling.one_edit(*codes)[0]) == one_edit_apart(a, b), (a, b)
