"""Corpus operations against brute force and exact round trips. All texts here are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from valora.llm import (chat, decontamination, mixing, neardup, pagetext, quality, repeatedlines, sharding, suffixmodel,
                        vectorsearch)

DOCS = "doc_id long, source string, text string"


def made_up_words(rng, n, variety=400):
    return " ".join(f"w{rng.randrange(variety)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts, exact and near copies, repeated rows, and rows with nulls and empty texts."""
    rng = random.Random(5)
    rows = [(i, "abc"[i % 3], made_up_words(rng, rng.randrange(1, 90))) for i in range(60)]
    base = made_up_words(rng, 120, 10_000)
    for i in range(60, 80):
        words = base.split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = "other"
        rows.append((i, "a", " ".join(words)))
    rows += [(80, None, base.upper()), (81, "b", ""), (82, "b", None), (83, "b", " \n\t"), (None, "c", "a b"), rows[3], rows[3]]
    return spark.createDataFrame(rows, DOCS)


def test_shards_are_even_gapless_and_reproducible(spark, docs):
    one = sharding.assign_shards(docs, 5, seed=3).collect()
    again = sharding.assign_shards(docs.repartition(7), 5, seed=3).collect()
    assert sorted(map(str, one)) == sorted(map(str, again))
    by_shard = [sorted(r.slot for r in one if r.shard == s) for s in range(5)]
    assert all(slots == list(range(len(slots))) for slots in by_shard)
    assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1
    assert sharding.assign_shards(docs.limit(0), 5).count() == 0


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_permutation_and_its_inverse(spark, n):
    numbers = spark.range(n).withColumn("n", F.lit(n) + F.col("id") * 0)
    grid = dict(zip("ab", sharding.grid(F.col("n"))))
    found = numbers.withColumns(grid).withColumn("p", sharding.permuted_position(*map(F.col, ("id", "n", "a", "b")), 1)) \
        .withColumn("back", sharding.original_number(*map(F.col, ("p", "n", "a", "b")), 1)).collect()
    assert sorted(r.p for r in found) == list(range(n))
    assert all(r.back == r.id for r in found)


def test_chat_round_trip(spark):
    nasty = "\\### <turn> <\\/turn> </turn>\n<text><next>"
    turns = [(1, 0, "user", nasty), (1, 1, "user", "more"), (1, 2, "assistant", nasty), (1, 3, "assistant", None),
             (2, 1, None, "x"), (2, None, "a</turn>", "last"), (None, 0, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.format_conversations(table).select(
        "conv_id", "formatted", "segments", chat.parsed_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", nasty), ("user", "more"), ("assistant", nasty), ("assistant", "")]
    assert found[1].formatted.count("<turn>") == 2
    assert [tuple(t) for t in found[2].turns] == [("", "x"), ("a</turn>", "last")]
    assert found[1].learned == nasty and found[None].learned == "" and len(found[None].turns) == 1
    assert all(r.formatted == "".join(s.text for s in r.segments) for r in found.values())


def test_capped_shares_and_flow():
    assert mixing.capped_shares({"a": 10, "b": 100}, {"a": 1, "b": 1}, 100, 2) == {"a": 20.0, "b": 80.0}
    flows = mixing.route([(("a", "b"), 100), (("a",), 10), (("b",), 30)], {"a": 90, "b": 60}, 2)
    assert sum(f.get("a", 0) for f in flows) == 90 and sum(f.get("b", 0) for f in flows) == 60
    assert all(sum(f.values()) <= 2 * n for f, n in zip(flows, (100, 10, 30)))


def test_mix_comes_near_its_targets(spark, docs):
    mixed, sizes, targets = mixing.mix_sources(docs, lambda names: dict.fromkeys(names, 1), 1.2, 2)
    rows = mixed.collect()
    assert len(rows) == docs.count() and max(len(r.taken_for) for r in rows) <= 2
    for source, target in targets.items():
        taken = sum(len(r.taken_for) * r.n_words for r in rows if r.source == source)
        assert abs(taken - target) <= 130, source
    assert mixing.mix_sources(docs.limit(0), lambda names: {}, 1.2, 2)[0].count() == 0


def test_near_duplicates_match_all_pairs(spark, docs):
    rows = docs.distinct().collect()
    sets = []
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = {(r.doc_id, len(s), smallest[g]) for r, s, g in zip(rows, sets, group)}
    found = neardup.near_duplicates(docs)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found.collect()} == expected
    stay = neardup.one_of_each(docs).collect()
    assert len(stay) == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


def test_near_copies_of_a_widely_quoted_text_are_neighbours(spark):
    """Classes 0 and 1 agree in most minima; the others quote them and share all their buckets."""
    rng = np.random.default_rng(3)
    low = rng.integers(0, 1 << neardup.BITS, (2_000, neardup.MINIMA), dtype=np.uint64)
    agree = rng.random(low.shape) < np.where(np.arange(len(low)) < 2, 0.82, 0.37)[:, None]
    low = np.where(agree, low[0], low)
    per_long = 64 // neardup.BITS
    shifts = np.arange(per_long, dtype=np.uint64) * np.uint64(neardup.BITS)
    packed = (low.reshape(len(low), -1, per_long) << shifts).sum(axis=2, dtype=np.uint64).view(np.int64)
    classes = spark.createDataFrame([(i, [1, 2, 3, 4], p.tolist()) for i, p in enumerate(packed)],
                                    "digest long, bands array<long>, packed array<long>")
    assert {0, 1} in [{r.digest, r.centre} for r in neardup.neighbours(classes).collect()]


def test_few_pairs_connect_many_near_copies(spark):
    """1,000 copies agree in most minima, and any two share many of their 48 buckets."""
    rng = np.random.default_rng(5)
    low = rng.integers(0, 1 << neardup.BITS, (1_000, neardup.MINIMA), dtype=np.uint64)
    low = np.where(rng.random(low.shape) < 0.8, low[0], low)
    per_long = 64 // neardup.BITS
    shifts = np.arange(per_long, dtype=np.uint64) * np.uint64(neardup.BITS)
    packed = (low.reshape(len(low), -1, per_long) << shifts).sum(axis=2, dtype=np.uint64).view(np.int64)
    bands = np.where(rng.random((1_000, neardup.BANDS)) < 0.5, np.arange(neardup.BANDS), rng.integers(1_000, 1 << 60, (1_000, neardup.BANDS)))
    classes = spark.createDataFrame([(i, b.tolist(), p.tolist()) for i, (b, p) in enumerate(zip(bands, packed))],
                                    "digest long, bands array<long>, packed array<long>")
    pairs = neardup.neighbours(classes)
    assert pairs.count() < 20_000
    assert neardup.connected_components(pairs).agg(F.count("node"), F.countDistinct("label")).first() == (1_000, 1)


def test_a_large_group_with_few_strangers_is_not_dealt_into_smaller_buckets(spark, monkeypatch):
    """600 varied copies of class 0 share a bucket with 20 strangers; the last of these is like one copy only."""
    rng = np.random.default_rng(7)
    low = rng.integers(0, 1 << neardup.BITS, (620, neardup.MINIMA), dtype=np.uint64)
    low[:600] = np.where(rng.random((600, neardup.MINIMA)) < 0.75, low[0], low[:600])
    low[619] = np.where(rng.random(neardup.MINIMA) < 0.7, low[300], low[619])
    per_long = 64 // neardup.BITS
    shifts = np.arange(per_long, dtype=np.uint64) * np.uint64(neardup.BITS)
    packed = (low.reshape(len(low), -1, per_long) << shifts).sum(axis=2, dtype=np.uint64).view(np.int64)
    classes = spark.createDataFrame([(i, [1], p.tolist()) for i, p in enumerate(packed)],
                                    "digest long, bands array<long>, packed array<long>")
    written, stored = [], neardup.stored
    monkeypatch.setattr(neardup, "stored", lambda df, name: written.append(name) or stored(df, name))
    groups = neardup.connected_components(neardup.neighbours(classes))
    assert "members" not in written
    assert {r.node for r in groups.collect()} == {*range(600), 619}


def test_benchmark_hits_match_brute_force(spark):
    rng = random.Random(2)
    items = [made_up_words(rng, n, 4) for n in (0, 1, 3, 6, 9, 9)] + [None]
    texts = [made_up_words(rng, n, 5).upper() for n in (0, 1, 5, 40, 300)] + [None]
    windows = {}
    for i, item in enumerate(items):
        words = (item or "").split()
        size = min(len(words), 5)
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(str(i))
    found = decontamination.with_benchmark_hits(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), window=5, items_per_pass=3).collect()
    for r in found:
        words, hit, names = (r.text or "").lower().split(), set(), set()
        for window, ids in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    names |= ids
        assert (r.n_words, {i for s in r.hits for i in range(s.begin, s.end)}, r.hit_items) == (len(words), hit, sorted(names))


def test_vector_search_matches_all_scores(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-30, 30, (300, 8))
    vectors[7] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (None, vectors[0].tolist()), (901, [1, None] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<int>").repartition(3)
    found = vectorsearch.top_matches(table, F.col("vec_id") % 20 == 0, k=5, block=4, rows_at_once=50).collect()
    for q in range(0, 300, 20):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == scores
    assert vectorsearch.top_matches(table.limit(0), F.lit(True)).count() == 0


def test_main_text_of_a_page(spark):
    page = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy</div>"
            "<article><h1>Head &amp; line</h1><p>One<br>two <b>three<p>Four</p><section class=comments><p>Nice!</p></section></article>"
            "<footer>&copy; us</footer><p clas")
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    found = {r.page_id: r.text for r in pagetext.with_main_text(pages).collect()}
    assert found == {1: "Head & line\n\nOne two three\n\nFour", 2: "", 3: ""}


def test_long_paragraphs_of_a_page_without_article():
    rng = random.Random(6)
    table = np.array(pagetext.LABELLED_BLOCKS, dtype=float)
    tree = pagetext.learn_tree(table[:, :-1], table[:, -1])
    long, other = made_up_words(rng, 300), made_up_words(rng, 45)
    links = "".join(f"<a href=x>{w}</a> " for w in made_up_words(rng, 60).split())
    assert pagetext.main_text(f"<p>{long}</p>", tree) == long
    page = f"<div><a href=x>Home</a></div><p>{long}</p><h2>Next part</h2><p>{other}</p><p>{links}</p><div><a href=x>Top</a></div>"
    assert pagetext.main_text(page, tree) == f"{long}\n\nNext part\n\n{other}"


@pytest.mark.parametrize("page, text", [
    ("<div class='content-sidebar-wrap'><main><p>Own text</p></main><div class=sidebar><p>Other</p></div></div>", "Own text"),
    ("<div class='has-sidebar'><h1>Head</h1><article><p>Own text</p></article></div>", "Own text"),
    ("<form id=page><div id='header-and-menu'><ul><li><a href=x>Home</a></ul><article><p>Own text</p></article></div></form>", "Own text"),
    ("<main><div class='with-related'><article><p>Own text</p></article></div></main>", "Own text"),
    ("<article><p>Own text</p><div class=related><article><p>Teaser</p></article></div></article>", "Own text"),
    ("<article><p>Own text</p></article><div id=comments><article><p>Nice!</p></article></div>", "Own text"),
    ("<aside><article><p>Teaser</p></article></aside><main><p>Own text</p></main>", "Own text"),
])
def test_side_words_around_the_main_text(page, text):
    table = np.array(pagetext.LABELLED_BLOCKS, dtype=float)
    assert pagetext.main_text(page, pagetext.learn_tree(table[:, :-1], table[:, -1])) == text


def test_repeated_line_runs(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(20)) for x in "abc")
    texts = [f"{a}\n{b}\n\n{c}\nfirst", f"intro\n{a}\n{b}\n{c}\nown", f"{a}\n{b}", None, "", f"{a}\n{b}\n{c}\n{a}\n{b}\n{c}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in repeatedlines.delete_repeated_lines(table).collect()}
    assert found == {0: texts[0], 1: "intro\nown", 2: texts[2], 3: None, 4: "", 5: ""}


def test_repeated_lines_with_other_white_space_around(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    texts = [f"{a}\n{b}\nfirst", f"{a}\r\n{b}\r\nsecond", f"\t{a} \v\n\t\t{b}\f\nthird"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in repeatedlines.delete_repeated_lines(table).collect()}
    assert found == {0: texts[0], 1: "second", 2: "third"}


def test_quality_on_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, made_up_words(rng, 30) if i % 2 else " ".join(w + "!!" for w in made_up_words(rng, 30).split())) for i in range(200)]
    table = spark.createDataFrame(rows + [(None, None), (500, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, label int")
    found = quality.with_quality_score(table, quality.train_classifier(table, labels, bits=12)).collect()
    assert len(found) == 202 and all(0 <= r.score <= 1 for r in found)
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in found if r.doc_id is not None and 100 <= r.doc_id < 200)


def test_language_model_probabilities(spark, docs):
    scored = suffixmodel.score_texts(docs.drop("source"), F.col("doc_id") % 4 != 0).collect()
    assert len(scored) == docs.count() and all(r.score < 0 for r in scored)
    empty = [r for r in scored if r.doc_id in (81, 82, 83)]
    assert {r.n_tokens for r in empty} == {1} and len({r.score for r in empty}) == 1


def test_next_byte_distributions_sum_to_one(spark):
    """Also: the tree scores alike whole and in slices, and as the written-out formula does."""
    text = "the cat sat on the mat and the dog sat on the cat " * 30
    counts = suffixmodel.corpus_counts(spark.createDataFrame([(text,)], "text string"))
    learned = suffixmodel.learn_contexts(counts)
    whole, *none = suffixmodel.tree_slices(learned, 10**9)
    slices = list(suffixmodel.tree_slices(learned, 10))
    assert not none and len(slices) > 2
    depth = suffixmodel.DEPTH
    chances = [{(r.context, r.byte): r for r in table.collect()} for table in learned]
    unseen = (1 - sum(r.chance for r in chances[0].values())) / (256 - len(chances[0]))

    def chance(before, byte):
        lost = 1.0
        for d in range(depth, -1, -1):
            context = int.from_bytes(before[depth - d:], "big")
            followers = [r for (c, _), r in chances[d].items() if c == context and r.kept]
            if (context, byte) in chances[d] and followers:
                return lost * chances[d][context, byte].chance
            if followers and d:
                lost *= followers[0].lost
        return lost * unseen

    for before in (b"on the", b"he cat", b"zzzzzz", b"d the ", b"\n\n\n\n\n\n"):
        streams = [np.frombuffer(before + bytes([b]), dtype=np.uint8) for b in range(256)]
        found = np.array([whole.scores(s)[0] for s in streams], dtype=float)
        assert np.isclose((10.0 ** found).sum(), 1, atol=1e-3)
        assert np.allclose(found, np.log10([chance(before, b) for b in range(256)]), atol=1e-4)
        assert np.allclose(found, sum(np.array([t.scores(s)[0] for s in streams], dtype=float) for t in slices), atol=1e-4)


def test_language_model_in_slices_and_with_clashing_columns(spark, docs):
    table = docs.select("doc_id", "text", F.lit("mine").alias("score"), F.lit(1).alias("base"), F.create_map(F.lit("a"), F.lit(1)).alias("n"))
    whole, parts = ({(r.doc_id, round(r.score, 2), r.n_known) for r in suffixmodel.score_texts(
        table, F.col("doc_id") % 4 != 0, entries_per_slice=n).collect()} for n in (10**9, 3_000))
    assert len(whole) > 50 and whole == parts
    assert suffixmodel.score_texts(table.limit(0), F.lit(True)).count() == 0
