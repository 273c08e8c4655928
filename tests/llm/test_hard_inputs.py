"""Long documents, broken pages and large numbers. All texts and pages here are made up."""

import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from valora.llm import pagetext, repeatedlines, vectorsearch


def lines_to_delete(texts, least):
    """Line numbers that shortest repeated runs cover, by listing every run."""
    places = defaultdict(list)
    for doc, text in texts:
        lines = [(i, line.strip(), len(line.split())) for i, line in enumerate(text.split("\n")) if line.split()]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                words = sum(n for _, _, n in lines[a:b + 1])
                if words >= least and words - max(lines[a][2], lines[b][2]) < least:
                    places[tuple(line for _, line, _ in lines[a:b + 1])].append((doc, lines[a][0], lines[b][0]))
    deleted = defaultdict(set)
    for found in places.values():
        first = min(found)
        for doc, begin, end in found:
            if doc != first[0] or begin > first[2]:
                deleted[doc].update(range(begin, end + 1))
    return deleted


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(3)
    variety = ["", "a", "b c", "d e f", "g h i j", "  k", "l m"]
    texts = [(i, "\n".join(rng.choice(variety) for _ in range(rng.randrange(1, 14)))) for i in range(60)]
    found = repeatedlines.delete_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"), 6).collect()
    expected = lines_to_delete(texts, 6)
    assert sum(map(len, expected.values())) > 20
    # A deleted run may hold blank lines between its own.
    assert {r.doc_id: set(r.deleted) for r in found} == {doc: expected[doc] for doc, _ in texts}


def test_repeated_lines_of_a_document_with_very_many(spark):
    passage = "\n".join(f"passage line {i} of the text" for i in range(12))
    long = spark.range(1).select(F.lit(0).cast("long").alias("doc_id"), F.concat(F.lit(passage + "\n"), F.array_join(
        F.transform(F.sequence(F.lit(1), F.lit(100_000)), lambda i: F.concat(F.lit("line "), i.cast("string"))), "\n")).alias("text"))
    docs = long.unionByName(spark.createDataFrame([(1, "intro\n" + passage)], "doc_id long, text string"))
    began = time.monotonic()
    found = {r.doc_id: r for r in repeatedlines.delete_repeated_lines(docs).select("doc_id", "n_lines", "deleted").collect()}
    assert found[0].n_lines == 100_012 and found[0].deleted == []
    assert found[1].deleted == list(range(1, 13))
    assert time.monotonic() - began < 60


TREE = pagetext.learn_tree(*(lambda t: (t[:, :-1], t[:, -1]))(np.array(pagetext.LABELLED_BLOCKS, dtype=float)))


@pytest.mark.parametrize("page, text", [
    ("<article><p>Before it.</p><iframe src='x'><p>After it.</p></article>", "Before it.\n\nAfter it."),
    ("<article><p>One.</p><iframe>hidden</iframe><p>Two.</p><iframe><p>Three.</p></article>", "One.\n\nTwo.\n\nThree."),
    ("<body><h1>A heading</h1><p>One short paragraph.</p></body>", "A heading\n\nOne short paragraph."),
    ("<body><ul><li><a href='/'>Home</a></li><li><a href='/a'>About us</a></li></ul><h1>Title</h1><p>Short.</p>"
     "<p>" + "word " * 80 + "</p><p>The end.</p></body>", "Title\n\nShort.\n\n" + " ".join(["word"] * 80) + "\n\nThe end."),
    ("<article><p>Text.</p><button>Buy now</button><textarea>Your name</textarea><p>More.</p></article>", "Text.\n\nMore."),
    ("<article><template><p>a</p><template>b</template><p>c</p></template><p>Text.</p></article>", "Text."),
    ("<article><p>Text.</p><script>let a = '<p>no</p>'", "Text."),
    ("", ""),
])
def test_text_of_broken_and_plain_pages(page, text):
    assert pagetext.main_text(page, TREE) == text


def test_vector_search_with_large_components(spark):
    rows = [(0, [2_560_000_000, 1]), (1, [3, 5]), (2, [-2_560_000_000, 7]), (3, [2_560_000_000, 2])]
    found = vectorsearch.top_matches(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") == 0, k=3)
    assert [(r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [
        (3, 2_560_000_000 ** 2 + 2), (1, 3 * 2_560_000_000 + 5), (2, 7 - 2_560_000_000 ** 2)]
