"""Group spelling variants: words that differ by one letter, the rare one a variant of the frequent one.

One inserted or deleted letter changes a word's letter counts by 1 in all, one replaced letter by 2. So near words lie
close together among the letter-count vectors, and k-d trees find them:

1. Words of one length are dealt into the cells of a k-d tree. The trees are grown on a bounded sample, which
   decides only how evenly the cells are filled.
2. Every word also goes, as a query, to each cell within reach among words of its own length and of one letter more.
3. Each cell grows a finer tree over its words, prunes it by the boxes around its leaves, and compares the order of
   the letters wherever the counts are close enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.llm.storage import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words on which the outer trees are grown, and about how many words fall into one of their cells.
SAMPLE, CELL = 50_000, 4_000
LEAF = 12
# Queries searched at once in a cell.
QUERIES = 20_000
# Following forms multiplies a word's count by 5 at least, so 2 ** 5 steps exceed any 64-bit count.
DOUBLINGS = 5


def document_words(docs: DataFrame, text: str = "text", letters: str = "A-Za-zÀ-ÿ") -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters, with A-Z in lower case. A null text has none."""
    runs = F.regexp_extract_all(F.translate(F.col(f"`{text}`"), UPPER, UPPER.lower()), F.lit(f"[{letters}]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


class Words:
    """Words of any lengths as code points, and their letter counts over a given alphabet."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        self.codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)

    def counts(self, alphabet: np.ndarray) -> np.ndarray:
        """One row per word; letters outside the alphabet are not counted, which never adds to a distance."""
        owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        column = np.minimum(np.searchsorted(alphabet, self.codes), len(alphabet) - 1)
        known = alphabet[column] == self.codes
        size = len(self.lengths) * len(alphabet)
        counts = np.bincount(owner[known] * len(alphabet) + column[known], minlength=size)
        return np.minimum(counts, 32_000).astype(np.int16).reshape(len(self.lengths), -1)

    def spelled(self, rows: np.ndarray) -> np.ndarray:
        """Code points of some words of one length."""
        starts = np.cumsum(self.lengths) - self.lengths
        return self.codes[starts[rows][:, None] + np.arange(self.lengths[rows[0]])]


@dataclass
class Box:
    """A box of letter counts, cut in two or holding the cell ``number``."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple[Box, Box] | None = None
    number: int = 0

    def within(self, points: np.ndarray, reach: int, rows: np.ndarray) -> Iterator[tuple[Box, np.ndarray]]:
        """Cells with the ``rows`` of ``points`` that lie in them or at most ``reach`` away."""
        here = points[rows]
        away = np.maximum(self.low - here, 0).sum(axis=1) + np.maximum(here - self.high, 0).sum(axis=1)
        rows = rows[away <= reach]
        if len(rows) and self.halves:
            for half in self.halves:
                yield from half.within(points, reach, rows)
        elif len(rows):
            yield self, rows


def grow(points: np.ndarray, limit: int, whole_space: bool) -> tuple[Box, list[np.ndarray]]:
    """A k-d tree whose cells hold at most ``limit`` points, unless these are equal, and the points of each cell.

    Boxes fill the whole space, so that every other point has its cell, or fit tightly around the points.
    """
    cells = []

    def box(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Box:
        here = points[rows]
        if not whole_space:
            low, high = here.min(axis=0), here.max(axis=0)
        if len(rows) > limit:
            # Cut the letter, and at the count, that halve the points best.
            middle = np.sort(here, axis=0)[len(rows) // 2]
            below = np.stack([(here < middle).sum(axis=0), (here <= middle).sum(axis=0)])
            balance = np.minimum(below, len(rows) - below)
            side, letter = np.unravel_index(balance.argmax(), balance.shape)
            if balance[side, letter]:
                cut = middle[letter] - (side == 0)
                left = here[:, letter] <= cut
                inner_high, inner_low = high.copy(), low.copy()
                inner_high[letter], inner_low[letter] = cut, cut + 1
                return Box(low, high, (box(rows[left], low, inner_high), box(rows[~left], inner_low, high)))
        cells.append(rows)
        return Box(low, high, number=len(cells) - 1)

    width = points.shape[1]
    return box(np.arange(len(points)), np.zeros(width, np.int16), np.full(width, 32_000, np.int16)), cells


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether rows of code points differ by one letter: replaced if they are equally long, else inserted."""
    n = shorter.shape[1]
    if n == longer.shape[1]:
        return (shorter != longer).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(shorter == longer[:, :n], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= n


def near_pairs(words: list[str], queries: list[str], reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of ``words`` (all of one length) and ``queries`` (of one length) that are one edit apart."""
    points, asked = Words(words), Words(queries)
    alphabet = np.unique(points.codes)
    vectors = points.counts(alphabet)
    tree, leaves = grow(vectors, LEAF, whole_space=False)
    counts = asked.counts(alphabet)
    for at in range(0, len(queries), QUERIES):
        rows = np.arange(at, min(at + QUERIES, len(queries)))
        for leaf, close in tree.within(counts, reach, rows):
            members = leaves[leaf.number]
            away = np.abs(counts[close][:, None, :] - vectors[members][None, :, :]).sum(axis=2)
            query, word = np.nonzero(away <= reach)
            if len(query):
                query, word = close[query], members[word]
                right = one_edit(asked.spelled(query), points.spelled(word))
                yield word[right], query[right]


def _deal_step(alphabet: np.ndarray, trees: dict[int, Box]):
    """Send each word to its cell, and as a query to the cells within reach."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch["word"].to_pylist())
            counts = words.counts(alphabet)
            for length in np.unique(words.lengths):
                rows = np.flatnonzero(words.lengths == length)
                for more, reach in ((-1, 0), (0, 2), (1, 1)):
                    tree = trees.get(int(length + max(more, 0)))
                    for cell, found in tree.within(counts, reach, rows) if tree else ():
                        taken = batch.take(pa.array(found))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), length + max(more, 0), np.int32)),
                             pa.array(np.full(len(found), cell.number, np.int32)),
                             pa.array(np.full(len(found), more, np.int32)), taken["word"], taken["n"]],
                            names=["length", "cell", "more", "word", "n"])
    return deal


def _search(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within one cell: ``word``, ``near`` and its ``near_n``. Role -1 are the cell's words, 0 and 1 queries."""
    table = pa.Table.from_batches(batches)
    role = table["more"].to_numpy()
    parts = {more: table.filter(pa.array(role == more)).select(["word", "n"]).combine_chunks() for more in (-1, 0, 1)}
    here = parts[-1]
    for more, reach in ((0, 2), (1, 1)):
        asked = parts[more]
        if not len(here) or not len(asked):
            continue
        for found, query in near_pairs(here["word"].to_pylist(), asked["word"].to_pylist(), reach):
            one, other = asked.take(pa.array(query)), here.take(pa.array(found))
            # Words of one length find each other; across lengths only the shorter one asks.
            for a, b in ((one, other), (other, one))[:1 + more]:
                yield from pa.table({"word": a["word"], "near": b["word"], "near_n": b["n"]}).to_batches()


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near``, ``near_n`` for all words that differ by exactly one letter; ``words`` has distinct ``word``, and ``n``."""
    sample = [r.word for r in words.orderBy(F.xxhash64("word"), "word").limit(SAMPLE).select("word").collect()]
    if not sample:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n"))
    drawn = Words(sample)
    alphabet = np.unique(drawn.codes)
    counts, limit = drawn.counts(alphabet), max(8, CELL * len(sample) // words.count())
    lengths = words.select(F.length("word").alias("length")).distinct().collect()
    trees = {r.length: grow(counts[drawn.lengths == r.length], limit, whole_space=True)[0] for r in lengths}
    dealt = words.select("word", "n").mapInArrow(_deal_step(alphabet, trees), "length int, cell int, more int, word string, n long")
    return dealt.groupBy("length", "cell").applyInArrow(_search, "word string, near string, near_n long")


def group_variants(occurrences: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Spelling variants among the words of the column ``word``.

    Words are counted over all rows; those with fewer than ``least_letters`` letters or ``least_count``
    occurrences are left out, as are nulls. Returns ``word``, its count ``n``, the number of near words ``n_near``,
    its ``form`` - the near word of largest count (of equal ones, the first in code-point order) if that count is at
    least ``times`` as large, else null - with its count ``form_n``, and ``root``: where forms lead in the
    end, the word itself if it has none. An empty table gives no rows.
    """
    words = stored(occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")), "forms")

    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(steps, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))

