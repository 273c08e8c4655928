"""Benchmark passages in training texts.

The test items become one suffix automaton over word ids: reading a text word by word, it
always knows the longest run of words ending here that occurs in some item. A run as long as
a window marks its words as hit, and the automaton's state names the items.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.llm.bytewords import lower_table

# Everything but letters, digits and characters outside ASCII separates words.
_NORMAL = bytes(lower_table(bytes(b for b in range(128) if not chr(b).isalnum())))


def normal_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z only) words of a UTF-8 text."""
    return text.translate(_NORMAL).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton of word sequences.

    ``window`` consecutive words of an item are a window; an item with fewer words is one window
    as a whole. Items without words have none.
    """

    def __init__(self, items: list[list[bytes]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [[self.ids.setdefault(w, len(self.ids)) for w in words] for words in items]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.items: list[set[int]] = [set() for _ in self.next]
        self.whole: list[list[int]] = [[] for _ in self.next]
        for item, sequence in enumerate(sequences):
            state = 0
            for word in sequence:
                state = self.next[state][word]
                at = state
                while at > 0 and item not in self.items[at]:
                    self.items[at].add(item)
                    at = self.link[at]
            if 0 < len(sequence) < window:
                self.whole[state].append(item)
        self.sizes = [len(s) for s in sequences]
        self.shortest = min((min(n, window) for n in self.sizes if n), default=0)

    def _copy(self, state: int, word: int, length: int) -> int:
        """Split the state reached from ``state`` by ``word``: the copy keeps the shorter runs."""
        old = self.next[state][word]
        self.next.append(dict(self.next[old]))
        self.link.append(self.link[old])
        self.length.append(length)
        copy = self.link[old] = len(self.next) - 1
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            there = self.next[last][word]
            return there if self.length[there] == self.length[last] + 1 else self._copy(last, word, self.length[last] + 1)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        new, state = len(self.next) - 1, last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            there = self.next[state][word]
            exact = self.length[there] == self.length[state] + 1
            self.link[new] = there if exact else self._copy(state, word, self.length[state] + 1)
        return new

    def read(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Hit spans (begin, end) of a text, not joined, and the items whose windows occur."""
        known = np.fromiter((self.ids.get(w, -1) for w in words), np.int64, len(words))
        # A window lies in a stretch of words that items have: the others are never read.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], known >= 0, [0])).astype(np.int8)))
        spans, found = [], set()
        for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if self.shortest and end - begin >= self.shortest:
                self._read_known(known[begin:end].tolist(), begin, spans, found)
        return spans, found

    def _read_known(self, words: list[int], first: int, spans: list, found: set) -> None:
        state, matched = 0, 0
        for i, word in enumerate(words, first + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state, matched = self.next[state][word], matched + 1
            at = state
            while at > 0:
                for item in self.whole[at]:
                    if matched >= self.sizes[item]:
                        spans.append((i - self.sizes[item], i))
                        found.add(item)
                if matched >= self.window and self.length[self.link[at]] < self.window <= self.length[at]:
                    spans.append((i - self.window, i))
                    found |= self.items[at]
                at = self.link[at]


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def _reader(items: list[tuple[str, bytes]], window: int, column: str):
    """The Arrow step that adds the hits of some items to those found before."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton([normal_words(text) for _, text in items], window)
        for batch in batches:
            n_words, hits, names = [], [], []
            for text, spans, before in zip(batch[column].cast(pa.binary()), batch["_hits"], batch["_items"]):
                words = normal_words(text.as_py())
                new, found = automaton.read(words)
                if new:
                    spans = _joined([*((s["begin"], s["end"]) for s in spans.as_py()), *new])
                    hits.append([{"begin": a, "end": b} for a, b in spans])
                else:
                    hits.append(spans.as_py())
                names.append(sorted({*before.as_py(), *(items[i][0] for i in found)}) if found else before.as_py())
                n_words.append(len(words))
            made = {"_n_words": n_words, "_hits": hits, "_items": names}
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[f.name], f.type) if f.name in made else batch[f.name] for f in batch.schema], schema=batch.schema)
    return read


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, items_per_pass: int = 20_000,
                        text: str = "text") -> DataFrame:
    """Add ``n_words``, ``hits`` (spans of word numbers) and ``hit_items`` (ids as sorted strings).

    ``benchmark`` has ``item_id`` and ``text``. Its items are read to the Spark driver and sent with
    the tasks, ``items_per_pass`` at a time; each pass reads the documents once, so any number of
    items can be used.

    A null or wordless text has no words and no hits; an item without words is never found. Items
    repeated under one id count once, a null id is named ``null``. An empty benchmark or an empty
    table gives no hits. Columns named like the new ones are replaced.
    """
    found = docs.drop("n_words", "hits", "hit_items").withColumns({
        "_n_words": F.lit(0).cast("long"),
        "_hits": F.array().cast("array<struct<begin: int, end: int>>"), "_items": F.array().cast("array<string>")})
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), F.col("text").cast("binary")) \
        .where(F.col("text").isNotNull()).distinct()
    # Without items one pass still counts the words.
    for part in [*batched((tuple(r) for r in items.toLocalIterator()), items_per_pass)] or [()]:
        found = found.mapInArrow(_reader([(name, bytes(words)) for name, words in part], window, text), found.schema)
    return found.withColumnsRenamed({"_n_words": "n_words", "_hits": "hits", "_items": "hit_items"})


def n_hit(hits: Column) -> Column:
    """Number of words hit."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])


def is_contaminated(hits: Column, n_words: Column, one_in: int = 20) -> Column:
    """Whether any word, and at least every ``one_in``-th word, is hit."""
    return (n_hit(hits) > 0) & (n_hit(hits) * one_in >= n_words)
