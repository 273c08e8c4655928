"""Corpus language-model scores from a probabilistic suffix tree over bytes.

A text is read as its lower-cased words, a space after each, and an end mark. The tree holds
contexts of up to six bytes. One stays if what follows it in the corpus differs clearly from
what follows its shorter suffix. Its next-byte distribution is smoothed with the suffix's. A
byte is scored in the longest context that the tree has.

The tree is learned by Spark and grows with the corpus. Scoring sends it to the tasks in slices of
bounded size, by the newest bytes of a context. Each slice scores the bytes whose contexts it holds,
and the parts of a text's score are added. A unigram word model is scored beside it as a base to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valora.llm.bytewords import LOWER, WordHasher, byte_view, steps
from valora.llm.storage import stored
from valora.session import scratch_dir

DEPTH = 6
SPACE, END = 0x20, 0x0A  # white space never stands inside a word
# A context needs this many occurrences to be tested, whatever the size of the corpus.
LEAST_COUNT = 10
# Log-likelihood (in nats) that a context must gain on the texts it was seen in, beyond one for each different byte
# seen after it: chance alone gains about half of one for each.
LEAST_GAIN = 5.0
# Weight of the shorter context's distribution, in observations per different byte seen after the context.
PRIOR = 4.0
# Words with this share of all tokens are scored from a table that goes to all tasks (at most
# 1 / COMMON_SHARE words); the counts of the others are joined.
COMMON_SHARE = 5e-7
SLOT_BITS = 20
WORD, GRAM, TEXTS = 0, 1, 2


def padded(text: Column) -> Column:
    """The text as bytes with room for the marks that end it."""
    return F.concat(F.coalesce(text, F.lit("")), F.lit(" " * (DEPTH + 1))).cast("binary")


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of padded texts, which of them count, and where each text begins.

    ``DEPTH`` end marks come before the first and after every text; only the first after a text counts.
    """
    low = LOWER[data[offsets[0]:offsets[-1]]]
    ends = (offsets[1:] - offsets[0])[:, None] - np.arange(DEPTH, 0, -1)
    low[ends] = END
    word = (low != SPACE) & (low != END)
    keep = word | (low == END)
    keep[1:] |= word[:-1]
    counts = np.ones(len(low), dtype=bool)
    counts[ends[:, 1:]] = False
    starts = np.concatenate(([0], np.cumsum(keep)))[offsets - offsets[0]]
    lead = np.full(DEPTH, END, dtype=np.uint8)
    return np.concatenate((lead, low[keep])), counts[keep], starts


class _Tally:
    """Counts of 64-bit keys. New keys are merged in when they have grown to ``room``, so memory stays small."""

    def __init__(self, room: int = 1 << 20):
        self.room, self.waiting = room, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        self.waiting += len(self.parts[-1][0])
        if self.waiting > self.room:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys so far, sorted, and their counts."""
        keys = np.concatenate([k for k, _ in self.parts] or [np.zeros(0, np.uint64)])
        counts = np.concatenate([n for _, n in self.parts] or [np.zeros(0, np.int64)])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
        self.parts, self.waiting = [(keys[first], np.add.reduceat(counts, first) if len(first) else counts)], 0
        return self.parts[0]


def _count_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, of DEPTH + 1 bytes in a row, and of texts."""
    hasher = WordHasher()
    for batch in batches:
        data, offsets = byte_view(batch["_text"])
        words, grams = _Tally(), _Tally()
        for i, j in steps(offsets):
            words.add(hasher(data, offsets[i:j + 1])[0])
            stream, counts, _ = symbols(data, offsets[i:j + 1])
            code = np.zeros(len(stream) - DEPTH, dtype=np.uint64)
            for k in range(DEPTH + 1):
                code <<= np.uint64(8)
                code |= stream[k:len(stream) - DEPTH + k]
            grams.add(code[counts])
        for kind, (keys, n) in ((WORD, words.merge()), (GRAM, grams.merge()),
                                (TEXTS, (np.zeros(1, np.uint64), np.array([len(batch)])))):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)),
                                              pa.array(n.astype(np.int64))], names=["kind", "key", "n"])


def corpus_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """Counts over all texts: ``kind`` (word, byte run or text), ``key`` and ``n``."""
    found = texts.select(padded(F.col(text)).alias("_text")).mapInArrow(_count_step, "kind int, key long, n long")
    return stored(found.groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")


class _Table:
    """Numbers by 64-bit keys (none of them 0), to look many keys up at once.

    The slots (open addressing) are laid out by the first look-up, so only keys and numbers are sent to a task.
    """

    SPREAD = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values.astype(np.float32)
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1

    @cached_property
    def slots(self) -> tuple[np.ndarray, np.ndarray]:
        placed_keys, placed_values = np.zeros(self.last + 1, np.uint64), np.zeros(self.last + 1, np.float32)
        keys, values, at = self.keys, self.values, self._first(self.keys)
        while len(keys):
            free = placed_keys[at] == 0
            placed_keys[at[free]] = keys[free]
            placed = placed_keys[at] == keys
            placed_values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], (at[~placed] + 1) & self.last
        return placed_keys, placed_values

    def _first(self, keys: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return ((keys * self.SPREAD) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are there (as positions), and their values."""
        placed_keys, placed_values = self.slots
        at = self._first(keys)
        there = placed_keys[at]
        going = np.flatnonzero((there != keys) & (there != 0))
        while len(going):
            at[going] = (at[going] + 1) & self.last
            there = placed_keys[at[going]]
            going = going[(there != keys[going]) & (there != 0)]
        found = np.flatnonzero(placed_keys[at] == keys)
        return found, placed_values[at[found]]


def _key(depth: int, code: np.ndarray) -> np.ndarray:
    return code | np.uint64(depth << 56)


def _slice_of(context, slices: int):
    """The slice of the model that holds a context (a column or an array), by its two newest bytes."""
    return (context % 65536) * 40503 % 65536 % slices


class SuffixTree:
    """One slice of the kept contexts: log10 probabilities of the bytes seen after each, and what the others lose.

    Contexts of no or one byte are in every slice, so a slice alone scores all bytes whose context falls into it.
    """

    def __init__(self, short: np.ndarray, entries: list[tuple], part: int = 0, slices: int = 1):
        """``short`` holds log10 probabilities by last byte and next byte; ``entries`` per depth from 2 on the columns
        context, byte, log10 and lost."""
        self.short, self.part, self.slices = short.astype(np.float32).ravel(), part, slices
        self.next, self.lost = [], []
        for depth, (context, byte, log10, lost) in enumerate(entries, 2):
            context = context.astype(np.uint64)
            codes, first = np.unique(context, return_index=True)
            self.next.append(_Table(_key(depth, context << np.uint64(8) | byte.astype(np.uint64)), log10))
            self.lost.append(_Table(_key(depth, codes), lost[first]))

    def scores(self, stream: np.ndarray, width: int = 1 << 16) -> np.ndarray:
        """Log10 probability of each symbol after the first DEPTH, given those before it; 0 outside the slice."""
        out = np.zeros(len(stream) - DEPTH, dtype=np.float32)
        for at in range(0, len(out), width):
            out[at:at + width] = self._scores(stream[at:at + width + DEPTH])
        return out

    def _scores(self, stream: np.ndarray) -> np.ndarray:
        n = len(stream) - DEPTH
        before, byte = np.zeros(n, dtype=np.uint64), stream[DEPTH:].astype(np.uint64)
        for k in range(DEPTH):
            before <<= np.uint64(8)
            before |= stream[k:n + k]
        out = np.zeros(n, dtype=np.float32)
        left = np.arange(n)
        if self.slices > 1:
            left = np.flatnonzero(_slice_of(before.astype(np.int64), self.slices) == self.part)
            before, byte = before[left], byte[left]
        for depth in range(DEPTH, 1, -1):
            context = before & np.uint64((1 << 8 * depth) - 1)
            kept, lost = self.lost[depth - 2].find(_key(depth, context))
            seen, log10 = self.next[depth - 2].find(_key(depth, context[kept] << np.uint64(8) | byte[kept]))
            out[left[kept]] += lost
            out[left[kept[seen]]] += log10 - lost[seen]
            going = np.ones(len(left), dtype=bool)
            going[kept[seen]] = False
            left, before, byte = left[going], before[going], byte[going]
        out[left] += self.short[((before & np.uint64(255)) << np.uint64(8) | byte).astype(np.int64)]
        return out


def learn_contexts(counts: DataFrame) -> list[DataFrame]:
    """Per depth, what follows each context that occurs ``LEAST_COUNT`` times.

    Columns: ``context`` (its newest byte is the lowest), ``byte``, ``chance`` (of that byte), ``kept`` and ``lost`` (the
    factor by which bytes not listed are less likely than after the shorter context). A context that fails the
    divergence test is not kept and has the chances of the shorter one.
    """
    level = counts.where(F.col("kind") == GRAM).select(
        F.shiftright("key", 8).alias("context"), F.col("key").bitwiseAND(F.lit(255)).cast("int").alias("byte"), "n")
    levels = [level]
    for depth in range(DEPTH - 1, -1, -1):
        shorter = F.col("context").bitwiseAND(F.lit((1 << 8 * depth) - 1)).alias("context")
        levels.append(stored(levels[-1].groupBy(shorter, "byte").agg(F.sum("n").alias("n")), "contexts"))
    total = levels[-1].agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).head().n
    learned = [levels.pop().select("context", "byte", ((F.col("n") + 0.5) / (total + 128.0)).alias("chance"),
                                   F.lit(True).alias("kept"), F.lit(1.0).alias("lost"))]
    for depth in range(1, DEPTH + 1):
        above = learned[-1].select(F.col("context").alias("suffix"), "byte", F.col("chance").alias("before"))
        suffix = F.col("context").bitwiseAND(F.lit((1 << 8 * (depth - 1)) - 1))
        # At most 256 bytes follow a context.
        found = levels.pop().withColumn("suffix", suffix).join(above, ["suffix", "byte"]).groupBy("context").agg(
            F.sum("n").alias("total"), (F.count("n") * PRIOR).alias("weight"),
            F.sum(F.col("n") * F.log(F.col("n") / F.col("before"))).alias("gain"),
            F.collect_list(F.struct("byte", "n", "before")).alias("next")).where(F.col("total") >= LEAST_COUNT)
        kept = F.col("gain") - F.col("total") * F.log("total") >= LEAST_GAIN + F.size("next")
        learned.append(stored(found.select(
            "context", kept.alias("kept"), "total", "weight", F.inline("next")).select(
                "context", "byte", F.when(F.col("kept"), (F.col("n") + F.col("weight") * F.col("before")) / (F.col("total") + F.col("weight")))
                .otherwise(F.col("before")).alias("chance"), "kept",
                (F.col("weight") / (F.col("total") + F.col("weight"))).alias("lost")), "learned"))
    return learned


def tree_slices(learned: list[DataFrame], entries_per_slice: int) -> Iterator[SuffixTree]:
    """The kept contexts as trees of about ``entries_per_slice`` entries, one after the other."""
    short = np.full((256, 256), 1 / 256)
    for depth, table in enumerate(learned[:2]):
        found = table.where("kept").toArrow()
        context, byte, chance, lost = (found[c].to_numpy() for c in ("context", "byte", "chance", "lost"))
        if depth == 0 and len(byte):
            # Bytes never seen have what is left in equal parts.
            short[:] = (1 - chance.sum()) / max(256 - len(byte), 1)
            short[:, byte] = chance
        elif depth:
            rows, first = np.unique(context, return_index=True)
            short[rows] *= lost[first][:, None]
            short[context, byte] = chance
    longer = [table.where("kept").select("context", "byte", F.log10("chance").cast("float").alias("log10"),
                                         F.log10("lost").cast("float").alias("lost")) for table in learned[2:]]
    slices = max(1, -(-sum(table.count() for table in longer) // entries_per_slice))
    for part in range(slices):
        tables = [table.where(_slice_of(F.col("context"), slices) == part).toArrow() for table in longer]
        yield SuffixTree(np.log10(short), [tuple(t[c].to_numpy() for c in t.column_names) for t in tables], part, slices)


@dataclass
class CommonWords:
    """Log10 probabilities of frequent words in a table addressed by hash bits."""

    hashes: np.ndarray
    log10: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, log10: np.ndarray) -> CommonWords:
        """Two words may share an address; the more probable one gets it, the other is looked up by join."""
        table = cls(np.zeros(1 << SLOT_BITS, np.uint64), np.full(1 << SLOT_BITS, np.nan))
        order = np.argsort(log10, kind="stable")
        slots = (keys[order] >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        table.hashes[slots], table.log10[slots] = keys[order], log10[order]
        return table

    def look_up(self, words: np.ndarray) -> np.ndarray:
        """The words' log10 probabilities; not a number where the table lacks one."""
        slots = (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        return np.where(self.hashes[slots] == words, self.log10[slots], np.nan)


_SCORED = "n_tokens long, n_common long, base double, score double, rare array<long>, times array<int>"


def _score_step(tree: SuffixTree, common: CommonWords, end: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            data, offsets = byte_view(batch["_text"])
            columns: list[list] = [[], [], [], [], [], []]
            for i, j in steps(offsets):
                stream, counts, starts = symbols(data, offsets[i:j + 1])
                sums = np.concatenate(([0.0], np.cumsum(np.where(counts, tree.scores(stream), 0), dtype=np.float64)))
                columns[3].append(np.diff(sums[starts]))
                words, n = hasher(data, offsets[i:j + 1])
                bounds = np.concatenate(([0], np.cumsum(n)))
                log10 = common.look_up(words)
                rare = np.isnan(log10)
                base = np.concatenate(([0.0], np.cumsum(np.where(rare, 0, log10))))
                columns[0].append(n + 1)
                columns[1].append(np.diff(np.concatenate(([0], np.cumsum(~rare)))[bounds]) + 1)
                columns[2].append(np.diff(base[bounds]) + end)
                rest, cuts = words[rare], np.concatenate(([0], np.cumsum(rare)))[bounds]
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                    found, times = np.unique(rest[a:b], return_counts=True)
                    columns[4].append(found.view(np.int64))
                    columns[5].append(times.astype(np.int32))
            arrays = [pa.array(np.concatenate(c or [np.zeros(0)]).astype(t)) for c, t in
                      zip(columns[:4], (np.int64, np.int64, np.float64, np.float64))]
            arrays += [pa.array(columns[4], pa.list_(pa.int64())), pa.array(columns[5], pa.list_(pa.int32()))]
            others = [f for f in batch.schema.names if f != "_text"]
            yield pa.RecordBatch.from_arrays([*(batch[f] for f in others), *arrays],
                                             names=[*others, *(part.split()[0] for part in _SCORED.split(", "))])
    return score


def _other_slice_step(tree: SuffixTree):
    """The Arrow step that scores the bytes of one further slice."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch["_text"])
            parts = [np.zeros(0)]
            for i, j in steps(offsets):
                stream, counts, starts = symbols(data, offsets[i:j + 1])
                sums = np.concatenate(([0.0], np.cumsum(np.where(counts, tree.scores(stream), 0), dtype=np.float64)))
                parts.append(np.diff(sums[starts]))
            yield pa.RecordBatch.from_arrays([batch["_row"], pa.array(np.concatenate(parts))], names=["_row", "more"])
    return score


def score_texts(docs: DataFrame, training: Column, text: str = "text", entries_per_slice: int = 2_000_000) -> DataFrame:
    """Score every text by what the rows with ``training`` set teach.

    Replaces ``text`` by ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by single words, 0.1 added to each count) and
    ``score`` (log10 probability by the suffix tree). All training texts are counted. ``entries_per_slice``
    bounds what a task holds of the tree; each further slice reads the texts once more.

    A null text is an empty one and has an end only. Repeated rows are scored, and taught, as often
    as they occur. Without training rows, all bytes are equally likely. An empty table gives no rows.
    Columns named like the new ones are replaced.
    """
    counts = corpus_counts(docs.where(training).select(text), text)
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    n_texts = counts.where(F.col("kind") == TEXTS).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).head().n
    known = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("key").alias("words")).head()
    total, distinct = known.n + n_texts, known.words + (n_texts > 0)
    scale = float(np.log10(total + 0.1 * (distinct + 1)))
    frequent = words.where(F.col("n") >= COMMON_SHARE * total).toArrow()
    common = CommonWords.of(frequent["key"].to_numpy().view(np.uint64), np.log10(frequent["n"].to_numpy() + 0.1) - scale)
    trees = tree_slices(learn_contexts(counts), entries_per_slice)
    first = next(trees)
    step = _score_step(first, common, float(np.log10(n_texts + 0.1)) - scale)

    kept = [c for c in docs.columns if c not in (text, "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    prepared = docs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in kept)).alias("_kept"),
                           padded(F.col(text)).alias("_text"), F.monotonically_increasing_id().alias("_row"))
    if first.slices > 1:
        # Row numbers must be the same for every slice.
        prepared = stored(prepared, "texts")
    names = [f"{f.name} {f.dataType.simpleString()}" for f in prepared.drop("_text", "_kept").schema]
    schema = T.StructType([prepared.schema["_kept"], *T.StructType.fromDDL(", ".join([*names, _SCORED])).fields])
    scored = stored(prepared.mapInArrow(step, schema), "scored")
    if first.slices > 1:
        path = scratch_dir(docs.sparkSession, "slices")
        for tree in trees:
            prepared.select("_row", "_text").mapInArrow(_other_slice_step(tree), "_row long, more double").write.mode("append").parquet(path)
        more = docs.sparkSession.read.schema("_row long, more double").parquet(path).groupBy("_row").agg(F.sum("more").alias("more"))
        scored = scored.join(more, "_row").withColumn("score", F.col("score") + F.col("more")).drop("more")
    rare = scored.select("_row", F.explode(F.arrays_zip("rare", "times")).alias("w")) \
        .select("_row", F.col("w.rare").alias("key"), F.col("w.times").alias("times")).join(words, "key", "left") \
        .withColumn("n", F.coalesce("n", F.lit(0))).groupBy("_row").agg(
            F.sum(F.col("times") * (F.log10(F.col("n") + 0.1) - scale)).alias("_base"),
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("_known"))
    end_known = 0 if n_texts else 1
    return scored.join(rare, "_row", "left").select(
        *(F.col("_kept")[c].alias(c) for c in kept), "n_tokens", (F.col("n_common") - end_known + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("_base", F.lit(0.0))).alias("base_score"), "score")
