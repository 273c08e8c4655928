"""Supervised text quality scores from hashed word and character n-gram vectors.

Every word and every run of 2, 3 or 4 bytes of a text picks a vector by its hash, and every word
one more by whether it repeats the word before. The vectors' average goes through a softmax over two classes. Vectors and softmax weights are learned by
stochastic gradient descent from labelled texts. For scoring, each vector is worth one number
(what it adds to the log odds), so a text's score is an average of table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.llm.bytewords import WHITESPACE, WordHasher, byte_view, steps

GRAMS = (2, 3, 4)


def _case_kept() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[list(WHITESPACE)] = 32
    return table


class Features:
    """Bucket numbers of all words and byte n-grams of texts."""

    def __init__(self, bits: int):
        self.bits = bits
        self.words = WordHasher(_case_kept())

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each kind of feature: the buckets in text order, and where each row's begin.

        The kinds are words, word pairs (told apart only by whether a word repeats the one before)
        and byte n-grams of each size.
        """
        hashes, counts = self.words(data, offsets)
        word_starts = np.concatenate(([0], np.cumsum(counts)))
        yield (hashes >> np.uint64(64 - self.bits)).astype(np.int64), word_starts
        repeated = np.zeros(len(hashes), dtype=np.int64)
        repeated[1:] = hashes[1:] == hashes[:-1]
        repeated[word_starts[:-1][counts > 0]] = 0
        yield repeated, word_starts
        raw = data[offsets[0]:offsets[-1]]
        ends = offsets - offsets[0]
        for n in GRAMS:
            code = np.full(max(len(raw) - n + 1, 0), n, dtype=np.uint32)
            for k in range(n):
                code = code * np.uint32(0x9E3779B1) + raw[k:len(raw) - n + 1 + k]
            code ^= code >> np.uint32(15)
            code *= np.uint32(0x85EBCA6B)
            within = np.ones(len(code), dtype=bool)
            for k in range(1, n):  # runs that reach into the next row
                over = ends[1:] - k
                within[over[(over >= 0) & (over < len(code))]] = False
            starts = np.concatenate(([0], np.cumsum(within)))[np.minimum(ends, len(code))]
            yield (code >> np.uint32(32 - self.bits))[within].astype(np.int64), starts


@dataclass
class TextClassifier:
    """Log-odds per bucket and their offset."""

    bits: int
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text; a null or empty text gets the offset's."""
        data, offsets = byte_view(texts)
        features, out = Features(self.bits), []
        for i, j in steps(offsets):
            total, n = np.zeros(j - i), np.zeros(j - i)
            for buckets, starts in features(data, offsets[i:j + 1]):
                sums = np.concatenate(([0.0], np.cumsum(self.weights[buckets], dtype=np.float64)))
                total += np.diff(sums[starts])
                n += np.diff(starts)
            out.append(total / np.maximum(n, 1))
        return 1 / (1 + np.exp(-(np.concatenate(out) if out else np.zeros(0)) - self.bias))


def sample_labelled(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled texts (``doc_id``, ``text``, ``label``), picked by a hash of their id.

    A repeated id counts once, with its highest label and its first text in sort order. Rows with a
    null id or label teach nothing.
    """
    picked = labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull()) \
        .groupBy("doc_id").agg(F.max("label").cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .join(F.broadcast(picked), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def labelled_features(labelled: DataFrame, bits: int) -> pd.DataFrame:
    """The distinct buckets of each labelled text and their shares, gathered on the Spark driver.

    Their number is bounded by the sample, and each text's by the number of buckets.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(bits)
        for batch in batches:
            data, offsets = byte_view(batch["text"])
            ids, shares = [], []
            for i in range(len(offsets) - 1):
                found, n = np.unique(np.concatenate([b for b, _ in features(data, offsets[i:i + 2])]), return_counts=True)
                ids.append(found.astype(np.int32))
                shares.append((n / max(n.sum(), 1)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                names=["doc_id", "label", "ids", "shares"])

    texts = labelled.select("doc_id", "label", F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(count, "doc_id long, label int, ids array<int>, shares array<float>")
    return found.toArrow().to_pandas().sort_values("doc_id")


def fit(examples: pd.DataFrame, bits: int, dim: int = 8, updates: int = 15_000, rate: float = 3.0, seed: int = 0) -> TextClassifier:
    """Learn vectors and softmax weights by stochastic gradient descent: ``updates`` steps, one text each."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << bits, dim)).astype(np.float32)
    softmax, bias = rng.uniform(-0.5, 0.5, (dim, 2)).astype(np.float32), np.zeros(2, dtype=np.float32)
    labels, ids, shares = examples["label"].to_numpy(), examples["ids"].to_numpy(), examples["shares"].to_numpy()
    passes = -(-updates // len(labels)) if len(labels) else 0
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(passes)])[:updates] if passes else ()
    for done, i in enumerate(order):
        step = rate * (1 - done / updates)
        rows = vectors[ids[i]]
        hidden = shares[i] @ rows if len(ids[i]) else np.zeros(dim, np.float32)
        odds = hidden @ softmax + bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[labels[i]] -= 1
        back = softmax @ error
        softmax -= 0.02 * step * np.outer(hidden, error)
        bias -= 0.001 * step * error
        vectors[ids[i]] = rows - step * np.outer(shares[i], back)
    return TextClassifier(bits, vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def train_classifier(docs: DataFrame, labels: DataFrame, most: int = 3_000, bits: int = 16, seed: int = 0) -> TextClassifier:
    """Learn ``label`` (0 or 1) of ``labels`` from the texts of ``docs``, joined by ``doc_id``.

    ``most`` bounds the labelled texts used. Without any, every text gets the score 0.5 or so.
    """
    return fit(labelled_features(sample_labelled(docs, labels, most), bits), bits, seed=seed)


def with_quality_score(docs: DataFrame, classifier: TextClassifier, text: str = "text") -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a text has label 1.

    The whole text counts. Null and empty texts get the classifier's base score; all rows and all
    other columns stay. A column named ``score`` is replaced.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array(classifier.scores(batch[text]), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [made if f.name == "score" else batch[f.name] for f in batch.schema], schema=batch.schema)

    prepared = docs.drop("score").withColumn("score", F.lit(0.0))
    return prepared.mapInArrow(score, prepared.schema)
