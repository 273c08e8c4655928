"""Character vocabularies, token ids and decoding for speech-model labels.

The vocabulary is built with Spark from the texts themselves (distinct
characters in code-point order after four special tokens) and kept as a small
table; tokenizing and decoding are JVM array expressions over a map built from
that table, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.functions.parsing import strip_ws
from valora.operators.positions import with_global_position

# Special tokens and their ids.
SPECIAL_TOKENS = ["<pad>", "<s>", "</s>", "<unk>"]
PAD_ID, BOS_ID, EOS_ID, UNK_ID = 0, 1, 2, 3


def characters(c) -> Column:
    """The characters (code points) of a text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(c, F.lit("(?s)."), 0)


def build_vocabulary(texts: DataFrame, column: str) -> DataFrame:
    """``(token, id)``: special tokens first, then every distinct character in code-point order."""
    chars = texts.select(F.explode(characters(column)).alias("token")).distinct()
    # strings compare as UTF-8 bytes, which is code-point order
    ranked, _ = with_global_position(chars, ["token"])
    spark = texts.sparkSession
    specials = spark.createDataFrame([(t, i) for i, t in enumerate(SPECIAL_TOKENS)], "token STRING, id INT")
    return specials.unionByName(ranked.select("token", (F.col("pos") + len(SPECIAL_TOKENS)).cast("int").alias("id")))


def _vocab_pairs(vocab: DataFrame) -> list[tuple[str, int]]:
    """The vocabulary on the Spark driver: its tokens are characters, so Unicode bounds their number."""
    return [(r["token"], r["id"]) for r in vocab.collect()]


def tokenize(df: DataFrame, column: str, vocab: DataFrame, out: str = "labels") -> DataFrame:
    """Token ids of ``column``: start token, one id per character (unknown ones ``<unk>``), end token."""
    pairs = [(t, i) for t, i in _vocab_pairs(vocab) if t not in SPECIAL_TOKENS]
    lookup = F.create_map(*[F.lit(x) for kv in pairs for x in kv]) if pairs else F.create_map().cast(
        "map<string,int>")
    ids = F.transform(characters(column), lambda ch: F.coalesce(F.try_element_at(lookup, ch), F.lit(UNK_ID)))
    labels = F.concat(F.array(F.lit(BOS_ID)), ids, F.array(F.lit(EOS_ID)))
    return df.withColumn(out, F.when(F.col(column).isNotNull(), labels.cast("array<int>")))


def decode(df: DataFrame, labels: str, vocab: DataFrame, out: str = "text") -> DataFrame:
    """Text of token ids, skipping special tokens."""
    pairs = [(i, t) for t, i in _vocab_pairs(vocab) if t not in SPECIAL_TOKENS]
    lookup = F.create_map(*[F.lit(x) for kv in pairs for x in kv]) if pairs else F.create_map().cast(
        "map<int,string>")
    kept = F.filter(F.col(labels), lambda i: i >= len(SPECIAL_TOKENS))
    return df.withColumn(out, F.array_join(F.transform(kept, lambda i: F.coalesce(F.try_element_at(lookup, i),
                                                                                   F.lit(""))), ""))


def encode_characters(df: DataFrame, column: str, vocab: DataFrame) -> DataFrame:
    """Add ``ids`` and ``unknown``: the text, trimmed and lower-cased, under a given vocabulary ``(token, id)``.

    Each character (code point) that is a token gives its id, the smallest if it has
    several; the others are left out and counted in ``unknown``. Nothing is learned
    from the texts and no special tokens are added. A null text gives nulls.
    """
    pairs = [(r["token"], r["id"]) for r in vocab.groupBy("token").agg(F.min("id").alias("id")).collect()]
    lookup = F.map_from_arrays(F.array(*[F.lit(t) for t, _ in pairs]).cast("array<string>"),
                               F.array(*[F.lit(i) for _, i in pairs]).cast("array<bigint>"))
    found = F.transform(characters(F.lower(strip_ws(F.col(column)))), lambda c: F.try_element_at(lookup, c))
    return df.withColumn("_found", found).withColumn("ids", F.array_compact("_found")) \
        .withColumn("unknown", F.when(F.col("_found").isNotNull(), F.size("_found") - F.size("ids"))).drop("_found")
