"""Transcript scoring: word error rate, word overlap and round winners.

Word edit distance runs in the JVM: the words of a row pair are mapped to one
character each (by their position in the pair's own word list) and Spark's
``levenshtein`` counts character edits, which are then word edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.functions.parsing import WHITESPACE_CLASS, strip_ws

# Code points used to stand for words: from U+0100 upwards, skipping the surrogate block.
_FIRST_CODE = 0x100
_SURROGATES = (0xD800, 0xE000)


def words(c) -> Column:
    """Words of a text: trimmed and split on runs of white space; null or empty gives none."""
    c = F.col(c) if isinstance(c, str) else c
    t = strip_ws(c)
    return F.when(F.coalesce(t, F.lit("")) == "", F.array().cast("array<string>")) \
        .otherwise(F.split(t, f"{WHITESPACE_CLASS}+"))


def _as_chars(ws: Column, vocab: Column) -> Column:
    """One character per word: the word's 1-based position in ``vocab`` moved into a code-point range.

    ``vocab`` must be a plain column reference: an expression used inside the
    lambda would be evaluated again for every word.
    """
    def code(w):
        cp = F.array_position(vocab, w) + F.lit(_FIRST_CODE - 1)
        cp = F.when(cp >= _SURROGATES[0], cp + F.lit(_SURROGATES[1] - _SURROGATES[0])).otherwise(cp)
        return F.lpad(F.hex(cp), 8, "0")

    return F.decode(F.unhex(F.concat_ws("", F.transform(ws, code))), "UTF-32")


def with_word_edits(df: DataFrame, ref_col: str = "reference", hyp_col: str = "hypothesis") -> DataFrame:
    """Add ``ref_words`` (count) and ``edits`` (word edits from reference to hypothesis)."""
    split = df.withColumn("_r", words(ref_col)).withColumn("_h", words(hyp_col)) \
        .withColumn("_vocab", F.array_distinct(F.concat("_r", "_h")))
    edits = F.levenshtein(_as_chars(F.col("_r"), F.col("_vocab")), _as_chars(F.col("_h"), F.col("_vocab")))
    return split.withColumn("ref_words", F.size("_r")).withColumn("edits", edits.cast("long")) \
        .drop("_r", "_h", "_vocab")


def word_error_rate(df: DataFrame, by: str = "system") -> DataFrame:
    """Corpus word error rate per group: 100 * total edits / total reference words."""
    scored = with_word_edits(df)
    agg = scored.groupBy(by).agg(F.sum("edits").alias("edits"), F.sum("ref_words").cast("long").alias("ref_words"))
    return agg.select(by, "edits", "ref_words",
                      F.when(F.col("ref_words") > 0, F.lit(100.0) * F.col("edits") / F.col("ref_words")).alias("wer"))


def with_overlap_score(df: DataFrame, guess: str, truth: str, out: str = "score") -> DataFrame:
    """Add ``int(100 * (matches / truth words))``: lower-cased, stripped, split on single spaces.

    Repeated guess words each count, so the score can pass 100. The truth words
    are materialized as a column first so the per-word lambda only looks them up.
    """
    words_of = df.withColumn("_g", F.split(strip_ws(F.lower(guess)), " ", -1)) \
        .withColumn("_t", F.split(strip_ws(F.lower(truth)), " ", -1))
    matches = F.size(F.filter("_g", lambda w: F.array_contains(F.col("_t"), w)))
    score = F.when(F.col(guess).isNotNull() & F.col(truth).isNotNull(),
                   F.floor(F.lit(100) * (matches / F.size("_t"))).cast("int"))
    return words_of.withColumn(out, score).drop("_g", "_t")


def best_guess(scored: DataFrame, round_col: str = "round_id", who: str = "system",
               score: str = "score") -> DataFrame:
    """Per round, the system holding the single highest score, else ``draw``.

    Two chained aggregates: rows per (round, score), then the largest score of
    each round with its row count; both aggregate partially, so one scan and no
    join back to the rows.
    """
    per_score = scored.groupBy(round_col, score).agg(F.count(F.lit(1)).alias("_n"), F.max(who).alias("_who"))
    best = per_score.groupBy(round_col).agg(F.max(F.struct(F.col(score).alias("s"), "_n", "_who")).alias("_m"))
    single = F.col("_m.s").isNotNull() & (F.col("_m._n") == 1)
    return best.select(round_col, F.when(single, F.col("_m._who")).otherwise(F.lit("draw")).alias("winner"),
                       F.col("_m.s").cast("int").alias("best_score"))
