"""Chat transcripts as training texts with a loss mask.

Every conversation becomes one text. Neighbouring turns of one role share a header::

    <turn>user<text>Hello<next>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

The four control strings ``<turn>``, ``<text>``, ``<next>`` and ``</turn>`` may also occur in
what people write. Such text gets one backslash after its ``<`` (one more, if it already has
some), so the template can be read back without loss. All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, TEXT, NEXT, CLOSE = "<turn>", "<text>", "<next>", "</turn>"
_CONTROL = "(turn>|text>|next>|/turn>)"


def escaped(text: Column) -> Column:
    """The text with its own control strings defused."""
    return F.regexp_replace(text, r"<(\\*)" + _CONTROL, r"<\\$1$2")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)" + _CONTROL, r"<$1$2")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``segments`` (``text``, ``loss``) cut ``formatted`` into pieces in order; ``loss`` marks what a
    model learns to write: the texts of role ``learn_from``.

    Turns are ordered by ``turn`` (nulls last), then role and text, so ties and repeated rows
    have a fixed place and all are kept. A null role or text counts as empty. Rows without
    ``conv_id`` form one conversation. An empty table gives no rows. A conversation must fit
    into one row.
    """
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNull().alias("unnumbered"), F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("_turns"))

    def pieces(t: Column, i: Column) -> Column:
        role = t["role"]
        first = (i == 0) | (F.get("_turns", i - 1)["role"] != role)
        last = (i == F.size("_turns") - 1) | (F.get("_turns", i + 1)["role"] != role)
        segment = [(F.when(first, F.concat(F.lit(OPEN), escaped(role), F.lit(TEXT))).otherwise(F.lit(NEXT)), F.lit(False)),
                   (escaped(t["text"]), role == learn_from),
                   (F.when(last, F.lit(CLOSE + "\n")).otherwise(F.lit("")), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segment])

    return ordered.select("conv_id", F.flatten(F.transform("_turns", pieces)).alias("segments")) \
        .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def parsed_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, in order."""
    def turns(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        body = F.substr(block, F.length(role) + len(TEXT) + 1)
        return F.transform(F.split(body, NEXT), lambda text: F.struct(
            unescaped(F.substr(role, F.lit(len(OPEN) + 1))).alias("role"), unescaped(text).alias("text")))

    blocks = F.filter(F.split(formatted, CLOSE + "\n"), lambda block: block != "")
    return F.flatten(F.transform(blocks, turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
