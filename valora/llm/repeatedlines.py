"""Repeated runs of lines: the first copy stays, later ones are deleted.

Every line gets a name (a hash of its text). Prefix doubling then names the runs of 2, 4, 8, ...
lines that start at each line, each from two names of half the length, as in the construction of
a suffix array. Any run is known by the names of the two runs of a power of two that cover it.

A repeated run of enough words is the union of its shortest parts that still have enough, so
only those are grouped across documents: lines whose parts stand in one group are an interval
of common prefixes. Names depend on content alone, so doubling stays within a document, and
one grouping suffices. All steps are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.llm.storage import stored


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _doubled(names: Column, half: int) -> Column:
    """Names of the runs of ``2 * half`` lines from names of runs of ``half``; runs past the end get none."""
    return F.transform(names, lambda name, i: F.when(
        F.get(names, i + half).isNotNull() & name.isNotNull(), F.xxhash64(name, F.get(names, i + half))))


def _running_sums(numbers: Column) -> Column:
    """Sums of the first 0, 1, 2, ... numbers, by adding over distances of 1, 2, 4, ..."""
    def added(sums: Column, distance: Column) -> Column:
        return F.transform(sums, lambda n, i: n + F.coalesce(F.get(sums, (i - distance).cast("int")), F.lit(0)))

    distances = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1.0)).cast("int")),
                            lambda k: F.pow(F.lit(2.0), k).cast("int"))
    return F.aggregate(distances, F.concat(F.array(F.lit(0)), numbers), added)


def _shortest_runs(lines: Column, least: int) -> Column:
    """The shortest runs of lines with ``least`` words, from each line on and up to each line.

    ``lines`` are structs ``at`` (line number), ``name`` and ``words`` (1 or more), so a run has ``least`` lines at
    most. Runs come as ``name``, ``begin`` and ``end`` (line numbers, the end included).
    """
    powers = [1 << k for k in range(least.bit_length())]

    def runs(upto: Column, levels: Column) -> Column:
        def run(begin: Column, n: Column) -> Column:
            def named(k: Column) -> Column:
                level = F.get(levels, k)
                return F.xxhash64(n, F.get(level, begin), F.get(level, begin + n - F.element_at(F.array(*map(F.lit, powers)), k + 1)))
            return F.struct(named(F.floor(F.log2(n.cast("double"))).cast("int")).alias("name"),
                            F.get(lines, begin)["at"].alias("begin"), F.get(lines, begin + n - 1)["at"].alias("end"))

        def forward(_: Column, i: Column) -> Column:
            short = F.filter(F.slice(upto, i + 2, F.lit(least)), lambda w: w - F.get(upto, i) < least)
            return F.when(F.element_at(upto, -1) - F.get(upto, i) >= least, run(i, F.size(short) + 1))

        def backward(_: Column, i: Column) -> Column:
            first = F.greatest(i + 1 - least, F.lit(0))
            short = F.filter(F.slice(upto, first + 1, i + 1 - first), lambda w: F.get(upto, i + 1) - w < least)
            begin = i - F.size(short)
            # Without its last line a run that is also the shortest from its first line on has too few words.
            return F.when((F.get(upto, i + 1) >= least) & (F.get(upto, i) - F.get(upto, begin) >= least), run(begin, F.size(short) + 1))

        return F.array_compact(F.concat(F.transform(lines, forward), F.transform(lines, backward)))

    def doubled(levels: Column, half: int) -> Column:
        return _with(levels, lambda known: F.concat(known, F.array(_doubled(F.element_at(known, -1), half))))

    levels = F.array(F.transform(lines, lambda line: line["name"]))
    for half in powers[:-1]:
        levels = doubled(levels, half)
    upto = _running_sums(F.transform(lines, lambda line: line["words"]))
    return _with(upto, lambda sums: _with(levels, lambda names: runs(sums, names)))


def delete_repeated_lines(docs: DataFrame, least_words: int = 50, text: str = "text") -> DataFrame:
    """Delete runs of whole lines, of ``least_words`` words or more, that an earlier place has too.

    Documents are ordered by ``doc_id`` (nulls last), lines by their place; a copy within a document counts if
    it does not overlap the first. Adds ``n_lines`` and ``deleted`` (line numbers from 0); ``text`` keeps the other
    lines. White space around a line is ignored, lines without words neither make nor break a run.

    Rows repeating both ``doc_id`` and text count as one document and are treated alike. Null texts stay null
    with no lines. An empty table gives no rows. Columns named like the new ones are replaced.
    """
    keyed = docs.drop("n_lines", "deleted").withColumn("_row", F.xxhash64("doc_id", text))
    lines = F.filter(F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        i.alias("at"), F.xxhash64(F.btrim(line, F.lit(" \t\n\v\f\r"))).alias("name"),
        F.size(F.filter(F.split(line, r"[\x20\x09-\x0D]+"), lambda w: w != "")).alias("words"))), lambda line: line["words"] > 0)
    named = stored(keyed.where(F.col(text).isNotNull()).select("doc_id", "_row", lines.alias("lines")), "lines")
    runs = stored(named.select("doc_id", "_row", F.explode(_shortest_runs(F.col("lines"), least_words)).alias("run"))
                  .select(F.col("run.name").alias("name"), F.struct(
                      F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "_row", "run.begin", "run.end").alias("place")), "runs")
    repeated = runs.groupBy("name").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = runs.join(repeated, "name").where(
        "place > first and (place._row <> first._row or place.begin > first.end)") \
        .groupBy("place._row", "place.begin", "place.end").agg(F.lit(1))
    deleted = later.groupBy("_row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.sequence("begin", "end"))))).alias("deleted"))
    return keyed.join(deleted, "_row", "left").withColumns({
        "deleted": F.coalesce("deleted", F.array().cast("array<int>")),
        "n_lines": F.when(F.col(text).isNull(), 0).otherwise(F.size(F.split(text, "\n")))}) \
        .withColumn(text, F.when(F.size("deleted") == 0, F.col(text)).otherwise(_without(F.split(text, "\n"), F.col("deleted")))) \
        .drop("_row")


def _without(lines: Column, deleted: Column) -> Column:
    """The lines joined again, but for the deleted ones."""
    return _with(lines, lambda all_lines: F.array_join(F.transform(
        F.array_except(F.transform(all_lines, lambda _, i: i), deleted), lambda i: F.get(all_lines, i)), "\n"))
