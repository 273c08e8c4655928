"""Corrections by file: the values they leave, and the files they don't touch."""

import pytest
from pyspark.sql import functions as F

from valora.jobs import pages
from valora.operators import pages as P
from valora.sources.filesets import FileSet
from valora.sources.tables import read_table


def test_only_files_with_changed_rows_are_rewritten(spark, tmp_path):
    source = str(tmp_path / "a source")
    spark.range(100).select("id", (F.col("id") % 10).alias("value"), F.lit("x").alias("note")) \
        .repartitionByRange(4, "id").write.parquet(source)
    table = FileSet(spark, str(tmp_path / "table"), source)
    before = table.files()
    changed = F.col("id").between(3, 5) & ~F.col("value").eqNullSafe(F.col("new_value"))

    def correct():
        return table.correct(lambda rows: rows.withColumn("new_value", F.lit(-1).cast("long")), ["value"], changed)

    assert len(before) == 4 and correct() == 2
    assert len(set(before) - set(table.files())) == 1
    rows = {r.id: (r.value, r.note) for r in table.read().collect()}
    assert rows == {i: (-1 if 3 <= i <= 5 else i % 10, "x") for i in range(100)}
    assert correct() == 2 and table.read(1).where("value < 0").count() == 0
    assert FileSet(spark, str(tmp_path / "table"), source).files() == table.files()


@pytest.mark.parametrize("facts, expected", [
    ("54,5 m², 2 rum", (54.5, 2.0)), ("60 m², 2,5 rum", (60.0, 2.5)), ("60 m², 2 rum", (None, None)),
    ("54,5 m²", (None, None)), ("", (None, None)), (None, (None, None))])
def test_decimal_commas_in_headings(spark, facts, expected):
    df = spark.createDataFrame([([(facts,)],)], "facts array<struct<text: string>>")
    assert tuple(df.select(*P.decimal_facts(df)).head()) == expected


def test_a_second_correction_of_sizes_changes_nothing(spark, sf001, tmp_path):
    path = str(tmp_path / "rows")
    first = pages.correct_sizes(spark, sf001, path).cache()
    assert first.where("changed").count() > 0
    again = pages.correct_sizes(spark, sf001, path)
    assert again.where("changed").count() == 0 and first.drop("changed").exceptAll(again.drop("changed")).count() == 0
    source, table = read_table(spark, sf001, "listing_rows"), FileSet(spark, path, "").read()
    assert source.drop("sqm", "rooms").exceptAll(table.drop("sqm", "rooms")).count() == 0 and table.count() == source.count()
