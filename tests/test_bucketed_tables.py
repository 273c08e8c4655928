"""Bucketed tables: what an upsert or replacement leaves, and which files it touches."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from valora.jobs import market
from valora.sources.bucketed import BucketedTable
from valora.sources.tables import read_table

SCHEMA = T.StructType().add("id", T.LongType()).add("part", T.StringType()).add("value", T.IntegerType()).add("at", T.IntegerType())


def table(spark, path, buckets=8):
    return BucketedTable(spark, str(path), ["id"], SCHEMA, buckets)


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def contents(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_by_key_and_leaves_other_buckets_alone(spark, tmp_path):
    t = table(spark, tmp_path / "t")
    assert t.read().count() == 0
    t.upsert(rows(spark, *[(i, "a", i, 0) for i in range(100)]))
    before = t.folders()
    # Opened anew, with another number of buckets: the table keeps its own.
    again = table(spark, tmp_path / "t", buckets=3)
    assert again.upsert(rows(spark, (7, "b", -1, 0), (7, "b", -1, 0))) == 2
    after = again.folders()
    assert sorted(before) == sorted(after) and len(before) == 8
    assert sum(before[b] != after[b] for b in before) == 1
    assert contents(again.read()) == sorted((i, "b" if i == 7 else "a", -1 if i == 7 else i, 0) for i in range(100))
    assert contents(again.read(version=1)) == [(i, "a", i, 0) for i in range(100)]
    # Nothing to add: a version with the same folders.
    again.upsert(rows(spark))
    assert again.folders() == after


def test_the_newest_row_stays_whichever_came_first(spark, tmp_path):
    batches = [rows(spark, (1, "late", 1, 9), (2, "none", 1, None)), rows(spark, (1, "early", 2, 3), (2, "some", 2, 0)),
               rows(spark, (None, "no key", 3, 1))]
    found = []
    for n, order in enumerate([batches, batches[::-1], batches * 2]):
        t = table(spark, tmp_path / str(n))
        for batch in order:
            t.upsert(batch, newest="at")
        found.append(sorted(r.part for r in t.read().collect()))
    assert found == [["late", "no key", "some"]] * 3


def test_replacing_whole_groups(spark, tmp_path):
    t = table(spark, tmp_path / "t")
    t.upsert(rows(spark, (1, "a", 1, 0), (2, "a", 1, 0), (3, "a", 1, 0)))
    new = rows(spark, (1, "b", 1, 0), (1, "b", 2, 0), (9, "b", 1, 0))
    for _ in range(2):
        t.replace(spark.createDataFrame([(1,), (2,), (9,)], "id long"), new)
        assert contents(t.read()) == [(1, "b", 1, 0), (1, "b", 2, 0), (3, "a", 1, 0), (9, "b", 1, 0)]
    t.replace(spark.createDataFrame([(i,) for i in range(10)], "id long"), rows(spark))
    assert t.read().count() == 0 and table(spark, tmp_path / "t", 3).buckets == 8


def test_feature_store_is_the_same_for_any_periods(spark, sf0001, tmp_path):
    once = market.housing_feature_store(spark, sf0001, runs=1)
    path = str(tmp_path / "features")
    often = market.housing_feature_store(spark, sf0001, runs=5, path=path)
    assert once.count() > 0 and once.exceptAll(often).count() == 0 == often.exceptAll(once).count()
    # The last period once more.
    listings, macro, gazetteer = (read_table(spark, sf0001, n) for n in ("listing_rows", "macro_series", "gazetteer"))
    late = listings.where(F.col("scraped_at") > F.lit(dt.datetime(2025, 1, 1)))
    market.add_scraped_rows(spark, path, late, macro, gazetteer)
    assert market.feature_store(spark, path).read().exceptAll(once).count() == 0


def test_coverage_figures_of_all_runs_are_kept(spark, sf0001):
    first = market.geocode_coverage(spark, sf0001).count()
    before = market.geocode_coverage_runs(spark, sf0001).select("run_at").distinct().count()
    market.geocode_coverage(spark, sf0001)
    kept = market.geocode_coverage_runs(spark, sf0001)
    assert kept.select("run_at").distinct().count() == before + 1
    assert kept.count() == first * (before + 1)
