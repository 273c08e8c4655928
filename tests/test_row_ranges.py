"""Row-range reads return every row once, spread over tasks, and the ingest stream costs what its files hold."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from valora.sources.rowranges import BATCH_BYTES, PLACE, read_spread, row_ranges, rows_at_a_time, with_values
from valora.sources.tables import read_table
from valora.streaming import ingest


@pytest.mark.parametrize("groups, tasks, expected", [
    ([("a", 0, 10)], 4, [(0, 2), (2, 5), (5, 7), (7, 10)]),
    ([("a", 0, 3)], 8, [(0, 1), (1, 2), (2, 3)]),
    ([("a", 0, 90), ("a", 1, 10)], 4, [(0, 22), (22, 45), (45, 67), (67, 90), (0, 10)]),
    ([("a", i, 5) for i in range(4)], 4, [(0, 5)] * 4),
    ([("a", 0, 0)], 4, [(0, 0)]), ([], 4, [])])
def test_ranges_cover_each_group_once(groups, tasks, expected):
    assert [(r.start, r.stop) for r in row_ranges(groups, tasks)] == expected


def test_spread_rows_equal_the_plain_read(spark, sf0001, tmp_path):
    plain = read_table(spark, sf0001, "fetched_pages")
    path = str(tmp_path / "with space" / "pages")
    plain.coalesce(1).sortWithinPartitions("page_id").write.option("parquet.block.size", "200000").parquet(path)
    spread = read_spread(spark, path, columns=["html", "page_id", "fetched_at", "page_no"])
    assert spread.rdd.getNumPartitions() > 1 and spread.columns == ["html", "page_id", "fetched_at", "page_no"]
    expected = plain.select(*spread.columns)
    assert spread.exceptAll(expected).count() == 0 == expected.exceptAll(spread).count()
    assert spread.select(F.spark_partition_id().alias("p")).distinct().count() > 1
    assert read_spread(spark, path, columns=["page_id"]).where("page_id < 0").count() == 0


def test_ingest_in_many_batches_and_after_a_lost_result(spark, sf0001, tmp_path):
    from valora.jobs.streams import stored_watermark

    pages, folder = pq.read_table(f"{sf0001}/fetched_pages.parquet"), tmp_path / "pages"
    folder.mkdir()
    for i in range(3):
        pq.write_table(pages.slice(i * len(pages) // 3, len(pages) // 3 + 3), folder / f"{i}.parquet")
    stored = read_table(spark, sf0001, "listing_rows")
    watermark = stored_watermark(stored)

    def run(out):
        table = ingest.incremental_ingest(spark, str(folder), stored, watermark, str(tmp_path / out),
                                          str(tmp_path / f"{out}-checkpoint"), "*.parquet", max_files=1)
        return sorted(map(repr, table.read().collect()))

    expected = sorted(map(repr, ingest.refresh(stored, spark.read.parquet(str(folder)), watermark).collect()))
    assert run("a") == expected
    assert len(list((tmp_path / "a" / "landing" / "rows").glob("batch_id=*"))) == 3
    # A run that landed everything but never published a table: the next one publishes it.
    (tmp_path / "a" / "listing_rows").rename(tmp_path / "a" / "lost")
    assert run("a") == expected


def test_long_rows_are_read_a_few_at_a_time_from_many_files(spark, tmp_path):
    tasks, length = spark.sparkContext.defaultParallelism, 50_000
    path = str(tmp_path / "recordings")
    spark.range(2 * tasks).select("id", F.array_repeat(F.col("id").cast("float"), length).alias("samples")) \
        .repartition(tasks).write.parquet(path)
    read = read_spread(spark, path, columns=["id", "samples"], long_rows=True)
    assert "row_ranges" in read._jdf.queryExecution().toString()
    assert sorted(map(tuple, read.select("id", F.size("samples"), F.get("samples", 1)).collect())) == \
        [(i, length, float(i)) for i in range(2 * tasks)]
    group = pq.read_metadata(next((tmp_path / "recordings").glob("*.parquet"))).row_group(0)
    assert 8 * length * rows_at_a_time(group, ["id", "samples"]) <= BATCH_BYTES and rows_at_a_time(group, ["id"]) == 256


def test_long_values_stay_in_their_files_until_a_step_reads_them(spark, tmp_path):
    path = str(tmp_path / "recordings")
    rows = [(i, None if i % 7 == 0 else [float(i)] * 50_000) for i in range(200)]
    for name, part in (("a", rows[:150]), ("b", rows[150:])):
        (tmp_path / "recordings").mkdir(exist_ok=True)
        pq.write_table(pa.table({"id": [r[0] for r in part], "samples": pa.array([r[1] for r in part], pa.list_(pa.float32()))}),
                       f"{path}/{name}.parquet", row_group_size=100)

    def measure(batches):
        for batch in with_values(batches, "samples"):
            samples = batch["samples"]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pc.list_value_length(samples), pc.list_element(samples, 49_999), pa.repeat(samples.nbytes, len(batch))],
                names=["id", "length", "value", "held"])

    unread = read_spread(spark, path, columns=["id", "samples"], long_rows=True, unread="samples")
    assert unread.schema["samples"].dataType == PLACE
    expected = [(i, x and len(x), x and x[0]) for i, x in rows if i % 3]
    for lines in (unread, unread.orderBy(F.desc("id")), spark.read.parquet(path)):
        found = lines.where("id % 3 > 0").mapInArrow(measure, "id long, length int, value float, held long").collect()
        assert sorted(tuple(r)[:3] for r in found) == expected
        assert lines.schema["samples"].dataType != PLACE or max(r.held for r in found) <= BATCH_BYTES
