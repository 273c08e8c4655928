"""Read Parquet tables in row ranges, so that one large row group is worked on by many tasks.

Spark gives a row group to one task. That suits scans, but a parser in Python then runs on one core while the others
wait. Here a table with fewer row groups than tasks is cut further, into ranges of rows, and each
task reads its own range: large columns reach the parser without a shuffle.

A column of very long values, such as recordings, can stay in its file until a Python step needs it: rows then carry
the value's place, and ``with_values`` reads the values there, a few at a time. They never pass through the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

# Rows passed on at a time, and about how many bytes of numbers at most.
BATCH, BATCH_BYTES = 256, 16 << 20
# Bytes of a column chunk held at a time.
BUFFER = 1 << 20
# Where a value is that was left in its file.
PLACE = T.StructType().add("file", "string").add("row_group", "integer").add("row_in_group", "integer")


class RowRange(InputPartition):
    """Rows ``start`` to ``stop`` of one row group of a file."""

    def __init__(self, file: str, group: int, start: int, stop: int):
        self.file, self.group, self.start, self.stop = file, group, start, stop


def row_ranges(groups: list[tuple[str, int, int]], tasks: int) -> Iterator[RowRange]:
    """Cut row groups (file, number, rows) into about ``tasks`` ranges; with as many groups as tasks, into one each.

    A range is read from the start of its group, so groups are never cut further than needed to occupy all tasks.
    """
    total = max(1, sum(rows for *_, rows in groups))
    for file, group, rows in groups:
        parts = max(1, min(rows, round(tasks * rows / total))) if len(groups) < tasks else 1
        for i in range(parts):
            yield RowRange(file, group, rows * i // parts, rows * (i + 1) // parts)


def rows_at_a_time(group: pq.RowGroupMetaData, columns: list[str]) -> int:
    """Rows of a row group to hold at a time: fewer the longer their arrays are."""
    leaves = [group.column(i) for i in range(group.num_columns)]
    values = sum(leaf.num_values for leaf in leaves if leaf.path_in_schema.split(".")[0] in columns)
    return max(1, min(BATCH, BATCH_BYTES * group.num_rows // (8 * max(1, values))))


def _places(part: RowRange, start: int, rows: int) -> pa.Array:
    columns = [pa.repeat(part.file, rows), pa.repeat(pa.scalar(part.group, pa.int32()), rows),
               pa.array(range(start, start + rows), pa.int32())]
    return pa.StructArray.from_arrays(columns, names=PLACE.names)


def with_values(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, a few at a time, with the values of a ``column`` that was left in its file.

    Batches that hold the values already are passed on as they are.
    """
    opened, held, start, values = None, None, 0, iter(())
    for batch in batches:
        at = batch.schema.get_field_index(column)
        kind = batch.schema.field(at).type
        if not pa.types.is_struct(kind) or [field.name for field in kind] != PLACE.names:
            yield batch
            continue
        places = [(place["file"], place["row_group"], place["row_in_group"]) for place in batch[column].to_pylist()]
        first = 0
        while first < len(places):
            file, group, row = places[first]
            if (file, group) != opened or row < start:
                source = pq.ParquetFile(file, buffer_size=BUFFER)
                size = rows_at_a_time(source.metadata.row_group(group), [column])
                values = source.iter_batches(size, row_groups=[group], columns=[column])
                opened, held, start = (file, group), next(values), 0
            while row >= start + len(held):
                start += len(held)
                held = next(values)
            last = first
            while last < len(places) and places[last][:2] == opened and start <= places[last][2] < start + len(held):
                last += 1
            found = held.column(0).take(pa.array([place[2] - start for place in places[first:last]]))
            yield batch.slice(first, last - first).set_column(at, column, found)
            first = last


class _Reader(DataSourceReader):
    def __init__(self, schema: T.StructType, files: list[str], tasks: int, unread: str = ""):
        self.schema, self.files, self.tasks, self.unread = schema, files, tasks, unread

    def partitions(self) -> list[RowRange]:
        groups = []
        for file in self.files:
            meta = pq.read_metadata(file)
            groups += [(file, i, meta.row_group(i).num_rows) for i in range(meta.num_row_groups)]
        return list(row_ranges(groups, self.tasks)) or [RowRange("", 0, 0, 0)]

    def read(self, part: RowRange) -> Iterator[pa.RecordBatch]:
        if part.start == part.stop:
            return
        at, schema = 0, to_arrow_schema(self.schema)
        names = [name for name in schema.names if name != self.unread]
        with pq.ParquetFile(part.file, buffer_size=BUFFER) as file:
            size = rows_at_a_time(file.metadata.row_group(part.group), names)
            for batch in file.iter_batches(size, row_groups=[part.group], columns=names):
                first, last = max(part.start - at, 0), min(part.stop - at, len(batch))
                if self.unread:
                    batch = batch.append_column(self.unread, _places(part, at, len(batch)))
                at += len(batch)
                if first < last:
                    yield batch.slice(first, last - first).select(schema.names).cast(schema)
                if at >= part.stop:
                    return


class RowRangeSource(DataSource):
    """The format ``row_ranges``; options ``files`` (a JSON list), ``tasks`` and ``unread`` (a column left in its file)."""

    @classmethod
    def name(cls) -> str:
        return "row_ranges"

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _Reader(schema, json.loads(self.options["files"]), int(self.options["tasks"]), self.options.get("unread", ""))


def read_spread(spark: SparkSession, *paths: str, columns: list[str] | None = None, long_rows: bool = False,
                unread: str = "") -> DataFrame:
    """Read ``columns`` of Parquet files so that its rows are spread over all cores, however few row groups it has.

    Only files that every machine sees under a plain path are cut. Tables on object stores, and those with at
    least as many files as cores, are left to Spark's reader. That one holds thousands of rows at a time whatever
    their length, so tables with ``long_rows``, such as recordings, are read here even if they have many files.

    The column ``unread`` is left in the files where these can be cut: it has the values' places instead, for
    a Python step that reads them by ``with_values``. A place is never null, even if the value is.
    """
    table = spark.read.parquet(*paths)
    table = table.select(*(columns or table.columns))
    files, tasks = table.inputFiles(), spark.sparkContext.defaultParallelism
    if (len(files) >= tasks and not long_rows) or any(urlparse(f).scheme not in ("", "file") for f in files):
        return table
    spark.dataSource.register(RowRangeSource)
    schema = T.StructType([T.StructField(f.name, PLACE) if f.name == unread else f for f in table.schema])
    return spark.read.format("row_ranges").schema(schema).option("tasks", str(tasks)).option("unread", unread) \
        .option("files", json.dumps([unquote(urlparse(f).path) for f in files])).load()
