"""Tables as lists of files: a correction rewrites only the files that hold a changed row.

A version is a small list of Parquet files. The first one names files that are there already, without copying them. A
correction writes the touched files' rows anew, in another folder, and publishes a list with those in place of the old; no
file is ever changed or removed, so older versions stay readable. One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.sources.snapshots import SnapshotTable


class FileSet:
    """The table at ``path``; when new, it starts as the files of the Parquet table ``source``."""

    def __init__(self, spark: SparkSession, path: str, source: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.list = SnapshotTable(spark, f"{self.path}/files", "file string")
        if self.list.latest() is None:
            self._publish([unquote(f) for f in spark.read.parquet(source).inputFiles()])

    def _publish(self, files: list[str]) -> int:
        return self.list.write(self.spark.createDataFrame([(f,) for f in files], "file string").coalesce(1))

    def files(self, version: int | None = None) -> list[str]:
        return sorted(r.file for r in self.list.read(version).collect())

    def read(self, version: int | None = None) -> DataFrame:
        """All rows of a version, the latest by default."""
        return self.spark.read.parquet(*self.files(version))

    def correct(self, with_new_values: Callable[[DataFrame], DataFrame], columns: list[str], changed: Column) -> int:
        """Set ``columns`` to new values in the rows that are ``changed``; all other rows and columns stay.

        ``with_new_values`` takes rows of the table and returns them with a column ``new_<name>`` for each of
        ``columns``; ``changed`` is a condition on both. Returns the version, the present one if nothing changes.
        """
        rows = self.read()
        hit = with_new_values(rows.withColumn("_file", F.col("_metadata.file_path"))).where(changed)
        touched = {unquote(r._file) for r in hit.select("_file").distinct().collect()}
        if not touched:
            return self.list.latest()
        new = {c: F.when(changed, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in columns}
        old_rows = self.spark.read.schema(rows.schema).parquet(*sorted(touched))
        folder = f"{self.path}/written={self.list.latest() + 1}"
        with_new_values(old_rows).select(*(new.get(c, F.col(c)) for c in rows.columns)).write.mode("overwrite").parquet(folder)
        written = [unquote(f) for f in self.spark.read.parquet(folder).inputFiles()]
        return self._publish([f for f in self.files() if not any(_same(f, t) for t in touched)] + written)


def _same(a: str, b: str) -> bool:
    """Whether two addresses name one file: Spark writes ``file:///x`` and ``file:/x`` alike."""
    return a.replace(":///", ":/") == b.replace(":///", ":/")
