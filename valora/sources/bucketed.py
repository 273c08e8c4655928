"""Named tables in hash buckets: a change rewrites only the buckets it touches.

A table is found by its name, in this run and in later ones. Its rows are dealt by a hash of their key into a fixed
number of buckets, each one folder. A write puts new folders beside the old ones; a small list of
buckets, published last, says which folder holds which bucket. So readers see a whole version or the one before, a
failed write changes nothing, and older versions stay readable. One writer per table is assumed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valora.session import checkpoint_root, scratch_dir
from valora.sources.snapshots import SnapshotTable

LIST = "bucket int, written int, buckets int"


def table_path(spark: SparkSession, name: str, data_dir: str | None = None) -> str:
    """Where the table ``name`` lies below the shared folder; each data folder may have its own."""
    if data_dir is None:
        return f"{checkpoint_root(spark)}/valora/tables/{name}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    address = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    return f"{checkpoint_root(spark)}/valora/tables/{hashlib.md5(address.encode()).hexdigest()[:12]}/{name}"


class BucketedTable:
    """The table at ``path``, bucketed by ``keys``.

    ``buckets`` counts for a new table only: choose it so that one bucket stays well below a task's memory. ``schema``
    is what an empty table reads as.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType, buckets: int = 32):
        self.spark, self.path, self.keys, self.schema = spark, path.rstrip("/"), keys, schema
        self.list = SnapshotTable(spark, f"{self.path}/buckets", LIST)
        first = self.list.read().select("buckets").head()
        self.buckets = first.buckets if first else buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def folders(self, version: int | None = None) -> dict[int, str]:
        """The folder of each bucket that has rows."""
        return {r.bucket: f"{self.path}/written={r.written}/bucket={r.bucket}" for r in self.list.read(version).collect()
                if r.bucket is not None}

    def read(self, version: int | None = None, only: set[int] | None = None) -> DataFrame:
        """All rows of a version, the latest by default, or those of ``only`` some buckets."""
        folders = [f for b, f in self.folders(version).items() if only is None or b in only]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _put(self, rows: DataFrame, touched: set[int]) -> int:
        """Publish a version in which the ``touched`` buckets hold ``rows`` (with ``bucket``) and all others are as before."""
        version = (self.list.latest() or 0) + 1
        kept = [(b, f) for b, f in self.folders().items() if b not in touched]
        listed = [(b, int(f.rsplit("written=", 1)[1].split("/")[0]), self.buckets) for b, f in kept]
        if touched:
            path = f"{self.path}/written={version}"
            rows.write.partitionBy("bucket").mode("overwrite").parquet(path)
            full = self.spark.read.schema(T.StructType(self.schema.fields + [T.StructField("bucket", T.IntegerType())])) \
                .parquet(path).select("bucket").distinct().collect()
            listed += [(r.bucket, version, self.buckets) for r in full]
        # An empty table still remembers its number of buckets.
        return self.list.write(self.spark.createDataFrame(listed or [(None, version, self.buckets)], LIST).coalesce(1))

    def _staged(self, rows: DataFrame) -> tuple[DataFrame, set[int]]:
        """``rows`` with their ``bucket``, worked out once, and the buckets they touch."""
        path = scratch_dir(self.spark, "staged")
        rows.withColumn("bucket", self.bucket()).write.parquet(path)
        staged = self.spark.read.parquet(path)
        return staged, {r.bucket for r in staged.select("bucket").distinct().collect()}

    def upsert(self, batch: DataFrame, newest: str | None = None) -> int:
        """Insert ``batch``, one row per key: a row replaces the stored one of its key.

        With ``newest``, the row with the largest value there stays instead, whichever came first; null is smallest.
        Repeating an upsert changes nothing. Returns the new version.
        """
        columns = self.schema.names
        staged, touched = self._staged(batch.select(*columns))
        stored = self.read(only=touched).withColumn("bucket", self.bucket())
        both = stored.withColumn("_late", F.lit(False)).unionByName(staged.withColumn("_late", F.lit(True)))
        order = F.struct(*([newest] if newest else []), "_late")
        # Grouping by key within a bucket needs no second shuffle, and each bucket is written by one task.
        rows = both.repartition(max(1, len(touched)), "bucket").groupBy("bucket", *self.keys) \
            .agg(F.max_by(F.struct(*columns), order).alias("row")).select("row.*", "bucket")
        return self._put(rows, touched)

    def replace(self, keys: DataFrame, rows: DataFrame) -> int:
        """Delete all rows of the given ``keys`` and add ``rows``, of which a key may have many or none."""
        keys, gone = self._staged(keys.select(*self.keys).distinct())
        staged, touched = self._staged(rows.select(*self.schema.names))
        stored = self.read(only=gone | touched).withColumn("bucket", self.bucket())
        same = [stored[k].eqNullSafe(keys[k]) for k in ["bucket", *self.keys]]
        left = stored.join(keys, same, "left_anti").unionByName(staged)
        return self._put(left.repartition(max(1, len(gone | touched)), "bucket"), gone | touched)
