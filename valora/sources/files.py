"""CSV files, scraper shards and split datasets.

CSV is read with a declared schema (no inference pass over the data) and written
with minimal quoting: only fields holding the separator, a quote or a line
break are quoted, quotes are doubled, and white space is written as is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valora.operators.positions import with_global_position

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, sep: str = ";", mode: str = "overwrite") -> None:
    """Write ``df`` as UTF-8 CSV with a header, in ``overwrite`` or ``append`` mode."""
    (df.write.mode(mode).options(**_CSV_OPTIONS)
     .option("sep", sep)
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("quoteAll", "false")
     .option("emptyValue", "")
     .option("lineSep", "\n")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
             multiline: bool = True) -> DataFrame:
    """Read CSV with a header and a declared schema; empty fields are null, malformed ones stop the job.

    ``multiline`` lets quoted fields span lines; each file is then read by one
    task, so large inputs should be many files.
    """
    return (spark.read.schema(schema).options(**_CSV_OPTIONS)
            .option("sep", sep)
            .option("multiLine", "true" if multiline else "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST")
            .csv(path))


def drop_header_rows(df: DataFrame, key: str = "link") -> DataFrame:
    """Drop header lines repeated inside concatenated shards (key equal to its own name)."""
    return df.where(~F.col(key).eqNullSafe(F.lit(key)))


def concat_shards(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  key: str = "link", **options) -> DataFrame:
    """Union every shard file of a folder and drop repeated header lines."""
    if fmt == "csv":
        df = read_csv(spark, path, schema, **options)
    else:
        df = spark.read.schema(schema).format(fmt).load(path)
    return drop_header_rows(df, key)


def assign_shards(df: DataFrame, order: str, n: int) -> DataFrame:
    """Contiguous shards in ``order``: ``shard = floor(pos * n / N)``; sizes differ by at most one."""
    positioned, total = with_global_position(df, [order])
    return positioned.withColumn(
        "shard", F.floor(F.col("pos") * F.lit(n) / F.lit(max(total, 1))).cast("int")).drop("pos")


def write_shards(df: DataFrame, path: str, order: str, n: int) -> None:
    """Write one folder per shard (``shard=<s>``)."""
    assign_shards(df, order, n).write.mode("overwrite").partitionBy("shard").parquet(path)


def read_shard(spark: SparkSession, path: str, shard: int) -> DataFrame:
    """Read one shard back alone (partition pruning reads only its folder)."""
    return spark.read.parquet(path).where(F.col("shard") == shard)


# How named source splits merge into the splits of a saved dataset.
SPLIT_MERGE = {"train": "train", "validation": "train", "test": "test"}


def merge_splits(df: DataFrame, merge: dict | None = None, split_col: str = "split") -> DataFrame:
    """Relabel named splits (``train+validation`` becomes ``train``); other splits are left out."""
    merge = merge or SPLIT_MERGE
    lookup = F.create_map(*[F.lit(x) for kv in merge.items() for x in kv])
    return df.withColumn(split_col, F.try_element_at(lookup, F.col(split_col))).where(F.col(split_col).isNotNull())


# A recording's features take about 1 MB, and Spark's reader holds up to 4,096 rows of a file at a time.
RECORDINGS_PER_FILE = 64


def save_split_dataset(df: DataFrame, path: str, split_col: str = "split") -> None:
    df.write.mode("overwrite").option("maxRecordsPerFile", RECORDINGS_PER_FILE).partitionBy(split_col).parquet(path)


def load_split_dataset(spark: SparkSession, path: str, splits: list[str] | None = None,
                       split_col: str = "split") -> DataFrame:
    df = spark.read.parquet(path)
    return df.where(F.col(split_col).isin(splits)) if splits else df


def ceil_share(n: int, share: float) -> int:
    return math.ceil(round(share * n, 9))
