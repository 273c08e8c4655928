"""Jobs that read, write and generate tables: shards, CSV, split datasets and
synthetic rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.jobs.speech import recorded_clips
from valora.session import scratch_dir
from valora.sources import files
from valora.sources.synthetic import synth_by_class, synth_uniform
from valora.sources.tables import TRANSCRIPTS_SCHEMA, read_table

SHARDS = 10
SEED = 42
SYNTHETIC_PASSENGERS = 1000


def concat_listing_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scraper shards as one table without repeated header lines."""
    return files.drop_header_rows(read_table(spark, data_dir, "listing_rows"))


def split_pages_into_shards(spark: SparkSession, data_dir: str, n: int = SHARDS) -> DataFrame:
    """Write the fetched pages as ``n`` contiguous shards by page id; return what was written."""
    pages = read_table(spark, data_dir, "fetched_pages")
    out = scratch_dir(spark, "shard_split")
    files.write_shards(pages, out, "page_id", n)
    return spark.read.parquet(out).select("page_id", "url", F.col("shard").cast("int").alias("shard"))


def transcripts_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transcripts as CSV (overwrite, then append) and read the folder back."""
    transcripts = read_table(spark, data_dir, "transcripts")
    out = scratch_dir(spark, "csv_sink")
    files.write_csv(transcripts, out, mode="overwrite")
    files.write_csv(transcripts, out, mode="append")
    return files.read_csv(spark, out, TRANSCRIPTS_SCHEMA)


def speech_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge clip splits, drop metadata, save partitioned by split and read back."""
    merged = files.merge_splits(recorded_clips(spark, data_dir))
    out = scratch_dir(spark, "split_dataset_io")
    files.save_split_dataset(merged, out)
    return files.load_split_dataset(spark, out).select("clip_id", "split", "sentence", "audio")


def synthetic_passengers(spark: SparkSession, data_dir: str, n: int = SYNTHETIC_PASSENGERS,
                         seed: int = SEED) -> DataFrame:
    """Synthetic encoded passenger rows of independent uniform integers."""
    return synth_uniform(spark, n, seed)


def variety_count(spark: SparkSession, data_dir: str) -> int:
    log = read_table(spark, data_dir, "prediction_log")
    return log.where(F.col("model") == "variety").select("log_id").distinct().count()


def synthetic_flowers(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """Synthetic flowers, as many as the variety model has scored unless ``n`` is given."""
    n = variety_count(spark, data_dir) if n is None else n
    return synth_by_class(spark, n, seed)
