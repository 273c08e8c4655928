"""Streaming jobs over a data folder: incremental ingest and prediction monitors.

Each run gets its own output and checkpoint folders under the shared
checkpoint root; running a job again with the same folders resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valora.functions.parsing import parse_date
from valora.operators.cleaning import is_header
from valora.operators.stats import high_watermark
from valora.session import scratch_dir
from valora.sources.tables import read_table
from valora.streaming import ingest, monitors


def stored_watermark(stored: DataFrame):
    return stored.where(~is_header()).agg(high_watermark(parse_date("sold_date")).alias("w")).first()["w"]


def ingest_pages(spark: SparkSession, data_dir: str, out: str | None = None,
                 checkpoint: str | None = None) -> DataFrame:
    """Refresh stored listing rows from fetched pages read as a stream; returns the final stored table."""
    root = scratch_dir(spark, "incremental_ingest")
    stored = read_table(spark, data_dir, "listing_rows")
    table = ingest.incremental_ingest(spark, data_dir, stored, stored_watermark(stored), out or f"{root}/out",
                                      checkpoint or f"{root}/checkpoint")
    return table.read()


def survival_monitor(spark: SparkSession, data_dir: str, out: str | None = None,
                     checkpoint: str | None = None) -> DataFrame:
    """Stream the prediction log into the monitoring log and the published confusion matrix."""
    root = scratch_dir(spark, "prediction_monitor")
    return monitors.prediction_monitor(spark, data_dir, out or f"{root}/out", checkpoint or f"{root}/checkpoint")


def price_monitor(spark: SparkSession, data_dir: str, out: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Stream the prediction log into running error metrics per price model version."""
    root = scratch_dir(spark, "price_error_monitor")
    return monitors.price_error_monitor(spark, data_dir, out or f"{root}/out", checkpoint or f"{root}/checkpoint")
