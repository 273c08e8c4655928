"""Named tables of a data folder and their declared schemas.

Every table is one Parquet file or folder ``<data_dir>/<name>.parquet``. Reading
goes through ``spark.read.parquet`` so filters and projections are pushed to the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def named_in(folder: str, glob: str) -> str:
    """A path for file streams: what matches ``glob`` in ``folder``, be it a file or a folder of files.

    The braces make it a pattern even for a plain name, since a stream takes a path without one for a folder.
    """
    return f"{folder.rstrip('/')}/{{{glob}}}"


# Raw listing rows as the scraper writes them: one row per sale event of a page.
LISTING_ROWS_SCHEMA = T.StructType([
    T.StructField("link", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("street_name", T.StringType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("sqm", T.DoubleType()),
    T.StructField("rooms", T.DoubleType()),
    T.StructField("final_price", T.DoubleType()),
    T.StructField("asking_price", T.DoubleType()),
    T.StructField("price_change", T.DoubleType()),
    T.StructField("sold_date", T.StringType()),
    T.StructField("price_per_sqm", T.StringType()),
    T.StructField("days_listed", T.StringType()),
    T.StructField("monthly_fee", T.DoubleType()),
    T.StructField("housing_type", T.StringType()),
    T.StructField("monthly_cost", T.DoubleType()),
    T.StructField("floor", T.StringType()),
    T.StructField("year_built", T.IntegerType()),
    T.StructField("brf", T.StringType()),
    T.StructField("brf_link", T.StringType()),
    T.StructField("energy_class", T.StringType()),
    T.StructField("agency", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
])

LISTING_COLUMNS = [f.name for f in LISTING_ROWS_SCHEMA.fields]

# Fetched web pages, one row per fetch.
FETCHED_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

TRANSCRIPTS_SCHEMA = T.StructType([
    T.StructField("transcript_id", T.LongType()),
    T.StructField("round_id", T.LongType()),
    T.StructField("clip_id", T.LongType()),
    T.StructField("system", T.StringType()),
    T.StructField("reference", T.StringType()),
    T.StructField("hypothesis", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])
