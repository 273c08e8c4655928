"""Incremental ingest of fetched pages as a Structured Streaming job.

Fetched pages arrive as files, and the stream carries the files' names: each micro-batch reads its own files, spread over
all cores, and parses them once. Search pages become ``(url, district, page_no, links, sale dates)`` rows, listing
pages become sale-event rows plus one fetch marker per page. These land under the batch id (overwritten on replay,
so landing is idempotent), and a micro-batch costs no more than its own pages. At the end of a run the
stored table is worked out once from the stored rows and all landed rows, never from raw pages again, and published
as a new snapshot. So the final table equals the batch result over all pages, and a restart resumes from the
checkpoint without landing anything twice.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.operators import pages as P
from valora.operators.cleaning import is_header
from valora.sources.rowranges import read_spread
from valora.sources.snapshots import SnapshotTable
from valora.sources.tables import FETCHED_PAGES_SCHEMA, LISTING_COLUMNS, named_in

# Stored listing columns a page parse cannot fill.
UNPARSED_COLUMNS = {"price_per_sqm": "string", "days_listed": "string", "housing_type": "string",
                    "energy_class": "string"}


def page_path(link_col: str = "link"):
    """The page path of a stored row: its link after the first ``-``."""
    return F.regexp_extract(F.col(link_col), "^[^-]*-(.*)$", 1)


def parse_search(pages: DataFrame) -> DataFrame:
    """Every successful search fetch as ``(page_id, url, district, page_no, fetched_at, links, dates)``."""
    parsed = P.parse_pages(P.successful(pages, "search"), P.SEARCH_RULES,
                           keep=["page_id", "url", "district", "page_no", "fetched_at"])
    return parsed.select("page_id", "url", "district", "page_no", "fetched_at",
                         P.search_hits(parsed).alias("links"), P.sale_dates(parsed).alias("dates"))


def parse_listings(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every successful listing fetch: its sale-event rows, and one fetch marker per page."""
    listing = P.successful(pages, "listing")
    parsed = P.parse_pages(listing, P.LISTING_RULES, keep=["page_id", "url", "fetched_at"])
    rec = P.listing_records(parsed)
    cols = []
    for c in LISTING_COLUMNS:
        if c in UNPARSED_COLUMNS:
            cols.append(F.lit(None).cast(UNPARSED_COLUMNS[c]).alias(c))
        elif c == "scraped_at":
            cols.append(F.col("fetched_at").alias("scraped_at"))
        else:
            cols.append(F.col(c))
    rows = rec.select(*cols, "path", "page_id")
    fetches = listing.select("page_id", "fetched_at", P.url_path(F.col("url")).alias("path"))
    return rows, fetches


def _latest(df: DataFrame, key: str) -> DataFrame:
    latest = df.groupBy(key).agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("_latest"))
    return df.join(latest.select(F.col("_latest").alias("page_id")), "page_id", "left_semi")


def refresh_parsed(stored: DataFrame, search: DataFrame, rows: DataFrame, fetches: DataFrame,
                   watermark: dt.date) -> DataFrame:
    """The stored table after refreshing from parsed pages.

    Refreshed paths are the links of fresh search pages (latest fetch per url,
    cut at each district's first stale page) that also have a successful
    listing fetch; their stored rows are replaced by the rows of the latest
    fetch of the page (none if it has no events).
    """
    kept_pages = P.pages_until_stale(_latest(search, "url"), F.lit(watermark), F.col("dates"))
    links = kept_pages.select(F.explode("links").alias("path")).distinct()
    paths = links.join(fetches.select("path").distinct(), "path", "left_semi")
    latest_fetch = _latest(fetches, "path").select("page_id")
    new = rows.join(latest_fetch, "page_id", "left_semi").join(paths, "path", "left_semi").select(*LISTING_COLUMNS)
    kept = stored.where(~is_header()).withColumn("path", page_path()) \
        .join(paths, "path", "left_anti").select(*LISTING_COLUMNS)
    return kept.unionByName(new)


def refresh(stored: DataFrame, pages: DataFrame, watermark: dt.date) -> DataFrame:
    """Batch form: the stored table after refreshing from all ``pages``."""
    rows, fetches = parse_listings(pages)
    return refresh_parsed(stored, parse_search(pages), rows, fetches, watermark)


def incremental_ingest(spark: SparkSession, pages_folder: str, stored: DataFrame, watermark: dt.date, out: str,
                       checkpoint: str, file_glob: str = "fetched_pages.parquet",
                       max_files: int | None = None) -> SnapshotTable:
    """Run the ingest stream until the available pages are processed; returns the stored table."""
    table = SnapshotTable(spark, f"{out}/listing_rows")
    landing = f"{out}/landing"
    reader = spark.readStream.schema(FETCHED_PAGES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.parquet(named_in(pages_folder, file_glob)).select(F.col("_metadata.file_path").alias("file"))

    def process(batch: DataFrame, batch_id: int) -> None:
        names = [unquote(r.file) for r in batch.distinct().collect()]
        if not names:
            return
        pages = read_spread(spark, *names, columns=FETCHED_PAGES_SCHEMA.names)
        rows, _ = parse_listings(pages)
        # Which pages were fetched is known without parsing, and without Python.
        _, fetches = parse_listings(spark.read.schema(FETCHED_PAGES_SCHEMA).parquet(*names))
        parse_search(pages).write.mode("overwrite").parquet(f"{landing}/search/batch_id={batch_id}")
        rows.write.mode("overwrite").parquet(f"{landing}/rows/batch_id={batch_id}")
        fetches.write.mode("overwrite").parquet(f"{landing}/fetches/batch_id={batch_id}")

    q = (files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    search, rows, fetches = (spark.read.parquet(f"{landing}/{part}").drop("batch_id") for part in ("search", "rows", "fetches"))
    table.write(refresh_parsed(stored, search, rows, fetches, watermark))
    return table
