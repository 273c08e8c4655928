"""Jobs over fetched pages: parsing listing pages into sale rows, search-page
planning, link discovery and keyed replacement of stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.functions.parsing import parse_date, split_address, strip_ws
from valora.operators import pages as P
from valora.operators.cleaning import is_header
from valora.operators.stats import high_watermark
from valora.session import scratch_dir
from valora.sources.filesets import FileSet
from valora.sources.rowranges import read_spread
from valora.sources.snapshots import SnapshotTable
from valora.sources.tables import FETCHED_PAGES_SCHEMA, read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread(spark, f"{data_dir.rstrip('/')}/fetched_pages.parquet", columns=FETCHED_PAGES_SCHEMA.names)


def _listing_parsed(spark: SparkSession, data_dir: str, keep=None) -> DataFrame:
    return P.parse_listing_pages(_pages(spark, data_dir), keep=keep)


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The href of every ``a.hit`` anchor of every fetched page, in document order."""
    parsed = P.parse_pages(_pages(spark, data_dir).where(F.col("html").isNotNull()), [P.HITS])
    return parsed.select("page_id", F.posexplode(P.search_hits(parsed)).alias("pos", "href")) \
        .select("page_id", F.col("pos").cast("int").alias("pos"), "href")


def page_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street and number split from each listing page's address heading."""
    parsed = P.parse_pages(P.successful(_pages(spark, data_dir), "listing"), [P.ADDRESS])
    address = strip_ws(F.try_element_at("addr", F.lit(1))["text"])
    with_addr = parsed.where(F.size("addr") > 0).select("page_id", address.alias("address"))
    street, number = split_address(F.col("address"))
    return with_addr.select("page_id", "address", street.alias("street_name"), number.alias("number"))


def page_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street, number, size, rooms and district of each listing page."""
    return P.listing_header(_listing_parsed(spark, data_dir))


def page_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed attribute columns of each listing page, last value winning."""
    return P.attribute_pivot(_listing_parsed(spark, data_dir))


def page_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every amount-holding attribute pair with its parsed number."""
    return P.amount_pairs(_listing_parsed(spark, data_dir))


def page_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sale event of each listing page."""
    events = P.history_events(_listing_parsed(spark, data_dir))
    return events.select("page_id", "event_idx", "final_price", "sold_date", "agency", "asking_price",
                         "price_change")


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's attributes projected onto the fixed header."""
    return P.conform_schema(_listing_parsed(spark, data_dir))


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute names outside the fixed header, with the number of pages carrying each."""
    return P.schema_drift(_listing_parsed(spark, data_dir))


def parse_listing_pages(pages: DataFrame, fetches: DataFrame | None = None) -> DataFrame:
    """Latest successful fetch per url of listing pages, as raw sale-event rows.

    The latest fetches are chosen from ``fetches``, the same table read by Spark's own reader, and joined to the parsed
    pages: if that list is small enough to broadcast, every page is worked off in the task that reads it.
    """
    latest = P.latest_page_ids(P.successful(pages if fetches is None else fetches, "listing"))
    parsed = P.parse_pages(P.successful(pages, "listing"), P.LISTING_RULES, keep=["page_id", "url", "fetched_at"])
    return P.listing_records(parsed.join(latest, "page_id", "left_semi"))


def listing_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk job: parse listing pages and write the raw listing table."""
    rows = parse_listing_pages(_pages(spark, data_dir), read_table(spark, data_dir, "fetched_pages")).drop("fetched_at")
    table = SnapshotTable(spark, scratch_dir(spark, "listing_page_parse"))
    return table.read(table.write(rows))


def _search(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = P.parse_pages(P.successful(_pages(spark, data_dir), "search"), P.SEARCH_RULES,
                           keep=["page_id", "url", "district", "page_no", "fetched_at"])
    return P.latest_fetch(parsed)


def search_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district, the search result pages to fetch."""
    first_pages = P.successful(_pages(spark, data_dir), "search").where(F.col("page_no") == 1)
    parsed = P.parse_pages(first_pages, [P.RESULT_COUNT], keep=["page_id", "district", "fetched_at"])
    return P.page_plan(P.latest_fetch(parsed, "district"))


def _watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "listing_rows").where(~is_header())
    return rows.agg(high_watermark(parse_date("sold_date")).alias("watermark"))


def fresh_search_pages(search: DataFrame, watermark) -> DataFrame:
    return P.pages_until_stale(search, F.lit(watermark))


def search_pages_until_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district, the search pages kept before the first stale one."""
    watermark = _watermark(spark, data_dir).first()["watermark"]
    kept = fresh_search_pages(_search(spark, data_dir), watermark)
    return kept.select("district", "page_no", "page_id")


def stored_paths(listings: DataFrame) -> DataFrame:
    """Page paths of stored rows: the link after its first ``-``; header lines ignored."""
    rows = listings.where(~is_header() & F.col("link").isNotNull())
    return rows.select(F.regexp_extract("link", "^[^-]*-(.*)$", 1).alias("path"))


def all_search_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct listing link on every search page."""
    search = _pages(spark, data_dir).where((F.col("kind") == "search") & F.col("html").isNotNull())
    parsed = P.parse_pages(search, [P.HITS])
    return parsed.select(F.explode(P.search_hits(parsed)).alias("link")).distinct()


def unseen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-page links with no stored listing row."""
    links = all_search_links(spark, data_dir)
    paths = stored_paths(read_table(spark, data_dir, "listing_rows"))
    return links.join(paths, links["link"] == paths["path"], "left_anti")


def discover_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links on fresh search pages that have no stored rows yet."""
    watermark = _watermark(spark, data_dir).first()["watermark"]
    kept = fresh_search_pages(_search(spark, data_dir), watermark)
    links = kept.select(F.explode(P.search_hits(kept)).alias("link")).distinct()
    paths = stored_paths(read_table(spark, data_dir, "listing_rows"))
    return links.join(paths, links["link"] == paths["path"], "left_anti")


def replace_by_key(stored: DataFrame, batch: DataFrame, key: str = "path") -> DataFrame:
    """Delete every stored row of each refreshed key, then append the batch's rows.

    One left-anti join on the key plus a union; replaying the same batch gives the
    same table because the batch's own keys are removed before it is appended.
    """
    batch_keys = batch.select(F.col(key).alias("_key")).distinct()
    kept = stored.join(batch_keys, stored[key] == batch_keys["_key"], "left_anti")
    return kept.unionByName(batch)


def with_path(listings: DataFrame) -> DataFrame:
    return listings.withColumn("path", F.regexp_extract("link", "^[^-]*-(.*)$", 1))


def decimal_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path``, ``new_sqm`` and ``new_rooms`` of listing pages whose latest heading has a decimal comma."""
    latest = P.latest_page_ids(P.successful(read_table(spark, data_dir, "fetched_pages"), "listing")
                               .withColumn("path", P.url_path(F.col("url"))), "path")
    parsed = P.parse_pages(P.successful(_pages(spark, data_dir), "listing"), [P.FACTS], keep=["page_id", "url"])
    sizes = parsed.join(latest, "page_id", "left_semi").select(P.url_path(F.col("url")).alias("path"), *P.decimal_facts(parsed))
    return sizes.where(F.col("new_sqm").isNotNull())


def correct_sizes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Correct size and rooms of stored sale rows whose page heading has a decimal comma, which plain parsing misreads.

    The corrected table at ``path`` (by default a new one that starts from the stored rows) gets a new version in which only
    files with changed rows are rewritten. Returns every stored row's values, and whether this run ``changed`` them.
    """
    out = scratch_dir(spark, "decimal_sizes")
    decimal_sizes(spark, data_dir).write.parquet(out)
    sizes = spark.read.parquet(out)
    changed = F.col("new_sqm").isNotNull() & ~(F.col("sqm").eqNullSafe(F.col("new_sqm"))
                                               & F.col("rooms").eqNullSafe(F.col("new_rooms")))

    def with_sizes(rows: DataFrame) -> DataFrame:
        # One row a path, so a page with very many sale rows costs no more than others.
        path = F.when(F.contains("link", F.lit("-")), F.regexp_extract("link", "(?s)^[^-]*-(.*)$", 1))
        return rows.join(sizes, path == sizes["path"], "left")

    table = FileSet(spark, path or scratch_dir(spark, "listing_rows"), f"{data_dir.rstrip('/')}/listing_rows.parquet")
    before = table.read()
    table.correct(with_sizes, ["sqm", "rooms"], changed & ~is_header())
    return with_sizes(before.where(~is_header())).select(
        "link", "scraped_at", F.when(changed, F.col("new_sqm")).otherwise(F.col("sqm")).alias("sqm"),
        F.when(changed, F.col("new_rooms")).otherwise(F.col("rooms")).alias("rooms"), changed.alias("changed"))
