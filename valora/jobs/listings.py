"""Jobs over the listing tables: cleaning steps, parsing functions, monthly series,
coordinate lookups and the housing feature tables.

Each job takes ``(spark, data_dir)``, reads the named tables of ``data_dir`` and
returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.functions.parsing import normalize_street, parse_date, parse_floor
from valora.functions.scaling import FEATURE_BOUNDS, REQUEST_COLUMNS, date_to_float, format_price, scale_feature
from valora.operators import cleaning as C
from valora.operators.lookups import coordinate_maps, geocode_join, known_coordinates, unscale_features
from valora.operators.timeseries import (interpolate_time, macro_monthly, month_lookup_join, period_change,
                                         resample_monthly)
from valora.plans.housing import housing_features_daily, housing_features_full
from valora.session import scratch_dir
from valora.sources.snapshots import SnapshotTable
from valora.sources.tables import read_table


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_rows")


def select_rename_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with unused columns dropped, the price renamed and dates parsed."""
    return C.select_rename_cast(_listings(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed rows with fees 0, number 1, ``NoBRF`` and ``NoAgency`` filled in."""
    return C.fill_defaults(C.select_rename_cast(_listings(spark, data_dir)))


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled rows without those holding two or more nulls or no floor or build year."""
    return C.drop_nulls(C.fill_defaults(C.select_rename_cast(_listings(spark, data_dir))))


def reject_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed rows without those breaking a validity rule (nulls pass)."""
    return C.reject_rules(C.select_rename_cast(_listings(spark, data_dir)))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, typed listing records, written as a snapshot with a report of the rows each rule removed."""
    run = C.clean_listings(_listings(spark, data_dir))
    return _publish(spark, run.rows, "clean_listings", run)


def normalize_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct street name with its normalized form."""
    names = _listings(spark, data_dir).select("street_name").where(F.col("street_name").isNotNull()).distinct()
    return names.select("street_name", normalize_street("street_name").alias("street_clean"))


def parse_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct floor text with its numeric value."""
    floors = _listings(spark, data_dir).select("floor").where(F.col("floor").isNotNull()).distinct()
    return floors.select("floor", parse_floor("floor").alias("floor_value"))


def sale_dates_to_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct valid sale date with its ``year + month/12 + day/365`` value."""
    dates = (_listings(spark, data_dir).select(parse_date("sold_date").alias("sold_date"))
             .where(F.col("sold_date").isNotNull()).distinct())
    return dates.select("sold_date", date_to_float("sold_date").alias("value"))


def scale_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuation request fields scaled to [0, 1] with the fixed bounds."""
    requests = read_table(spark, data_dir, "valuation_requests")
    return requests.select("request_id", *[scale_feature(c).alias(c) for c in REQUEST_COLUMNS])


def unscale_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored features back in natural units."""
    return unscale_features(read_table(spark, data_dir, "stored_features"), list(FEATURE_BOUNDS))


def format_stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scaled prices as kronor text."""
    stored = read_table(spark, data_dir, "stored_features")
    return stored.select("feature_id", format_price("price").alias("price_text"))


def _macro(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "macro_series")


def resample_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of every economic series, empty months null."""
    return resample_monthly(_macro(spark, data_dir))


def interpolate_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series with empty months filled linearly in elapsed days."""
    return interpolate_time(resample_monthly(_macro(spark, data_dir)))


def macro_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series with their month-over-month change."""
    return period_change(interpolate_time(resample_monthly(_macro(spark, data_dir))))


def macro_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide monthly economic table, one row per month."""
    return macro_monthly(_macro(spark, data_dir))


def sales_with_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings with the economic values of their sale month."""
    clean = C.clean_listings(_listings(spark, data_dir), observe=False).rows
    joined = month_lookup_join(clean, macro_monthly(_macro(spark, data_dir)))
    return joined.select("link", "street_name", "number", "sold_date", "price", "gdp", "unemployment",
                         "interest_rate")


def stored_coordinate_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address- and street-level coordinate lookups from stored features."""
    return coordinate_maps(read_table(spark, data_dir, "stored_features"))


def listings_known_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing rows with coordinates known from stored features."""
    raw = _listings(spark, data_dir).where(~C.is_header())
    maps = coordinate_maps(read_table(spark, data_dir, "stored_features"))
    return known_coordinates(raw, maps).select("link", "street_clean", "number",
                                               F.col("known_lat").alias("lat"), F.col("known_lon").alias("lon"))


def geocode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct addresses of clean listings resolved against the gazetteer."""
    clean = C.clean_listings(_listings(spark, data_dir), observe=False).rows
    return geocode_join(clean, read_table(spark, data_dir, "gazetteer"))


def _publish(spark: SparkSession, df: DataFrame, name: str, cleaning: C.CleaningRun) -> DataFrame:
    """Write a snapshot, then a run report: rows read, removed per cleaning rule and, if given, per ``geo_status``."""
    table = SnapshotTable(spark, scratch_dir(spark, name))
    version = table.write(df)
    written = table.read(version)
    counts = cleaning.removed
    report = spark.createDataFrame([("rows_in", counts["rows_in"])]
                                   + [(f"removed:{rule}", counts[rule]) for rule in C.CLEANING_RULES],
                                   "figure STRING, rows BIGINT")
    if "geo_status" in written.columns:
        report = report.unionByName(written.groupBy(F.concat(F.lit("geo_status:"), F.col("geo_status")).alias("figure"))
                                    .agg(F.count(F.lit(1)).alias("rows")))
    report.coalesce(1).write.mode("overwrite").json(f"{table.root}/_reports/v={version}")
    return written


def bulk_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk feature job: write the feature table (keyed by link) and return it."""
    run = housing_features_full(_listings(spark, data_dir), _macro(spark, data_dir),
                                read_table(spark, data_dir, "gazetteer"))
    return _publish(spark, run.rows, "housing_features_full", run.cleaning)


def daily_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feature job: write a new feature snapshot and return it."""
    run = housing_features_daily(_listings(spark, data_dir), read_table(spark, data_dir, "stored_features"),
                                 _macro(spark, data_dir), read_table(spark, data_dir, "gazetteer"))
    return _publish(spark, run.rows, "housing_features", run.cleaning)
