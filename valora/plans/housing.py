"""Housing feature pipelines: raw sale rows to scaled, enriched feature rows.

Both pipelines are one lazy plan that scans the listing table once. Cleaning is
a single narrow stage; the month table is broadcast (bounded by the calendar);
known coordinates and the gazetteer are equi-joins on the address whose
strategy adaptive execution picks at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.functions.scaling import FEATURE_BOUNDS, date_to_float, scale_feature
from valora.operators.cleaning import CleaningRun, clean_listings, is_header
from valora.operators.lookups import coordinate_maps, gazetteer_index, known_coordinates
from valora.operators.timeseries import macro_monthly, month_lookup_join

FEATURE_COLUMNS = ["link", "area", "street_name", "brf", "agency"] + list(FEATURE_BOUNDS) + ["geo_status"]


def scale_features(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Scale the 14 numeric features with their fixed bounds into the feature layout, followed by columns to ``keep``."""
    return df.select(
        "link", "area", "street_name", "brf", "agency",
        *[scale_feature(c).alias(c) for c in FEATURE_BOUNDS],
        "geo_status", *(keep or []),
    )


@dataclass
class FeatureRun:
    """Feature rows and the cleaning run that produced them."""

    rows: DataFrame
    cleaning: CleaningRun


def _enrich(clean: DataFrame, macro: DataFrame) -> DataFrame:
    monthly = macro_monthly(macro)
    return month_lookup_join(clean, monthly)


def _gazetteer_lookup(rows: DataFrame, gazetteer: DataFrame, digits: int = 6) -> DataFrame:
    """Join rows to the gazetteer by (street, number), or the street's own point for a number below 1.

    Rows are joined directly rather than through their distinct addresses, so the
    listing table is scanned once; a hot address is split by adaptive skew-join
    handling because the gazetteer side has one row per key.
    """
    index = gazetteer_index(gazetteer).select(F.col("street_name").alias("_gstreet"),
                                              F.col("number").alias("_gnum"), F.col("p").alias("_gp"))
    probe = rows.withColumn("_lookup", F.when(F.col("number").isNull() | (F.col("number") < 1), F.lit(0))
                            .otherwise(F.col("number")))
    joined = probe.join(index, (probe["street_name"] == index["_gstreet"]) & (probe["_lookup"] == index["_gnum"]),
                        "left")
    found = F.col("_gp").isNotNull()
    return joined.withColumn("_glat", F.when(found, F.bround("_gp.lat", digits)).otherwise(F.lit(0.0))) \
        .withColumn("_glon", F.when(found, F.bround("_gp.lon", digits)).otherwise(F.lit(0.0))) \
        .withColumn("_gstatus", F.when(found, F.lit("found")).otherwise(F.lit("miss"))) \
        .drop("_lookup", "_gstreet", "_gnum", "_gp")


def housing_features_full(listings: DataFrame, macro: DataFrame, gazetteer: DataFrame,
                          keep: list[str] | None = None) -> FeatureRun:
    """Bulk features: clean, attach the month's economy, geocode and scale every valid row.

    ``keep`` lists raw columns carried through.
    """
    cleaning = clean_listings(listings, keep)
    located = _gazetteer_lookup(_enrich(cleaning.rows, macro), gazetteer) \
        .withColumnsRenamed({"_glat": "lat", "_glon": "lon", "_gstatus": "geo_status"})
    dated = located.withColumn("sold_date", date_to_float("sold_date"))
    return FeatureRun(scale_features(dated, keep), cleaning)


def housing_features_daily(listings: DataFrame, stored: DataFrame, macro: DataFrame,
                           gazetteer: DataFrame, keep_month: bool = False) -> FeatureRun:
    """Daily features: reuse coordinates known from stored features, geocode only the rest.

    Known coordinates are looked up on the raw rows (before the number is
    filled) and carried through cleaning; rows with both coordinates known get
    ``geo_status = 'known'`` and are not rounded; the others are resolved in
    the gazetteer. With ``keep_month`` the first day of the sale month is kept as ``month``.
    """
    raw = listings.where(~is_header())
    known = known_coordinates(raw, coordinate_maps(stored)).drop("street_clean")
    cleaning = clean_listings(known, keep=["known_lat", "known_lon"])
    has_known = F.col("known_lat").isNotNull() & F.col("known_lon").isNotNull()
    looked_up = _gazetteer_lookup(_enrich(cleaning.rows, macro), gazetteer)
    located = looked_up.withColumn("lat", F.when(has_known, F.col("known_lat")).otherwise(F.col("_glat"))) \
        .withColumn("lon", F.when(has_known, F.col("known_lon")).otherwise(F.col("_glon"))) \
        .withColumn("geo_status", F.when(has_known, F.lit("known")).otherwise(F.col("_gstatus"))) \
        .drop("known_lat", "known_lon", "_glat", "_glon", "_gstatus")
    dated = located.withColumn("month", F.trunc("sold_date", "month")).withColumn("sold_date", date_to_float("sold_date"))
    return FeatureRun(scale_features(dated, ["month"] if keep_month else None), cleaning)
