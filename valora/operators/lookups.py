"""Coordinate lookups: reuse of known coordinates and gazetteer resolution.

Lookups are equi-joins against tables with unique keys. The lookup tables grow
with the data, so no broadcast is forced: adaptive execution broadcasts them at
run time when they turn out small and otherwise splits skewed probe keys
(one street may hold a large share of all rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.functions.parsing import normalize_street
from valora.functions.scaling import unscale_feature


def unscale_features(stored: DataFrame, columns: list[str]) -> DataFrame:
    """Scaled stored features back to natural units; ``number`` rounded half to even."""
    out = []
    for c in columns:
        if c == "number":
            out.append(F.bround(unscale_feature("number"), 0).cast("int").alias("number"))
        else:
            out.append(unscale_feature(c).alias(c))
    return stored.select("feature_id", *out)


def coordinate_maps(stored: DataFrame) -> DataFrame:
    """Coordinate lookups from stored features.

    Failed geocodes (stored ``lat = lon = 0``) are left out. Address level: per
    (street, number) the earliest row by ``feature_id``. Street level: among a
    street's address-level rows, the latest one. ``min_by``/``max_by`` aggregate
    partially before the shuffle, so a hot street costs no more than others.
    """
    ok = stored.where(~((F.col("lat") == 0) & (F.col("lon") == 0)))
    base = ok.select(
        "feature_id", "street_name",
        F.bround(unscale_feature("number"), 0).cast("int").alias("number"),
        unscale_feature("lat").alias("lat"), unscale_feature("lon").alias("lon"),
    )
    # ids are unique, so per-coordinate min_by/max_by pick the same row; scalar
    # buffers keep the aggregation hash-based
    address = base.groupBy("street_name", "number").agg(
        F.min_by("lat", "feature_id").alias("lat"), F.min_by("lon", "feature_id").alias("lon"),
        F.min("feature_id").alias("first_id"))
    street = address.groupBy("street_name").agg(F.max_by("lat", "first_id").alias("lat"),
                                                F.max_by("lon", "first_id").alias("lon"))
    return (address.select(F.lit("address").alias("level"), "street_name", "number", "lat", "lon")
            .unionByName(street.select(F.lit("street").alias("level"), "street_name",
                                       F.lit(None).cast("int").alias("number"), "lat", "lon")))


def known_coordinates(rows: DataFrame, maps: DataFrame, street_col: str = "street_name",
                      number_col: str = "number") -> DataFrame:
    """Attach known coordinates to raw rows, before the number is filled.

    A number that is null or below 1 looks up the street level, any other the
    address level of the cleaned street. An address miss does not fall back to
    the street. Adds ``street_clean``, ``known_lat`` and ``known_lon``.
    """
    level = F.when(F.col(number_col).isNull() | (F.col(number_col) < 1), F.lit("street")).otherwise(F.lit("address"))
    probe = rows.withColumn("street_clean", normalize_street(street_col)) \
        .withColumn("_level", level) \
        .withColumn("_number", F.when(F.col("_level") == "address", F.col(number_col)))
    m = maps.select(F.col("level").alias("_mlevel"), F.col("street_name").alias("_mstreet"),
                    F.col("number").alias("_mnumber"), F.col("lat").alias("known_lat"),
                    F.col("lon").alias("known_lon"))
    cond = ((probe["_level"] == m["_mlevel"]) & (probe["street_clean"] == m["_mstreet"])
            & probe["_number"].eqNullSafe(m["_mnumber"]))
    return probe.join(m, cond, "left").drop("_level", "_number", "_mlevel", "_mstreet", "_mnumber")


def gazetteer_index(gazetteer: DataFrame) -> DataFrame:
    """One gazetteer point per (street, number): the smallest ``address_id`` wins."""
    index = gazetteer.groupBy("street_name", "number").agg(
        F.min_by("lat", "address_id").alias("lat"), F.min_by("lon", "address_id").alias("lon"))
    return index.select("street_name", "number", F.struct("lat", "lon").alias("p"))


def geocode_join(addresses: DataFrame, gazetteer: DataFrame, digits: int = 6) -> DataFrame:
    """Resolve distinct (street, number) pairs against the gazetteer.

    Number null or below 1 looks up the street's own point (gazetteer number 0).
    Coordinates are rounded half to even to ``digits`` decimals; a miss gives
    ``lat = lon = 0`` and ``geo_status = 'miss'``. Each address is resolved once,
    however many rows share it.
    """
    distinct = addresses.select("street_name", "number").distinct()
    probe = distinct.withColumn(
        "_gnumber", F.when(F.col("number").isNull() | (F.col("number") < 1), F.lit(0)).otherwise(F.col("number")))
    g = gazetteer_index(gazetteer).select(F.col("street_name").alias("_gstreet"), F.col("number").alias("_gnum"),
                                         "p")
    joined = probe.join(g, (probe["street_name"] == g["_gstreet"]) & (probe["_gnumber"] == g["_gnum"]), "left")
    found = F.col("p").isNotNull()
    return joined.select(
        "street_name", "number",
        F.when(found, F.bround("p.lat", digits)).otherwise(F.lit(0.0)).alias("lat"),
        F.when(found, F.bround("p.lon", digits)).otherwise(F.lit(0.0)).alias("lon"),
        F.when(found, F.lit("found")).otherwise(F.lit("miss")).alias("geo_status"),
    )
