"""Price models: training, registration and valuation of typed requests.

Requests are validated, located in the gazetteer, featurized exactly like the
training rows (same street clean-up, same fixed-bound scaling, same month
table) and scored in batches by the saved pipeline. What-if scenarios are
extra rows (one per scenario date or candidate agency) scored in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valora.functions.parsing import request_street_key
from valora.functions.scaling import date_to_float, scale_feature, unscale_feature
from valora.operators.cleaning import validation_error
from valora.operators.models import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from valora.operators.timeseries import macro_monthly, month_lookup_join

REQUEST_VALUES = ["number", "sqm", "rooms", "monthly_fee", "monthly_cost", "floor", "year_built"]

# What-if dates relative to a request's anchor date (days), and one fixed date.
DATE_SCENARIOS = [("anchor", 0), ("plus_1y", 365), ("minus_1y", -365), ("minus_3y", -1095)]
FIXED_SCENARIOS = [("fixed_2022_02_24", "2022-02-24")]


def locate(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Validate and locate requests: adds ``error``, ``street_key``, ``lat``, ``lon`` and ``located``.

    The typed street is reduced to the training form (no white space, hyphens or
    invisible characters) and matched against the gazetteer ignoring case; a
    request number of 0 matches the street's own point. The smallest
    ``address_id`` wins, and its spelling becomes ``street_key``: the one that
    training rows have.
    """
    checked = requests.withColumn("error", validation_error()) \
        .withColumn("street_key", request_street_key("street_name")) \
        .withColumn("_gkey", F.lower("street_key")) \
        .withColumn("_gnum", F.when(F.col("number") == 0, F.lit(0)).otherwise(F.col("number")))
    g = (gazetteer.groupBy(F.lower("street_name").alias("_gkey2"), F.col("number").alias("_gnum2"))
         .agg(F.min_by(F.struct("lat", "lon", "street_name"), "address_id").alias("_p")))
    joined = checked.join(g, (checked["_gkey"] == g["_gkey2"]) & (checked["_gnum"] == g["_gnum2"]), "left")
    located = F.col("error").isNull() & F.col("_p").isNotNull()
    street = F.when(located, F.col("_p.street_name")).otherwise(F.col("street_key"))
    return joined.select(*requests.columns, "error", street.alias("street_key"),
                         F.when(located, F.col("_p.lat")).alias("lat"), F.when(located, F.col("_p.lon")).alias("lon"),
                         located.alias("located"))


def usable_requests(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One row per distinct usable request (valid and located)."""
    return locate(requests.dropDuplicates(["request_id"]), gazetteer).where(F.col("located"))


def request_features(rows: DataFrame, macro: DataFrame, date_col: str = "scenario_date") -> DataFrame:
    """Scaled model features of request rows valued at ``date_col``."""
    monthly = macro_monthly(macro)
    dated = month_lookup_join(rows, monthly, date_col=date_col)
    scaled = [scale_feature(c, F.col(c)).alias(c) for c in REQUEST_VALUES]
    scaled += [scale_feature("lat").alias("lat"), scale_feature("lon").alias("lon")]
    scaled += [scale_feature(c).alias(c) for c in ("gdp", "unemployment", "interest_rate")]
    scaled += [scale_feature("sold_date", date_to_float(date_col)).alias("sold_date")]
    keep = [c for c in rows.columns if c not in NUMERIC_FEATURES + CATEGORICAL_FEATURES]
    return dated.select(*keep, F.col("street_key").alias("street_name"), "agency", *scaled)


def score(model, features: DataFrame) -> DataFrame:
    """Predictions of a saved price pipeline, unscaled to kronor as ``price``."""
    scored = model.transform(features)
    return scored.withColumn("price", unscale_feature("price", F.col("prediction"))) \
        .drop("prediction", "features", *[c for c in scored.columns if c.endswith(("_idx", "_f", "_code"))])


def with_scenario_dates(usable: DataFrame) -> DataFrame:
    scenarios = [F.struct(F.lit(n).alias("scenario"), F.date_add("anchor_date", d).alias("scenario_date"))
                 for n, d in DATE_SCENARIOS]
    scenarios += [F.struct(F.lit(n).alias("scenario"), F.lit(d).cast("date").alias("scenario_date"))
                  for n, d in FIXED_SCENARIOS]
    return usable.select("*", F.inline(F.array(*scenarios)))


def whatif_dates(model, usable: DataFrame, macro: DataFrame) -> DataFrame:
    """Price at the anchor date and four other dates, with the difference from the anchor."""
    priced = score(model, request_features(with_scenario_dates(usable), macro))
    w = Window.partitionBy("request_id")
    anchor = F.max(F.when(F.col("scenario") == "anchor", F.col("price"))).over(w)
    out = priced.withColumn("diff", F.col("price") - anchor)
    return out.select("request_id", "scenario", "scenario_date", "price", "diff",
                      F.when(F.col("diff") > 0, F.lit("more")).otherwise(F.lit("less")).alias("direction"))


def whatif_category(model, usable: DataFrame, macro: DataFrame, candidates: list[str], top: int = 5) -> DataFrame:
    """Score each request under every candidate agency; the ``top`` prices and their gap to the mean.

    The candidate list is a bounded top-k (its length is a parameter), so it
    travels as a literal array and is exploded per request; no join is needed.
    """
    cands = F.array(*[F.lit(c) for c in candidates])
    rows = usable.withColumn("scenario_date", F.col("anchor_date")).drop("agency") \
        .select("*", F.posexplode(cands).alias("cand_rank", "agency"))
    priced = score(model, request_features(rows, macro))
    w_all = Window.partitionBy("request_id")
    w_rank = Window.partitionBy("request_id").orderBy(F.desc("price"), F.desc("cand_rank"))
    ranked = priced.withColumn("gap", F.col("price") - F.avg("price").over(w_all)) \
        .withColumn("rank", F.row_number().over(w_rank))
    return ranked.where(F.col("rank") <= top).select("request_id", F.col("rank").cast("int").alias("rank"),
                                                      "agency", "price", "gap")
