"""Reporting jobs: cleaning audit, column profiles, histograms, top values,
watermarks, request validation, ordered splits and prediction-log metrics.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valora.functions.parsing import parse_date
from valora.operators import cleaning as C
from valora.operators import stats as S
from valora.operators.lookups import coordinate_maps, known_coordinates
from valora.operators.positions import with_global_position
from valora.sources.tables import read_table

# Numeric raw listing columns described by the column profile.
PROFILED_COLUMNS = ["number", "sqm", "rooms", "final_price", "asking_price", "price_change", "monthly_fee",
                    "monthly_cost", "year_built"]

CLASSIFIERS = ["survival", "variety"]


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, rows out, truncated percentage removed and known-coordinate hits of a run."""
    located = known_coordinates(read_table(spark, data_dir, "listing_rows"),
                                coordinate_maps(read_table(spark, data_dir, "stored_features")))
    totals = C.removal_reasons(located, ["known_lat"]).agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col("reason").isNull()).alias("rows_out"),
        F.count_if(F.col("known_lat").isNotNull() & ~C.is_header()).alias("known_hits"))
    removed = F.when(F.col("rows_in") > 0,
                     F.floor(F.lit(100.0) * (F.col("rows_in") - F.col("rows_out")) / F.col("rows_in"))).cast("int")
    return totals.select("rows_in", "rows_out", removed.alias("removed_percent"), "known_hits")


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleaning rule, in the order the rules apply, zero counts included."""
    reasons = C.removal_reasons(read_table(spark, data_dir, "listing_rows"))
    counts = reasons.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    rules = spark.createDataFrame([(i + 1, r) for i, r in enumerate(C.CLEANING_RULES)], "step INT, rule STRING")
    return rules.join(F.broadcast(counts), rules["rule"] == counts["reason"], "left") \
        .select("step", "rule", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def price_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled price prediction: the residual and its absolute share of the label (null for a zero label)."""
    log = _log(spark, data_dir, (F.col("model") == "price") & F.col("label").isNotNull())
    r = F.col("prediction") - F.col("label")
    return log.select("log_id", "version", "label", "prediction", r.alias("residual"),
                      F.when(F.col("label") != 0, F.abs(r) / F.abs(F.col("label"))).alias("abs_pct_error"))


def profile_listing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of the numeric raw listing columns."""
    return S.profile_columns(read_table(spark, data_dir, "listing_rows"), PROFILED_COLUMNS, exact=True)


def profile_listing_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile with sketch-based quartiles, for very large inputs."""
    return S.profile_columns(read_table(spark, data_dir, "listing_rows"), PROFILED_COLUMNS, exact=False)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin histogram of clean sale prices."""
    clean = C.clean_listings(read_table(spark, data_dir, "listing_rows"), observe=False).rows
    return S.value_histogram(clean, "price", 20)


def top_agencies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most frequent estate agencies in the raw rows."""
    rows = read_table(spark, data_dir, "listing_rows").where(~C.is_header())
    return S.top_values(rows, "agency", k)


def stored_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored sale date, never before 2000-01-01."""
    rows = read_table(spark, data_dir, "listing_rows").where(~C.is_header())
    return rows.agg(S.high_watermark(parse_date("sold_date")).alias("watermark"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """First validation error of every valuation request."""
    return C.validate_rows(read_table(spark, data_dir, "valuation_requests"))


def ordered_split(df: DataFrame, order: str, test_share: float = 0.2) -> DataFrame:
    """Unshuffled split: the last ``ceil(test_share * n)`` rows in ``order`` are the test set."""
    positioned, n = with_global_position(df, [order])
    cut = n - math.ceil(round(test_share * n, 9))
    return positioned.withColumn("split", F.when(F.col("pos") >= cut, F.lit("test")).otherwise(F.lit("train"))) \
        .drop("pos")


def stored_features_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split of the stored features in write order."""
    stored = read_table(spark, data_dir, "stored_features").select("feature_id")
    return ordered_split(stored, "feature_id").select("feature_id", "split")


def _log(spark: SparkSession, data_dir: str, wanted: Column) -> DataFrame:
    """The wanted rows of the prediction log, each once; copies are equal, so filtering first keeps the same rows."""
    return read_table(spark, data_dir, "prediction_log").where(wanted).dropDuplicates(["log_id"])


def price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of logged price predictions per model version."""
    log = _log(spark, data_dir, (F.col("model") == "price") & F.col("label").isNotNull())
    return S.regression_metrics(log, ["version"])


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_log(spark, data_dir, F.col("model").isin(CLASSIFIERS) & F.col("label").isNotNull())
            .select("model", F.col("label").cast("int").alias("label"),
                    F.col("prediction").cast("int").alias("prediction")))


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix per classification model, zero cells included."""
    return S.confusion_matrix(_classified(spark, data_dir), ["model"])


def classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages and accuracy per model."""
    matrix = S.confusion_matrix(_classified(spark, data_dir), ["model"])
    return S.classification_report(matrix, ["model"])


def latest_predictions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The most recent survival predictions of the log, by logged time."""
    log = _log(spark, data_dir, F.col("model") == "survival")
    top = log.orderBy(F.desc("logged_at"), F.desc("log_id")).limit(n)
    w = Window.orderBy(F.desc("logged_at"), F.desc("log_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "log_id", "prediction", "label",
                      "logged_at")
