"""Passenger jobs: features, codes, splits, survival models, scoring and the prediction log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valora.jobs.datasets import variety_count
from valora.jobs.price import registry
from valora.operators import stats as S
from valora.operators.cleaning import map_categories, unknown_categories
from valora.operators.dictionaries import apply_dictionary, fit_dictionary, save_dictionary
from valora.operators.neighbors import knn_classify, knn_classify_approx
from valora.plans import passengers as P
from valora.session import scratch_dir
from valora.sources.snapshots import SnapshotTable
from valora.sources.synthetic import synth_by_class, synth_uniform
from valora.sources.tables import read_table

SEED = 42
K = 5
FLOWER_KEY = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def _passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex and port codes of every passenger row; unknown ones become null and are counted in a report."""
    passengers = _passengers(spark, data_dir)
    unknown_categories(passengers).coalesce(1).write.json(scratch_dir(spark, "unknown_categories"))
    return map_categories(passengers)


def label_encode_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank codes of sex, port and class with the dictionary fitted on them and saved."""
    passengers = _passengers(spark, data_dir)
    saved = save_dictionary(fit_dictionary(passengers, ["sex", "embarked", "pclass"]),
                            scratch_dir(spark, "label_encode"))
    return apply_dictionary(passengers, saved, ["sex", "embarked", "pclass"]) \
        .select("passenger_id", "sex_code", "embarked_code", "pclass_code")


def split_passengers(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Repeatable 80/20 split of passenger rows by a hash of seed and id."""
    return P.random_split(_passengers(spark, data_dir), "passenger_id", seed).select("passenger_id", "split")


def impute_passenger_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages filled by the forest model, with its holdout error on every row."""
    valid, _ = P.split_valid(_passengers(spark, data_dir))
    imputed = P.impute_ages(valid)
    return imputed.rows.select("passenger_id", "age", "imputed", F.lit(imputed.holdout_mae).alias("holdout_mae"))


def feature_table(spark: SparkSession, data_dir: str, name: str = "passenger_features") -> SnapshotTable:
    """The versioned passenger feature table of this run."""
    return SnapshotTable(spark, scratch_dir(spark, name))


def build_passenger_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, SnapshotTable]:
    """Build the feature rows, upsert them, and write the quarantined rows and the age-model report."""
    passengers = _passengers(spark, data_dir)
    rows, imputed = P.passenger_features(passengers)
    table = feature_table(spark, data_dir)
    table.upsert(rows.select(*P.FEATURE_TABLE_COLUMNS), P.FEATURE_TABLE_COLUMNS)
    _, quarantine = P.split_valid(passengers.drop("name", "ticket", "cabin"))
    quarantine.write.mode("overwrite").parquet(f"{table.root}/_quarantine")
    quarantined = spark.read.parquet(f"{table.root}/_quarantine").count()
    spark.createDataFrame([(imputed.holdout_mae, imputed.median_mae, quarantined)],
                          "holdout_mae DOUBLE, median_age_mae DOUBLE, quarantined BIGINT") \
        .coalesce(1).write.mode("overwrite").json(f"{table.root}/_report")
    return rows, table


def passenger_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, impute and encode passengers and upsert them into the feature table."""
    _, table = build_passenger_features(spark, data_dir)
    return table.read()


def passenger_batch_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows for batch scoring: the seven features without the label."""
    _, table = build_passenger_features(spark, data_dir)
    return table.read().select(*P.FEATURES)


def insert_synthetic_passengers(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Upsert synthetic passengers into the passenger feature table; return the table."""
    _, table = build_passenger_features(spark, data_dir)
    table.upsert(synth_uniform(spark, n, seed).select(*P.FEATURE_TABLE_COLUMNS), P.FEATURE_TABLE_COLUMNS)
    return table.read()


def insert_synthetic_flowers(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """Upsert synthetic flowers into a flower feature table keyed by the four measurements."""
    n = variety_count(spark, data_dir) if n is None else n
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in FLOWER_KEY]
                          + [T.StructField("variety", T.StringType())])
    table = SnapshotTable(spark, scratch_dir(spark, "flower_features"), schema)
    table.upsert(synth_by_class(spark, n, seed).select(*FLOWER_KEY, "variety"), FLOWER_KEY)
    return table.read()


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per passenger with non-null age and exact codes."""
    coded = P.with_codes(_passengers(spark, data_dir).dropDuplicates(["passenger_id"]))
    rows = coded.where(F.col("valid") & F.col("age").isNotNull()).drop("sex", "embarked") \
        .withColumnRenamed("sex_code", "sex").withColumnRenamed("embarked_code", "embarked")
    return P.random_split(rows, "passenger_id", SEED).select("passenger_id", "survived", *P.FEATURES, "split")


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-nearest-neighbour survival predictions for the test passengers."""
    rows = _model_rows(spark, data_dir).withColumn("age", F.col("age").cast("double")) \
        .withColumn("fare", F.col("fare").cast("double"))
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    return knn_classify(train, test, P.FEATURES, K, "passenger_id", "survived")


def knn_predictions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5-nearest-neighbour predictions (one grid pass)."""
    rows = _model_rows(spark, data_dir)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    return knn_classify_approx(train, test, P.FEATURES, K, "passenger_id", "survived")


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest survival predictions for the test passengers."""
    rows = _model_rows(spark, data_dir)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    return P.forest_classify(train, test)


def _feature_rows_with_key(spark: SparkSession, data_dir: str) -> DataFrame:
    _, table = build_passenger_features(spark, data_dir)
    rows = table.read()
    keyed = rows.withColumn("row_key", P.row_key(P.FEATURE_TABLE_COLUMNS))
    return P.random_split(keyed, "row_key", SEED)


def train_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature view, fit the 5-neighbour rule, evaluate and register ``survival_knn``."""
    rows = _feature_rows_with_key(spark, data_dir).cache()
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    preds = knn_classify(train.select("row_key", "survived", *P.FEATURES),
                         test.select("row_key", *P.FEATURES), P.FEATURES, K, "row_key", "survived")
    evaluated = test.select("row_key", F.col("survived").alias("label")).join(preds, "row_key") \
        .withColumn("model", F.lit("survival_knn"))
    matrix = S.confusion_matrix(evaluated, ["model"]).cache()
    report = S.classification_report(matrix, ["model"])
    accuracy = report.where(F.col("class") == "accuracy").first()["f1"]
    reg = registry(spark, data_dir)
    schema = ",".join(f"{c}:{t}" for c, t in train.select(*P.FEATURES).dtypes)
    version = reg.register("survival_knn", train.select("row_key", "survived", *P.FEATURES), "knn5",
                           {"accuracy": accuracy}, schema)
    matrix.write.mode("overwrite").parquet(f"{reg.root}/survival_knn/v={version}/confusion_matrix")
    n_train, n_test = train.count(), test.count()
    return spark.createDataFrame([("survival_knn", version, n_train, n_test, float(accuracy))],
                                 "model STRING, version INT, n_train BIGINT, n_test BIGINT, accuracy DOUBLE")


def score_passengers(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None,
                     log_path: str | None = None) -> DataFrame:
    """Score every valid passenger with the latest ``survival_knn`` and append to the prediction log.

    Log rows already present for the same subject and run time are not appended
    again, so a rerun against the same ``log_path`` appends nothing. Without a
    ``log_path`` the run starts a new log.
    """
    run_time = run_time or dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    reg = registry(spark, data_dir)
    if reg.latest_version("survival_knn") is None:
        train_survival_model(spark, data_dir)
    version = reg.latest_version("survival_knn")
    train = reg.load_table("survival_knn", version)
    rows, _ = P.passenger_features(_passengers(spark, data_dir).dropDuplicates(["passenger_id"]))
    rows = _written(rows, "scored_passengers")
    preds = _knn_by_id(train, rows)
    scored = rows.select("passenger_id", "survived").join(preds, "passenger_id")
    new = scored.select(F.lit("survival").alias("model"), F.col("passenger_id").alias("subject_id"),
                        F.lit(version).cast("int").alias("version"), "prediction",
                        F.col("survived").cast("int").alias("label"),
                        F.lit(run_time).cast("timestamp").alias("logged_at"))
    log = SnapshotTable(spark, log_path or scratch_dir(spark, "prediction_log"), new.schema)
    existing = log.read()
    appended = _written(new.join(existing.select("subject_id", "logged_at"), ["subject_id", "logged_at"], "left_anti"), "new_predictions")
    log.write(existing.unionByName(appended))
    return appended


def _written(df: DataFrame, name: str) -> DataFrame:
    """The rows read back from a new folder, so that their search or forest runs once, however often they are used."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _knn_by_id(train: DataFrame, rows: DataFrame) -> DataFrame:
    t = train.select(F.col("row_key").alias("tid"), "survived", *P.FEATURES)
    q = rows.select(F.col("passenger_id").cast("string").alias("tid"), *P.FEATURES)
    preds = knn_classify(t, q, P.FEATURES, K, "tid", "survived")
    return preds.select(F.col("tid").cast("long").alias("passenger_id"), "prediction")


def _survival_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log").where(F.col("model") == "survival")


def attach_labels(log: DataFrame, passengers: DataFrame) -> DataFrame:
    """Logged predictions paired with the passengers' true labels (inner join on the subject)."""
    p = passengers.dropDuplicates(["passenger_id"]).select("passenger_id", F.col("survived").alias("_truth"))
    logged = log.dropDuplicates(["log_id"]).where(F.col("subject_id").isNotNull()) \
        .select("log_id", "subject_id", "prediction", "logged_at")
    return logged.join(p, logged["subject_id"] == p["passenger_id"]).select(
        "log_id", "passenger_id", F.col("prediction").cast("int").alias("prediction"),
        F.col("_truth").cast("int").alias("label"), "logged_at")


def labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival predictions of the log with the passengers' true labels."""
    return attach_labels(_survival_log(spark, data_dir), _passengers(spark, data_dir))


def monitoring_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored survival log plus this run's labelled rows, duplicates kept."""
    history = _survival_log(spark, data_dir).select(
        F.lit("history").alias("source"), "log_id", F.col("prediction").cast("int").alias("prediction"),
        F.col("label").cast("int").alias("label"), "logged_at")
    new = labelled_predictions(spark, data_dir).select(F.lit("new").alias("source"), "log_id", "prediction",
                                                         "label", "logged_at")
    return history.unionByName(new)
