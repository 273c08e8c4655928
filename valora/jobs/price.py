"""Price model jobs: fitting, tuning, stacking, registration and request valuation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora import __version__
from valora.functions.scaling import format_kronor
from valora.jobs.reports import ordered_split, top_agencies
from valora.operators import models as M
from valora.operators.positions import fixed_layout
from valora.operators.stats import regression_metrics
from valora.plans import valuation as V
from valora.session import checkpoint_root, scratch_dir
from valora.sources.tables import read_table

# A small default grid of (max_depth, n_trees, learning_rate); a full search (depths
# 4-10, 500-5000 trees, rates down to 1e-5) can be passed instead.
DEFAULT_GRID = [(3, 10, 0.3), (4, 10, 0.3)]
DEFAULT_PARAMS = M.TreeParams(n_trees=15, max_depth=4, learning_rate=0.3, seed=42)
BASE_LEARNERS = ["gbt", "forest", "linear"]


def registry(spark: SparkSession, data_dir: str) -> M.ModelRegistry:
    """The model registry of one data folder and library version, under the shared checkpoint root."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    address = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    key = hashlib.md5(f"{address}|{__version__}".encode()).hexdigest()[:12]
    return M.ModelRegistry(spark, f"{checkpoint_root(spark)}/valora/models/{key}")


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = read_table(spark, data_dir, "stored_features")
    return ordered_split(stored, "feature_id")


@contextmanager
def train_and_test(spark: SparkSession, data_dir: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Train and test rows, cached while the block runs, in a layout that depends on the rows alone."""
    split = fixed_layout(split_features(spark, data_dir), "feature_id").persist()
    try:
        yield split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    finally:
        split.unpersist()


def gbt_predictions(spark: SparkSession, data_dir: str, params: M.TreeParams = DEFAULT_PARAMS) -> DataFrame:
    """Boosted trees on the train rows; one scaled-price prediction per test row."""
    with train_and_test(spark, data_dir) as (train, test):
        model = M.price_pipeline("gbt", params).fit(train)
        return model.transform(test).select("feature_id", "prediction")


def grid_scores(spark: SparkSession, data_dir: str, grid=None) -> DataFrame:
    """Mean cross-validated R² and rank of each grid point (best refit on all train rows)."""
    with train_and_test(spark, data_dir) as (train, _):
        return M.grid_search(train, grid or DEFAULT_GRID)[0]


def _test_metrics(predictions: DataFrame) -> dict:
    m = regression_metrics(predictions.withColumn("_g", F.lit(1)), ["_g"], label="price").first()
    return {k: m[k] for k in ("mae", "mape", "r2", "rmse")}


def train_price_model(spark: SparkSession, data_dir: str, grid=None) -> DataFrame:
    """Split, tune, evaluate on the held-out tail and register ``price_gbt``."""
    with train_and_test(spark, data_dir) as (train, test):
        _, best = M.grid_search(train, grid or DEFAULT_GRID)
        metrics = _test_metrics(best.transform(test))
        schema = M.input_schema(train, M.NUMERIC_FEATURES + M.CATEGORICAL_FEATURES)
        version = registry(spark, data_dir).register("price_gbt", best, "gbt", metrics, schema)
        n_train, n_test = train.count(), test.count()
    return spark.createDataFrame(
        [("price_gbt", version, n_train, n_test, metrics["mae"], metrics["mape"], metrics["r2"], metrics["rmse"])],
        "model STRING, version INT, n_train BIGINT, n_test BIGINT, mae DOUBLE, mape DOUBLE, r2 DOUBLE, rmse DOUBLE")


def fit_stack(train: DataFrame, params: M.TreeParams = DEFAULT_PARAMS) -> tuple[dict, PipelineModel]:
    """The base learners fitted on all train rows, and the stack of them as one model."""
    combiner = M.stack_model(M.out_of_fold(train, BASE_LEARNERS, params, "feature_id"), BASE_LEARNERS)
    with ThreadPoolExecutor(max_workers=len(BASE_LEARNERS)) as pool:
        fitted = list(pool.map(lambda kind: M.price_pipeline(kind, params).fit(train), BASE_LEARNERS))
    bases = dict(zip(BASE_LEARNERS, fitted))
    return bases, M.stacked_pipeline(bases, combiner)


def _stack_scores(stack: PipelineModel, test: DataFrame) -> dict[str, float]:
    scores = M.rmse_of(stack.transform(test), [*BASE_LEARNERS, "prediction"])
    return {"stack" if k == "prediction" else k: v for k, v in scores.items()}


def _score_table(spark: SparkSession, scores: dict) -> list[tuple]:
    order = BASE_LEARNERS + ["stack"]
    best = min(order, key=lambda k: (scores[k], order.index(k)))
    return [(k, scores[k], k == best) for k in order]


def stacked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of each base learner and of the stack; ``best`` marks the lowest."""
    with train_and_test(spark, data_dir) as (train, test):
        _, stack = fit_stack(train)
        scores = _stack_scores(stack, test)
    return spark.createDataFrame(_score_table(spark, scores), "model STRING, rmse DOUBLE, best BOOLEAN")


def train_stacked_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the stack, summarise each learner and register the best of them, the stack included, as ``price_stack``."""
    with train_and_test(spark, data_dir) as (train, test):
        bases, stack = fit_stack(train)
        scores = _stack_scores(stack, test)
        schema = M.input_schema(train, M.NUMERIC_FEATURES + M.CATEGORICAL_FEATURES)
    rows = _score_table(spark, scores)
    best = next(k for k, _, b in rows if b)
    version = registry(spark, data_dir).register("price_stack", {**bases, "stack": stack}[best], best,
                                                 {"rmse": scores[best]}, schema)
    return spark.createDataFrame([(k, s, b, version) for k, s, b in rows],
                                 "model STRING, rmse DOUBLE, best BOOLEAN, version INT")


def register_base_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three base learners as versions of ``price`` and mark the best by RMSE.

    Each saved version is loaded back and must reproduce its predictions.
    """
    reg = M.ModelRegistry(spark, scratch_dir(spark, "model_versions"))
    with train_and_test(spark, data_dir) as (train, test):
        schema = M.input_schema(train, M.NUMERIC_FEATURES + M.CATEGORICAL_FEATURES)
        for kind in BASE_LEARNERS:
            model = M.price_pipeline(kind, DEFAULT_PARAMS).fit(train)
            before = model.transform(test).select("feature_id", F.col("prediction").alias("before"))
            version = reg.register("price", model, kind, {"rmse": M.rmse(model.transform(test))}, schema)
            after = reg.load("price", version).transform(test).select("feature_id", F.col("prediction").alias("after"))
            if before.join(after, "feature_id").where(F.col("before") != F.col("after")).limit(1).count():
                raise RuntimeError(f"price version {version} does not reproduce its predictions")
    return reg.best("price").select("name", "version", "learner", "rmse", "input_schema", "best")


def price_model(spark: SparkSession, data_dir: str):
    """The latest registered ``price_gbt`` model of this data folder, trained first if there is none."""
    reg = registry(spark, data_dir)
    if reg.latest_version("price_gbt") is None:
        train_price_model(spark, data_dir)
    return reg.load("price_gbt")


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.usable_requests(read_table(spark, data_dir, "valuation_requests"),
                             read_table(spark, data_dir, "gazetteer"))


def _macro(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "macro_series")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price in kronor of each usable valuation request, valued at its anchor date."""
    model = price_model(spark, data_dir)
    rows = _usable(spark, data_dir).withColumn("scenario_date", F.col("anchor_date"))
    return V.score(model, V.request_features(rows, _macro(spark, data_dir))).select("request_id", "price")


def request_date_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable request valued at its anchor date and four other dates."""
    return V.whatif_dates(price_model(spark, data_dir), _usable(spark, data_dir), _macro(spark, data_dir))


def candidate_agencies(spark: SparkSession, data_dir: str, k: int = 20) -> list[str]:
    """The ``k`` most frequent agencies, in rank order (a bounded top-k)."""
    return [r["agency"] for r in top_agencies(spark, data_dir, k).orderBy("rank").collect()]


def request_agency_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable request valued under the 20 most frequent agencies; the best five."""
    return V.whatif_category(price_model(spark, data_dir), _usable(spark, data_dir), _macro(spark, data_dir),
                             candidate_agencies(spark, data_dir))


def valuation_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, locate and value every request; write the scenario rows and agency rankings."""
    requests = read_table(spark, data_dir, "valuation_requests").dropDuplicates(["request_id"])
    located = V.locate(requests, read_table(spark, data_dir, "gazetteer"))
    usable = located.where(F.col("located"))
    model = price_model(spark, data_dir)
    macro = _macro(spark, data_dir)
    out = scratch_dir(spark, "valuation_batch")
    V.whatif_dates(model, usable, macro).write.mode("overwrite").parquet(f"{out}/date_scenarios")
    V.whatif_category(model, usable, macro, candidate_agencies(spark, data_dir)) \
        .write.mode("overwrite").parquet(f"{out}/agency_ranking")
    dates = spark.read.parquet(f"{out}/date_scenarios").where(F.col("scenario") == "anchor") \
        .select("request_id", format_kronor("price").alias("price_text"))
    best = spark.read.parquet(f"{out}/agency_ranking").where(F.col("rank") == 1) \
        .select("request_id", F.col("agency").alias("best_agency"))
    return (located.select("request_id", "error", "located").join(dates, "request_id", "left")
            .join(best, "request_id", "left")
            .select("request_id", "error", "located", "price_text", "best_agency"))
