"""Model fitting, tuning, stacking and a versioned model registry (MLlib).

Price models are MLlib pipelines: categorical text columns are indexed by
frequency (ties alphabetical, so the encoding does not depend on partitioning)
and used as ordinal codes, numeric features have missing values mapped to -1
(all scaled features live in [0, 1]), and a tree or linear learner is fitted
on the assembled vector. Tuning uses ``CrossValidator`` with a fold column so
folds are contiguous in write order rather than random.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.operators.positions import fixed_layout, with_global_position

NUMERIC_FEATURES = ["number", "sqm", "rooms", "monthly_fee", "monthly_cost", "floor", "year_built", "lat", "lon",
                    "gdp", "unemployment", "interest_rate", "sold_date"]
CATEGORICAL_FEATURES = ["street_name", "agency"]
LABEL = "price"
MISSING = -1.0


@dataclass
class TreeParams:
    n_trees: int = 30
    max_depth: int = 5
    learning_rate: float = 0.1
    seed: int = 42


def _prepare_stages(numeric: list[str], categorical: list[str]) -> list:
    stages = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep",
                                    stringOrderType="frequencyDesc"))
    fills = [f"CASE WHEN {c} IS NULL OR isnan({c}) THEN {MISSING} ELSE CAST({c} AS DOUBLE) END AS {c}_f"
             for c in numeric]
    codes = [f"{c}_idx + 0.0 AS {c}_code" for c in categorical]
    stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(fills + codes)} FROM __THIS__"))
    stages.append(VectorAssembler(inputCols=[f"{c}_f" for c in numeric] + [f"{c}_code" for c in categorical],
                                  outputCol="features", handleInvalid="keep"))
    return stages


def regressor(kind: str, params: TreeParams | None = None, label: str = LABEL):
    p = params or TreeParams()
    if kind == "gbt":
        return GBTRegressor(labelCol=label, featuresCol="features", maxIter=p.n_trees, maxDepth=p.max_depth,
                            stepSize=p.learning_rate, seed=p.seed, maxBins=64)
    if kind == "forest":
        return RandomForestRegressor(labelCol=label, featuresCol="features", numTrees=p.n_trees,
                                     maxDepth=p.max_depth, seed=p.seed, maxBins=64)
    if kind == "linear":
        return LinearRegression(labelCol=label, featuresCol="features", regParam=1e-6)
    raise ValueError(kind)


def price_pipeline(kind: str = "gbt", params: TreeParams | None = None, numeric=None, categorical=None,
                   label: str = LABEL) -> Pipeline:
    numeric = numeric or NUMERIC_FEATURES
    categorical = CATEGORICAL_FEATURES if categorical is None else categorical
    return Pipeline(stages=_prepare_stages(numeric, categorical) + [regressor(kind, params, label)])


def input_schema(df: DataFrame, columns: list[str]) -> str:
    """Feature names and types in training order, e.g. ``number:double,agency:string``."""
    types = dict(df.dtypes)
    return ",".join(f"{c}:{types[c]}" for c in columns)


def contiguous_folds(df: DataFrame, order: str, k: int = 5) -> DataFrame:
    """Add ``fold`` in 0..k-1: contiguous blocks in ``order`` whose sizes differ by at most one."""
    positioned, n = with_global_position(df, [order])
    folded = positioned.withColumn("fold", F.floor(F.col("pos") * F.lit(k) / F.lit(max(n, 1))).cast("int")).drop("pos")
    return fixed_layout(folded, order)


def rmse_of(df: DataFrame, predictions: list[str], label: str = LABEL) -> dict[str, float]:
    """Root mean squared error of several prediction columns, in one pass."""
    row = df.agg(*[F.sqrt(F.avg((F.col(p) - F.col(label)) ** 2)).alias(p) for p in predictions]).first()
    return {p: float("nan") if row[p] is None else float(row[p]) for p in predictions}


def rmse(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> float:
    return rmse_of(df, [prediction], label)[prediction]


def grid_search(train: DataFrame, grid: list[tuple[int, int, float]], order: str = "feature_id", folds: int = 5,
                parallelism: int = 4, label: str = LABEL, seed: int = 42):
    """Cross-validated grid over (depth, trees, rate) scored by mean R², with the best refit on all rows.

    Returns ``(scores, best_model)`` where ``scores`` is a small DataFrame with
    the mean R² and rank of every grid point.
    """
    # in tie-break order (smaller depth, fewer trees, larger rate): the search
    # refits the first of the best points
    grid = sorted(grid, key=lambda p: (p[0], p[1], -p[2]))
    with_folds = contiguous_folds(train, order, folds).cache()
    pipe = price_pipeline("gbt", TreeParams(seed=seed), label=label)
    gbt = pipe.getStages()[-1]
    builder = ParamGridBuilder()
    maps = []
    for depth, trees, rate in grid:
        maps.append({gbt.maxDepth: depth, gbt.maxIter: trees, gbt.stepSize: rate})
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=maps or builder.build(),
                        evaluator=RegressionEvaluator(labelCol=label, metricName="r2"),
                        foldCol="fold", numFolds=folds, parallelism=parallelism, seed=seed)
    model = cv.fit(with_folds)
    spark = train.sparkSession
    rows = [(int(d), int(t), float(r), float(m)) for (d, t, r), m in zip(grid, model.avgMetrics)]
    ordered = sorted(range(len(rows)), key=lambda i: (-rows[i][3], rows[i][0], rows[i][1], -rows[i][2]))
    rank = {i: pos + 1 for pos, i in enumerate(ordered)}
    scores = spark.createDataFrame([(*rows[i], rank[i]) for i in range(len(rows))],
                                   "max_depth INT, n_trees INT, learning_rate DOUBLE, mean_r2 DOUBLE, rank INT")
    with_folds.unpersist()
    return scores, model.bestModel


def out_of_fold(train: DataFrame, kinds: list[str], params: TreeParams, order: str, folds: int = 5,
                key: str = "feature_id", label: str = LABEL, parallelism: int = 4) -> DataFrame:
    """Out-of-fold predictions of each base learner over contiguous folds: ``(key, fold, label, <kind>...)``.

    The ``len(kinds) * folds`` fits are independent Spark jobs and are submitted
    from ``parallelism`` threads, as ``CrossValidator`` does.
    """
    from concurrent.futures import ThreadPoolExecutor

    with_folds = contiguous_folds(train, order, folds).cache()

    def fit_fold(task):
        kind, f = task
        model = price_pipeline(kind, params, label=label).fit(with_folds.where(F.col("fold") != f))
        return kind, model.transform(with_folds.where(F.col("fold") == f)).select(key, F.col("prediction").alias(kind))

    tasks = [(kind, f) for kind in kinds for f in range(folds)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = list(pool.map(fit_fold, tasks))
    preds = None
    for kind in kinds:
        parts = reduce(DataFrame.unionByName, [p for k, p in fitted if k == kind])
        preds = parts if preds is None else preds.join(parts, key)
    return with_folds.select(key, "fold", label).join(preds, key)


def stack_model(oof: DataFrame, kinds: list[str], label: str = LABEL) -> PipelineModel:
    """A linear model on the base learners' out-of-fold predictions."""
    assembler = VectorAssembler(inputCols=kinds, outputCol="features")
    lr = LinearRegression(labelCol=label, featuresCol="features", regParam=1e-6)
    return Pipeline(stages=[assembler, lr]).fit(oof)


def stacked_pipeline(bases: dict[str, PipelineModel], combiner: PipelineModel) -> PipelineModel:
    """One model of all base learners and their combiner.

    Each learner predicts into a column of its own name; ``prediction`` is the
    combination. The learners were fitted on the same rows, so they share the
    first one's feature encoding.
    """
    kinds = list(bases)
    learners = [bases[kind].stages[-1].copy().setPredictionCol(kind) for kind in kinds]
    gathered = VectorAssembler(inputCols=kinds, outputCol="base_predictions")
    return PipelineModel([*bases[kinds[0]].stages[:-1], *learners, gathered,
                          combiner.stages[-1].copy().setFeaturesCol("base_predictions")])


class ModelRegistry:
    """Versioned models with metrics and input schema, stored under one folder.

    Each version is ``<root>/<name>/v=<n>/model`` (an MLlib ``PipelineModel``
    or a Parquet table) and one JSON row in ``<root>/_models`` holding the name,
    version, learner, metrics and schema. The row is appended after the model is
    saved, so a listed version can always be loaded.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    def entries(self) -> DataFrame:
        schema = ("name STRING, version INT, learner STRING, rmse DOUBLE, metrics MAP<STRING, DOUBLE>, "
                  "input_schema STRING, path STRING")
        path = f"{self.root}/_models"
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(path)

    def latest_version(self, name: str) -> int | None:
        row = self.entries().where(F.col("name") == name).agg(F.max("version").alias("v")).first()
        return row["v"] if row else None

    def next_version(self, name: str) -> int:
        return (self.latest_version(name) or 0) + 1

    def register(self, name: str, model, learner: str, metrics: dict, schema: str, version: int | None = None) -> int:
        version = self.next_version(name) if version is None else version
        path = f"{self.root}/{name}/v={version}/model"
        if isinstance(model, DataFrame):
            model.write.mode("overwrite").parquet(path)
        else:
            model.write().overwrite().save(path)
        metrics = {k: float(v) for k, v in metrics.items() if v is not None}
        row = [(name, version, learner, metrics.get("rmse"), metrics, schema, path)]
        (self.spark.createDataFrame(row, "name STRING, version INT, learner STRING, rmse DOUBLE, "
                                         "metrics MAP<STRING, DOUBLE>, input_schema STRING, path STRING")
         .coalesce(1).write.mode("append").json(f"{self.root}/_models"))
        return version

    def path(self, name: str, version: int | None = None) -> str:
        version = self.latest_version(name) if version is None else version
        if version is None:
            raise KeyError(name)
        return f"{self.root}/{name}/v={version}/model"

    def load(self, name: str, version: int | None = None) -> PipelineModel:
        return PipelineModel.load(self.path(name, version))

    def load_table(self, name: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.path(name, version))

    def best(self, name: str, metric: str = "rmse") -> DataFrame:
        """Versions of ``name`` with ``best`` marking the smallest metric (ties: lowest version)."""
        e = self.entries().where(F.col("name") == name)
        best = e.select(F.min_by("version", F.struct(F.col("metrics")[metric], F.col("version"))).alias("b"))
        b = best.first()["b"]
        return e.withColumn("best", F.col("version") == F.lit(b))
