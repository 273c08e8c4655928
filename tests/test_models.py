"""Models scored on held-out rows of the sf0.01 tables, and saved models reproduced."""

from pyspark.sql import functions as F

from valora.jobs import passengers as J
from valora.jobs import price
from valora.operators import models as M


def test_forest_beats_majority_share(spark, sf001):
    rows = J._model_rows(spark, sf001)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    share = train.groupBy("survived").count().agg(F.max("count")).first()[0] / train.count()
    preds = J.forest_predictions(spark, sf001)
    acc = preds.join(test, "passenger_id").agg(F.avg((F.col("prediction") == F.col("survived")).cast("double"))).first()[0]
    assert acc >= share + 0.05
    again = J.forest_predictions(spark, sf001)
    assert preds.exceptAll(again).count() == 0


def test_approximate_knn_agrees_with_exact(spark, sf001):
    rows = J._model_rows(spark, sf001)
    test = rows.where("split = 'test'").select("passenger_id", "survived")
    exact = J.knn_predictions(spark, sf001).withColumnRenamed("prediction", "e")
    approx = J.knn_predictions_approx(spark, sf001).withColumnRenamed("prediction", "a")
    both = exact.join(approx, "passenger_id").join(test, "passenger_id")
    agree, acc_e, acc_a = both.agg(F.avg((F.col("e") == F.col("a")).cast("double")),
                                   F.avg((F.col("e") == F.col("survived")).cast("double")),
                                   F.avg((F.col("a") == F.col("survived")).cast("double"))).first()
    assert agree >= 0.95 and acc_a >= acc_e - 0.02


def test_gbt_beats_mean_predictor_and_reloads(spark, sf001, tmp_path):
    with price.train_and_test(spark, sf001) as (train, test):
        model = M.price_pipeline("gbt", price.DEFAULT_PARAMS).fit(train)
        mean = train.agg(F.avg("price")).first()[0]
        assert M.rmse(model.transform(test)) <= 0.9 * M.rmse(test.withColumn("prediction", F.lit(mean)))
        reg = M.ModelRegistry(spark, str(tmp_path / "models"))
        version = reg.register("price", model, "gbt", {"rmse": 1.0}, "x:double")
        before = model.transform(test).select("feature_id", F.col("prediction").alias("p"))
        after = reg.load("price", version).transform(test).select("feature_id", F.col("prediction").alias("p"))
        assert before.exceptAll(after).count() == 0 and reg.latest_version("price") == version == 1


def test_registered_stack_predicts_with_its_reported_error(spark, sf001):
    rows = {r.model: r for r in price.train_stacked_model(spark, sf001).collect()}
    best = next(r for r in rows.values() if r.best)
    loaded = price.registry(spark, sf001).load("price_stack", best.version)
    with price.train_and_test(spark, sf001) as (_, test):
        assert abs(M.rmse(loaded.transform(test)) - best.rmse) < 1e-12
    assert best.rmse == min(r.rmse for r in rows.values())


def test_fit_does_not_depend_on_input_partitions(spark, sf01):
    from valora.jobs.reports import ordered_split
    from valora.operators.positions import fixed_layout
    from valora.sources.tables import read_table

    stored = read_table(spark, sf01, "stored_features")
    copies = [stored.withColumn("feature_id", F.col("feature_id") + i * 1_000_000) for i in range(2)]
    rows = copies[0].unionByName(copies[1])
    assert rows.count() > 10_000
    predictions = []
    for parts in (1, 7):
        train = fixed_layout(ordered_split(rows.repartition(parts), "feature_id"), "feature_id")
        assert train.rdd.getNumPartitions() > 1
        model = M.price_pipeline("gbt", M.TreeParams(n_trees=3, max_depth=3)).fit(train)
        predictions.append({r.feature_id: r.prediction for r in model.transform(stored).collect()})
    assert predictions[0] == predictions[1]


def test_approximate_profile_quartiles_within_rank_tolerance(spark, sf001):
    import bisect

    from valora.jobs.reports import PROFILED_COLUMNS, profile_listing_columns_approx
    from valora.sources.tables import read_table

    rows = read_table(spark, sf001, "listing_rows").select(*PROFILED_COLUMNS).collect()
    approx = {r["column"]: r for r in profile_listing_columns_approx(spark, sf001).collect()}
    for c in PROFILED_COLUMNS:
        values = sorted(float(r[c]) for r in rows if r[c] is not None)
        n = len(values)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            v = approx[c][name]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert v in values
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (c, name, v)


def test_batch_scoring_rerun_appends_nothing(spark, sf0001, tmp_path):
    import datetime as dt

    run = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    log = str(tmp_path / "log")
    first = J.score_passengers(spark, sf0001, run, log)
    assert all("new_predictions" in f for f in first.inputFiles()), "using the result would search for neighbours again"
    n = first.count()
    again = J.score_passengers(spark, sf0001, run, log)
    assert n > 0 and again.count() == 0
    assert first.select("subject_id").distinct().count() == n
