"""Physical-plan properties of the main pipelines."""

from valora.operators import cleaning
from valora.plans.housing import housing_features_daily, housing_features_full
from valora.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_stage_without_exchange(spark, sf001):
    rows = cleaning.clean_listings(read_table(spark, sf001, "listing_rows"), observe=False).rows
    plan = plan_text(rows)
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_feature_pipelines_run_without_python_and_scan_listings_once(spark, sf001):
    tables = {t: read_table(spark, sf001, t) for t in ("listing_rows", "stored_features", "macro_series", "gazetteer")}
    daily = housing_features_daily(tables["listing_rows"], tables["stored_features"], tables["macro_series"],
                                   tables["gazetteer"]).rows
    full = housing_features_full(tables["listing_rows"], tables["macro_series"], tables["gazetteer"]).rows
    for df in (daily, full):
        plan = plan_text(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert plan.count("listing_rows.parquet") == 1


def test_filters_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    df = read_table(spark, sf001, "listing_rows").where(F.col("link") != "link").select("link", "agency")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(link), Not(EqualTo(link,link))]" in plan
    assert "ReadSchema: struct<link:string,agency:string>" in plan


def test_global_positions_spread_rows_over_slices(spark, sf001):
    from valora.operators.positions import with_global_position

    stored = read_table(spark, sf001, "stored_features").select("feature_id")
    positioned, n = with_global_position(stored, ["feature_id"])
    assert "SinglePartition" not in plan_text(positioned)
    files = [f.rsplit("-c000", 1)[0] for f in positioned.inputFiles()]
    assert len(set(files)) > 1
    assert positioned.select("pos").distinct().count() == n


def test_page_bodies_are_never_shuffled(spark, sf001):
    """With broadcasts off, no exchange or sort of the page jobs holds the html column."""
    import re

    from valora.jobs import pages

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fetched = read_table(spark, sf001, "fetched_pages")
        for df in (pages.parse_listing_pages(fetched), pages.search_page_plan(spark, sf001),
                   pages.search_pages_until_stale(spark, sf001), pages.discover_links(spark, sf001)):
            formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
            moved = [part for part in formatted.split("\n\n") if re.search(r"\) (Exchange|Sort)\b", part)]
            assert moved and not any(re.search(r"\bhtml#", part) for part in moved)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_model_filter_reaches_the_prediction_log_scan(spark, sf001):
    from valora.jobs.reports import classifier_report, price_metrics

    assert "EqualTo(model,price)" in plan_text(price_metrics(spark, sf001))
    plan = plan_text(classifier_report(spark, sf001))
    assert "In(model, [survival,variety])" in plan
