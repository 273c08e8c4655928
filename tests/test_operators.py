"""Operators on small hand-made tables; every row here is made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from valora.operators import lookups, neighbors, positions, stats, text, timeseries


def test_resample_interpolate_and_change(spark):
    raw = spark.createDataFrame([("s", dt.date(2020, 1, 5), 0.0), ("s", dt.date(2020, 1, 20), 20.0),
                                 ("s", dt.date(2020, 4, 15), 101.0), ("s", dt.date(2020, 5, 1), None)],
                                "series string, date date, value double")
    monthly = timeseries.resample_monthly(raw)
    got = [r.value for r in monthly.orderBy("month").collect()]
    assert got == [10.0, None, None, 101.0]
    filled = timeseries.interpolate_time(monthly)
    assert [r.value for r in filled.orderBy("month").collect()] == pytest.approx([10.0, 41.0, 70.0, 101.0])
    changes = timeseries.period_change(filled)
    assert [r.change for r in changes.orderBy("month").collect()] == pytest.approx([0.0, 31.0, 29.0, 31.0])


def test_month_lookup_is_not_as_of(spark):
    raw = spark.createDataFrame([("gdp", dt.date(2020, 1, 5), 0.0), ("gdp", dt.date(2020, 1, 20), 20.0),
                                 ("gdp", dt.date(2020, 4, 15), 101.0)], "series string, date date, value double")
    monthly = timeseries.macro_monthly(raw)
    sales = spark.createDataFrame([(1, dt.date(2020, 2, 29)), (2, dt.date(2020, 5, 1)), (3, None)],
                                  "id int, sold_date date")
    got = {r.id: r.gdp for r in timeseries.month_lookup_join(sales, monthly).collect()}
    assert got[1] == pytest.approx(41.0) and got[2] is None and got[3] is None


def test_coordinate_maps_and_known_coordinates(spark):
    # scaled stored features: number 1/300 etc.; lat/lon chosen so that unscaling gives 59.0 + i
    def lat(v):
        return (v - 58.8) / 1.4

    stored = spark.createDataFrame(
        [(1, "A", 1 / 300, lat(59.1), 0.1), (2, "A", 2 / 300, lat(59.2), 0.2), (3, "A", 1 / 300, lat(59.3), 0.3),
         (4, "B", 1 / 300, 0.0, 0.0)],
        "feature_id long, street_name string, number double, lat double, lon double")
    maps = lookups.coordinate_maps(stored)
    rows = {(r.level, r.street_name, r.number): round(r.lat, 6) for r in maps.collect()}
    assert rows == {("address", "A", 1): 59.1, ("address", "A", 2): 59.2, ("street", "A", None): 59.2}
    raw = spark.createDataFrame([("x", "A", 1), ("y", "A", None), ("z", "A", 9), ("w", "B", 1)],
                                "link string, street_name string, number int")
    got = {r.link: (round(r.known_lat, 6) if r.known_lat is not None else None)
           for r in lookups.known_coordinates(raw, maps).collect()}
    assert got == {"x": 59.1, "y": 59.2, "z": None, "w": None}


def test_geocode_join_street_level_and_miss(spark):
    gaz = spark.createDataFrame([(1, "A", 0, 59.1234567, 18.1), (2, "A", 5, 59.2, 18.2), (3, "A", 5, 59.9, 18.9)],
                                "address_id long, street_name string, number int, lat double, lon double")
    addrs = spark.createDataFrame([("A", None), ("A", 5), ("A", 6), ("A", 5)], "street_name string, number int")
    got = {(r.number): (r.lat, r.geo_status) for r in lookups.geocode_join(addrs, gaz).collect()}
    assert got == {None: (59.123457, "found"), 5: (59.2, "found"), 6: (0.0, "miss")}


@pytest.mark.parametrize("n", [1, 11, 100])
def test_global_positions_and_ordered_split(spark, n):
    from valora.jobs.reports import ordered_split

    df = spark.range(n).select((F.col("id") * 7 % 1000 + F.col("id") * 1000).alias("k")).repartition(5)
    positioned, total = positions.with_global_position(df, ["k"])
    got = [(r.k, r.pos) for r in positioned.orderBy("k").collect()]
    assert total == n and [p for _, p in got] == list(range(n))
    split = ordered_split(df, "k")
    tests = split.where(F.col("split") == "test").count()
    assert tests == -(-2 * n // 10)


def brute_edits(a, b):
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


def test_word_error_rate_is_a_corpus_ratio(spark):
    df = spark.createDataFrame([("s", "a b c d", "a x c"), ("s", "a", "x y z"), ("t", "", None), ("t", None, "a")],
                               "system string, reference string, hypothesis string")
    got = {r.system: (r.edits, r.ref_words, r.wer) for r in text.word_error_rate(df).collect()}
    assert got["s"] == (5, 5, 100.0)
    assert got["t"] == (1, 0, None)


def test_word_edits_against_brute_force(spark):
    rng = random.Random(3)
    vocab = ["a", "b", "c", "Å", "å", "å", "x.", "X"]
    rows = []
    for i in range(60):
        r = [rng.choice(vocab) for _ in range(rng.randint(0, 12))]
        h = [rng.choice(vocab) for _ in range(rng.randint(0, 12))]
        rows.append((i, "  ".join(r) if i % 3 else "\t".join(r), " ".join(h)))
    df = spark.createDataFrame(rows, "id int, reference string, hypothesis string")
    got = {r.id: r.edits for r in text.with_word_edits(df).collect()}
    for i, ref, hyp in rows:
        assert got[i] == brute_edits(ref.split(), hyp.split()), (ref, hyp)
    assert all(brute_edits(ref.split(), hyp.split()) == got[i] for i, ref, hyp in rows)


def test_word_overlap(spark):
    df = spark.createDataFrame([("a a a", "a b"), ("Hej då.", "hej då"), ("", ""), (None, "a")],
                               "hypothesis string, reference string")
    got = [r.s for r in text.with_overlap_score(df, "hypothesis", "reference", "s").collect()]
    assert got == [150, 50, 100, None]


def test_best_guess(spark):
    df = spark.createDataFrame([(1, "p", 50), (1, "q", 70), (2, "p", 60), (2, "q", 60), (3, "p", None)],
                               "round_id long, system string, score int")
    got = {r.round_id: (r.winner, r.best_score) for r in text.best_guess(df).collect()}
    assert got == {1: ("q", 70), 2: ("draw", 60), 3: ("draw", None)}


def test_confusion_matrix_has_zero_cells_and_report(spark):
    df = spark.createDataFrame([("m", 0, 0), ("m", 0, 0), ("m", 1, 0), ("m", 2, 2)],
                               "model string, label int, prediction int")
    cm = stats.confusion_matrix(df, ["model"])
    assert cm.count() == 9 and cm.where("label = 1 and prediction = 1").first()["count"] == 0
    rep = {r["class"]: r for r in stats.classification_report(cm, ["model"]).collect()}
    assert rep["accuracy"]["f1"] == pytest.approx(0.75)
    assert rep["1"]["precision"] == 0.0 and rep["1"]["f1"] == 0.0
    assert rep["0"]["precision"] == pytest.approx(2 / 3) and rep["0"]["recall"] == 1.0


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (1, 2.0, 2.0), (1, 4.0, 2.0), (2, 0.0, 1.0)],
                               "v int, label double, prediction double")
    got = {r.v: r for r in stats.regression_metrics(df, ["v"]).collect()}
    assert got[1]["mae"] == pytest.approx(1.0) and got[1]["mape"] == pytest.approx(0.5)
    assert got[2]["zero_labels"] == 1 and got[2]["mape"] is None and got[2]["r2"] is None


def brute_knn(train, query, k=5):
    scored = sorted((sum((a - b) ** 2 for a, b in zip(t[2:], query[1:])), t[0], t[1]) for t in train)
    votes = {}
    for _, _, label in scored[:k]:
        votes[label] = votes.get(label, 0) + 1
    return sorted(votes.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]


def test_knn_matches_brute_force_with_ties_and_hot_vectors(spark):
    rng = random.Random(7)
    train = []
    for i in range(400):
        if i < 120:
            vec = (3.0, 1.0, 30.0, 0.0, 0.0, 8.05, 0.0)  # one vector holding many rows
        else:
            vec = (float(rng.randint(1, 3)), float(rng.randint(0, 1)), float(rng.randint(0, 80)),
                   float(rng.randint(0, 3)), float(rng.randint(0, 2)), round(rng.uniform(0, 300), 1),
                   float(rng.randint(0, 2)))
        train.append((i, rng.randint(0, 1)) + vec)
    queries = [(1000 + j, float(rng.randint(1, 3)), float(rng.randint(0, 1)), float(rng.randint(0, 80)),
                float(rng.randint(0, 3)), float(rng.randint(0, 2)), round(rng.uniform(0, 600), 1),
                float(rng.randint(0, 2))) for j in range(80)]
    queries.append((2000, 3.0, 1.0, 30.0, 0.0, 0.0, 8.05, 0.0))
    feats = ["pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]
    tdf = spark.createDataFrame(train, "id long, label int, " + ", ".join(f"{c} double" for c in feats))
    qdf = spark.createDataFrame(queries, "id long, " + ", ".join(f"{c} double" for c in feats))
    got = {r.id: r.prediction for r in neighbors.knn_classify(tdf, qdf, feats, 5, "id", "label").collect()}
    for q in queries:
        assert got[q[0]] == brute_knn(train, q), q
    approx = {r.id: r.prediction for r in neighbors.knn_classify_approx(tdf, qdf, feats, 5, "id", "label").collect()}
    assert len(approx) == len(queries)


def test_knn_cells_stay_small_where_rows_crowd_and_answers_stay_exact(spark):
    import numpy as np

    made = np.random.default_rng(3)
    # Nearly all rows crowd in a corner, a few lie far off; whole numbers give many equal distances.
    near, far = made.integers(0, 25, (4000, 3)), made.integers(0, 100_000, (40, 3))
    rows = np.unique(np.concatenate([near, far]), axis=0).astype(float)
    cells = neighbors.Cells(rows, 100, 5)
    held = [len(at) for _, at in cells.reached(rows, np.full(len(rows), -1.0))]
    assert sum(held) == len(rows) and 5 <= min(held) and max(held) <= 100
    train = [(i, i % 3) + tuple(r) for i, r in enumerate(made.permutation(rows).tolist())]
    queries = [(i,) + tuple(q) for i, q in enumerate(np.concatenate([near[:60], far[:20] + 1]).astype(float).tolist())]
    tdf = spark.createDataFrame(train, "id long, label int, a double, b double, c double")
    qdf = spark.createDataFrame(queries, "id long, a double, b double, c double")
    got = {r.id: r.prediction for r in neighbors.knn_classify(tdf, qdf, ["a", "b", "c"]).collect()}
    assert got == {q[0]: brute_knn(train, q) for q in queries}


def test_csv_quotes_only_where_needed(spark, tmp_path):
    from valora.sources.files import write_csv

    write_csv(spark.createDataFrame([("", "a b", 'say "x"', "1;2")], "a string, b string, c string, d string").coalesce(1),
              str(tmp_path / "out"))
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert text == 'a;b;c;d\n;a b;"say ""x""";"1;2"\n'


def test_saved_dictionary_encodes_new_rows_unchanged(spark, tmp_path):
    from valora.operators.dictionaries import apply_dictionary, fit_dictionary, save_dictionary

    known = spark.createDataFrame([("b", 10), ("a", 9), (None, None), ("b", 10)], "name string, n int")
    saved = save_dictionary(fit_dictionary(known, ["name", "n"]), str(tmp_path / "codes"))
    new = spark.createDataFrame([("b", 9), ("A", 10), ("a", 11), (None, None)], "name string, n int")
    got = {(r.name, r.n, r.name_code, r.n_code) for r in apply_dictionary(new, saved, ["name", "n"]).collect()}
    assert got == {("b", 9, 1, 0), ("A", 10, None, 1), ("a", 11, 0, None), (None, None, None, None)}


def test_unknown_passenger_codes_are_counted(spark):
    from valora.operators.cleaning import unknown_categories

    df = spark.createDataFrame([("male", "S"), ("Male", "X"), (None, None), ("female", "s")], "sex string, embarked string")
    assert {r["column"]: r["rows"] for r in unknown_categories(df).collect()} == {"sex": 1, "embarked": 2}


def test_requests_take_the_gazetteer_spelling(spark):
    from valora.plans.valuation import usable_requests

    # made-up request for the test
    request = spark.createDataFrame([(1, "stor gatan", 5, 50.0, 2.0, 1000.0, 10.0, 1.0, 1950)],
                                    "request_id long, street_name string, number int, sqm double, rooms double, "
                                    "monthly_fee double, monthly_cost double, floor double, year_built int")
    gazetteer = spark.createDataFrame([(7, "StorGatan", 5, 59.0, 18.0)],
                                      "address_id long, street_name string, number int, lat double, lon double")
    assert [r.street_key for r in usable_requests(request, gazetteer).collect()] == ["StorGatan"]


def test_split_datasets_are_saved_in_files_of_few_recordings(spark, tmp_path):
    import pyarrow.parquet as pq

    from valora.sources import files

    rows = spark.range(200).selectExpr("id", "'train' AS split").coalesce(1)
    files.save_split_dataset(rows, str(tmp_path / "saved"))
    sizes = [pq.read_metadata(f).num_rows for f in (tmp_path / "saved").rglob("*.parquet")]
    assert sum(sizes) == 200 and max(sizes) <= files.RECORDINGS_PER_FILE
