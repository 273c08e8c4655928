"""Property checks over generated values (each generated batch is one DataFrame)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from valora.functions import parsing, scaling


def group_thousands(n: int) -> str:
    s = f"{abs(n):,}".replace(",", " ")
    return ("-" if n < 0 else "") + s


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=60),
       st.sampled_from([" kr", " kr/mån", " m²", " kr/m²", ""]))
def test_amounts_round_trip(spark, values, unit):
    df = spark.createDataFrame([(group_thousands(v) + unit, v) for v in values], "text string, v long")
    got = df.select(parsing.parse_amount("text").alias("a"), "v").collect()
    assert all(r.a == float(r.v) for r in got)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab -\u200b\u00a0\u2011\u00ad\u200c\t", max_size=12), min_size=1, max_size=60))
def test_street_normalization_idempotent(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "x string")
    once = df.select(parsing.normalize_street("x").alias("x"))
    twice = once.select(parsing.normalize_street("x").alias("x"))
    rows = [r.x for r in once.collect()]
    assert rows == [r.x for r in twice.collect()]
    assert all(not any(c in s for c in "-\u200b\u00a0\u2011\u00ad\u200c") for s in rows)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=60))
def test_scaling_stays_in_unit_interval_and_unscales_inside_bounds(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "sqm double")
    scaled = df.select(scaling.scale_feature("sqm").alias("s"), "sqm")
    back = scaled.select("s", "sqm", scaling.unscale_feature("sqm", F.col("s")).alias("u")).collect()
    for r in back:
        assert 0.0 <= r.s <= 1.0
        if 10.0 <= r.sqm <= 800.0:
            assert abs(r.u - r.sqm) <= 1e-6 * max(1.0, abs(r.sqm))
