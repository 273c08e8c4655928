"""Statistics: column profiles, histograms, top values, watermarks and model metrics.

Aggregations are global or keyed ``agg`` calls with partial (map-side)
aggregation; only their small results are ever collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valora.operators.positions import with_global_position

QUARTILES = (0.25, 0.5, 0.75)


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Stack numeric columns into ``(column, value)`` rows (nulls kept)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.inline(pairs))


def _moments(df: DataFrame, columns: list[str]) -> DataFrame:
    types = dict(df.dtypes)
    rows = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        rows.append(F.struct(
            F.lit(i).alias("idx"), F.lit(c).alias("column"), F.lit(types[c]).alias("type"),
            F.count(x).alias("count"), F.count_if(x.isNull()).alias("nulls"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"), F.max(x).alias("max")))
    return df.agg(F.array(*rows).alias("m")).select(F.inline("m"))


def profile_columns(df: DataFrame, columns: list[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Type, count, nulls, mean, sample deviation, min, quartiles and max per column.

    Exact quartiles interpolate linearly between order statistics at
    ``p * (count - 1)``. They are found without collecting any column: values
    are counted per distinct value, ranked by a bucketed running total, and only
    the order statistics needed are kept. With ``exact=False`` the quartiles come
    from ``percentile_approx`` sketches (rank error about ``1 / accuracy``).
    """
    moments = _moments(df, columns)
    if not exact:
        approx = df.agg(F.array(*[
            F.struct(F.lit(c).alias("column"),
                     F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias("q"))
            for c in columns]).alias("a")).select(F.inline("a"))
        quart = approx.select("column", *[F.col("q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])
    else:
        quart = exact_quartiles(df, columns)
    out = moments.join(quart, "column", "left")
    return out.orderBy("idx").select("column", "type", "count", "nulls", "mean", "stddev", "min", "q25", "q50",
                                     "q75", "max")


def exact_quartiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact linear-interpolated quartiles per column, computed distributedly."""
    counts = (_long_values(df, columns).where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    ranked, _ = with_global_position(counts, ["column", "value"], weight="n", pos_col="start")
    totals = {r["column"]: r["t"] for r in ranked.groupBy("column").agg(F.sum("n").alias("t")).collect()}
    # positions run across all columns in name order; shift them to per-column ranks
    offsets, running = {}, 0
    for c in sorted(totals):
        offsets[c] = running
        running += totals[c]
    if not offsets:
        return df.sparkSession.createDataFrame([], "column STRING, q25 DOUBLE, q50 DOUBLE, q75 DOUBLE")
    offset_map = F.create_map(*[F.lit(x) for kv in offsets.items() for x in kv])
    total_map = F.create_map(*[F.lit(x) for kv in totals.items() for x in kv])
    ranked = ranked.withColumn("start", F.col("start") - F.element_at(offset_map, F.col("column"))) \
        .withColumn("total", F.element_at(total_map, F.col("column")))
    targets = []
    for name, p in zip(("q25", "q50", "q75"), QUARTILES):
        k = F.lit(p) * (F.col("total") - 1)
        targets.append((name, k))
    hits = []
    for name, k in targets:
        lo, hi = F.floor(k), F.ceil(k)
        covers_lo = (F.col("start") <= lo) & (lo < F.col("start") + F.col("n"))
        covers_hi = (F.col("start") <= hi) & (hi < F.col("start") + F.col("n"))
        hits.append(ranked.where(covers_lo | covers_hi).select(
            "column", F.lit(name).alias("q"), (k - lo).alias("frac"),
            F.when(covers_lo, F.col("value")).alias("v_lo"), F.when(covers_hi, F.col("value")).alias("v_hi")))
    picked = reduce(DataFrame.unionByName, hits).groupBy("column", "q").agg(
        F.max("frac").alias("frac"), F.max("v_lo").alias("v_lo"), F.max("v_hi").alias("v_hi"))
    value = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")
    return picked.groupBy("column").agg(*[F.max(F.when(F.col("q") == n, value)).alias(n)
                                          for n in ("q25", "q50", "q75")])


def value_histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram over the non-null values of ``column``; empty bins count 0.

    ``min`` and ``max`` are two scalars fetched first; the counts are a keyed
    aggregate joined to the ``bins`` rows of the spine.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = df.sparkSession
    if stats["lo"] is None:
        return spark.createDataFrame([], "bin INT, lo DOUBLE, hi DOUBLE, count BIGINT")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        return values.agg(F.lit(0).alias("bin"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"),
                          F.count(F.lit(1)).alias("count"))
    width = (hi - lo) / bins
    binned = values.select(F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
                           .cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (spine.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def top_values(df: DataFrame, column: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null values; ties broken by the value ascending."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc(column)).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc(column))
    return top.select(column, "count", F.row_number().over(w).cast("int").alias("rank"))


def high_watermark(dates: Column, floor_date: str = "2000-01-01") -> Column:
    """Aggregate: the latest date, never earlier than ``floor_date``."""
    return F.greatest(F.coalesce(F.max(dates), F.lit(floor_date).cast("date")), F.lit(floor_date).cast("date"))


def regression_metrics(df: DataFrame, by: list[str], prediction: str = "prediction", label: str = "label") -> DataFrame:
    """n, MAE, MAPE (fraction, zero labels skipped and counted), R² and RMSE per group."""
    r = F.col(prediction) - F.col(label)
    y = F.col(label)
    sse = F.sum(r * r)
    sst = F.var_pop(y) * F.count(F.lit(1))
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(r)).alias("mae"),
        F.avg(F.when(y != 0, F.abs(r) / F.abs(y))).alias("mape"),
        F.when(sst != 0, F.lit(1.0) - sse / sst).alias("r2"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        F.count_if(y == 0).alias("zero_labels"),
    )


def confusion_matrix(df: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts per true and predicted class, over the full class grid of each group.

    The grid of a group is its set of classes squared; classes are few, so the
    grid is tiny next to the rows it counts.
    """
    pairs = df.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("count"))
    classes = (pairs.select(*by, F.explode(F.array(label, prediction)).alias("c"))
               .groupBy(*by).agg(F.array_sort(F.collect_set("c")).alias("classes")))
    grid = classes.select(*by, F.explode("classes").alias(label), "classes") \
        .select(*by, label, F.explode("classes").alias(prediction))
    return (grid.join(pairs, [*by, label, prediction], "left")
            .select(*by, label, prediction, F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def classification_report(matrix: DataFrame, by: list[str], label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means, and accuracy.

    Built from a confusion matrix (see :func:`confusion_matrix`); 0/0 is 0.
    """
    def ratio(a, b):
        return F.when(b != 0, a / b).otherwise(F.lit(0.0))

    n, none = F.col("count"), F.lit(0).cast("long")
    hit = F.when(F.col(label) == F.col(prediction), n).otherwise(none)
    cells = F.array(F.struct(F.col(label).alias("c"), n.alias("support"), hit.alias("tp"), none.alias("predicted")),
                    F.struct(F.col(prediction).alias("c"), none.alias("support"), none.alias("tp"), n.alias("predicted")))
    per = matrix.select(*by, F.inline(cells)).groupBy(*by, "c").agg(
        *[F.sum(c).alias(c) for c in ("support", "tp", "predicted")])
    per = per.withColumn("precision", ratio(F.col("tp"), F.col("predicted"))) \
        .withColumn("recall", ratio(F.col("tp"), F.col("support"))) \
        .withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))

    def line(name, precision, recall, f1, support):
        return F.struct(name.cast("string").alias("class"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.alias("f1"), support.alias("support"))

    # a group's lines are gathered in one row: there are as many as classes
    total, scores = F.sum("support"), ("precision", "recall", "f1")
    per_class = F.collect_list(line(F.col("c"), *[F.col(s) for s in scores], F.col("support")))
    summary = F.array(
        line(F.lit("macro avg"), *[F.avg(s) for s in scores], total),
        line(F.lit("weighted avg"), *[ratio(F.sum(F.col(s) * F.col("support")), total) for s in scores], total),
        line(F.lit("accuracy"), F.lit(None), F.lit(None), ratio(F.sum("tp"), total), total))
    return per.groupBy(*by).agg(F.concat(per_class, summary).alias("_lines")).select(*by, F.inline("_lines"))
