"""Monthly economic series: resampling, time interpolation, changes and the month join.

A series table is long: ``(series, date, value)``. Every step is partitioned by
``series``, so each window sees one series of a few hundred months; the month
table that listings join against has one row per calendar month and is broadcast
(its size is bounded by the calendar, not by the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Output names of the three economic series in the monthly table.
SERIES_COLUMNS = {"gdp": ("gdp", "gdp_change"),
                  "unemployment": ("unemployment", "unemployment_change"),
                  "interest": ("interest_rate", "interest_change")}


def resample_monthly(series: DataFrame, key: str = "series", date: str = "date", value: str = "value") -> DataFrame:
    """Mean per calendar month, dated the 1st; empty months inside the range are null.

    The range of a series runs from its first to its last month holding a
    non-null value.
    """
    monthly = (series.select(F.col(key).alias("series"), F.trunc(F.col(date), "month").alias("month"),
                             F.col(value).cast("double").alias("value"))
               .groupBy("series", "month").agg(F.avg("value").alias("value")))
    spine = (monthly.where(F.col("value").isNotNull())
             .groupBy("series").agg(F.min("month").alias("first"), F.max("month").alias("last"))
             .select("series", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")))
    return spine.join(monthly, ["series", "month"], "left").select("series", "month", "value")


def interpolate_time(monthly: DataFrame) -> DataFrame:
    """Fill null months linearly in elapsed days between the nearest known months."""
    before = Window.partitionBy("series").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("series").orderBy("month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    known = F.when(F.col("value").isNotNull(), F.struct(F.col("month").alias("m"), F.col("value").alias("v")))
    prev = F.last(known, ignorenulls=True).over(before)
    nxt = F.first(known, ignorenulls=True).over(after)
    filled = prev["v"] + (nxt["v"] - prev["v"]) * F.datediff("month", prev["m"]) / F.datediff(nxt["m"], prev["m"])
    return monthly.select("series", "month", F.coalesce(F.col("value"), filled).alias("value"))


def period_change(monthly: DataFrame) -> DataFrame:
    """Difference from the previous month of the same series; 0 for the first month."""
    w = Window.partitionBy("series").orderBy("month")
    return monthly.select("series", "month", "value",
                          F.coalesce(F.col("value") - F.lag("value").over(w), F.lit(0.0)).alias("change"))


def monthly_series(raw: DataFrame) -> DataFrame:
    """Resample, interpolate and difference every series: ``(series, month, value, change)``."""
    return period_change(interpolate_time(resample_monthly(raw)))


def macro_monthly(raw: DataFrame, series_columns: dict | None = None) -> DataFrame:
    """One row per month from the earliest to the latest month of any series.

    Columns are each series' value and change; outside a series' own range both
    are null.
    """
    series_columns = series_columns or SERIES_COLUMNS
    changes = monthly_series(raw)
    wide = changes.groupBy("month").agg(*[
        agg
        for name, (value_col, change_col) in series_columns.items()
        for agg in (F.max(F.when(F.col("series") == name, F.col("value"))).alias(value_col),
                    F.max(F.when(F.col("series") == name, F.col("change"))).alias(change_col))
    ])
    spine = (changes.agg(F.min("month").alias("first"), F.max("month").alias("last"))
             .select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")))
    cols = [c for pair in series_columns.values() for c in pair]
    return spine.join(wide, "month", "left").select("month", *cols)


def month_lookup_join(rows: DataFrame, monthly: DataFrame, date_col: str = "sold_date",
                      values: list[str] | None = None) -> DataFrame:
    """Attach the monthly values of each row's month (not an as-of join: no fallback).

    The month table has one row per calendar month, a size bounded by the
    calendar, so it is broadcast and the big side is never shuffled.
    """
    values = values or ["gdp", "unemployment", "interest_rate"]
    m = monthly.select(F.col("month").alias("_month"), *values)
    joined = rows.join(F.broadcast(m), F.trunc(F.col(date_col), "month") == F.col("_month"), "left")
    return joined.drop("_month")
