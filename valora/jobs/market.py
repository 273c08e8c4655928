"""Market figures from cleaned sale rows: build years, resale gains, price trends, geocoding coverage and model drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valora.functions.scaling import FEATURE_BOUNDS
from valora.jobs.listings import daily_feature_table
from valora.jobs.price import price_model
from valora.operators.cleaning import clean_listings
from valora.operators.dictionaries import apply_dictionary, fit_dictionary, save_dictionary
from valora.operators.models import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from valora.plans.housing import housing_features_daily, housing_features_full
from valora.session import scratch_dir
from valora.sources.bucketed import BucketedTable, table_path
from valora.sources.tables import read_table


def _clean(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return clean_listings(read_table(spark, data_dir, "listing_rows"), keep, observe=False).rows


def present(c: str) -> Column:
    """Whether a number is neither null nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))


def build_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per build year, with the years numbered in order."""
    counts = _clean(spark, data_dir).groupBy("year_built").agg(F.count(F.lit(1)).alias("count"))
    # as many rows as build years
    return counts.withColumn("pos", F.row_number().over(Window.orderBy("year_built")))


def latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per link, as last scraped, if it has a sale date and a price above 0."""
    rows = _clean(spark, data_dir, ["scraped_at"]).select("scraped_at", "link", "area", "sold_date", "price", "sqm")
    last = rows.groupBy("link").agg(F.max(F.struct("scraped_at", "area", "sold_date", "price", "sqm")).alias("s"))
    return last.select("link", "s.area", "s.sold_date", "s.price", "s.sqm") \
        .where(F.col("sold_date").isNotNull() & present("price") & (F.col("price") > 0))


def resale_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price change between consecutive sales of the same home, in total and per year.

    A link is the event's index (0 is the newest), a hyphen and the home. Sales less
    than a year apart have no yearly gain.
    """
    sales = latest_sales(spark, data_dir).withColumn("home", F.regexp_extract("link", "^[0-9]+-(?s)(.*)$", 1)) \
        .withColumn("event", F.regexp_extract("link", "^([0-9]+)-", 1).try_cast("long")).where(F.col("event").isNotNull())
    in_order = Window.partitionBy("home").orderBy("sold_date", F.desc("event"))
    pairs = sales.withColumn("bought_date", F.lag("sold_date").over(in_order)) \
        .withColumn("gain", F.col("price") / F.lag("price").over(in_order) - 1).where(F.col("bought_date").isNotNull())
    days = F.datediff("sold_date", "bought_date")
    return pairs.select("link", "area", "bought_date", "sold_date", "gain",
                        F.when(days >= 365, F.pow(1 + F.col("gain"), F.lit(365) / days) - 1).alias("yearly_gain"))


def district_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median sale price per square metre of each district and month, and its change from a year earlier."""
    sales = latest_sales(spark, data_dir).where(F.col("area").isNotNull() & present("sqm") & (F.col("sqm") > 0))
    monthly = sales.groupBy("area", F.trunc("sold_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.median(F.col("price") / F.col("sqm")).alias("price_per_sqm"))
    in_order = Window.partitionBy("area").orderBy(F.year("month") * 12 + F.month("month"))
    a_year_ago = F.first("price_per_sqm").over(in_order.rangeBetween(-12, -12))
    return monthly.withColumn("yearly_change", F.col("price_per_sqm") / a_year_ago - 1)


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district, the share of feature rows by how their coordinates came about.

    The figures of each run are also written with the run's time, so that runs can be compared.
    """
    share = [F.avg((F.col("geo_status") == s).cast("double")).alias(s) for s in ("known", "found", "miss")]
    figures = daily_feature_table(spark, data_dir).groupBy("area").agg(F.count(F.lit(1)).alias("n"), *share)
    run = f"{table_path(spark, 'geocode_coverage', data_dir)}/run_at={dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H-%M-%S.%f}"
    figures.write.parquet(run)
    return spark.read.parquet(run)


def geocode_coverage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures of all runs of ``geocode_coverage`` so far, with the text ``run_at``."""
    path = table_path(spark, "geocode_coverage", data_dir)
    return spark.read.schema("area string, n long, known double, found double, miss double, run_at string").parquet(path)


STORE_COLUMNS = "link string, area string, street_name string, brf string, agency string, " + \
    ", ".join(f"{c} double" for c in FEATURE_BOUNDS) + ", geo_status string, scraped_at timestamp"


def feature_store(spark: SparkSession, path: str) -> BucketedTable:
    """The table of housing features at ``path``, one row per link."""
    return BucketedTable(spark, path, ["link"], T.StructType.fromDDL(STORE_COLUMNS))


def add_scraped_rows(spark: SparkSession, path: str, listings: DataFrame, macro: DataFrame, gazetteer: DataFrame) -> int:
    """One daily run: turn newly scraped rows into features and put them into the feature table at ``path``.

    Of a link's rows, the one scraped last stays. A row that cleaning rejects changes nothing.
    """
    rows = housing_features_full(listings, macro, gazetteer, keep=["scraped_at"]).rows
    return feature_store(spark, path).upsert(rows, newest="scraped_at")


def housing_feature_store(spark: SparkSession, data_dir: str, runs: int = 4, path: str | None = None) -> DataFrame:
    """All listing rows put into one feature table by several runs, each over the next period of scraping times.

    Every run opens the table that the one before left. Without a ``path`` a new table is started.
    """
    listings, macro, gazetteer = (read_table(spark, data_dir, t) for t in ("listing_rows", "macro_series", "gazetteer"))
    path = path or scratch_dir(spark, "housing_feature_store")
    scraped = F.unix_micros("scraped_at")
    first, last = listings.agg(F.min(scraped), F.max(scraped)).head()
    period = 0 if first is None else (last - first) // runs + 1
    for run in range(runs if period else 1):
        # Rows without a time belong to the first run.
        here = F.coalesce(F.floor((scraped - F.lit(first)) / F.lit(period)), F.lit(0)) == run if period else F.lit(True)
        add_scraped_rows(spark, path, listings.where(here), macro, gazetteer)
    return feature_store(spark, path).read()


def price_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored features without failed coordinate lookups, split in write order; NaN counts as missing."""
    from valora.jobs.reports import ordered_split

    stored = read_table(spark, data_dir, "stored_features").where(~((F.col("lat") == 0) & (F.col("lon") == 0)))
    columns = ["number", "sqm", "rooms", "monthly_fee", "monthly_cost", "floor", "year_built", "lat", "lon", "gdp",
               "unemployment", "interest_rate", "sold_date", LABEL]
    return ordered_split(stored.select("feature_id", *CATEGORICAL_FEATURES,
                                       *[F.when(present(c), F.col(c)).cast("double").alias(c) for c in columns]), "feature_id")


def encode_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street and agency codes of cleaned listings under the dictionary of the stored features.

    The dictionary is saved and applied as saved; values it lacks get null and are counted in a report.
    """
    out = scratch_dir(spark, "listing_codes")
    saved = save_dictionary(fit_dictionary(read_table(spark, data_dir, "stored_features"), CATEGORICAL_FEATURES),
                            f"{out}/dictionary")
    coded = apply_dictionary(_clean(spark, data_dir), saved, CATEGORICAL_FEATURES) \
        .select("link", "street_name", "agency", F.col("street_name_code").alias("street_code"), "agency_code")
    coded.write.parquet(f"{out}/listings")
    coded = spark.read.parquet(f"{out}/listings")
    coded.agg(*[F.count_if(F.col(c).isNotNull() & F.col(code).isNull()).alias(c)
                for c, code in (("street_name", "street_code"), ("agency", "agency_code"))]) \
        .coalesce(1).write.json(f"{out}/unknown_values")
    return coded


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean error of the registered price model per sale month of newly cleaned rows, on the scaled price."""
    model = price_model(spark, data_dir)
    tables = [read_table(spark, data_dir, t) for t in ("listing_rows", "stored_features", "macro_series", "gazetteer")]
    rows = housing_features_daily(*tables, keep_month=True).rows.where(present(LABEL) & F.col("month").isNotNull())
    scored = model.transform(rows.select("month", LABEL, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES))
    return scored.groupBy("month").agg(F.count(F.lit(1)).alias("n"),
                                       F.avg(F.abs(F.col("prediction") - F.col(LABEL))).alias("mae"))
