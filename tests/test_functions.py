"""Column functions and row rules on small hand-made rows, odd values included.

All addresses, prices and requests here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from valora.functions import parsing, scaling
from valora.operators import cleaning


def one_col(spark, values, name="x", ddl="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {ddl}")


def test_parse_amounts(spark):
    df = one_col(spark, ["3 450 000 kr", "2 950 kr/mån", "-20 000 kr (-0.8 %)", "±0 kr (+/-0 %)", "54 m²",
                         "12 000 kr/m²", "3 100 kr", "abc kr", "", None])
    rows = df.select(parsing.parse_amount("x").alias("a"), parsing.parse_amount("x", change=True).alias("c")).collect()
    amounts = [r.a for r in rows]
    changes = [r.c for r in rows]
    assert amounts[:2] == [3450000.0, 2950.0]
    assert changes[2] == -20000.0 and changes[3] == 0.0
    assert amounts[4] == 54.0 and amounts[5] == 12000.0 and amounts[6] == 3100.0
    assert amounts[7] is None and amounts[8] is None and amounts[9] is None


def test_split_address(spark):
    df = one_col(spark, ["Lilla Exempelgatan 12B", "Prov-vägen 3-5", "Torget", "Gata 7 7"])
    street, number = parsing.split_address(F.col("x"))
    rows = df.select(street.alias("s"), number.alias("n")).collect()
    assert [(r.s, r.n) for r in rows] == [("LillaExempelgatanB", 12), ("Provvägen5", 3), ("Torget", None),
                                          ("Gata", 7)]


def test_normalize_street_is_idempotent_and_keeps_spaces(spark):
    df = one_col(spark, ["Ek-\u200bgatan ", " Björk\u2011vägen\u00ad\u200c", "Ask\u00a0gatan"])
    once = df.select(parsing.normalize_street("x").alias("x"))
    twice = once.select(parsing.normalize_street("x").alias("x"))
    assert [r.x for r in once.collect()] == ["Ekgatan ", " Björkvägen", "Askgatan"]
    assert once.collect() == twice.collect()


def test_parse_floor(spark):
    df = one_col(spark, ["BV", "3 tr", "2½ tr", "½ tr", "-1 tr", "BV tr", "3", "junk", None])
    got = [r.v for r in df.select(parsing.parse_floor("x").alias("v")).collect()]
    assert got == [0.0, 3.0, 2.5, 0.5, -1.0, None, 3.0, None, None]


def test_date_to_float(spark):
    df = spark.createDataFrame([(dt.date(2020, 6, 15),), (dt.date(2020, 12, 31),)], "d date")
    got = [r.v for r in df.select(scaling.date_to_float("d").alias("v")).collect()]
    assert got == pytest.approx([2020.541096, 2021.084932], abs=1e-6)


def test_minmax_scale_clamps_and_keeps_null(spark):
    df = spark.createDataFrame([(89.0,), (5.0,), (900.0,), (None,), (float("nan"),)], "sqm double")
    got = [r.v for r in df.select(scaling.scale_feature("sqm").alias("v")).collect()]
    assert got[:3] == pytest.approx([0.1, 0.0, 1.0]) and got[3] is None and got[4] is None


def test_coordinate_miss_stays_zero(spark):
    df = spark.createDataFrame([(0.0,), (59.5,)], "lat double")
    got = [r.v for r in df.select(scaling.scale_feature("lat").alias("v")).collect()]
    assert got == pytest.approx([0.0, 0.5])


def test_format_price(spark):
    df = spark.createDataFrame([(0.5,), (0.0,)], "p double")
    got = [r.t for r in df.select(scaling.format_price("p").alias("t")).collect()]
    assert got == ["35.075.000 SEK", "150.000 SEK"]


def listing(link="0-/a-1", street="Gatan", number=5, sqm=50.0, rooms=2.0, price=1e6, sold="2020-01-01",
            floor="2 tr", built=1950, **kw):
    row = dict(link=link, area="Ek", street_name=street, number=number, sqm=sqm, rooms=rooms, final_price=price,
               asking_price=None, price_change=None, sold_date=sold, price_per_sqm=None, days_listed=None,
               monthly_fee=None, housing_type=None, monthly_cost=None, floor=floor, year_built=built, brf=None,
               brf_link=None, energy_class=None, agency=None, scraped_at=None)
    row.update(kw)
    return row


def listings_df(spark, rows):
    from valora.sources.tables import LISTING_ROWS_SCHEMA

    return spark.createDataFrame([tuple(r[f.name] for f in LISTING_ROWS_SCHEMA.fields) for r in rows],
                                 LISTING_ROWS_SCHEMA)


def test_drop_nulls_and_reject_rules(spark):
    rows = [listing(link="a", rooms=None), listing(link="b", rooms=None, sqm=None),
            listing(link="c", number=300), listing(link="d", number=301), listing(link="e", built=1850),
            listing(link="f", built=1849), listing(link="g", floor="36 tr"), listing(link="h", floor="37 tr"),
            listing(link="i", sold="2011-12-31"), listing(link="j", number=None, floor=None)]
    df = cleaning.select_rename_cast(listings_df(spark, rows))
    kept_nulls = {r.link for r in cleaning.drop_nulls(cleaning.fill_defaults(df)).collect()}
    assert "a" in kept_nulls and "b" not in kept_nulls and "j" not in kept_nulls
    kept_rules = {r.link for r in cleaning.reject_rules(df).collect()}
    assert {"c", "e", "g", "a", "b", "j"} <= kept_rules
    assert not ({"d", "f", "h", "i"} & kept_rules)


def test_clean_listings_keeps_row_without_coordinates_and_counts_rules(spark):
    rows = [listing(link="ok"), listing(link="hdr", street="street_name", number=None, sqm=None, rooms=None,
                                        price=None, sold="sold_date", floor="floor", built=None),
            listing(link="x", street="Adresssaknas"), listing(link="y", floor="BV tr")]
    run = cleaning.clean_listings(listings_df(spark, rows))
    out = run.rows.collect()
    assert [r.link for r in out] == ["ok"]
    removed = run.removed
    assert removed["street_missing"] == 1 and removed["too_many_nulls"] == 1 and removed["floor_unparsable"] == 1


def test_validation_messages(spark):
    df = spark.createDataFrame(
        [(1, "Gatan", 5, 50.0, 2.0, 100.0, 100.0, 2.0, 1950), (2, "", 5, 50.0, 2.0, 100.0, 100.0, 2.0, 1950),
         (3, "Gatan 5", 5, 50.0, 2.0, 100.0, 100.0, 2.0, 1950), (4, "Gatan", 301, 5.0, 2.0, 100.0, 100.0, 2.0, 1950),
         (5, "Gatan", 5, 5.0, 2.0, 100.0, 100.0, 2.0, 1950), (6, "Gatan", 5, 50.0, None, 100.0, 100.0, 2.0, 1950),
         (7, "  ", 5, 50.0, 2.0, 100.0, 100.0, 2.0, 2024)],
        "request_id long, street_name string, number int, sqm double, rooms double, monthly_fee double, "
        "monthly_cost double, floor double, year_built int")
    got = {r.request_id: r.error for r in cleaning.validate_rows(df).collect()}
    assert got == {1: None, 2: "Street name is empty", 3: "Only letters are allowed in street name",
                   4: "Street number is too high", 5: "Size of the apartment in square meters is too low",
                   6: "Number of rooms is missing", 7: "Year built is too high"}


def test_map_categories_null_and_strict(spark):
    df = spark.createDataFrame([(1, "male", "S"), (2, "Female", "C"), (3, "female", None)],
                               "passenger_id long, sex string, embarked string")
    got = [(r.sex_code, r.embarked_code) for r in cleaning.map_categories(df).orderBy("passenger_id").collect()]
    assert got == [(0, 0), (None, 1), (1, None)]
    with pytest.raises(Exception):
        cleaning.map_categories(df, strict=True).collect()
