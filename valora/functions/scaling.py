"""Fixed-bound min-max scaling of housing features and price formatting.

The bounds are fixed, not learned from the data, so features written on
different days stay comparable and a single request can be scaled alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed (low, high) bounds of the 14 numeric housing features.
FEATURE_BOUNDS: dict[str, tuple[float, float]] = {
    "number": (0.0, 300.0),
    "sqm": (10.0, 800.0),
    "rooms": (1.0, 20.0),
    "monthly_fee": (0.0, 60000.0),
    "monthly_cost": (0.0, 20000.0),
    "floor": (-3.0, 35.0),
    "year_built": (1850.0, 2023.0),
    "lat": (58.8, 60.2),
    "lon": (17.5, 19.1),
    "gdp": (505.1, 630.14),
    "unemployment": (6.36, 8.66),
    "interest_rate": (-0.5, 2.64),
    "price": (150000.0, 70000000.0),
    "sold_date": (2010.0, 2025.0),
}

REQUEST_COLUMNS = ["number", "sqm", "rooms", "monthly_fee", "monthly_cost", "floor", "year_built"]
COORDINATE_COLUMNS = ("lat", "lon")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    c = _col(c).cast("double")
    return F.when(~F.isnan(c), c)


def minmax_scale(c, lo: float, hi: float) -> Column:
    """``(x - lo) / (hi - lo)`` clamped to [0, 1]; null and NaN give null."""
    x = nan_to_null(c)
    return F.when(x.isNotNull(), F.least(F.greatest((x - F.lit(lo)) / F.lit(hi - lo), F.lit(0.0)), F.lit(1.0)))


def minmax_unscale(c, lo: float, hi: float) -> Column:
    """``x * (hi - lo) + lo``; null and NaN give null."""
    x = nan_to_null(c)
    return x * F.lit(hi - lo) + F.lit(lo)


def scale_feature(name: str, c=None) -> Column:
    """Scale feature ``name`` with its fixed bounds.

    A coordinate of exactly 0 marks a failed lookup and stays 0.
    """
    lo, hi = FEATURE_BOUNDS[name]
    c = _col(c if c is not None else name)
    scaled = minmax_scale(c, lo, hi)
    if name in COORDINATE_COLUMNS:
        return F.when(c.cast("double") == 0.0, F.lit(0.0)).otherwise(scaled)
    return scaled


def unscale_feature(name: str, c=None) -> Column:
    lo, hi = FEATURE_BOUNDS[name]
    return minmax_unscale(_col(c if c is not None else name), lo, hi)


def format_price(scaled_price) -> Column:
    """A scaled price as whole kronor: truncated, '.' between thousands, ' SEK'."""
    kronor = unscale_feature("price", scaled_price).cast("bigint")
    return F.concat(F.replace(F.format_number(kronor, 0), F.lit(","), F.lit(".")), F.lit(" SEK"))


def format_kronor(price) -> Column:
    """A price in kronor formatted like :func:`format_price`."""
    kronor = _col(price).cast("bigint")
    return F.concat(F.replace(F.format_number(kronor, 0), F.lit(","), F.lit(".")), F.lit(" SEK"))


def date_to_float(d) -> Column:
    """``year + month/12 + day/365`` with 1-based month and day."""
    d = _col(d)
    return F.year(d) + F.month(d) / F.lit(12.0) + F.dayofmonth(d) / F.lit(365.0)
