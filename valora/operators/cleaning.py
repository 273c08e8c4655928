"""Row rules for raw listing rows and typed requests.

Every rule is a projection or filter on the row itself, so the whole cleaning
chain plans as a single stage with no exchange. A null never breaks a rule:
rules are wrapped in ``coalesce(rule, false)`` because SQL's three-valued logic
would otherwise silently drop rows with a missing value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from valora.functions.parsing import normalize_street, parse_date, parse_floor

# Header text a scraper shard repeats at the top of each file.
HEADER_LINK = "link"

# Columns kept after select_rename_cast, in output order.
CLEAN_COLUMNS = ["link", "area", "street_name", "number", "sqm", "rooms", "price", "sold_date",
                 "monthly_fee", "monthly_cost", "floor", "year_built", "brf", "agency"]

# Default values for missing listing fields.
LISTING_DEFAULTS = {"monthly_fee": 0.0, "monthly_cost": 0.0, "number": 1, "brf": "NoBRF", "agency": "NoAgency"}

# Columns whose nulls are counted by the null rule (key and coordinates never are).
NULL_COUNTED = ["area", "street_name", "sqm", "rooms", "price", "sold_date", "floor", "year_built"]
REQUIRED = ["floor", "year_built"]

MISSING_STREET = "Adresssaknas"
MAX_NUMBER = 300
MAX_FLOOR = 36.0
MIN_YEAR_BUILT = 1850
MIN_SOLD_DATE = "2012-01-01"


def is_header(link_col="link") -> Column:
    return F.col(link_col) == HEADER_LINK


def breaks(rule: Column) -> Column:
    """True only when the rule is definitely broken (null passes)."""
    return F.coalesce(rule, F.lit(False))


def select_rename_cast(df: DataFrame) -> DataFrame:
    """Drop unused raw columns, rename ``final_price`` to ``price`` and parse ``sold_date``."""
    return df.select(
        "link", "area", "street_name", "number", "sqm", "rooms",
        F.col("final_price").alias("price"),
        parse_date("sold_date").alias("sold_date"),
        "monthly_fee", "monthly_cost", "floor", "year_built", "brf", "agency",
    )


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Constant per column for missing values (fees 0, number 1, no association, no agency)."""
    return df.fillna(defaults or LISTING_DEFAULTS)


def null_count(columns: list[str]) -> Column:
    return sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))


def too_many_nulls(counted: list[str] | None = None, required: list[str] | None = None,
                   threshold: int = 2) -> Column:
    counted = counted or NULL_COUNTED
    required = required if required is not None else REQUIRED
    rule = null_count(counted) >= threshold
    for c in required:
        rule = rule | F.col(c).isNull()
    return rule


def drop_nulls(df: DataFrame, counted: list[str] | None = None, required: list[str] | None = None,
               threshold: int = 2) -> DataFrame:
    """Drop rows with ``threshold`` or more nulls among ``counted``, or a null in ``required``."""
    return df.where(~too_many_nulls(counted, required, threshold))


def listing_rule_columns(floor_value: Column | None = None) -> dict[str, Column]:
    """The validity rules of a listing row, each true when broken."""
    floor_value = parse_floor("floor") if floor_value is None else floor_value
    return {
        "street_missing": F.col("street_name") == MISSING_STREET,
        "number_high": F.col("number") > MAX_NUMBER,
        "floor_high": floor_value > MAX_FLOOR,
        "built_early": F.col("year_built") < MIN_YEAR_BUILT,
        "sold_early": F.col("sold_date") < F.lit(MIN_SOLD_DATE).cast("date"),
    }


def reject_rules(df: DataFrame) -> DataFrame:
    """Drop rows breaking a validity rule; null or unparsable values pass every rule."""
    broken = F.lit(False)
    for rule in listing_rule_columns().values():
        broken = broken | breaks(rule)
    return df.where(~broken)


@dataclass
class CleaningRun:
    """Result of :func:`clean_listings`: the clean rows and the per-rule removal counts.

    ``removed`` is filled once an action has run over ``rows``.
    """

    rows: DataFrame
    observation: Observation

    @property
    def removed(self) -> dict[str, int]:
        return {k: int(v) for k, v in self.observation.get.items()}


# Rules of the cleaning run, in the order they are applied.
CLEANING_RULES = ["street_missing", "number_high", "too_many_nulls", "floor_unparsable",
                  "floor_high", "built_early", "sold_early"]


def _flag_reasons(raw: DataFrame, keep: list[str]) -> DataFrame:
    """Renamed, filled rows with ``_floor_value`` and ``_reason``: the first cleaning rule broken."""
    base = raw.select(
        "link", "area", "street_name", "number", "sqm", "rooms",
        F.col("final_price").alias("price"),
        parse_date("sold_date").alias("sold_date"),
        "monthly_fee", "monthly_cost", "floor", "year_built", "brf", "agency",
        parse_floor("floor").alias("_floor_value"),
        *keep,
    )
    filled = fill_defaults(base)
    floor_value = F.col("_floor_value")
    rules = listing_rule_columns(floor_value)
    reason = F.coalesce(
        F.when(breaks(rules["street_missing"]), F.lit("street_missing")),
        F.when(breaks(rules["number_high"]), F.lit("number_high")),
        F.when(too_many_nulls(), F.lit("too_many_nulls")),
        F.when(floor_value.isNull(), F.lit("floor_unparsable")),
        F.when(breaks(rules["floor_high"]), F.lit("floor_high")),
        F.when(breaks(rules["built_early"]), F.lit("built_early")),
        F.when(breaks(rules["sold_early"]), F.lit("sold_early")),
    )
    return filled.withColumn("_reason", reason)


def removal_reasons(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every raw row's link with the first cleaning rule it breaks (``reason`` null when it is kept)."""
    keep = keep or []
    return _flag_reasons(raw, keep).select("link", F.col("_reason").alias("reason"), *keep)


def clean_listings(raw: DataFrame, keep: list[str] | None = None, observe: bool = True) -> CleaningRun:
    """Clean raw sale rows into valid, typed listing records.

    Rule order: street ``Adresssaknas``; rename and cast; fill defaults; number
    above 300; null count (after filling, without key or coordinates); required
    floor and build year; floor text that does not parse; floor above 36, build
    year before 1850, sale before 2012 (nulls pass); then the street name is
    normalized. Each rule removes only the offending row. The reason of every
    removed row is counted through an observation, so counting costs no extra
    pass over the data. ``keep`` lists extra raw columns carried through.
    """
    keep = keep or []
    flagged = _flag_reasons(raw, keep)
    observation = Observation("cleaning")
    if observe:
        flagged = flagged.observe(
            observation,
            F.count(F.lit(1)).alias("rows_in"),
            *[F.count_if(F.col("_reason") == r).alias(r) for r in CLEANING_RULES],
        )
    out = flagged.where(F.col("_reason").isNull()).select(
        "link", "area", normalize_street("street_name").alias("street_name"), "number", "sqm", "rooms",
        "price", "sold_date", "monthly_fee", "monthly_cost", F.col("_floor_value").alias("floor"), "year_built",
        "brf", "agency", *keep,
    )
    return CleaningRun(out, observation)


# Allowed inclusive ranges of a valuation request, with the names used in messages.
REQUEST_CHECKS = [
    ("number", "Street number", 0, 300),
    ("sqm", "Size of the apartment in square meters", 10, 800),
    ("rooms", "Number of rooms", 1, 20),
    ("monthly_fee", "Monthly fee", 0, 60000),
    ("monthly_cost", "Monthly operating cost", 0, 20000),
    ("floor", "Floor", -3, 35),
    ("year_built", "Year built", 1850, 2023),
]


def validation_error(street_col: str = "street_name") -> Column:
    """First failing message of a request, or null when it is valid."""
    street = F.col(street_col)
    checks = [
        F.when(street.isNull() | (street == ""), F.lit("Street name is empty")),
        F.when(street.rlike("[0-9]"), F.lit("Only letters are allowed in street name")),
    ]
    for column, name, lo, hi in REQUEST_CHECKS:
        c = F.col(column)
        checks.append(
            F.when(c.isNull(), F.lit(f"{name} is missing"))
            .when(c < lo, F.lit(f"{name} is too low"))
            .when(c > hi, F.lit(f"{name} is too high"))
        )
    return F.coalesce(*checks)


def validate_rows(df: DataFrame) -> DataFrame:
    """One row per request with its first validation error (null when valid)."""
    return df.select("request_id", validation_error().alias("error"))


# Dictionary codes of passenger sex and embarkation port.
SEX_CODES = {"male": 0, "female": 1}
PORT_CODES = {"S": 0, "C": 1, "Q": 2}


def encode(c, codes: dict, strict: bool = False, what: str = "value") -> Column:
    """Dictionary-encode a column. Unknown values give null, or fail in strict mode."""
    c = F.col(c) if isinstance(c, str) else c
    lookup = F.create_map(*[F.lit(x) for kv in codes.items() for x in kv])
    code = F.try_element_at(lookup, c)
    if strict:
        return F.when(code.isNotNull(), code).otherwise(
            F.raise_error(F.concat(F.lit(f"unknown {what}: "), F.coalesce(c.cast("string"), F.lit("null")))))
    return code


def decode(c, codes: dict) -> Column:
    """Turn codes back into their text."""
    inverse = {v: k for k, v in codes.items()}
    lookup = F.create_map(*[F.lit(x) for kv in inverse.items() for x in kv])
    c = F.col(c) if isinstance(c, str) else c
    return F.try_element_at(lookup, c)


def map_categories(df: DataFrame, strict: bool = False) -> DataFrame:
    """Encode sex (male 0, female 1) and port (S 0, C 1, Q 2)."""
    return df.select(
        "passenger_id",
        encode("sex", SEX_CODES, strict, "sex").cast("int").alias("sex_code"),
        encode("embarked", PORT_CODES, strict, "port").cast("int").alias("embarked_code"),
    )


def unknown_categories(df: DataFrame) -> DataFrame:
    """Number of rows per column whose text has no code (nulls are not unknown)."""
    def unknown(column, codes):
        return F.struct(F.lit(column).alias("column"),
                        F.count_if(F.col(column).isNotNull() & ~F.col(column).isin(*codes)).alias("rows"))
    return df.agg(F.array(unknown("sex", SEX_CODES), unknown("embarked", PORT_CODES)).alias("u")).select(F.inline("u"))
