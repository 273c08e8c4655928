"""Fetched pages to records: headers, attribute pivots, sale histories and search results.

Pages are parsed once by :func:`valora.functions.html.parse_pages`; every
operator here is a Spark expression over the parsed element arrays, so no
operator shuffles except the "latest fetch per url" choice and the per-district
window of :func:`pages_until_stale`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.functions.html import Extract, Selector, parse_pages
from valora.functions.parsing import WHITESPACE_CLASS, first_digit_run, parse_amount, parse_date, split_address, strip_ws

# Element rules of the listing site's pages (tag and class names of its markup).
ADDRESS = Extract("addr", Selector("h1", "addr"))
FACTS = Extract("facts", Selector("h4", "facts"))
ATTRS_BLOCK = Extract("attrs", Selector("div", "attrs"))
ATTRIBUTE_PAIRS = Extract("kv", Selector("div", "kv"), within=Selector("div", "attrs"), fields=(
    ("k", Selector("div", "k"), "text"),
    ("v", Selector("div", "v"), "text"),
    ("link", Selector("a"), "href"),
))
EVENTS = Extract("ev", Selector("div", "ev"), within=Selector("div", "hist"), fields=(
    ("amt", Selector("span", "amt"), "text"),
    ("when", Selector("span", "when", exact=True), "text"),
    ("by", Selector("span", "when by"), "text"),
))
HITS = Extract("hits", Selector("a", "hit"))
RESULT_COUNT = Extract("count", Selector("div", "result-count"))
SOLD_ON = Extract("sold_on", Selector("span", "sold-on"))

LISTING_RULES = [ADDRESS, FACTS, ATTRS_BLOCK, ATTRIBUTE_PAIRS, EVENTS]
SEARCH_RULES = [HITS, RESULT_COUNT, SOLD_ON]

# Attribute names and the typed columns they fill.
PRICE_NAMES = ["Slutpris", "Sista bud"]
AMOUNT_NAMES = ["Utropspris", "Slutpris", "Sista bud", "Avgift", "Driftskostnad", "Kvadratmeterpris", "Prisutveckling"]
# Fixed header of a page's attribute record, with the output column of each name.
RECORD_HEADER = [("Utropspris", "utropspris"), ("Slutpris", "slutpris"), ("Prisutveckling", "prisutveckling"),
                 ("Avgift", "avgift"), ("Driftskostnad", "driftskostnad"), ("Våning", "vaning"),
                 ("Byggår", "byggar"), ("BRF", "brf"), ("Bostadstyp", "bostadstyp"), ("Energiklass", "energiklass")]

SEARCH_URL = "https://homes.example/salda?omrade="
RESULTS_PER_PAGE = 35


def successful(pages: DataFrame, kind: str | None = None) -> DataFrame:
    cond = (F.col("http_status") == 200) & F.col("html").isNotNull()
    if kind:
        cond = cond & (F.col("kind") == kind)
    return pages.where(cond)


def latest_fetch(parsed: DataFrame, key: str = "url") -> DataFrame:
    """The latest fetch per ``key`` (largest ``fetched_at``, then ``page_id``) of parsed pages.

    Call it after parsing: whole rows are shuffled, and parsed rows are small where
    page bodies are not. ``max_by`` keeps one row a key before the shuffle, so a url
    fetched very often costs no more than others.
    """
    latest = F.max_by(F.struct(*parsed.columns), F.struct("fetched_at", "page_id"))
    return parsed.groupBy(F.col(key).alias("_key")).agg(latest.alias("_row")).select("_row.*")


def latest_page_ids(fetches: DataFrame, key: str = "url") -> DataFrame:
    """``page_id`` of the latest fetch per ``key``, from narrow columns only."""
    latest = F.max_by("page_id", F.struct("fetched_at", "page_id"))
    return fetches.groupBy(F.col(key).alias("_key")).agg(latest.alias("page_id")).select("page_id")


def url_path(url: Column) -> Column:
    """The url without scheme and host."""
    return F.regexp_replace(url, "^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "")


def pairs(parsed: DataFrame) -> Column:
    """Attribute pairs as ``array<struct<name, value, link>>`` with trimmed texts."""
    return F.transform("kv", lambda p: F.struct(strip_ws(p["k"]).alias("name"), strip_ws(p["v"]).alias("value"),
                                                p["link"].alias("link")))


def _last_value(pairs_col: Column, names: list[str], field: str = "value") -> Column:
    hits = F.filter(pairs_col, lambda p: p["name"].isin(names))
    return F.try_element_at(hits, F.lit(-1))[field]


def _integer(c: Column) -> Column:
    return F.when(c.rlike("^[+-]?[0-9]+$"), c.try_cast("int"))


def header_columns(parsed: DataFrame) -> list[Column]:
    """Street, number, size, rooms and district from the page heading."""
    addr_text = strip_ws(F.try_element_at("addr", F.lit(1))["text"])
    street, number = split_address(addr_text)
    fact1 = F.try_element_at("facts", F.lit(1))["text"]
    fact2 = F.try_element_at("facts", F.lit(2))["text"]
    parts = F.split(fact1, ",")
    sqm_run = first_digit_run(F.try_element_at(parts, F.lit(1)))
    rooms_run = first_digit_run(F.try_element_at(parts, F.lit(2)))
    ok = (addr_text.isNotNull() & fact2.isNotNull() & fact1.contains(",") & fact2.contains(",")
          & sqm_run.isNotNull() & rooms_run.isNotNull())
    area = F.replace(F.regexp_extract(fact2, "(?s)^[^,]*,(.*)$", 1), F.lit(" "), F.lit(""))
    return [
        F.when(ok, street).alias("street_name"),
        F.when(ok, number).alias("number"),
        F.when(ok, sqm_run.cast("double")).alias("sqm"),
        F.when(ok, rooms_run.cast("double")).alias("rooms"),
        F.when(ok, area).alias("area"),
    ]


def decimal_facts(parsed: DataFrame) -> list[Column]:
    """Size and rooms of a page heading that has a decimal comma; null for headings without one, or if either is missing."""
    facts = F.try_element_at("facts", F.lit(1))["text"]

    def before(unit: str) -> Column:
        number = F.regexp_extract(facts, f"([0-9]+(?:[,.][0-9]+)?){WHITESPACE_CLASS}*{unit}", 1)
        return F.replace(number, F.lit(","), F.lit(".")).try_cast("double")
    both = facts.rlike("[0-9],[0-9]") & before("m²").isNotNull() & before("rum").isNotNull()
    return [F.when(both, before("m²")).alias("new_sqm"), F.when(both, before("rum")).alias("new_rooms")]


def attribute_columns(pairs_col: Column) -> dict[str, Column]:
    """Typed columns from the attribute pairs; the last occurrence of a name wins."""
    return {
        "asking_price": parse_amount(_last_value(pairs_col, ["Utropspris"])),
        "final_price": parse_amount(_last_value(pairs_col, PRICE_NAMES)),
        "price_change": parse_amount(_last_value(pairs_col, ["Prisutveckling"]), change=True),
        "monthly_fee": parse_amount(_last_value(pairs_col, ["Avgift"])),
        "monthly_cost": parse_amount(_last_value(pairs_col, ["Driftskostnad"])),
        "floor": _last_value(pairs_col, ["Våning"]),
        "year_built": _integer(_last_value(pairs_col, ["Byggår"])),
        "brf": _last_value(pairs_col, ["BRF"]),
        "brf_link": _last_value(pairs_col, ["BRF"], "link"),
    }


def parse_listing_pages(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return parse_pages(successful(pages, "listing"), LISTING_RULES, keep=keep or ["page_id"])


def with_attrs(parsed: DataFrame) -> DataFrame:
    """Pages that have an attribute block."""
    return parsed.where(F.size("attrs") > 0)


def listing_header(parsed: DataFrame) -> DataFrame:
    return parsed.select("page_id", *header_columns(parsed))


def attribute_pivot(parsed: DataFrame) -> DataFrame:
    p = with_attrs(parsed).withColumn("pairs", pairs(parsed))
    return p.select("page_id", *[c.alias(n) for n, c in attribute_columns(F.col("pairs")).items()])


def _empty_to_null(c: Column) -> Column:
    t = strip_ws(c)
    return F.when(t != "", t)


def history_events(parsed: DataFrame) -> DataFrame:
    """One row per sale event, with the event's price, date and agency."""
    p = with_attrs(parsed).withColumn("pairs", pairs(parsed))
    exploded = p.select("*", F.posexplode("ev").alias("event_idx", "e"))
    first = F.col("event_idx") == 0
    return exploded.select(
        "*",
        parse_amount(strip_ws(F.col("e.amt"))).alias("final_price"),
        _empty_to_null(F.col("e.when")).alias("sold_date"),
        _empty_to_null(F.col("e.by")).alias("agency"),
        F.when(first, parse_amount(_last_value(F.col("pairs"), ["Utropspris"]))).alias("asking_price"),
        F.when(first, parse_amount(_last_value(F.col("pairs"), ["Prisutveckling"]), change=True))
        .alias("price_change"),
    ).withColumn("event_idx", F.col("event_idx").cast("int"))


def listing_records(parsed: DataFrame) -> DataFrame:
    """Raw sale-event rows in the stored listing layout (header, attributes, events)."""
    events = history_events(parsed)
    attrs = attribute_columns(F.col("pairs"))
    page_attrs = [attrs[n].alias(n) for n in ("monthly_fee", "monthly_cost", "floor", "year_built", "brf",
                                              "brf_link")]
    path = url_path(F.col("url"))
    extra = [c for c in ("fetched_at",) if c in parsed.columns]
    return events.select(
        F.concat(F.col("event_idx").cast("string"), F.lit("-"), path).alias("link"),
        path.alias("path"), "event_idx", "page_id", *header_columns(events), "asking_price", "price_change",
        *page_attrs, "final_price", "sold_date", "agency", *extra,
    )


def amount_pairs(parsed: DataFrame) -> DataFrame:
    """One row per attribute pair holding an amount, with the parsed number."""
    p = with_attrs(parsed).select("page_id", F.posexplode(pairs(parsed)).alias("pos", "p"))
    name, value = F.col("p.name"), F.col("p.value")
    amount = F.when(name == "Prisutveckling", parse_amount(value, change=True)).otherwise(parse_amount(value))
    return p.where(name.isin(AMOUNT_NAMES)).select("page_id", F.col("pos").cast("int").alias("pos"),
                                                   name.alias("name"), value.alias("value"), amount.alias("amount"))


def attribute_record(pairs_col: Column) -> Column:
    """The page's attributes as a map, the last value winning for a repeated name.

    ``pairs_col`` must be a column reference (see :func:`pairs`): it is read
    inside a per-name lambda.
    """
    named = F.filter(pairs_col, lambda p: p["name"].isNotNull())
    return F.map_from_entries(F.transform(
        F.array_distinct(F.transform(named, lambda p: p["name"])),
        lambda n: F.struct(n.alias("key"), F.try_element_at(
            F.filter(pairs_col, lambda p: p["name"] == n), F.lit(-1))["value"].alias("value"))))


def conform_schema(parsed: DataFrame, header: list[tuple[str, str]] | None = None) -> DataFrame:
    header = header or RECORD_HEADER
    rec = with_attrs(parsed).withColumn("pairs", pairs(parsed)) \
        .select("page_id", attribute_record(F.col("pairs")).alias("rec"))
    return rec.select("page_id", *[F.try_element_at("rec", F.lit(name)).alias(col) for name, col in header])


def schema_drift(parsed: DataFrame, header: list[tuple[str, str]] | None = None) -> DataFrame:
    names = [n for n, _ in (header or RECORD_HEADER)]
    rec = with_attrs(parsed).withColumn("pairs", pairs(parsed)) \
        .select("page_id", F.map_keys(attribute_record(F.col("pairs"))).alias("keys"))
    extra = rec.select("page_id", F.explode(F.array_except("keys", F.array(*[F.lit(n) for n in names])))
                       .alias("name"))
    return extra.groupBy("name").agg(F.count(F.lit(1)).alias("pages"))


def search_hits(parsed: DataFrame) -> Column:
    """The ``href`` of each matching anchor that has one, in document order."""
    return F.transform(F.filter("hits", lambda h: h["href"].isNotNull()), lambda h: h["href"])


def sale_dates(parsed: DataFrame) -> Column:
    return F.transform("sold_on", lambda s: parse_date(strip_ws(s["text"])))


def page_plan(search: DataFrame) -> DataFrame:
    """Per district, the result pages to fetch from the reported result count."""
    text = F.replace(F.try_element_at("count", F.lit(1))["text"], F.lit(" "), F.lit(""))
    count = F.regexp_extract(text, "^[0-9]+", 0)
    counted = search.select("district", F.when(count != "", count.try_cast("long")).alias("n")) \
        .where(F.col("n").isNotNull())
    pages = counted.select("district", F.explode(F.sequence(F.lit(1).cast("long"),
                                                            F.floor(F.col("n") / RESULTS_PER_PAGE) + 1))
                           .alias("page_no"))
    return pages.select("district", F.col("page_no").cast("int").alias("page_no"),
                        F.concat(F.lit(SEARCH_URL), F.replace(F.col("district"), F.lit(" "), F.lit("+")),
                                 F.lit("&page="), F.col("page_no").cast("string")).alias("url"))


def pages_until_stale(search: DataFrame, watermark: Column, dates: Column | None = None) -> DataFrame:
    """Per district, pages in order while every page so far has a sale on or after the watermark.

    The first stale page of each district is a ``min_by`` aggregate (one row per
    district, partial before the shuffle); pages before it are kept. No window
    gathers a whole district in one task.
    """
    dates = sale_dates(search) if dates is None else dates
    fresh = F.coalesce(F.exists(dates, lambda d: d >= watermark), F.lit(False))
    flagged = search.withColumn("_fresh", fresh)
    first_stale = flagged.where(~F.col("_fresh")).groupBy("district").agg(
        F.min(F.struct("page_no", "page_id")).alias("_stop"))
    joined = flagged.join(first_stale, "district", "left")
    before = F.col("_stop").isNull() | (F.struct("page_no", "page_id") < F.col("_stop"))
    return joined.where(before & F.col("_fresh")).drop("_fresh", "_stop")
