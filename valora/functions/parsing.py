"""Column expressions that parse scraped text into typed values.

All functions map ``Column -> Column`` and run inside the JVM (no Python UDF),
so they stay within whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: ASCII white space, the
# separators 0x1C-0x1F, NEL, no-break space and the Unicode space characters.
WHITESPACE_CLASS = "[\\s\\x1c-\\x1f\\u0085\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"

# A signed decimal number, such as -20000, +3.5 or .5.
SIGNED_DECIMAL = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Units that may trail an amount: kronor, kronor per month, kronor per square metre, square metres.
AMOUNT_UNITS = "(kr/mån|kr/m²|kr|m²)$"

# Characters deleted from street names: hyphen, zero-width space, no-break space,
# non-breaking hyphen, soft hyphen and zero-width non-joiner.
STREET_DELETE_CHARS = "-\u200b\u00a0\u2011\u00ad\u200c"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Python ``str.strip()``)."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def to_decimal(c) -> Column:
    """Read a signed decimal number; anything else gives null."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DECIMAL), c.cast("double"))


def parse_amount(c, change: bool = False) -> Column:
    """Parse an amount text such as ``3 450 000 kr`` or ``2 950 kr/mån``.

    All white space (also no-break space) and a trailing unit are removed and the
    rest read as a signed decimal. With ``change=True`` the text is first cut at
    ``(`` and ``±`` removed, so ``-20 000 kr (-0.8 %)`` gives -20000 and
    ``±0 kr (+/-0 %)`` gives 0.
    """
    c = _col(c)
    if change:
        c = F.replace(F.substring_index(c, "(", 1), F.lit("±"), F.lit(""))
    squeezed = F.regexp_replace(c, f"{WHITESPACE_CLASS}+", "")
    return to_decimal(F.regexp_replace(squeezed, AMOUNT_UNITS, ""))


def first_digit_run(c) -> Column:
    """The first run of ASCII digits as text, or null when there is none."""
    run = F.regexp_extract(_col(c), "[0-9]+", 0)
    return F.when(run != "", run)


def split_address(c) -> tuple[Column, Column]:
    """Split an address into (street text, house number).

    The number is the first digit run. The street is the address with every
    occurrence of that run, every ``-`` and every space removed; a letter suffix
    stays on the street.
    """
    c = _col(c)
    run = first_digit_run(c)
    without_run = F.when(run.isNull(), c).otherwise(F.replace(c, run, F.lit("")))
    street = F.translate(without_run, "- ", "")
    return street, run.try_cast("int")


def normalize_street(c) -> Column:
    """Delete hyphens and invisible or no-break characters; no trimming."""
    return F.translate(_col(c), STREET_DELETE_CHARS, "")


def request_street_key(c) -> Column:
    """Street text of a typed request reduced to the form used for lookups.

    Removes all white space (also no-break), hyphens and the invisible characters
    deleted by :func:`normalize_street`.
    """
    return F.regexp_replace(normalize_street(c), f"{WHITESPACE_CLASS}+", "")


def parse_floor(c) -> Column:
    """Floor text to a number: ``BV`` 0, ``3 tr`` 3, ``2½ tr`` 2.5, junk null."""
    c = _col(c)
    body = strip_ws(F.replace(F.replace(c, F.lit("tr"), F.lit("")), F.lit("½"), F.lit(".5")))
    return F.when(c == "BV", F.lit(0.0)).otherwise(to_decimal(body))


def parse_date(c) -> Column:
    """Read ``yyyy-MM-dd`` text as a date; empty or unparsable text gives null."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
