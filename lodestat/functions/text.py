"""White-space trimming, header normalisation and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts: ASCII controls tab to
# carriage return, the four information separators, space, next line,
# no-break space, ogham space mark, the en quad to hair space block, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WHITESPACE_CHARS = tuple(WHITESPACE)

# A plain decimal number: optional sign, digits with an optional fraction (or
# a fraction alone) and an optional exponent.  NaN and Infinity are not
# numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Texts that mean "no value" in the series files.
MISSING_MARKERS = ("", "NA", "-")


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (any of WHITESPACE); null
    stays null and inner text is untouched.

    Padding is almost always plain spaces, which Spark's ``trim`` removes
    cheaply; the trim over the whole character set (several times slower
    per value) runs only when an end character is still white space."""
    c = F.col(col) if isinstance(col, str) else col
    spaced = F.trim(c)
    at_edge = (F.substring(spaced, 1, 1).isin(*_WHITESPACE_CHARS)
               | F.substring(spaced, -1, 1).isin(*_WHITESPACE_CHARS))
    return F.when(at_edge, F.btrim(spaced, F.lit(WHITESPACE))).otherwise(spaced)


def is_decimal(text: Column) -> Column:
    """True when ``text`` (already trimmed) is a plain decimal number."""
    return text.rlike(DECIMAL_PATTERN)


def parse_decimal(col: Column | str) -> Column:
    """Read a text cell as a double: trimmed, then null unless it is a plain
    decimal number (so empty, NA, '-', junk, NaN and null all become null)."""
    text = trim_ws(col)
    return F.when(is_decimal(text), text.try_cast("double"))


def is_missing_marker(col: Column | str) -> Column:
    """True when the trimmed text is one of the missing-value markers."""
    return trim_ws(col).isin(*MISSING_MARKERS)


def normalize_name(name: str) -> str:
    """Column-name normalisation: trim, lowercase, inner spaces to '_'."""
    return name.strip().lower().replace(" ", "_")


def normalized_name(col: Column | str) -> Column:
    """The same for names that are data, such as the keys of records."""
    return F.replace(F.lower(trim_ws(col)), F.lit(" "), F.lit("_"))


def to_bigint_truncated(col: Column | str) -> Column:
    """Number (or numeric text) to BIGINT, truncating toward zero.  Whole
    numbers convert exactly; others go through DOUBLE, so 12.9999999 is 12."""
    text = trim_ws((F.col(col) if isinstance(col, str) else col).cast("string"))
    whole = F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("bigint"))
    return F.coalesce(whole, F.when(is_decimal(text), text.try_cast("double").try_cast("bigint")))


def to_int_year(col: Column | str) -> Column:
    """A year given as a number or as text ('2013', ' 2013', 2013.0)."""
    c = F.col(col) if isinstance(col, str) else col
    return trim_ws(c.cast("string")).try_cast("decimal(38,6)").try_cast("int")
