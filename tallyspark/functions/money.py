"""Money and number text: parsing and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.schema import MONEY

# White space around a number, as Python's str.isspace reads it: Unicode
# White_Space plus the separators U+001C-U+001F.
SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
# A decimal number: optional surrounding white space, optional sign, digits
# with an optional fraction (or a fraction alone), optional exponent.
NUMBER_PATTERN = rf"^{SPACE}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?{SPACE}*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white(c) -> Column:
    return F.regexp_replace(_col(c), rf"^{SPACE}+|{SPACE}+$", "")


def is_number_text(c) -> Column:
    """True when the text is a plain decimal number (NULL stays NULL)."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_number(c, dtype=MONEY) -> Column:
    """Number text to a decimal, rounded half away from zero to the type's scale.

    NULL when the text is not a decimal number or does not fit the type.
    """
    c = _col(c)
    plain = c.rlike(r"^-?[0-9]+(\.[0-9]+)?\z")  # most are, and need no closer look
    return F.when(plain, c.try_cast(dtype)).when(is_number_text(c), strip_white(c).try_cast(dtype))


def parse_money(c) -> Column:
    """'$1,234.50' -> 1234.50: delete every '$' and ',', then parse as a number."""
    return parse_number(F.translate(_col(c), "$,", ""), MONEY)


def format_money(c) -> Column:
    """1234.5 -> '$1,234.50'; a negative amount reads '$-1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(_col(c), 2))


def parse_whole_number(c) -> Column:
    """Whole-number text to BIGINT: '10', ' 10', '10.0' and '1e3' parse; '10.5' is NULL.

    Whether a number is whole is read from its digits, however many it has.
    """
    text = strip_white(c)
    plain = _col(c).rlike("^[0-9]{1,18}$")  # most are, and need no closer look
    digits = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    fraction = F.rtrim(F.regexp_extract(text, r"\.([0-9]*)", 1), F.lit("0"))
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    significant = F.rtrim(digits, F.lit("0"))
    # The power of ten of the last digit that isn't 0.
    last = F.when(fraction != "", -F.length(fraction)).otherwise(F.length(digits) - F.length(significant)) + exponent
    zero = (fraction == "") & (significant == "")
    return F.when(plain, _col(c).try_cast("bigint")).when(zero | (last >= 0), parse_number(c, "decimal(38,0)").try_cast("bigint"))
