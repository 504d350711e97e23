"""String trimming, formatting and numeric parsing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    ltrim,
    map_from_arrays,
    nullif,
    regexp_extract,
    replace,
    rpad,
    struct,
    substring,
    try_element_at,
    when,
    zeroifnull,
)

from tidemark.functions.binding import let

# The Unicode White_Space characters and the separators U+001C to U+001F. Spark's trim removes spaces only.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))?\z"
_AMOUNT = r"\A-?[0-9]{1,18}(\.[0-9]{1,2})?\z"
_BIGINT_DIGITS = 19


def _starts_with_visible_char(text: Column) -> Column:
    """Fast-path check that lets most strings skip trimming, which costs four times as much as a scan."""
    return text.between("!", "~")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    is_trimmed = _starts_with_visible_char(text) & _starts_with_visible_char(
        substring(text, -1, 1)
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or whitespace-only."""
    return text.isNull() | (
        ~_starts_with_visible_char(text) & (ltrim(text, lit(WHITE_SPACE)) == "")
    )


def strip_to_null(text: Column) -> Column:
    """Trim a string, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def map_lookup(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in a small static mapping, returning null if the key is missing."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), text
    )


def to_display_string(value: Column) -> Column:
    """Format a value for use in a message, rendering null as ``None``."""
    return coalesce(value.cast("string"), lit("None"))


def escape_html(text: Column) -> Column:
    """Escape a string for use in HTML element content or a quoted attribute."""
    for char, entity in HTML_ESCAPES.items():
        text = replace(text, lit(char), lit(entity))
    return text


def parse_integer(text: Column) -> Column:
    """Parse optionally signed decimal digits as a bigint. Return null on other input or 64-bit overflow."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """Parse an amount with up to 18 integer and 2 fractional digits as an exact decimal. Return null otherwise."""
    return when(text.rlike(_AMOUNT), text.try_cast("decimal(20,2)"))


def truncate_to_integer(text: Column) -> Column:
    """Truncate a numeric string such as ``12.7`` or ``1e3`` toward zero. Return null if invalid or beyond 64 bits.

    The decimal point is shifted with string operations, because a double loses precision for IDs above 2^53
    and a decimal cast would round a long fraction of nines up to the next integer.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _DECIMAL, group) for group in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    shift = zeroifnull(exponent.try_cast("double")) - length(fraction)

    def shift_and_truncate(number: Column) -> Column:
        width = length(number["digits"]) + number["shift"]
        integer_str = concat(
            sign, rpad(number["digits"], width.try_cast("int"), lit("0"))
        )
        is_zero = (number["digits"] == "") | (width <= 0)
        return when(is_zero, 0).when(
            width <= _BIGINT_DIGITS, integer_str.try_cast("bigint")
        )

    truncated = let(
        struct(digits.alias("digits"), shift.alias("shift")), shift_and_truncate
    )
    return coalesce(parse_integer(text), when(text.rlike(_DECIMAL), truncated))
