"""Numeric expressions for parsing counts from strings in pages and files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract,
    rpad,
    split,
    translate,
    when,
)

# Capture groups: sign, integer part, fractional part, exponent.
_DECIMAL_PATTERN = (
    r"\A *+([+-]?)(?=\.?[0-9])([0-9]*+)(?:\.([0-9]*+))?(?:[eE]([+-]?[0-9]++))? *+\z"
)
_SMALL_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
_BIGINT_DIGITS = 19

# Wide enough to sum counts without overflow.
WIDE_DECIMAL_TYPE = "decimal(38, 0)"

# A number with optional thousands separators, followed by "follower" in French or English.
_FOLLOWER_COUNT_PATTERN = (
    r"([0-9](?:[0-9 ,]*[0-9])?)\p{IsWhite_Space}*(?:abonné|follower)"
)
_NO_BREAK_SPACES = "\N{NARROW NO-BREAK SPACE}\N{NO-BREAK SPACE}"


def is_decimal(value: Column) -> Column:
    """Return whether a string is a decimal number.

    A sign, fraction, exponent and surrounding spaces are allowed.
    """
    return value.rlike(_DECIMAL_PATTERN)


def to_count(value: Column) -> Column:
    """Parse a decimal string, truncating toward zero. Return 0 on null, overflow or invalid input.

    The decimal point is shifted with string operations because casting through ``double`` would
    lose precision on large counts and accept values such as ``5d``.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(value, _DECIMAL_PATTERN, i) for i in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    num_digits = length(digits) - length(fraction) + shift
    truncated = concat(sign, rpad(digits, num_digits.cast("int"), "0"))
    integer_str = when(value.rlike(_SMALL_INTEGER_PATTERN), value).when(
        num_digits.between(1, _BIGINT_DIGITS), truncated
    )
    return zero_if_null(integer_str.try_cast("bigint"))


def zero_if_null(count: Column) -> Column:
    """Replace a null count with 0."""
    return coalesce(count, lit(0))


def clamp_to_bigint(total: Column) -> Column:
    """Cast a wide decimal total to ``bigint``, clamping to the type's bounds on overflow."""
    bound = when(total > 0, 2**63 - 1).when(total < 0, -(2**63))
    return coalesce(total.try_cast("bigint"), bound)


def follower_count(caption: Column) -> Column:
    """The count in a caption such as ``1,234 followers``; null if it states none."""
    count_str = regexp_extract(
        translate(caption, _NO_BREAK_SPACES, ""), _FOLLOWER_COUNT_PATTERN, 1
    )
    return translate(count_str, " ,", "").try_cast("bigint")


def power_of_ten_below(value: Column) -> Column:
    """Round an integer down to a power of ten, returning 0 for values below 1."""
    power = rpad(lit("1"), length(value.cast("string")), "0")
    return when(value >= 1, power.cast("bigint")).otherwise(0)


def array_literal(values: Iterable[float], element_type: str = "double") -> Column:
    """Build a constant array from a single string to avoid a slow JVM call per element."""
    serialized = ",".join(map(str, values))
    return (split(lit(serialized), ",") if serialized else array()).cast(
        f"array<{element_type}>"
    )
