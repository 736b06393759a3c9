"""Exact parsing of numbers from untrusted text.

A numeric string consists of ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
Anything else, such as ``NaN``, ``1,5`` or ``10%``, is invalid and parses to null. Doubles are used only to estimate
magnitude; where double precision is insufficient, the digits are compared directly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_ZERO_PATTERN = r"\A *+[+-]?(?:0++\.?+0*+|\.0++)(?:[eE][+-]?\d++)? *+\z"

# Fast path: nearly all values match these patterns and can be parsed with a plain cast.
_SHORT_INTEGER_PATTERN = r"\A-?\d{1,9}\z"
_SHORT_DECIMAL_PATTERN = r"\A-?\d{1,9}(?:\.\d{1,9})?\z"


def _parse_double(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def _significant_digits(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))


def to_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal, rounding half away from zero to the type's scale. Return null on overflow."""
    magnitude = F.abs(_parse_double(text))
    return (
        F.when(text.rlike(_SHORT_DECIMAL_PATTERN), text.try_cast(data_type))
        .when(magnitude < 10.0 ** -(data_type.scale + 1), F.lit(0).cast(data_type))
        .when(magnitude < 10.0**data_type.precision, text.try_cast(data_type))
    )


def to_integer(text: Column) -> Column:
    """Parse a 32-bit integer, truncating toward zero. Return null on overflow."""
    double_value = _parse_double(text)
    integer_part = double_value.try_cast("long")
    # 2.99999999999999999 rounds to 3.0 as a double, which is detectable because its digits do not start with 3.
    is_rounded_up = ~_significant_digits(text).startswith(
        _significant_digits(integer_part.cast("string"))
    )
    truncated = F.when(
        is_rounded_up, integer_part - F.signum(double_value).cast("long")
    ).otherwise(integer_part)
    return F.when(text.rlike(_SHORT_INTEGER_PATTERN), text.try_cast("int")).otherwise(
        truncated.try_cast("int")
    )


def is_zero(text: Column) -> Column:
    """Return whether the numeric string is exactly 0. ``1e-400`` does not count as zero."""
    return text.rlike(_ZERO_PATTERN)


def is_negative(text: Column) -> Column:
    """Return whether the numeric string is less than 0. ``-0`` does not count as negative."""
    return F.ltrim(text).startswith("-") & text.rlike(_NUMBER_PATTERN) & ~is_zero(text)


def exceeds(text: Column, limit: int) -> Column:
    """Return whether the numeric string exceeds a positive integer limit, even by less than double precision."""
    double_value = text.try_cast("double")
    digits = _significant_digits(text)
    limit_digits = str(limit).rstrip("0")
    rounds_down_to_limit = (
        (double_value == limit)
        & digits.startswith(limit_digits)
        & (digits != limit_digits)
    )
    return ((double_value > limit) | rounds_down_to_limit) & text.rlike(_NUMBER_PATTERN)
