from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from orderloom.functions.numerals import (
    exceeds,
    is_negative,
    is_zero,
    to_decimal,
    to_integer,
)
from orderloom.model import PRICE
from tests.builders import evaluate

MAGNITUDES = (
    "0 0.0 .0 0e9 2 2. 2.0 2.7 .5 0.005 0.0049999999999999999999 1.005 1e2 1E+2 12e-1 5e-3 1e-400 1e400 0007 100 "
    "100.000000000000000000001 99.999999999999999999999 2.99999999999999999999 2147483647 2147483648 2147483648.5 "
    "9999999999.994 9999999999.995 0.1234567890123456789012345678901234567890123456789"
)
NUMERALS = [
    f"{sign}{digits}" for digits in MAGNITUDES.split() for sign in ("", "-", " +")
] + ["3 "]
INVALID_NUMERALS = [
    None,
    "",
    " ",
    "x",
    "NaN",
    "inf",
    "1,5",
    "10%",
    "1 2",
    "1e",
    "-",
    ".",
    "--1",
    "\t1",
    "1\n",
    "1d",
    "٣",
]


def assert_parses_numerals(spark, column_fn, reference_fn, unreadable=None):
    expected = {text: reference_fn(Decimal(text)) for text in NUMERALS} | dict.fromkeys(
        INVALID_NUMERALS, unreadable
    )
    assert evaluate(spark, column_fn, expected) == expected


def test_decimals_round_half_away_from_zero_and_overflow_to_null(spark):
    def round_to_cents(number):
        return (
            number.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(number) < Decimal("9999999999.995")
            else None
        )

    assert_parses_numerals(spark, lambda text: to_decimal(text, PRICE), round_to_cents)


def test_integers_truncate_toward_zero_and_overflow_to_null(spark):
    assert_parses_numerals(
        spark,
        to_integer,
        lambda number: int(number) if -(2**31) <= int(number) < 2**31 else None,
    )


def test_comparisons_are_exact_beyond_double_precision(spark):
    def build_flags(text):
        return F.array(
            *[
                flag.eqNullSafe(True)
                for flag in (is_negative(text), is_zero(text), exceeds(text, 100))
            ]
        )

    assert_parses_numerals(
        spark,
        build_flags,
        lambda number: [number < 0, number == 0, number > 100],
        unreadable=[False] * 3,
    )
