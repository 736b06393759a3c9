import math
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from orderloom.functions.money import (
    line_revenue,
    round_money,
    net_revenue,
    rounded_divide,
)
from orderloom.sources.tables import literal_table
from tests.builders import line, collect_tuples


def test_line_revenue_subtracts_returns_and_treats_nulls_as_zero(shop):
    cases = {
        (2, 100, 10): 180,
        (-1, 100, 10): -90,
        (2, 100, None): 200,
        (0, 1000, 10): 0,
        (None, 5, 0): 0,
    }
    items_df = shop(
        order_items=[line("O1", "P1", *measures) for measures in cases]
    ).order_items
    assert collect_tuples(items_df.select(line_revenue())) == [
        (revenue,) for revenue in cases.values()
    ]


def test_sums_are_exact_at_data_type_limits(shop):
    measures = [(2**31 - 1, "9999999999.99", "0.01")] * 3 + [(1, "0.01", "99.99")]
    expected = sum(
        units * Fraction(price) * (1 - Fraction(discount) / 100)
        for units, price, discount in measures
    )
    items_df = shop(
        order_items=[line("O1", "P1", *values) for values in measures]
    ).order_items
    assert collect_tuples(items_df.agg(net_revenue(), F.sum(line_revenue()))) == [
        (expected, expected)
    ]


def test_money_rounds_half_away_from_zero(spark):
    amounts_df = literal_table(
        spark,
        [(Decimal(text),) for text in ("1.005", "-1.005", "1.004999")],
        "x decimal(28, 6)",
    )
    assert collect_tuples(amounts_df.select(round_money("x"))) == [
        (1.01,),
        (-1.01,),
        (1.0,),
    ]


def test_rounded_divide_avoids_double_rounding(spark):
    def reference_divide(dividend, divisor):
        ratio = Fraction(dividend) / Fraction(divisor)
        return math.copysign(math.floor(abs(ratio) * 100 + Fraction(1, 2)), ratio) / 100

    rng = random.Random(0)
    pairs = [
        ("1", "8"),
        ("-1", "8"),
        ("1249999999.999999", "10000000000"),
        ("1", "0"),
        ("0", "-3"),
    ]
    pairs += [
        (f"{rng.uniform(-1e9, 1e9):.6f}", f"{rng.uniform(-1e4, 1e4):.6f}")
        for _ in range(300)
    ]
    rows = [(Decimal(a), Decimal(b)) for a, b in pairs]
    df = literal_table(spark, rows, "a decimal(38, 6), b decimal(38, 6)")
    assert collect_tuples(df.select(rounded_divide(F.col("a"), F.col("b")))) == [
        (reference_divide(a, b) if b else None,) for a, b in rows
    ]
