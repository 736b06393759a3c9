"""Exact monetary arithmetic. Sums use decimals, so they do not depend on partitioning; only output is rounded."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(28, 6)

_ONE_PERCENT = Decimal("0.01")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0. The literal is cast to byte to avoid widening a decimal's precision."""
    return F.coalesce(value, F.lit(0).cast("byte"))


def _line_revenue_x100() -> Column:
    return coalesce_zero("quantity") * (
        coalesce_zero("unit_price") * (100 - coalesce_zero("discount_percent"))
    )


def line_revenue() -> Column:
    """Return quantity x price x (1 - discount / 100) for an order line. Nulls count as 0 and returns are negative."""
    return (_line_revenue_x100() * F.lit(_ONE_PERCENT)).cast(AMOUNT)


def net_revenue() -> Column:
    """Sum :func:`line_revenue` over a group. Scaling the sum instead of each line saves a quarter of the work."""
    return F.sum(_line_revenue_x100()) * F.lit(_ONE_PERCENT)


def round_money(amount: Column | str) -> Column:
    """Round an exact amount for output to two decimal places, half away from zero."""
    return F.round(amount, 2).cast("double")


def rounded_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded to two decimal places, half away from zero, or null if the divisor is 0.

    Decimal division already rounds, and double rounding can be off by a cent. Truncating the quotient to three
    decimal places ensures that it is rounded only once.
    """
    scaled_dividend = dividend.cast(DecimalType(38, 6)) * 1000
    scaled_quotient = F.try_divide(
        scaled_dividend - F.try_mod(scaled_dividend, divisor), divisor
    )
    return round_money(scaled_quotient / 1000)


def percent(part: Column, total: Column) -> Column:
    """Return 100 x part / total, rounded as in :func:`rounded_divide`."""
    return rounded_divide(part * 100, total)


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change from the previous value, or null if that value is null or 0."""
    return percent(current - previous, previous)
