"""Forecast units sold per category and day as the current level times a day-of-week seasonal factor."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import day_of
from orderloom.functions.money import coalesce_zero
from orderloom.functions.rules import is_cancelled, is_purchase
from orderloom.model import Shop

# The level tracks the last few weeks, while weekly seasonality is estimated from a much longer history.
_LEVEL_HALF_LIFE_DAYS = 14
_PATTERN_HALF_LIFE_DAYS = 180


def _daily_units(shop: Shop, cutoff: date, end_date: date) -> DataFrame:
    """Return zero-filled daily units, from first sale to ``end_date``, for categories with sales before the cutoff."""
    daily_sales = (
        shop.order_items.filter(is_purchase())
        .join(shop.products.filter(F.col("category").isNotNull()), "product_id")
        .join(
            shop.orders.filter(~is_cancelled() & (day_of("order_date") <= end_date)),
            "order_id",
        )
        .groupBy("category", day_of("order_date").alias("sold_on"))
        .agg(F.sum("quantity").alias("units"))
    )
    category_window = Window.partitionBy("category").orderBy("sold_on")
    gap_end = F.coalesce(
        F.date_sub(F.lead("sold_on").over(category_window), 1), F.lit(end_date)
    )
    return (
        daily_sales.withColumns(
            {
                "first_sale": F.min("sold_on").over(category_window),
                "quiet_until": gap_end,
            }
        )
        .filter(F.col("first_sale") < cutoff)
        .withColumn("day", F.explode(F.sequence("sold_on", "quiet_until")))
        .select(
            "category",
            "day",
            F.when(F.col("day") == F.col("sold_on"), F.col("units"))
            .otherwise(0)
            .alias("units"),
        )
    )


def category_demand_forecast(
    shop: Shop, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return ``forecast_units`` per category and day starting at the cutoff, fitted on earlier days only.

    Level and seasonality are Poisson estimates with exponentially decaying weights. ``actual_units`` holds the
    warehouse's values for the forecast days, for backtesting. The windows run over one row per category and day.
    """
    age_days = F.datediff(F.lit(cutoff), "day")

    def decay_weight(half_life: int) -> Column:
        return F.when(age_days > 0, F.pow(0.5, age_days / half_life))

    def weighted_ratio(
        dividend: Column, divisor: Column, half_life: int, *keys: str | Column
    ) -> Column:
        sums = [
            F.sum(decay_weight(half_life) * value).over(Window.partitionBy(*keys))
            for value in (dividend, divisor)
        ]
        return F.try_divide(*sums)

    units, one = F.col("units"), F.lit(1)
    baseline_units = F.coalesce(
        weighted_ratio(
            units, one, _PATTERN_HALF_LIFE_DAYS, "category", F.weekday("day")
        ),
        weighted_ratio(units, one, _PATTERN_HALF_LIFE_DAYS, "category"),
    )
    return (
        _daily_units(shop, cutoff, cutoff + timedelta(days=horizon_days - 1))
        .withColumn("usual", baseline_units)
        .withColumn(
            "level",
            weighted_ratio(units, F.col("usual"), _LEVEL_HALF_LIFE_DAYS, "category"),
        )
        .filter(age_days <= 0)
        .withColumn("forecast_units", coalesce_zero(F.col("level") * F.col("usual")))
        .select("category", "day", units.alias("actual_units"), "forecast_units")
    )
