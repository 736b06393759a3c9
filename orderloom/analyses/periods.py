"""Period reports: key metrics for a date range, compared with the preceding range of the same length."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.analyses.totals import orders_with_lines
from orderloom.functions.dates import day_of, month_of, week_of
from orderloom.functions.money import (
    growth_percent,
    round_money,
    net_revenue,
    coalesce_zero,
)
from orderloom.functions.rules import has_customer, is_dated
from orderloom.model import Shop
from orderloom.operators.concurrency import run_concurrently
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import overwrite_table

REPORT_TYPES = ("daily", "weekly", "monthly")

_PERIOD_COLUMNS = ["report_type", "start_date", "end_date"]
_METRIC_COLUMNS = [
    "total_orders",
    "revenue",
    "unique_customers",
    "previous_revenue",
    "change_percent",
]


@dataclass(frozen=True)
class Period:
    """An inclusive date range. The report type is only a label."""

    report_type: str
    start: date
    end: date

    def __post_init__(self):
        if self.report_type not in REPORT_TYPES:
            raise ValueError(
                f"Unknown report type {self.report_type!r}; choose from {', '.join(REPORT_TYPES)}."
            )
        if self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before its start on {self.start}."
            )

    @classmethod
    def parse(cls, report_type: str, start: str, end: str) -> Period:
        """Parse a period from user input, with dates formatted as ``yyyy-MM-dd``."""
        dates = (
            datetime.strptime(text.strip(), "%Y-%m-%d").date() for text in (start, end)
        )
        return cls(report_type.strip().lower(), *dates)

    @property
    def previous_start(self) -> date:
        """The start date of the immediately preceding period of the same length."""
        return self.start - (self.end - self.start) - timedelta(days=1)


def _orders_between(shop: Shop, start_date: date, end_date: date) -> DataFrame:
    return shop.orders.filter(day_of("order_date").between(start_date, end_date))


def _aggregate_sales(
    shop: Shop, period: Period, start_date: date, *group_keys: str
) -> DataFrame:
    """Sum net revenue as ``amount`` from ``start_date`` to the period's end, by ``group_keys`` and ``in_period``.

    Order lines have no date column to prune on, so the scan is filtered to the matching orders' id range. This is
    correct for any ids, and skips most of the table in the usual case where ids increase over time.
    """
    orders = _orders_between(shop, start_date, period.end)
    min_order_id, max_order_id = orders.agg(
        F.min("order_id"), F.max("order_id")
    ).first()
    return (
        shop.order_items.filter(
            F.col("order_id").between(F.lit(min_order_id), F.lit(max_order_id))
        )
        .join(orders, "order_id")
        .groupBy(*group_keys, (day_of("order_date") >= period.start).alias("in_period"))
        .agg(net_revenue().alias("amount"))
    )


def _activity_aggregates(exclude_unknown: bool) -> list[Column]:
    """Build aggregate expressions for the order count and the distinct customer count."""
    customer_id = F.when(has_customer(exclude_unknown), F.col("customer_id"))
    return [
        F.count("*").alias("total_orders"),
        F.count_distinct(customer_id).alias("unique_customers"),
    ]


def _revenue_comparison_aggregates() -> list[Column]:
    """Build aggregates over ``amount`` and ``in_period`` for current revenue, previous revenue and percent change."""
    current_revenue = coalesce_zero(F.sum(F.when(F.col("in_period"), F.col("amount"))))
    previous_revenue = coalesce_zero(
        F.sum(F.when(~F.col("in_period"), F.col("amount")))
    )
    return [
        round_money(current_revenue).alias("revenue"),
        round_money(previous_revenue).alias("previous_revenue"),
        growth_percent(current_revenue, previous_revenue).alias("change_percent"),
    ]


def _combine_period_metrics(
    period: Period, activity: DataFrame, comparison: DataFrame
) -> DataFrame:
    labels = dict(
        zip(_PERIOD_COLUMNS, map(F.lit, (period.report_type, period.start, period.end)))
    )
    combined = comparison.withColumns(
        {**labels, "activity": activity.select(F.struct("*")).scalar()}
    )
    return combined.select("*", "activity.*").select(*_PERIOD_COLUMNS, *_METRIC_COLUMNS)


def _rank_top_products(sales: DataFrame, products: DataFrame, n: int) -> DataFrame:
    entry = F.struct(-F.col("amount"), "product_id", "product_name", "amount")
    return (
        sales.filter("in_period")
        .join(products, "product_id")
        .orderBy(F.desc("amount"), "product_id")
        .limit(n)
        .select(
            F.posexplode(F.sort_array(F.collect_list(entry))).alias("index", "entry")
        )
        .select(
            (F.col("index") + 1).alias("position"),
            "entry.product_name",
            round_money("entry.amount").alias("revenue"),
        )
    )


def period_activity(
    shop: Shop, period: Period, exclude_unknown: bool = False
) -> DataFrame:
    """Return one row with the period's ``total_orders`` (including orders without lines) and ``unique_customers``."""
    return _orders_between(shop, period.start, period.end).agg(
        *_activity_aggregates(exclude_unknown)
    )


def period_over_period(shop: Shop, period: Period) -> DataFrame:
    """Return one row with ``revenue``, ``previous_revenue`` and ``change_percent``, computed in a single scan."""
    return _aggregate_sales(shop, period, period.previous_start).agg(
        *_revenue_comparison_aggregates()
    )


def period_report(
    shop: Shop, period: Period, exclude_unknown: bool = False
) -> DataFrame:
    """Return one row with the period's type and dates, activity metrics and period-over-period revenue."""
    return _combine_period_metrics(
        period,
        period_activity(shop, period, exclude_unknown),
        period_over_period(shop, period),
    )


def period_top_products(shop: Shop, period: Period, n: int = 3) -> DataFrame:
    """Return the period's top ``n`` products by unrounded net revenue."""
    return _rank_top_products(
        _aggregate_sales(shop, period, period.start, "product_id"), shop.products, n
    )


def store_period_report(
    shop: Shop, period: Period, folder: str, n: int = 3
) -> DataFrame:
    """Overwrite the ``figures`` and ``top_products`` tables in ``folder`` and return ``figures``.

    Both tables are computed from a single scan of the order lines.
    """
    sales = materialize(
        _aggregate_sales(shop, period, period.previous_start, "product_id")
    )
    metrics = _combine_period_metrics(
        period,
        period_activity(shop, period),
        sales.agg(*_revenue_comparison_aggregates()),
    )
    stored_metrics, _ = run_concurrently(
        sales.sparkSession,
        lambda: overwrite_table(metrics, f"{folder}/figures"),
        lambda: overwrite_table(
            _rank_top_products(sales, shop.products, n), f"{folder}/top_products"
        ),
    )
    return stored_metrics


def calendar_periods(date_col: str) -> Column:
    """Return an array of structs for the day, Monday-to-Sunday week and month that contain the date."""
    bounds = {
        "daily": (F.col(date_col), F.col(date_col)),
        "weekly": (week_of(date_col), F.date_add(week_of(date_col), 6)),
        "monthly": (month_of(date_col), F.last_day(date_col)),
    }
    return F.array(
        *[
            F.struct(
                F.lit(report_type).alias("report_type"),
                start.alias("start_date"),
                end.alias("end_date"),
            )
            for report_type, (start, end) in bounds.items()
        ]
    )


def period_report_series(shop: Shop, exclude_unknown: bool = False) -> DataFrame:
    """Return the period report for every day, week and month with at least one order.

    Revenue is pre-aggregated by day, then joined to the dates of each period and of the preceding range of the
    same length.
    """
    activity = (
        shop.orders.filter(is_dated())
        .select("customer_id", day_of("order_date").alias("day"))
        .select("customer_id", F.inline(calendar_periods("day")))
        .groupBy(_PERIOD_COLUMNS)
        .agg(*_activity_aggregates(exclude_unknown))
    )
    daily = (
        orders_with_lines(shop)
        .groupBy(day_of("order_date").alias("day"))
        .agg(F.sum("revenue").alias("amount"))
    )
    num_days = F.datediff("end_date", "start_date") + 1
    return (
        activity.withColumn("offset", F.explode(F.sequence(-num_days, num_days - 1)))
        .withColumns(
            {
                "day": F.date_add("start_date", "offset"),
                "in_period": F.col("offset") >= 0,
            }
        )
        .join(daily, "day", "left")
        .groupBy(activity.columns)
        .agg(*_revenue_comparison_aggregates())
        .select(*_PERIOD_COLUMNS, *_METRIC_COLUMNS)
    )
