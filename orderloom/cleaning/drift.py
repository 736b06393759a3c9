"""Detect distribution drift between an incoming export and the warehouse.

A renamed status, a change of price unit or a missing region passes key checks but shifts a column's distribution.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import day_of
from orderloom.functions.money import percent
from orderloom.functions.rules import is_anonymous
from orderloom.model import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Shop, Table
from orderloom.operators.rows import join_aggregate, union_all
from orderloom.sources.scratch import materialize


def _count_integer_digits(col_name: str) -> Column:
    return F.length(F.floor(F.abs(col_name)).cast("string"))


def _bucket_expressions() -> dict[Table, dict[str, Column]]:
    """Return each table's histogram bucket expressions, keyed by measure name."""
    return {
        CUSTOMERS: {"customer_type": F.col("customer_type")},
        PRODUCTS: {
            "category": F.col("category"),
            "cost_digits": _count_integer_digits("cost_price"),
        },
        ORDERS: {
            "status": F.col("status"),
            "region_code": F.col("region_code"),
            "weekday": F.weekday(day_of("order_date")) + 1,
            "anonymous": is_anonymous(),
        },
        ORDER_ITEMS: {
            "quantity": F.col("quantity"),
            "price_digits": _count_integer_digits("unit_price"),
            "discount_tens": F.floor(F.col("discount_percent") / 10),
        },
    }


def _assign_buckets(shop: Shop, is_offered: bool) -> DataFrame:
    """Unpivot to one row per input row and measure, with its assigned ``bucket``."""
    return union_all(
        shop[table]
        .select(
            [bucket.cast("string").alias(name) for name, bucket in measures.items()]
        )
        .unpivot([], list(measures), "measure", "bucket")
        .withColumns({"table_name": F.lit(table.name), "is_offered": F.lit(is_offered)})
        for table, measures in _bucket_expressions().items()
    )


def export_drift(baseline: Shop, incoming: Shop) -> DataFrame:
    """Compute per-measure distribution drift between a cleaned export and the warehouse baseline.

    ``drift_percent`` is the total variation distance: the percentage of incoming rows that would have to change
    buckets for the distributions to match. ``fastest_growing`` is the bucket with the largest increase in share.
    Nulls form their own bucket. Tables that are empty on either side are omitted.
    """
    measure_keys = ["table_name", "measure"]
    histograms = materialize(
        union_all(
            [
                _assign_buckets(baseline, is_offered=False),
                _assign_buckets(incoming, is_offered=True),
            ]
        )
        .groupBy(*measure_keys, "bucket")
        .agg(
            F.count_if(~F.col("is_offered")).alias("stored"),
            F.count_if("is_offered").alias("offered"),
        )
    )
    baseline_total, incoming_total = (
        F.col(name).cast("decimal(14, 0)") for name in ("stored_rows", "offered_rows")
    )
    totals = (
        histograms.groupBy(measure_keys)
        .agg(
            F.sum("stored").alias("stored_rows"), F.sum("offered").alias("offered_rows")
        )
        .filter((baseline_total > 0) & (incoming_total > 0))
    )
    # Cross-multiply to compare shares over a common denominator, which keeps the result exact.
    scaled_share_diff = (
        F.col("offered") * baseline_total - F.col("stored") * incoming_total
    )
    return (
        join_aggregate(histograms, totals, measure_keys)
        .groupBy(totals.columns)
        .agg(
            percent(
                F.sum(F.greatest(scaled_share_diff, F.lit(0))),
                baseline_total * incoming_total,
            ).alias("drift_percent"),
            F.max(F.struct(scaled_share_diff, "bucket"))["bucket"].alias(
                "fastest_growing"
            ),
        )
    )
