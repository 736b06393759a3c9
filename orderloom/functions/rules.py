"""Business rules shared by batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.model import UNKNOWN_CUSTOMER

# A customer whose mean gap between orders is longer than this is at risk.
RISK_GAP_DAYS = 30

# Lower and upper bounds on monthly net revenue for the medium spending tier.
MEDIUM_SPEND = 5_000
HIGH_SPEND = 10_000


def has_customer(exclude_unknown: bool = False) -> Column:
    """Return whether a row has a customer ID. Anonymous buyers count as a single customer unless excluded."""
    has_customer_id = F.col("customer_id") != ""
    return has_customer_id & ~is_anonymous() if exclude_unknown else has_customer_id


def has_named_customer() -> Column:
    """Return whether a row belongs to a customer other than the placeholder."""
    return has_customer(exclude_unknown=True)


def is_anonymous() -> Column:
    """Return whether a row belongs to the placeholder customer."""
    return F.col("customer_id") == UNKNOWN_CUSTOMER


def is_dated() -> Column:
    """Return whether the order date was parsed successfully."""
    return F.col("order_date").isNotNull()


def is_cancelled() -> Column:
    """Return whether the status is exactly ``CANCELLED``. Null-safe, so its negation keeps orders without a status."""
    return F.col("status").eqNullSafe("CANCELLED")


def is_delivered() -> Column:
    """Return whether the status is exactly ``DELIVERED``. Null-safe."""
    return F.col("status").eqNullSafe("DELIVERED")


def is_purchase() -> Column:
    """Return whether an order line has a positive quantity."""
    return F.col("quantity") > 0


def is_return() -> Column:
    """Return whether an order line has a negative quantity, regardless of order status."""
    return F.col("quantity") < 0


def purchased_units() -> Column:
    """Return the quantity for a purchase line, and 0 otherwise."""
    return F.when(is_purchase(), F.col("quantity").cast("long")).otherwise(0)


def returned_units() -> Column:
    """Return the absolute quantity for a return line, and 0 otherwise."""
    return F.when(is_return(), -F.col("quantity").cast("long")).otherwise(0)


def return_rate(purchased: Column, returned: Column) -> Column:
    """Compute returned units as a percentage of purchased plus returned units, or null if that total is 0."""
    return F.try_divide(returned * 100.0, purchased + returned)


def spend_tier(
    amount: Column,
    medium_threshold: int = MEDIUM_SPEND,
    high_threshold: int = HIGH_SPEND,
) -> Column:
    """Return ``Medium`` between the thresholds (inclusive), ``High`` above, and ``Low`` below, including negatives."""
    return (
        F.when(amount > high_threshold, "High")
        .when(amount >= medium_threshold, "Medium")
        .otherwise("Low")
    )


def mean_gap_days(day: Column) -> Column:
    """Compute a group's mean number of days between consecutive orders, or null with fewer than two dated orders.

    The gaps add up to the span from the first order to the last, so no sort is needed.
    """
    return F.when(
        F.count(day) > 1,
        F.try_divide(F.datediff(F.max(day), F.min(day)), F.count(day) - 1),
    )


def risk_flag(mean_gap: Column, threshold_days: int = RISK_GAP_DAYS) -> Column:
    """Return ``At Risk`` if the mean order gap exceeds ``threshold_days``, and ``Normal`` otherwise or if null."""
    return F.when(mean_gap > threshold_days, "At Risk").otherwise("Normal")
