"""Predict which customers will place no order within a horizon: the predictive counterpart of the At Risk flag."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.analyses.totals import all_orders_with_revenue
from orderloom.functions.dates import day_of
from orderloom.functions.rules import has_named_customer, is_dated
from orderloom.learning.classifier import log_scale, train_classifier, with_probability
from orderloom.model import Shop
from orderloom.sources.scratch import materialize

# A customer who places no order in this many days has churned.
HORIZON_DAYS = 90


def _history_features(age_days: Column) -> dict[str, Column]:
    """Build log-scaled customer aggregates. ``age_days`` is an order's days before the cutoff, or null if not before."""
    order_count = F.count(age_days)
    recency = F.min(age_days)
    tenure = F.max(age_days)
    daily_rate = order_count / (tenure + 30)
    raw_features = {
        "recency": recency,
        "tenure": tenure,
        "orders": order_count,
        "orders_missed": daily_rate * recency,
        "spend": F.sum(F.when(age_days.isNotNull(), F.col("revenue"))),
        **{
            f"orders_in_{days}_days": F.count_if(age_days <= days)
            for days in (30, 90, 365)
        },
    }
    return {name: log_scale(value) for name, value in raw_features.items()}


def order_history(shop: Shop) -> DataFrame:
    """Return named customers' dated orders with revenue, materialized once for both training and scoring."""
    orders = all_orders_with_revenue(shop).filter(is_dated() & has_named_customer())
    return materialize(
        orders.select("customer_id", day_of("order_date").alias("day"), "revenue")
    )


def customers_as_of(
    orders: DataFrame, customers: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build features and the ``churned`` label for each customer with :func:`order_history` before the cutoff."""
    days_before = F.datediff(F.lit(cutoff), "day")
    features = _history_features(F.when(days_before > 0, days_before))
    return (
        orders.filter(days_before > -horizon_days)
        .groupBy("customer_id")
        .agg(
            F.bool_and(days_before > 0).alias("churned"),
            *[value.alias(name) for name, value in features.items()],
        )
        .filter(F.col("orders") > 0)
        .join(
            customers.select("customer_id", F.upper("customer_type").alias("tier")),
            "customer_id",
            "left",
        )
    )


def train_churn_model(training_df: DataFrame, model_path: str) -> None:
    """Train and save the model on :func:`customers_as_of` output for a cutoff whose horizon has fully elapsed."""
    train_classifier(
        training_df,
        "churned",
        training_df.drop("customer_id", "churned").columns,
        model_path,
    )


def score_churn(customers: DataFrame, model_path: str) -> DataFrame:
    """Return each customer's ``churn_probability`` and the ``churned`` label observed in the warehouse."""
    scored = with_probability(customers, model_path, "churn_probability")
    return scored.select("customer_id", "churned", "churn_probability")
