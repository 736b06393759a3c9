"""Sequential pattern mining over the categories that customers purchase."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import day_of
from orderloom.functions.rules import has_named_customer, is_dated, is_purchase
from orderloom.model import Shop
from orderloom.operators.rows import repartition_for_expansion, union_all
from orderloom.sources.scratch import checkpoint, materialize_lookup_table


def _purchase_days(shop: Shop) -> DataFrame:
    """Collect sorted purchase ``days`` per named customer and category; arrays are bounded at one entry per date."""
    return (
        shop.order_items.filter(is_purchase())
        .join(shop.products.filter(F.col("category").isNotNull()), "product_id")
        .groupBy("order_id")
        .agg(F.collect_set("category").alias("categories"))
        .join(shop.orders.filter(is_dated() & has_named_customer()), "order_id")
        .select(
            "customer_id",
            F.explode("categories").alias("category"),
            day_of("order_date").alias("day"),
        )
        .distinct()
        .groupBy("customer_id", "category")
        .agg(F.sort_array(F.collect_list("day")).alias("days"))
    )


def _extend_sequences(sequences: DataFrame) -> DataFrame:
    """Extend each customer's sequences with every category purchased on a later date, using the earliest such date."""
    return (
        sequences.select("*", F.inline("history"))
        .filter(F.element_at("days", -1) > F.col("reached"))
        .select(
            "history",
            F.array_append("categories", F.col("category")).alias("categories"),
            F.array_min(F.filter("days", lambda day: day > F.col("reached"))).alias(
                "reached"
            ),
        )
    )


def category_sequences(
    shop: Shop, min_share: float = 0.05, max_length: int = 4
) -> DataFrame:
    """Find sequences of 2 to ``max_length`` categories with support of at least ``min_share`` among named buyers.

    Purchase dates must be strictly increasing; gaps and repeated categories are allowed. Only frequent sequences are
    extended, and each row carries the customer's history, so each iteration shuffles only counts.
    """
    days = checkpoint(_purchase_days(shop))
    min_customers = math.ceil(
        days.select("customer_id").distinct().count() * Fraction(str(min_share))
    )
    is_frequent = F.col("count") >= min_customers
    pruned = days.join(
        materialize_lookup_table(days.groupBy("category").count().filter(is_frequent)),
        "category",
        "left_semi",
    )
    histories = checkpoint(
        repartition_for_expansion(pruned, "customer_id")
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("category", "days")).alias("history"))
    )

    sequences = histories.select("history", F.inline("history")).select(
        "history",
        F.array("category").alias("categories"),
        F.element_at("days", 1).alias("reached"),
    )
    frequent_by_length = []
    for _ in range(2, max_length + 1):
        sequences = _extend_sequences(sequences)
        frequent_by_length.append(
            materialize_lookup_table(
                sequences.groupBy("categories").count().filter(is_frequent)
            )
        )
        sequences = sequences.join(frequent_by_length[-1], "categories", "left_semi")
    return union_all(frequent_by_length).withColumnRenamed("count", "customer_count")
