"""Market basket analysis. A basket is an order's set of products, regardless of quantity or order status."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.model import Shop
from orderloom.operators.components import label_components
from orderloom.operators.ordering import top_per_group
from orderloom.operators.pairs import PAIR, PairCounts, both_directions, top_pairs
from orderloom.operators.rows import join_aggregate, union_all
from orderloom.sources.scratch import (
    materialize_lookup_table,
    materialize,
    replace_materialized,
)


def basket_counts(shop: Shop) -> DataFrame:
    """Count the ``baskets`` that contain each product."""
    return shop.order_items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("baskets")
    )


def join_pair_attributes(pairs: DataFrame, product_attrs: DataFrame) -> DataFrame:
    """Join a ``product_id, x`` table to both products of each pair, adding ``x_a`` and ``x_b``."""
    attr_col = product_attrs.columns[1]
    for id_col, suffix in zip(PAIR, "ab"):
        pairs = join_aggregate(
            pairs, product_attrs.toDF(id_col, f"{attr_col}_{suffix}"), id_col
        )
    return pairs


def bought_together(shop: Shop, n: int = 50) -> DataFrame:
    """Return the names of the ``n`` pairs of listed products most often ordered together, smaller id first."""
    top = top_pairs(shop.order_items, shop.products, n)
    names = shop.products.select("product_id", "product_name")
    for id_col, name_col in zip(PAIR, ("product_a", "product_b")):
        top = (
            names.toDF(id_col, name_col)
            .join(top, id_col)
            .orderBy(F.desc("orders"), *PAIR)
            .limit(n)
        )
    return top.select(
        "product_a", "product_b", F.col("orders").alias("times_bought_together")
    )


def also_bought(shop: Shop, n: int = 5) -> DataFrame:
    """For each product, return the ``n`` other products most often ordered with it."""
    candidates = both_directions(
        PairCounts.of_lines(shop.order_items).contenders(n),
        "product_id",
        "other_product_id",
    )
    top = top_per_group(
        candidates, "product_id", [F.desc("orders"), "other_product_id"], n
    )
    return top.select(
        "product_id",
        "position",
        "other_product_id",
        F.col("orders").alias("times_bought_together"),
    )


def basket_rules(shop: Shop, min_orders: int = 3) -> DataFrame:
    """Return association rules between pairs of products, with support, confidence and lift."""
    total_baskets = shop.order_items.agg(F.count_distinct("order_id")).scalar()
    pairs = join_pair_attributes(
        PairCounts.of_lines(shop.order_items).at_least(min_orders), basket_counts(shop)
    )
    pair_orders = F.col("orders").cast("double")
    rules = [
        F.struct(
            F.col(f"product_id_{lhs}").alias("antecedent"),
            F.col(f"product_id_{rhs}").alias("consequent"),
            F.col("orders").alias("pair_orders"),
            "support",
            (pair_orders / F.col(f"baskets_{lhs}")).alias("confidence"),
            "lift",
        )
        for lhs, rhs in ("ab", "ba")
    ]
    lift = (
        pair_orders
        * F.col("all_baskets")
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return (
        pairs.withColumn("all_baskets", total_baskets)
        .withColumns({"support": pair_orders / F.col("all_baskets"), "lift": lift})
        .select(F.inline(F.array(*rules)))
    )


def approx_frequent_pairs(shop: Shop, min_share: float = 0.001) -> DataFrame:
    """Return the pairs that occur in at least ``min_share`` of all baskets, without counting every pair.

    Both products of a frequent pair must meet the threshold individually. At most ``lines per order / min_share``
    products can, regardless of table size, and only their pairs are counted. The resulting counts are exact.
    """
    lines = shop.order_items
    min_orders = max(
        1,
        math.ceil(
            lines.select("order_id").distinct().count() * Fraction(str(min_share))
        ),
    )
    candidates = materialize_lookup_table(
        lines.groupBy("product_id").count().filter(F.col("count") >= min_orders)
    )
    pair_counts = PairCounts.of_lines(lines.join(candidates, "product_id", "left_semi"))
    return pair_counts.at_least(min_orders).withColumnRenamed("orders", "approx_count")


def frequent_product_sets(shop: Shop, min_orders: int = 10) -> DataFrame:
    """Return all itemsets of two or more products that occur in at least ``min_orders`` baskets.

    Itemsets are mined level by level. They are extended only along frequent pairs, and only toward products of higher
    degree in the frequent-pair graph, so best-sellers come last and do not cause join fan-out.
    """
    pairs = materialize(PairCounts.of_lines(shop.order_items).at_least(min_orders))
    degrees = (
        pairs.select(F.explode(F.array(PAIR)).alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    nodes = [
        F.struct(
            F.col(f"count_{x}").alias("degree"), F.col(f"product_id_{x}").alias("id")
        )
        for x in "ab"
    ]
    edges = materialize_lookup_table(
        join_pair_attributes(pairs, degrees).select(
            F.least(*nodes)["id"].alias("last"), F.greatest(*nodes)["id"].alias("next")
        )
    )
    items = shop.order_items.select(
        "order_id", F.col("product_id").alias("last")
    ).distinct()

    def extend_itemsets(occurrences: DataFrame) -> DataFrame:
        """Extend each itemset by one product, which must be last in another frequent itemset of the same order."""
        candidates = occurrences.join(edges, "last").select(
            "order_id",
            F.array_append("product_ids", F.col("next")).alias("product_ids"),
            F.col("next").alias("last"),
        )
        return candidates.join(
            occurrences.select("order_id", "last"), ["order_id", "last"], "left_semi"
        )

    levels = [
        pairs.select(F.array(PAIR).alias("product_ids"), F.col("orders").alias("count"))
    ]
    frequent = occurrences = materialize(
        extend_itemsets(items.withColumn("product_ids", F.array("last")))
    )
    while not levels[-1].isEmpty():
        occurrences = replace_materialized(occurrences, extend_itemsets(frequent))
        levels.append(
            materialize_lookup_table(
                occurrences.groupBy("product_ids")
                .count()
                .filter(F.col("count") >= min_orders)
            )
        )
        frequent = occurrences.join(levels[-1], "product_ids", "left_semi")
    return union_all(levels).select(
        F.sort_array("product_ids").alias("product_ids"),
        F.size("product_ids").alias("set_size"),
        F.col("count").alias("order_count"),
    )


def product_families(
    shop: Shop, min_orders: int = 3, min_overlap: float = 0.05
) -> DataFrame:
    """Group products into connected components of the co-purchase graph, each labeled with its smallest id.

    An edge requires at least ``min_orders`` shared baskets and a Jaccard similarity of at least ``min_overlap``.
    """
    products = materialize(basket_counts(shop))
    threshold = Fraction(str(min_overlap))
    union_size = F.col("baskets_a") + F.col("baskets_b") - F.col("orders")
    pairs = join_pair_attributes(
        PairCounts.of_lines(shop.order_items).at_least(min_orders), products
    )
    edges = pairs.filter(
        F.col("orders") * threshold.denominator >= union_size * threshold.numerator
    )
    families = label_components(products.select("product_id"), edges.select(PAIR))
    return families.toDF("product_id", "family_id", "family_size")
