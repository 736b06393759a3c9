"""Product similarity by buyer overlap, using an exact Jaccard similarity join with prefix filtering.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Buyers are ordered by
the number of products they bought. Two similar products must share a buyer in the short prefix of the smaller buyer set
and the long prefix of the larger one, so candidates are generated by joining short prefixes to long prefixes on buyer.
High-frequency buyers such as resellers sort last, and generate no candidates unless they alone are enough to meet the
similarity threshold.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import coalesce_zero
from orderloom.functions.rules import has_named_customer, is_purchase
from orderloom.model import Shop
from orderloom.operators.pairs import ordered_pair
from orderloom.operators.rows import join_aggregate
from orderloom.operators.tiles import pairs_with
from orderloom.sources.scratch import materialize_lookup_table, materialize


def _purchases(shop: Shop) -> DataFrame:
    """Return distinct (named customer, product) pairs, with the customer's product count as ``breadth``."""
    pairs = (
        shop.order_items.filter(is_purchase())
        .join(shop.orders.filter(has_named_customer()), "order_id")
        .select("customer_id", "product_id")
        .distinct()
    )
    return join_aggregate(
        pairs,
        pairs.groupBy("customer_id").agg(F.count("*").alias("breadth")),
        "customer_id",
    )


def _compute_prefix_bounds(
    purchases: DataFrame, threshold: Fraction, min_buyers: int
) -> DataFrame:
    """Return two rows per product, each with a prefix's maximum breadth and its suffix size (``left_out``).

    The long prefix excludes fewer ``buyers`` than the minimum overlap with any similar product. The short prefix
    (``is_short``) excludes fewer than the minimum overlap with a similar product that has at least as many buyers.
    """

    def is_suffix_share_below(share: Fraction) -> Column:
        return F.col("left_out") * share.denominator < F.col("buyers") * share.numerator

    equal_size_overlap = 2 * threshold / (1 + threshold)
    product_window = Window.partitionBy("product_id")
    suffix_window = product_window.orderBy(F.desc("breadth")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        purchases.groupBy("product_id", "breadth")
        .count()
        .withColumns(
            {
                "buyers": F.sum("count").over(product_window),
                "left_out": coalesce_zero(F.sum("count").over(suffix_window)),
            }
        )
        .filter(F.col("buyers") >= min_buyers)
        .withColumn("is_short", F.explode(F.lit([True, False])))
        .filter(
            is_suffix_share_below(threshold)
            | F.col("is_short") & is_suffix_share_below(equal_size_overlap)
        )
        .groupBy("product_id", "buyers", "is_short")
        .agg(F.min("breadth").alias("prefix_end"), F.max("left_out").alias("left_out"))
    )


def _meets_similarity_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether products ``low`` and ``high`` would meet the Jaccard threshold with ``overlap`` shared buyers."""
    union_size = F.col("low.buyers") + F.col("high.buyers") - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _find_candidate_pairs(purchases: DataFrame, threshold: Fraction) -> DataFrame:
    """Find candidate pairs that can still meet the threshold, with their prefix overlap as ``shared``.

    ``low`` is the product whose prefix ends first, so any other shared buyer must be in its suffix.
    """
    prefixes = purchases.filter(F.col("breadth") <= F.col("product.prefix_end"))
    short_prefixes = prefixes.filter("product.is_short")
    long_prefixes = prefixes.filter("NOT product.is_short")
    low_is_smaller = F.struct("low.buyers", "low.product_id") < F.struct(
        "high.buyers", "high.product_id"
    )
    return (
        pairs_with(short_prefixes, long_prefixes, "customer_id", "product")
        .filter(
            (F.col("low.is_short") == low_is_smaller)
            & (F.col("low.product_id") != F.col("high.product_id"))
        )
        .filter(
            _meets_similarity_threshold(F.least("low.buyers", "high.buyers"), threshold)
        )
        .groupBy("low", "high")
        .agg(F.count("*").alias("shared"))
        .filter(
            _meets_similarity_threshold(
                F.col("shared") + F.col("low.left_out"), threshold
            )
        )
    )


def _shared_buyers_beyond_prefix(
    candidates: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and buyer in the suffix of ``low`` who also bought ``high``."""
    buyers = purchases.filter("product.is_short").select(
        "product.*", "customer_id", "breadth"
    )
    return (
        candidates.withColumn("product_id", F.col("low.product_id"))
        .join(buyers.filter(F.col("breadth") > F.col("prefix_end")), "product_id")
        .filter(F.col("breadth") > F.col("low.prefix_end"))
        .withColumn("product_id", F.col("high.product_id"))
        .join(buyers, ["product_id", "customer_id"], "left_semi")
        .select("low", "high", F.lit(1).alias("shared"))
    )


def similar_products(
    shop: Shop, min_similarity: float = 0.3, min_buyers: int = 5
) -> DataFrame:
    """Find all product pairs whose buyer sets have a Jaccard similarity of at least ``min_similarity``.

    Only products with at least ``min_buyers`` named buyers are considered.
    """
    threshold = Fraction(str(min_similarity))
    customer_products = materialize(_purchases(shop))
    purchases = materialize(
        customer_products.join(
            materialize_lookup_table(
                _compute_prefix_bounds(customer_products, threshold, min_buyers)
            ),
            "product_id",
        ).select(
            "customer_id",
            "breadth",
            F.struct(
                "prefix_end", "product_id", "buyers", "left_out", "is_short"
            ).alias("product"),
        )
    )
    candidates = materialize(_find_candidate_pairs(purchases, threshold))
    similarity = F.col("shared") / (
        F.col("low.buyers") + F.col("high.buyers") - F.col("shared")
    )
    return (
        candidates.unionByName(_shared_buyers_beyond_prefix(candidates, purchases))
        .groupBy("low", "high")
        .agg(F.sum("shared").alias("shared"))
        .filter(_meets_similarity_threshold(F.col("shared"), threshold))
        .select(
            *ordered_pair("low.product_id", "high.product_id"),
            similarity.alias("similarity")
        )
    )
