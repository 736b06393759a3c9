"""Item-to-item recommendations of products that a customer has not yet purchased.

The model consists of two ranked tables: all co-purchased products for each product, and all products by popularity.
A candidate's score is the share of customers who bought it plus its highest affinity to any of the customer's
purchases. Since each score comes from a single list, each of a customer's top n is among the first n unpurchased
entries of some list. Only those prefixes are read, so the result is exact without a customer-product cross join.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_literal
from orderloom.functions.rules import has_named_customer, is_purchase
from orderloom.model import Shop
from orderloom.operators.ordering import top_per_group, with_dense_rank, with_position
from orderloom.operators.pairs import PairCounts, both_directions
from orderloom.operators.rows import repartition_by_workload, join_aggregate
from orderloom.sources.scratch import materialize_lookup_table, materialize
from orderloom.sources.tables import overwrite_table

# Entries per chunk of a ranked list. Chunking lets each customer read only as much of a long list as needed.
_SECTION = 256

# Skew threshold: candidates for customers with more purchases than this are spread across all tasks.
_HEAVY_BUYER = 2_000

# Estimated number of distinct candidates per purchase. Used only to size partitions.
_CANDIDATES_PER_PURCHASE = 5

# Sentinel score for a product at the top of its own list. It exceeds any real score, marking the product as purchased.
_PURCHASED_SCORE = math.inf

# Smoothing pseudo-count: extra baskets without the co-purchase, which shrink the affinities of rarely sold products.
_DAMPING_BASKETS = 10


def purchases_before(shop: Shop, cutoff: date) -> DataFrame:
    """Return named customers' purchases before the cutoff, materialized once for both training and scoring."""
    orders = shop.orders.filter(
        has_named_customer() & (F.col("order_date") < timestamp_literal(cutoff))
    )
    purchase_lines = shop.order_items.filter(is_purchase()).join(orders, "order_id")
    return materialize(purchase_lines.select("customer_id", "order_id", "product_id"))


def _compute_item_affinities(purchases: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return each product's co-purchases, keyed by popularity ``rank``, with ``score`` and list position (``place``).

    Affinity estimates the probability of a repeat co-purchase, so pairs that share only one basket are excluded.
    """
    affinity = (F.col("orders") - 1) / (F.col("count") + _DAMPING_BASKETS)
    frequent_pairs = both_directions(
        PairCounts.of_lines(purchases).at_least(2), "bought", "product_id"
    )
    scored = (
        join_aggregate(
            frequent_pairs,
            purchases.groupBy(F.col("product_id").alias("bought")).count(),
            "bought",
        )
        .join(popularity, "product_id")
        .select(
            F.col("bought").alias("product_id"),
            "rank",
            (affinity + F.col("share")).alias("score"),
        )
        .withColumn("merit", F.struct("score", -F.col("rank")))
        .withColumnRenamed("rank", "companion")
    )
    return with_dense_rank(scored, "product_id", "merit", "companion").select(
        "product_id",
        F.col("rank").alias("place"),
        F.col("companion").alias("rank"),
        "score",
    )


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's ``rank`` by distinct buyers and the ``share`` of all customers who bought it."""
    num_customers = max(purchases.select("customer_id").distinct().count(), 1)
    shares = purchases.groupBy("product_id").agg(
        (F.count_distinct("customer_id") / num_customers).alias("share")
    )
    ranked = with_position(shares, [F.desc("share"), "product_id"])
    return ranked.select("product_id", "share", F.col("position").alias("rank"))


def train_recommender(purchases: DataFrame, model_path: str) -> None:
    """Train the recommender on purchases, and overwrite the model at ``model_path``."""
    popularity = overwrite_table(
        _compute_popularity(purchases), f"{model_path}/popularity"
    )
    overwrite_table(
        _compute_item_affinities(purchases, popularity), f"{model_path}/companions"
    )


def _build_list_chunks(affinities: DataFrame, popularity: DataFrame) -> DataFrame:
    """Chunk lists into ``ranks`` and ``scores`` arrays per ``section``. The popularity list has a null ``list`` key."""
    entries = (
        affinities.select(F.col("product_id").alias("list"), "place", "rank", "score")
        .union(
            popularity.dropna(subset="product_id").select(
                "product_id", F.lit(0), "rank", F.lit(_PURCHASED_SCORE)
            )
        )
        .union(popularity.select(F.lit(None), F.col("rank") - 1, "rank", "share"))
    )
    return (
        entries.groupBy("list", F.floor(F.col("place") / _SECTION).alias("section"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "rank", "score"))).alias(
                "entries"
            )
        )
        .select(
            "list",
            "section",
            F.col("entries.rank").alias("ranks"),
            F.col("entries.score").alias("scores"),
        )
    )


def _fetch_top_candidates(
    seed_items: DataFrame, chunks: DataFrame, long_lists: DataFrame, n: int
) -> DataFrame:
    """Fetch enough of each seed item's list that ``n`` entries remain even if it holds all ``count`` purchases."""
    max_position = F.col("count") + n
    product_id = F.col("product_id")
    last_chunk = F.least(
        F.floor(max_position / _SECTION), F.coalesce("last_section", F.lit(0))
    )
    slice_length = F.least(
        max_position + 1 - F.col("section") * _SECTION, F.lit(_SECTION)
    ).cast("int")
    return (
        seed_items.join(long_lists, product_id.eqNullSafe(F.col("list")), "left")
        .select(
            "customer_id",
            "product_id",
            "count",
            F.explode(F.sequence(F.lit(0), last_chunk)).alias("wanted"),
        )
        .join(
            chunks,
            product_id.eqNullSafe(F.col("list"))
            & (F.col("wanted") == F.col("section")),
        )
        .select(
            "customer_id",
            *[
                F.slice(name, 1, slice_length).alias(name)
                for name in ("ranks", "scores")
            ],
        )
    )


def _top_unpurchased_products(candidates: DataFrame, n: int) -> DataFrame:
    scored = (
        candidates.select(
            "customer_id",
            F.inline(F.arrays_zip("ranks", "scores")).alias("rank", "score"),
        )
        .groupBy("customer_id", "rank")
        .agg(F.max("score").alias("score"))
    )
    return top_per_group(
        scored.filter(F.col("score") < _PURCHASED_SCORE),
        "customer_id",
        [F.desc("score"), "rank"],
        n,
    )


def recommend(purchases: DataFrame, model_path: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` unpurchased products for each customer with a purchase, breaking ties by popularity.

    For non-skewed customers, candidates are shuffled as packed arrays and reduced to the top ``n`` within one task.
    """
    reader = purchases.sparkSession.read
    affinities = reader.parquet(f"{model_path}/companions")
    popularity = reader.parquet(f"{model_path}/popularity")
    chunks = materialize(_build_list_chunks(affinities, popularity))
    long_lists = materialize_lookup_table(
        chunks.filter("section > 0")
        .groupBy("list")
        .agg(F.max("section").alias("last_section"))
    )

    interactions = purchases.select("customer_id", "product_id").dropna()
    skewed_customers = materialize_lookup_table(
        interactions.groupBy("customer_id")
        .count()
        .filter(F.col("count") > _HEAVY_BUYER)
    )
    skewed_seed_items = (
        interactions.join(skewed_customers, "customer_id")
        .distinct()
        .unionByName(skewed_customers, allowMissingColumns=True)
    )
    seed_items = (
        interactions.join(skewed_customers, "customer_id", "left_anti")
        .groupBy("customer_id")
        .agg(F.collect_set("product_id").alias("owned"))
        .selectExpr(
            "customer_id",
            "size(owned) AS count",
            "explode(array_append(owned, NULL)) AS product_id",
        )
    )
    candidates, skewed_candidates = (
        _fetch_top_candidates(df, chunks, long_lists, n)
        for df in (seed_items, skewed_seed_items)
    )
    repartitioned = repartition_by_workload(
        candidates,
        "customer_id",
        work_rows=_CANDIDATES_PER_PURCHASE * interactions.count(),
    )
    top_products = _top_unpurchased_products(repartitioned, n).union(
        _top_unpurchased_products(skewed_candidates, n)
    )
    return top_products.join(popularity, "rank").select(
        "customer_id", "position", "product_id", "score"
    )
