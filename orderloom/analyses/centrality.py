"""PageRank on the co-purchase graph, in which products are linked by shared baskets.

Links from regular baskets are partitioned into a 2D grid once, so each iteration shuffles only a few values per
product. Large baskets are never expanded into links: each contributes a sum over its products, computed in linear time.
"""

import math
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import coalesce_zero
from orderloom.model import Shop
from orderloom.operators.giants import LargeBaskets
from orderloom.operators.ordering import with_position
from orderloom.operators.pairs import PairCounts, both_directions
from orderloom.sources.scratch import (
    materialize_lookup_table,
    materialize,
    replace_materialized,
)

# Below this many links, a separate shard is not worth the overhead.
_LINKS_PER_SHARD = 5_000

# Maximum number of source scores, and of target sums, that a task holds.
_PRODUCTS_PER_SLICE = 2_000_000


def _compute_product_weights(
    indices: DataFrame, links: DataFrame, large_baskets: LargeBaskets | None
) -> DataFrame:
    """Return each indexed product's ``partner_count``, ``links``, large-basket ``mask`` and ``weight``.

    The weight is the product's total number of basket co-occurrences with other products.
    """
    is_new_partner = F.lit(True)
    if large_baskets:
        links = large_baskets.with_shared(links, "product_id", "partner")
        is_new_partner = F.col("shared_giants") == 0
    partials = links.select(
        "product_id",
        is_new_partner.cast("long").alias("partner_count"),
        F.lit(1).alias("links"),
        F.lit(0).alias("mask"),
        F.col("orders").alias("weight"),
    )
    if large_baskets:
        weight = sum(
            flag * (size - 1)
            for flag, size in zip(
                large_baskets.memberships(), large_baskets.sizes.values()
            )
        )
        partials = partials.union(
            large_baskets.with_fellows().select(
                "product_id", "fellows", F.lit(0), "mask", weight
            )
        )
    partials = partials.unionByName(
        indices.toDF("product_id"), allowMissingColumns=True
    )
    return partials.groupBy("product_id").agg(
        *[coalesce_zero(F.sum(col)).alias(col) for col in partials.columns[1:]]
    )


class _LinkShards:
    """Context manager that caches the links in shards and unpersists them on exit.

    Products are indexed from 0 and assigned to slices round-robin. A shard holds the links from one source slice to one
    target slice, so a score is sent to one grid row and an inflow is read from one column, even for a best-seller.
    """

    def __init__(self, links: DataFrame, product_count: int, desired_shards: int):
        num_shards = min(
            links.sparkSession.sparkContext.defaultParallelism, desired_shards
        )
        min_slices = product_count // _PRODUCTS_PER_SLICE + 1
        self._sources = max(math.isqrt(num_shards), min_slices)
        self._targets = max(num_shards // self._sources, min_slices)
        shard = self._shard(
            F.col("product_id") % self._sources, F.col("partner") % self._targets
        )
        slice_offset = F.expr(f"int(product_id DIV {self._sources})").alias("place")
        self._shards = self._by_shard(
            links.select(shard, slice_offset, "partner", "orders")
        )

    def __enter__(self) -> Self:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        self._shards.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self._shards.unpersist()

    def inflows(self, shares: DataFrame) -> DataFrame:
        """Given every product's ``share``, return one ``inflow`` per link: the source's share times the order count."""
        vectors = (
            shares.groupBy((F.col("product_id") % self._sources).alias("source"))
            .agg(
                F.sort_array(F.collect_list(F.struct("product_id", "share")))[
                    "share"
                ].alias("shares")
            )
            .withColumn(
                "target", F.explode(F.sequence(F.lit(0), F.lit(self._targets - 1)))
            )
            .select(self._shard(F.col("source"), F.col("target")), "shares")
        )
        return self._shards.join(
            self._by_shard(vectors).hint("shuffle_hash"), "shard"
        ).select(
            F.col("partner").alias("product_id"),
            (F.col("orders") * F.get("shares", "place")).alias("inflow"),
        )

    def _shard(self, source: Column, target: Column) -> Column:
        return (source * self._targets + target).cast("int").alias("shard")

    def _by_shard(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._sources * self._targets, "shard")


def _large_basket_inflows(large_baskets: LargeBaskets, shares: DataFrame) -> DataFrame:
    """Compute each product's ``inflow`` from its large baskets by summing the shares of their other products."""
    memberships = large_baskets.memberships()
    share = F.col("share")
    basket_totals = shares.agg(
        *[coalesce_zero(F.sum(flag * share)) for flag in memberships]
    ).first()
    inflow = sum(
        flag * (total - share) for flag, total in zip(memberships, basket_totals)
    )
    return shares.select("product_id", inflow.alias("inflow"))


def _page_rank(
    indices: DataFrame,
    counts: PairCounts,
    iterations: int,
    damping: float,
    links_per_shard: int,
) -> DataFrame:
    links = both_directions(materialize(counts.counted), "product_id", "partner")
    products = materialize(_compute_product_weights(indices, links, counts.giants))
    has_partner = F.col("weight") > 0
    n_sold, n_linked, n_links = products.agg(
        F.count("*"), F.count_if(has_partner), coalesce_zero(F.sum("links"))
    ).first()
    product_count = max(n_linked, 1)

    passthrough_cols = [
        F.max(col).alias(col) for col in ("partner_count", "weight", "mask")
    ]
    new_score = ((1 - damping) / product_count + damping * F.sum("inflow")).alias(
        "score"
    )
    scores = products.withColumn("score", F.lit(1 / product_count))
    with _LinkShards(links, n_sold, n_links // links_per_shard + 1) as shards:
        for _ in range(iterations):
            shares = scores.withColumn("share", F.try_divide("score", "weight"))
            inflows = shards.inflows(shares)
            if counts.giants:
                inflows = inflows.union(_large_basket_inflows(counts.giants, shares))
            contributions = inflows.unionByName(products, allowMissingColumns=True)
            scores = replace_materialized(
                scores,
                contributions.groupBy("product_id").agg(*passthrough_cols, new_score),
            )
    return scores.filter(has_partner).select("product_id", "partner_count", "score")


def product_centrality(
    shop: Shop,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = _LINKS_PER_SHARD,
) -> DataFrame:
    """Return the weighted PageRank ``score`` and ``partner_count`` of each product that shares a basket with another.

    Product ids are temporarily mapped to consecutive indices, so a link can look up its source's score by position.
    """
    sold_products = with_position(
        shop.order_items.select("product_id").distinct(), ["product_id"]
    )
    indices = materialize_lookup_table(
        sold_products.select("product_id", (F.col("position") - 1).alias("number"))
    )
    lines = shop.order_items.join(indices, "product_id").select(
        "order_id", F.col("number").alias("product_id")
    )
    counts = PairCounts.of_lines(materialize(lines))
    scores = _page_rank(
        indices.select("number"), counts, iterations, damping, links_per_shard
    )
    return (
        scores.withColumnRenamed("product_id", "number")
        .join(indices, "number")
        .select(scores.columns)
    )
