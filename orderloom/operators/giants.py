"""Bitmask encoding for the few largest baskets, which have too many product pairs to enumerate.

Each large basket is assigned one bit, and each product has a ``mask`` of the large baskets that contain it. The
number of large baskets two products share is the bit count of the bitwise AND of their masks.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import coalesce_zero
from orderloom.operators.ordering import top_per_group
from orderloom.operators.rows import join_aggregate
from orderloom.operators.tiles import pairs_with, pairs_within
from orderloom.sources.scratch import materialize_lookup_table, materialize

# The number of bits in a long, excluding the sign bit.
MAX_LARGE_BASKETS = 63


def _order_bitmask(order_ids: Iterable[str]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("order_id") == key, 1 << bit)
            for bit, key in enumerate(order_ids)
        ]
    ).cast("long")


@dataclass(frozen=True)
class LargeBaskets:
    """A bitmask index of large baskets.

    ``members`` has one row per ``order_id`` and ``product_id``. ``sizes`` maps order ids to sizes, largest first.
    """

    members: DataFrame
    sizes: dict[str, int]
    masks: DataFrame

    @classmethod
    def of(cls, order_lines: DataFrame) -> LargeBaskets | None:
        """Build the index from the lines of at most ``MAX_LARGE_BASKETS`` orders. Return None for empty input."""
        members = materialize(order_lines.select("order_id", "product_id").distinct())
        sizes = dict(
            members.groupBy("order_id")
            .count()
            .orderBy(F.desc("count"), "order_id")
            .take(MAX_LARGE_BASKETS + 1)
        )
        if not sizes:
            return None
        if len(sizes) > MAX_LARGE_BASKETS:
            raise ValueError(f"A mask has room for only {MAX_LARGE_BASKETS} baskets.")
        return cls(
            members,
            sizes,
            materialize_lookup_table(
                members.groupBy("product_id").agg(
                    F.bit_or(_order_bitmask(sizes)).alias("mask")
                )
            ),
        )

    def memberships(self) -> list[Column]:
        """Return one indicator column per large basket: 1 if its bit is set in the row's ``mask``, otherwise 0."""
        return [
            coalesce_zero(F.getbit("mask", F.lit(bit))).cast("long")
            for bit in range(len(self.sizes))
        ]

    def with_shared(self, pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
        """Add ``shared_giants``, the number of large baskets that contain both products of each pair."""
        pairs_with_masks = pairs.join(
            self.masks.toDF(left_col, "a"), left_col, "left"
        ).join(self.masks.toDF(right_col, "b"), right_col, "left")
        shared_count = coalesce_zero(F.bit_count(F.col("a").bitwiseAND(F.col("b"))))
        return pairs_with_masks.select(
            *pairs.columns, shared_count.alias("shared_giants")
        )

    def pairs_sharing(
        self, min_shared: int, max_ids_per_mask: int | None = None
    ) -> DataFrame:
        """Return a superset of the product pairs that share at least ``min_shared`` large baskets.

        If ``max_ids_per_mask`` is set, only that many of the lowest product ids are considered for each mask.

        A qualifying pair still co-occurs in its smallest shared basket after each product is dropped from its
        ``min_shared - 1`` largest baskets. This prefix filtering eliminates the very largest baskets before pairing.
        """
        larger_basket_count = F.bit_count(
            F.col("mask").bitwiseAND(_order_bitmask(self.sizes) - 1)
        )
        filtered_members = self._masked_members(max_ids_per_mask).filter(
            larger_basket_count >= min_shared - 1
        )
        return pairs_within(filtered_members, "order_id", "product_id")

    def pairs_with_first(self, max_ids_per_mask: int) -> DataFrame:
        """Pair each product with the lowest ``max_ids_per_mask`` product ids of every mask that overlaps its own."""
        return pairs_with(
            self._masked_members(max_ids_per_mask),
            self.members,
            "order_id",
            "product_id",
        )

    def with_fellows(self) -> DataFrame:
        """Return each product's ``mask`` and ``fellows``, the number of other products sharing a large basket with it.

        Products with the same mask have the same count, so distinct masks are paired instead of individual products.
        """
        mask_counts = materialize_lookup_table(self.masks.groupBy("mask").count())
        masks_per_basket = (
            self._masked_members()
            .select("order_id", "mask")
            .distinct()
            .join(mask_counts, "mask")
        )
        overlaps = pairs_within(
            masks_per_basket.withColumn("kind", F.struct("mask", "count")),
            "order_id",
            "kind",
        )
        both_directions = F.array(
            F.struct("low.mask", "high.count"), F.struct("high.mask", "low.count")
        )
        counts = mask_counts.union(
            overlaps.distinct().select(F.inline(both_directions))
        )
        return join_aggregate(
            self.masks,
            counts.groupBy("mask").agg((F.sum("count") - 1).alias("fellows")),
            "mask",
        )

    def _masked_members(self, max_ids_per_mask: int | None = None) -> DataFrame:
        masks = (
            self.masks
            if max_ids_per_mask is None
            else top_per_group(self.masks, "mask", ["product_id"], max_ids_per_mask)
        )
        return self.members.join(masks, "product_id")
