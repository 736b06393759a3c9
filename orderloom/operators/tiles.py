"""Pair generation within groups of any size, for when explicit pairs are required. Callers prune the groups first.

Large groups are hashed into tiles. Each pair of tiles has its own key, so a task holds at most two tiles at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.rows import repartition_for_expansion
from orderloom.sources.scratch import materialize_lookup_table

TILE_SIZE = 512


def _find_large_groups(members: DataFrame, group: str, tile_size: int) -> DataFrame:
    tile_counts_df = members.groupBy(group).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    return materialize_lookup_table(tile_counts_df.filter(F.col("tiles") > 1))


def _with_tile_count(
    df: DataFrame, large_groups_df: DataFrame, group: str
) -> DataFrame:
    return df.join(large_groups_df, group, "left").fillna({"tiles": 1})


def _assign_tile(member: str) -> Column:
    return F.pmod(F.xxhash64(member), F.col("tiles"))


def _explode_tiles() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))


def _normalize_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.select(
        F.least("one", "other").alias("low"), F.greatest("one", "other").alias("high")
    )


def pairs_within(
    members: DataFrame, group: str, member: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each member pair ``low < high`` once per shared group. Members must be distinct within their group."""
    tiles_df = (
        _with_tile_count(members, _find_large_groups(members, group, tile_size), group)
        .groupBy(group, "tiles", _assign_tile(member).alias("tile"))
        .agg(F.collect_list(member).alias("members"))
        .withColumn("other_tile", _explode_tiles())
        .select(
            group,
            F.sort_array(F.array("tile", "other_tile")).alias("meeting"),
            "members",
        )
    )
    tile_pairs_df = (
        repartition_for_expansion(tiles_df, group, "meeting")
        .groupBy(group, "meeting")
        .agg(F.collect_list("members").alias("sides"))
    )
    return _normalize_pairs(
        tile_pairs_df.withColumn(
            "meets_itself", F.col("meeting")[0] == F.col("meeting")[1]
        )
        .filter(F.col("meets_itself") | (F.size("sides") == 2))
        .withColumn("one", F.explode(F.element_at("sides", 1)))
        .withColumn("other", F.explode(F.element_at("sides", -1)))
        .filter(~F.col("meets_itself") | (F.col("one") < F.col("other")))
    )


def pairs_with(
    chosen: DataFrame,
    members: DataFrame,
    group: str,
    member: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Pair each chosen member with the rest of its group as ``low < high``. A pair appears twice if both are chosen."""
    large_groups_df = _find_large_groups(members, group, tile_size)

    def repartition_by_tile(df: DataFrame, tile: Column, alias: str) -> DataFrame:
        tiled_df = _with_tile_count(df, large_groups_df, group).select(
            group, tile.alias("tile"), F.col(member).alias(alias)
        )
        return repartition_for_expansion(tiled_df, group, "tile")

    pairs_df = repartition_by_tile(members, _assign_tile(member), "one").join(
        repartition_by_tile(chosen, _explode_tiles(), "other"), [group, "tile"]
    )
    return _normalize_pairs(pairs_df.filter(F.col("one") != F.col("other")))
