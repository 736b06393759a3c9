"""Hot key detection and skew-aware joins between rows and their per-key aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.sources.scratch import materialize

MAX_HOT_KEYS = 20_000

_MIN_HOT_ROWS = 100
_SAMPLE_FRACTION = 0.03


def is_sampled_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate that is true for keys that are hot in a sample of ``df``.

    ``df`` must be materialized and ``key`` must be a long column. The predicate is approximate, so it may select a
    row's execution path but must never affect its result.
    """
    sample = df.select(key).sample(_SAMPLE_FRACTION, seed=0)
    threshold = max(sample.count() / MAX_HOT_KEYS, _MIN_HOT_ROWS * _SAMPLE_FRACTION)
    hot_keys = ", ".join(
        f"{value}L"
        for value, _ in sample.groupBy(key)
        .count()
        .filter(F.col("count") > threshold)
        .collect()
    )
    return F.expr(f"{key} IN ({hot_keys})") if hot_keys else F.lit(False)


def skew_aware_join(df: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Inner-join a materialized DataFrame to a per-key summary, handling hot keys separately to avoid skew.

    ``summary`` has one narrow row per key, with that key's row count in ``occurrences``. A hot key accounts for more
    than ``1 / MAX_HOT_KEYS`` of all occurrences, so there are fewer than ``MAX_HOT_KEYS`` of them. Hot keys use a
    broadcast join, so their rows are not shuffled. The rest of the summary grows with the data and is never broadcast;
    it uses a sort-merge join, whose shuffle is evenly distributed.
    """
    summary = materialize(summary)
    key_hash = f"xxhash64({', '.join(keys)})"
    total = summary.agg(F.sum("occurrences")).first()[0] or 0
    hot_keys = (
        summary.filter(F.col("occurrences") > max(total / MAX_HOT_KEYS, _MIN_HOT_ROWS))
        .selectExpr(key_hash)
        .collect()
    )
    hot_hashes = ", ".join(f"{value}L" for (value,) in hot_keys)
    is_hot = F.expr(f"{key_hash} IN ({hot_hashes})") if hot_keys else F.lit(False)
    hot_joined = df.filter(is_hot).join(F.broadcast(summary.filter(is_hot)), keys)
    return hot_joined.unionByName(
        df.filter(~is_hot).join(summary.filter(~is_hot).hint("merge"), keys)
    )
