"""Exact medians of amounts per key, without collecting all of a key's values in one task as ``median`` does."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import coalesce_zero

# Amounts have two decimal places, so a bucket of this width holds at most 100,000 distinct values.
_BUCKET_WIDTH = 1_000


def exact_medians(
    df: DataFrame, key: str, amount_col: str, band_width: int = _BUCKET_WIDTH
) -> DataFrame:
    """Return the ``median`` of the non-null amounts per key, averaging the two middle values for an even count.

    A histogram of the amounts locates the one or two buckets that contain the median. Only the distinct amounts
    in those buckets are then sorted.
    """
    value_counts_df = (
        df.filter(F.col(amount_col).isNotNull())
        .groupBy(key, amount_col)
        .agg(F.count("*").alias("weight"))
        .withColumn(
            "band",
            coalesce_zero(F.floor(F.col(amount_col).cast("double") / band_width)),
        )
        .repartition(key, "band")
    )
    cumulative_weight = F.col("through")
    weight = F.col("weight")
    total = F.col("total")
    contains_median = (2 * cumulative_weight >= total) & (
        2 * (cumulative_weight - weight) <= total
    )

    key_window = Window.partitionBy(key)
    bucket_window = Window.partitionBy(key, "band").orderBy(amount_col)
    median_buckets_df = (
        value_counts_df.groupBy(key, "band")
        .agg(F.sum(weight).alias("weight"))
        .withColumns(
            {
                "through": F.sum(weight).over(key_window.orderBy("band")),
                "total": F.sum(weight).over(key_window),
            }
        )
        .filter(contains_median)
        .select(key, "band", "total", (cumulative_weight - weight).alias("below_band"))
    )
    return (
        value_counts_df.join(median_buckets_df, [key, "band"])
        .withColumn("through", F.col("below_band") + F.sum(weight).over(bucket_window))
        .filter(contains_median)
        .groupBy(key)
        .agg(((F.min(amount_col) + F.max(amount_col)) / 2).alias("median"))
    )
