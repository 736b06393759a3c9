"""Predict product categories from product names, to impute missing categories and flag likely mislabelled ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.text import strip
from orderloom.operators.rows import join_aggregate


def predict_categories(products: DataFrame, num_folds: int = 20) -> DataFrame:
    """Return each product's stored ``category`` and an out-of-fold ``predicted_category``.

    Each token in a name votes for the categories of other products that contain it, and a token concentrated in
    one category outweighs many ambiguous ones. Names are hashed into folds, and each fold's votes are computed
    from the other folds only. An empty token is added to every name to act as the class prior.
    """
    name = F.lower(F.upper(strip(F.coalesce("product_name", F.lit("")))))
    tokens = F.array_union(
        F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0), F.lit([""])
    )
    product_tokens = products.select(
        "product_id",
        "category",
        F.pmod(F.xxhash64(name), F.lit(num_folds)).alias("fold"),
        F.explode(tokens).alias("word"),
    )
    token_counts = product_tokens.groupBy(
        "word", "fold", F.col("category").alias("candidate")
    ).count()

    confidence = F.col("count") / (
        F.sum("count").over(Window.partitionBy("word", "fold")) + 0.5
    )
    votes = (
        token_counts.select("word", "fold")
        .distinct()
        .join(token_counts.withColumnRenamed("fold", "teacher"), "word")
        .filter((F.col("teacher") != F.col("fold")) & F.col("candidate").isNotNull())
        .groupBy("word", "fold", "candidate")
        .agg(F.sum("count").alias("count"))
        .withColumn("vote", (-F.log1p(-(confidence**2))).cast("decimal(18, 12)"))
    )
    predictions = (
        join_aggregate(product_tokens, votes, ["word", "fold"])
        .groupBy("product_id", "candidate")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id")
        .agg(
            F.max(F.struct("votes", "candidate"))["candidate"].alias(
                "predicted_category"
            )
        )
    )
    return products.select("product_id", "category").join(
        predictions, "product_id", "left"
    )
