"""Logistic regression pipeline shared by the churn and cancellation models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.sources.scratch import checkpoint
from orderloom.sources.tables import literal_table


def log_scale(value: Column) -> Column:
    """Apply ln(1 + x) to dampen outliers such as resellers and bulk orders. Negative and null values count as 0."""
    return F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))


def train_classifier(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], model_path: str
) -> None:
    """Train a binary classifier on numeric and string features, and overwrite the model at ``model_path``.

    Feature hashing keeps the model size fixed regardless of feature cardinality. One dummy row per class, with
    null features, keeps training possible when a class is missing or the input is empty.
    """
    dummy_df = literal_table(df.sparkSession, [(0.0,), (1.0,)], "label double")
    labelled_df = df.select(
        F.col(label_col).cast("double").alias("label"), *feature_cols
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols), outputCol="features", numFeatures=2**13
        ),
        LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4),
    ]
    training_df = checkpoint(
        labelled_df.unionByName(dummy_df.coalesce(1), allowMissingColumns=True)
    )
    Pipeline(stages=stages).fit(training_df).write().overwrite().save(model_path)


def with_probability(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Score rows with the saved model and add the positive class probability as ``output_col``."""
    return (
        PipelineModel.load(model_path)
        .transform(df)
        .withColumn(output_col, vector_to_array("probability")[1])
    )
