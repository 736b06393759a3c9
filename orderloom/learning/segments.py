"""Customer segmentation using k-means on recency, frequency and net spending (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.analyses.customer_value import rfm_measures
from orderloom.functions.money import round_money
from orderloom.learning.classifier import log_scale
from orderloom.model import Shop
from orderloom.sources.scratch import checkpoint
from orderloom.sources.tables import literal_table, overwrite_table

MEASURES = ("recency_days", "frequency", "monetary")

_MODEL_COLUMNS = (
    "cluster int, centre array<double>, means array<double>, deviations array<double>"
)


def segment_measures(shop: Shop) -> DataFrame:
    """Return the RFM measures used for segmentation, checkpointed once for both training and cluster assignment."""
    return checkpoint(
        rfm_measures(shop).withColumn("monetary", round_money("monetary"))
    )


def _standardise_features(means: list[float], stddevs: list[float]) -> list[Column]:
    """Return z-scores of the log-scaled measures, using 0 for any measure with zero variance."""
    return [
        (log_scale(F.col(name)) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(MEASURES, means, stddevs)
    ]


def train_segments(
    customers: DataFrame, model_path: str, k: int = 4, seed: int = 42
) -> None:
    """Fit k-means and save one row per cluster, with its centroid and the feature scaling parameters."""
    log_features = [log_scale(F.col(name)) for name in MEASURES]
    stddev_exprs = [
        F.when(F.min(col) < F.max(col), F.stddev_pop(col)).otherwise(0.0)
        for col in log_features
    ]
    means, stddevs = customers.agg(
        F.array(*map(F.avg, log_features)), F.array(*stddev_exprs)
    ).first()
    # K-means needs at least two distinct points. Otherwise, fall back to a single cluster.
    centroids = [[0.0] * len(MEASURES)]
    if any(stddevs):
        features = customers.select(
            array_to_vector(F.array(*_standardise_features(means, stddevs))).alias(
                "features"
            )
        )
        centroids = [
            centroid.tolist()
            for centroid in KMeans(k=k, seed=seed, tol=0.01)
            .fit(features)
            .clusterCenters()
        ]
    rows = [
        (cluster, centroid, means, stddevs)
        for cluster, centroid in enumerate(centroids)
    ]
    overwrite_table(
        literal_table(customers.sparkSession, rows, _MODEL_COLUMNS), model_path
    )


def assign_segments(customers: DataFrame, model_path: str) -> DataFrame:
    """Assign each customer to the ``cluster`` with the nearest saved centroid."""
    distances = []
    for segment in (
        customers.sparkSession.read.schema(_MODEL_COLUMNS).parquet(model_path).collect()
    ):
        squared_diffs = [
            (x - coord) ** 2
            for x, coord in zip(
                _standardise_features(segment.means, segment.deviations), segment.centre
            )
        ]
        distances.append(
            F.struct(
                sum(squared_diffs).alias("distance"),
                F.lit(segment.cluster).alias("cluster"),
            )
        )
    nearest_cluster = (
        F.array_min(F.array(*distances))["cluster"]
        if distances
        else F.lit(None).cast("int")
    )
    return customers.withColumn("cluster", nearest_cluster)
