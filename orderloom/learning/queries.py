"""Entry points that train and score models on a snapshot folder's warehouse. Models are saved to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.learning import categories, demand, jobs
from orderloom.sources.scratch import scratch_folder
from orderloom.sources.snapshot import warehouse
from orderloom.sources.tables import overwrite_table


def churn_model(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 3, 1)
) -> DataFrame:
    """Predict each customer's probability of placing no order in the 90 days starting at the cutoff."""
    return jobs.predict_churn(
        warehouse(spark, folder), scratch_folder(spark, "churn"), cutoff
    )


def cancellation_model(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the cancellation probability of each order on or after the cutoff."""
    return jobs.predict_cancellations(
        warehouse(spark, folder), scratch_folder(spark, "cancellation"), cutoff
    )


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster named customers into four segments by recency, frequency and net spending."""
    return jobs.segment_customers(
        warehouse(spark, folder), scratch_folder(spark, "segments")
    )


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Write and return the top ten unpurchased products per customer, based on purchases before the cutoff."""
    output_dir = scratch_folder(spark, "recommender")
    return overwrite_table(
        jobs.recommend_products(warehouse(spark, folder), output_dir, cutoff),
        f"{output_dir}/recommendations",
    )


def category_demand_forecast(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 5, 1)
) -> DataFrame:
    """Write and return forecast and actual units per category for the 28 days starting at the cutoff."""
    forecast = demand.category_demand_forecast(warehouse(spark, folder), cutoff)
    return overwrite_table(forecast, f"{scratch_folder(spark, 'demand')}/forecast")


def product_category_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's stored category and the category predicted from its name."""
    return categories.predict_categories(warehouse(spark, folder).products)
