"""One job per model: train it, save it to ``<folder>/model``, and score with the saved model."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from orderloom.learning import cancellation, churn, recommendations, segments
from orderloom.model import Shop


def predict_churn(
    shop: Shop, folder: str, cutoff: date, horizon_days: int = churn.HORIZON_DAYS
) -> DataFrame:
    """Predict each customer's probability of placing no order within the horizon starting at the cutoff.

    The model is trained on the last full horizon before the cutoff, so all labels are known by the cutoff.
    """
    features_as_of = partial(
        churn.customers_as_of,
        churn.order_history(shop),
        shop.customers,
        horizon_days=horizon_days,
    )
    churn.train_churn_model(
        features_as_of(cutoff - timedelta(days=horizon_days)), f"{folder}/model"
    )
    return churn.score_churn(features_as_of(cutoff), f"{folder}/model")


def predict_cancellations(shop: Shop, folder: str, cutoff: date) -> DataFrame:
    """Predict the cancellation probability of each order on or after the cutoff."""
    orders = cancellation.order_features(shop, cutoff)
    cancellation.train_cancellation_model(orders, f"{folder}/model")
    return cancellation.score_cancellations(orders, f"{folder}/model")


def segment_customers(shop: Shop, folder: str) -> DataFrame:
    """Cluster named customers into four segments by recency, frequency and net spending."""
    customers = segments.segment_measures(shop)
    segments.train_segments(customers, f"{folder}/model")
    return segments.assign_segments(customers, f"{folder}/model")


def recommend_products(shop: Shop, folder: str, cutoff: date) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on purchases before the cutoff."""
    purchases = recommendations.purchases_before(shop, cutoff)
    recommendations.train_recommender(purchases, f"{folder}/model")
    return recommendations.recommend(purchases, f"{folder}/model")
