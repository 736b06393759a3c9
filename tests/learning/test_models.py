"""Test held-out accuracy on the snapshots and check that data on or after the cutoff does not leak into predictions."""

import random
from collections import Counter
from datetime import date
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.learning import jobs, queries
from orderloom.learning.categories import predict_categories
from orderloom.learning.demand import category_demand_forecast
from orderloom.model import UNKNOWN_CUSTOMER
from orderloom.sources import snapshot
from tests.builders import line, collect_tuples, order, product, build_sales


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def load_purchases(folder):
    tables = [
        pd.read_parquet(f"{folder}/wh_{name}.parquet")
        for name in ("order_items", "orders", "products")
    ]
    lines = tables[0].merge(tables[1]).merge(tables[2], how="left")
    return lines[(lines.quantity > 0) & lines.order_date.notna()]


def alter_orders_from_cutoff(shop, cutoff, **columns):
    """Return a copy of the shop with the given columns overwritten for orders on or after the cutoff."""
    is_future = F.col("order_date").cast("date") >= cutoff
    overrides = {
        name: F.when(is_future, value).otherwise(F.col(name))
        for name, value in columns.items()
    }
    return shop.replacing(orders=shop.orders.withColumns(overrides))


def assert_same_predictions(df, expected, *keys):
    actual = df.toPandas().set_index(list(keys)).iloc[:, -1].to_dict()
    assert actual == pytest.approx(
        expected.set_index(list(keys)).iloc[:, -1].to_dict(), abs=1e-6
    )


def test_churn_model_is_accurate_without_future_leakage(spark, data_root, folder):
    shop = snapshot.warehouse(spark, f"{data_root}/sf0.01")
    cutoff = date(2025, 3, 1)
    scored = queries.churn_model(spark, f"{data_root}/sf0.01", cutoff).toPandas()
    assert area_under_curve(scored.churned, scored.churn_probability) >= 0.8
    assert scored.churn_probability.mean() == pytest.approx(
        scored.churned.mean(), abs=0.1
    )

    orders = shop.orders.where(F.col("customer_id") != UNKNOWN_CUSTOMER).toPandas()
    retained_ids = set(
        orders.customer_id[
            orders.order_date.between("2025-03-01", "2025-05-30", inclusive="left")
        ]
    )
    existing_ids = orders.customer_id[orders.order_date < "2025-03-01"]
    assert dict(zip(scored.customer_id, scored.churned)) == {
        key: key not in retained_ids for key in existing_ids
    }

    altered_shop = alter_orders_from_cutoff(shop, cutoff, customer_id="someone else")
    assert_same_predictions(
        jobs.predict_churn(altered_shop, folder, cutoff), scored, "customer_id"
    )


def test_cancellation_model_is_accurate_without_label_leakage(spark, data_root, folder):
    shop = snapshot.warehouse(spark, f"{data_root}/sf0.01")
    cutoff = date(2025, 1, 1)
    scored = queries.cancellation_model(spark, f"{data_root}/sf0.01", cutoff).toPandas()
    assert area_under_curve(scored.cancelled, scored.cancel_probability) >= 0.6
    assert scored.cancel_probability.mean() == pytest.approx(
        scored.cancelled.mean(), abs=0.03
    )
    assert len(scored) == shop.orders.where("year(order_date) >= 2025").count()

    altered_shop = alter_orders_from_cutoff(shop, cutoff, status="CANCELLED")
    assert_same_predictions(
        jobs.predict_cancellations(altered_shop, folder, cutoff), scored, "order_id"
    )


@pytest.mark.parametrize("job", [jobs.predict_churn, jobs.predict_cancellations])
def test_classifiers_return_probabilities_with_minimal_history(shop, folder, job):
    tables = shop(
        orders=[
            order("O1", "unlisted", "2024-12-31"),
            order("O2", "", "2025-01-01", None, None),
        ]
    )
    [(_, _, probability)] = collect_tuples(job(tables, folder, date(2025, 1, 1)))
    assert 0 < probability < 1


def test_four_segments_explain_most_of_the_variance(spark, data_root):
    customers = queries.customer_clusters(spark, f"{data_root}/sf0.01").toPandas()
    log_features = np.log1p(
        customers[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    standardized = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = standardized - standardized.groupby(customers.cluster).transform("mean")
    assert set(customers.cluster) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.45 * (standardized**2).to_numpy().sum()


def test_identical_customers_share_a_segment(shop, folder):
    segmented = jobs.segment_customers(
        shop(**build_sales((-5, "C1"), (-5, "C2"), (9, "C3", None))), folder
    )
    assert sorted(collect_tuples(segmented)) == [
        ("C1", 0, 1, -5, 0),
        ("C2", 0, 1, -5, 0),
    ]


def test_recommendations_beat_best_seller_baseline(spark, data_root):
    purchases = load_purchases(f"{data_root}/sf0.1").query(
        "customer_id != @UNKNOWN_CUSTOMER"
    )
    history = purchases[purchases.order_date < "2025-01-01"]
    held_out = set(
        purchases.loc[
            purchases.order_date >= "2025-01-01", ["customer_id", "product_id"]
        ].itertuples(index=False)
    )
    customer_products = history.groupby("customer_id").product_id.agg(set).to_dict()
    best_sellers = list(
        history.groupby("product_id")
        .customer_id.nunique()
        .mul(-1)
        .sort_values(kind="stable")
        .index
    )
    baseline = {
        (customer, item)
        for customer, items in customer_products.items()
        for item in [
            item for item in best_sellers[: len(items) + 10] if item not in items
        ][:10]
    }

    result = (
        queries.product_recommendations(spark, f"{data_root}/sf0.1")
        .toPandas()
        .sort_values("position")
    )
    recommended = set(zip(result.customer_id, result.product_id))
    assert len(recommended) == len(result) == len(baseline)
    assert not any(
        item in customer_products[customer] for customer, item in recommended
    )
    assert not (result.groupby("customer_id").score.diff() > 0).any()
    assert len(recommended & held_out) > len(baseline & held_out)


def test_recommendations_match_unpruned_model_and_ignore_future_purchases(shop, folder):
    rng = random.Random(0)
    catalogue = [f"P{n:02d}" for n in range(70)]
    baskets = [
        (f"C{rng.randrange(40)}", rng.sample(catalogue, rng.choice([1, 2, 3, 25])))
        for _ in range(150)
    ]
    purchased = {
        customer: {
            item for buyer, items in baskets if buyer == customer for item in items
        }
        for customer, _ in baskets
    }
    buyer_counts = Counter(item for items in purchased.values() for item in items)
    order_counts = Counter(item for _, items in baskets for item in items)
    pair_counts = Counter(
        pair for _, items in baskets for pair in permutations(items, 2)
    )

    def rank_candidates(items):
        def score(candidate):
            return max(
                max(pair_counts[item, candidate] - 1, 0) / (order_counts[item] + 10)
                for item in items
            ) + buyer_counts[candidate] / len(purchased)

        return sorted(
            (-score(candidate), -buyer_counts[candidate], candidate)
            for candidate in buyer_counts.keys() - items
        )[:10]

    expected = {
        (customer, n, item, -score)
        for customer in purchased
        for n, (score, _, item) in enumerate(rank_candidates(purchased[customer]), 1)
    }
    dated_baskets = [(*basket, "2025-03-31 23:59:59") for basket in baskets] + [
        ("C1", ["P00", "unseen"], "2025-04-01")
    ] * 50
    tables = shop(
        orders=[
            order(f"O{n}", customer, timestamp)
            for n, (customer, _, timestamp) in enumerate(dated_baskets)
        ],
        order_items=[
            line(f"O{n}", item)
            for n, (_, items, _) in enumerate(dated_baskets)
            for item in items
        ],
    )
    assert (
        set(collect_tuples(jobs.recommend_products(tables, folder, date(2025, 4, 1))))
        == expected
    )


def test_recommends_all_unpurchased_products_when_fewer_than_ten(shop, folder):
    catalogue = [f"P{n:02d}" for n in range(40)]
    tables = shop(
        orders=[
            order("O1", "all"),
            order("O2", "most"),
            order("O3", "too late", "2025-04-01"),
        ],
        order_items=[line("O1", item) for item in catalogue]
        + [line("O2", item, -1 if item in ("P07", "P39") else 1) for item in catalogue]
        + [line("O3", "unseen")],
    )
    recommended = jobs.recommend_products(tables, folder, date(2025, 4, 1))
    assert [row[:3] for row in sorted(collect_tuples(recommended))] == [
        ("most", 1, "P07"),
        ("most", 2, "P39"),
    ]


def test_demand_forecast_beats_recent_mean_baseline(spark, data_root):
    shop = snapshot.warehouse(spark, f"{data_root}/sf0.1")
    cutoff = date(2025, 5, 1)
    sales = load_purchases(f"{data_root}/sf0.1").query("status != 'CANCELLED'")

    def sum_units(start, end):
        return (
            sales[sales.order_date.between(start, end, inclusive="left")]
            .groupby("category")
            .quantity.sum()
        )

    forecast = queries.category_demand_forecast(
        spark, f"{data_root}/sf0.1", cutoff
    ).toPandas()
    recent_mean = forecast.category.map(sum_units("2025-04-03", "2025-05-01") / 28)
    error = (forecast.forecast_units - forecast.actual_units).abs().sum()
    assert (
        forecast.groupby("category").actual_units.sum().to_dict()
        == sum_units("2025-05-01", "2025-05-29").to_dict()
    )
    assert error <= 0.85 * (recent_mean - forecast.actual_units).abs().sum()

    altered_shop = alter_orders_from_cutoff(shop, cutoff, status="CANCELLED")
    assert_same_predictions(
        category_demand_forecast(altered_shop, cutoff), forecast, "category", "day"
    )


def test_category_model_predicts_most_categories_from_names(spark, data_root):
    products = queries.product_category_model(spark, f"{data_root}/sf0.01").toPandas()
    labelled = products.dropna(subset="category")
    assert set(products.predicted_category) <= set(labelled.category)
    assert (labelled.category == labelled.predicted_category).mean() >= 0.85


def test_category_prediction_excludes_own_label(shop):
    rows = [product(f"P{n}", "Books", f"Novel {n}") for n in range(5)]
    rows += [product("odd", "Unique", "Zeppelin"), product("nameless", None, None)]
    predicted = dict(
        collect_tuples(
            predict_categories(shop(products=rows).products),
            "product_id",
            "predicted_category",
        )
    )
    assert (predicted["odd"], predicted["nameless"]) == ("Books", "Books")
    assert collect_tuples(
        predict_categories(shop(products=rows[:1]).products), "predicted_category"
    ) == [(None,)]
