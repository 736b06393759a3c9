import random

from orderloom.learning import recommendations
from orderloom.sources.tables import literal_table
from tests.builders import collect_multiset
from tests.plans.support import track_rows_shuffled


def test_candidates_are_not_shuffled_and_heavy_buyer_path_matches_default(
    scattered, folder, monkeypatch
):
    rng = random.Random(0)
    rows = [
        (f"C{n}", f"O{n}", f"P{item}")
        for n in range(100)
        for item in rng.sample(range(60), 14 + n % 3)
    ]
    purchases = literal_table(
        scattered, rows, "customer_id string, order_id string, product_id string"
    )
    recommendations.train_recommender(purchases, folder)
    with track_rows_shuffled(scattered) as rows_shuffled:
        recommended = collect_multiset(recommendations.recommend(purchases, folder))
    assert len(recommended) == 1_000 and max(rows_shuffled) <= len(rows) + 100

    monkeypatch.setattr(recommendations, "_HEAVY_BUYER", 15)
    monkeypatch.setattr(recommendations, "_SECTION", 4)
    assert collect_multiset(recommendations.recommend(purchases, folder)) == recommended
