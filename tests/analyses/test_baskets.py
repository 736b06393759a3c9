import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from orderloom.analyses import baskets, similarity
from orderloom.analyses.centrality import product_centrality
from orderloom.analyses.similarity import similar_products
from tests.builders import line, collect_tuples, order, typed_shop
from tests.plans.support import track_rows_shuffled


def build_basket_lines(transactions):
    return [
        line(f"O{n}", product_id)
        for n, basket in enumerate(transactions)
        for product_id in basket
    ]


def random_baskets(count, products, largest):
    rng = random.Random(0)
    product_ids = [f"P{n}" for n in range(products)]
    return [
        rng.choices(product_ids, range(1, products + 1), k=rng.randint(1, largest))
        for _ in range(count)
    ]


def test_frequent_itemsets_of_any_size_match_brute_force(shop):
    transactions = (
        random_baskets(80, products=9, largest=7) + [[f"P{n}" for n in range(5)]] * 4
    )
    support = Counter(
        itemset
        for basket in transactions
        for size in range(2, 8)
        for itemset in combinations(sorted(set(basket)), size)
    )
    actual = baskets.frequent_product_sets(
        shop(order_items=build_basket_lines(transactions)), min_orders=4
    )
    assert sorted(collect_tuples(actual)) == sorted(
        (list(items), len(items), n) for items, n in support.items() if n >= 4
    )


def test_similar_products_match_brute_force_with_resellers(shop):
    transactions = (
        random_baskets(40, products=40, largest=9) + [[f"P{n}" for n in range(40)]] * 2
    )
    buyers = {
        product_id: {n for n, basket in enumerate(transactions) if product_id in basket}
        for product_id in transactions[-1]
    }
    eligible = sorted(
        product_id for product_id in buyers if len(buyers[product_id]) >= 5
    )
    jaccard = [
        (a, b, len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b]))
        for a, b in combinations(eligible, 2)
    ]
    tables = shop(
        orders=[order(f"O{n}", f"C{n}") for n in range(len(transactions))],
        order_items=build_basket_lines(transactions),
    )
    assert (
        sorted(collect_tuples(similar_products(tables)))
        == [row for row in jaccard if row[2] >= 0.3]
        != []
    )


def page_rank(transactions, iterations):
    weights = Counter(
        pair for basket in transactions for pair in permutations(set(basket), 2)
    )
    out_weights = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(iterations):
        previous = scores
        scores = dict.fromkeys(out_weights, 0.15 / len(out_weights))
        for (source, target), weight in weights.items():
            scores[target] += 0.85 * previous[source] * weight / out_weights[source]
    return Counter(source for source, _ in weights), scores


def test_centrality_iteration_shuffles_few_rows_per_product_regardless_of_partition_count(
    spark,
):
    session = spark.newSession()
    rng = random.Random(0)
    shuffle_totals = []
    session.conf.set("spark.sql.shuffle.partitions", "64")
    transactions = [[f"P{n}" for n in rng.sample(range(2_000), 500)] for _ in range(8)]
    for iterations in (1, 2):
        with track_rows_shuffled(session) as shuffled:
            product_centrality(
                typed_shop(session, order_items=build_basket_lines(transactions)),
                iterations,
            )
        shuffle_totals.append(sum(shuffled))
    assert shuffle_totals[1] - shuffle_totals[0] < 2_000 * (
        spark.sparkContext.defaultParallelism**0.5 + 3
    )


def test_two_resellers_add_no_candidate_pairs_to_similarity_search(shop, monkeypatch):
    pairs_with, candidates = similarity.pairs_with, []
    monkeypatch.setattr(
        similarity,
        "pairs_with",
        lambda *args: candidates.append(pairs_with(*args)) or candidates[-1],
    )
    buyers = {
        f"P{n:03d}": ["R1", "R2", f"A{n}", f"B{n}", f"C{n // 2}"] for n in range(200)
    }
    tables = shop(
        orders=[
            order(buyer, buyer)
            for buyer in {buyer for buyer_ids in buyers.values() for buyer in buyer_ids}
        ],
        order_items=[
            line(buyer, product_id)
            for product_id, buyer_ids in buyers.items()
            for buyer in buyer_ids
        ],
    )
    assert sorted(collect_tuples(similar_products(tables))) == [
        (f"P{n:03d}", f"P{n + 1:03d}", 3 / 7) for n in range(0, 200, 2)
    ]
    assert candidates[0].count() <= 4 * len(buyers)
