"""Compare pair counts with brute force, using a wide-basket threshold low enough to exercise every code path."""

import random
from collections import Counter
from itertools import combinations

import pytest
from orderloom.operators.tiles import pairs_with, pairs_within
from orderloom.sources.tables import literal_table
from tests.builders import collect_multiset, collect_tuples

_rng = random.Random(0)
BASKETS = {
    f"O{n}": [f"P{int(_rng.triangular(0, 60, 0))}" for _ in range(size)]
    for n, size in enumerate([1, 2, 3, 4, 5] * 15 + [7, 9, 15, 30, 80])
}
EXPECTED_PAIR_COUNTS = Counter(
    pair
    for products in BASKETS.values()
    for pair in combinations(sorted(set(products)), 2)
)


def as_counter(pairs):
    rows = collect_tuples(pairs, "product_id_a", "product_id_b", "orders")
    counter = Counter({(a, b): count for a, b, count in rows})
    assert len(counter) == len(rows)
    return counter


def sort_by_count_desc(counter):
    return sorted(counter.items(), key=lambda entry: (-entry[1], entry[0]))


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (order, product) for order, products in BASKETS.items() for product in products
    ]
    return literal_table(spark, rows, "order_id string, product_id string")


LIMITS = {
    "none wide": (1_000, 63),
    "some giants": (5, 63),
    "giants and tiles": (3, 2),
    "nearly all giants": (1, 63),
}


@pytest.mark.parametrize("tile_size", [1, 4], ids=["many tiles empty", "tiles filled"])
def test_pairs_within_emits_each_pair_once_per_group(lines, tile_size):
    assert (
        collect_multiset(
            pairs_within(lines.distinct(), "order_id", "product_id", tile_size)
        )
        == EXPECTED_PAIR_COUNTS
    )


def test_selected_member_is_paired_across_all_tiles_of_its_groups(lines):
    members = lines.distinct()
    pairs = pairs_with(
        members.filter("product_id = 'P3'"),
        members,
        "order_id",
        "product_id",
        tile_size=4,
    )
    assert collect_multiset(pairs) == {
        pair: count for pair, count in EXPECTED_PAIR_COUNTS.items() if "P3" in pair
    }
