"""Compare the ordering operators with plain Python, using ties and a large group that span several partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators import ordering
from orderloom.sources.tables import literal_table
from tests.builders import collect_tuples

_rng = random.Random(0)
ROWS = [
    (
        key,
        _rng.choice(["a", "a", "a", "b", None]),
        _rng.choice([-7, 0, 5, 5, 5, 5, key]),
    )
    for key in range(300)
]
SORTED_ROWS = sorted(ROWS, key=lambda row: (-row[2], row[0]))
SORTED_KEYS = [key for key, _, _ in SORTED_ROWS]


@pytest.fixture
def table(scattered):
    return literal_table(scattered, ROWS, "key int, kind string, amount int")


@pytest.fixture
def order(scattered):
    return [F.desc("amount"), "key"]


def test_positions_are_consecutive_across_partitions(table, order):
    result = collect_tuples(
        ordering.with_position(table, order), "position", "key", "row_count"
    )
    assert sorted(result) == [
        (position, key, len(ROWS)) for position, key in enumerate(SORTED_KEYS, start=1)
    ]


def test_running_total_accumulates_ties_row_by_row(table, order):
    totals = list(accumulate(amount for _, _, amount in SORTED_ROWS))
    result = collect_tuples(
        ordering.with_running_total(table, order, "amount"),
        "key",
        "running_total",
        "grand_total",
    )
    assert set(result) == {
        (key, total, totals[-1]) for key, total in zip(SORTED_KEYS, totals)
    }


def test_previous_value_is_forward_filled_across_all_null_partitions(table, order):
    marked_keys = [SORTED_KEYS[3], SORTED_KEYS[4], SORTED_KEYS[290]]
    expected = accumulate(
        SORTED_KEYS,
        lambda previous, key: key if key in marked_keys else previous,
        initial=-1,
    )
    result = ordering.with_previous(
        table, order, F.when(F.col("key").isin(marked_keys), F.col("key"))
    )
    assert dict(collect_tuples(result.fillna(-1), "key", "previous")) == dict(
        zip(SORTED_KEYS, expected)
    )


def test_dense_rank_preserves_ties_across_partition_boundaries(table):
    def rank(kind, amount):
        return 1 + len(
            {
                other
                for _, other_kind, other in ROWS
                if other_kind == kind and other > amount
            }
        )

    result = collect_tuples(
        ordering.with_dense_rank(table, "kind", "amount", "key"), "key", "rank"
    )
    assert sorted(result) == [(key, rank(kind, amount)) for key, kind, amount in ROWS]


def test_top_per_group(table, order):
    top_keys = {
        kind: [key for key, other, _ in SORTED_ROWS if other == kind][:2]
        for kind in ("a", "b", None)
    }
    result = collect_tuples(
        ordering.top_per_group(table, "kind", order, 2), "kind", "position", "key"
    )
    assert set(result) == {
        (kind, n, key)
        for kind, keys in top_keys.items()
        for n, key in enumerate(keys, start=1)
    }


def test_ntile_matches_builtin_for_small_sizes(spark):
    rows = [
        (size, position) for size in range(1, 14) for position in range(1, size + 1)
    ]
    tiles = literal_table(spark, rows, "size bigint, position bigint").select(
        ordering.ntile(F.col("position"), F.col("size"), 4),
        F.ntile(4).over(Window.partitionBy("size").orderBy("position")),
    )
    assert all(computed == builtin for computed, builtin in collect_tuples(tiles))
