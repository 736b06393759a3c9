from collections import Counter

import pytest

from orderloom.model import ORDER_ITEMS, ORDERS
from orderloom.operators.keys import KeyCheck, ViolationCounts
from orderloom.plans.merging import upsert
from orderloom.sources.layers import VersionedTable
from tests.builders import (
    collect_multiset,
    line,
    collect_tuples,
    order,
    product,
    typed_shop,
)
from tests.plans.support import track_rows_written


@pytest.fixture(scope="module")
def check(scattered):
    shop = typed_shop(
        scattered,
        orders=[order("O1"), order("O1"), order(None)],
        products=[product("P1")],
        order_items=[
            line("O1", item_id="sound"),
            *[line("O1", item_id="copied", price=None)] * 3,
            *[line("O1", item_id="contested", price=price) for price in (1, 1, None)],
            *[line("gone", item_id=None)] * 2,
            line("gone", "gone", item_id="twice lost"),
            *[line(None, item_id="unlinked")] * 2,
        ],
    )
    return KeyCheck.run(shop.order_items, ORDER_ITEMS, shop.parents(ORDER_ITEMS))


def test_counts_every_violation_per_constraint(check):
    assert check.failed == {"item_id": 10, "order_id": 5, "product_id": 1}


def test_row_with_multiple_violations_is_counted_once(check):
    assert check.violations() == ViolationCounts(
        rows_offered=12, bad_key_rows=10, bad_link_rows=5, violating_rows=11
    )


def test_each_row_gets_first_applicable_outcome(check):
    result = check.screen()
    assert sorted(collect_tuples(result.accepted, "item_id")) == [
        ("copied",),
        ("sound",),
    ]
    assert collect_multiset(result.rejected, "item_id", "outcome") == {
        (None, "null_key"): 2,
        ("copied", "copy"): 2,
        ("contested", "copy"): 1,
        ("contested", "conflict"): 2,
        ("twice lost", "missing_parent"): 1,
        ("unlinked", "copy"): 1,
        ("unlinked", "missing_parent"): 1,
    }


def test_key_validation_does_not_rewrite_valid_rows(spark, shop):
    orders = shop(orders=[order(f"O{n}") for n in [0, *range(1_000)]]).orders
    with track_rows_written(spark) as rows_written:
        result = KeyCheck.run(orders, ORDERS, {}).screen()
    assert (result.accepted.count(), result.rejected.count()) == (1_000, 1)
    assert sum(rows_written) < 100


def test_upsert_replaces_whole_rows_using_null_safe_equality(spark, shop, folder):
    target = VersionedTable(spark, folder, ORDERS.schema)
    target.replace(
        shop(orders=[order("O1"), order("O2", region=None), order("O3")]).orders
    )
    source_df = shop(
        orders=[order("O1", region=None), order("O2", region=None), order("O4")]
    ).orders
    assert collect_multiset(
        upsert(target, ORDERS, source_df, folder), "order_id", "region_code", "action"
    ) == Counter(
        [
            ("O1", None, "updated"),
            ("O2", None, "unchanged"),
            ("O3", "NORTH", "kept"),
            ("O4", "NORTH", "inserted"),
        ]
    )
