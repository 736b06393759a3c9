"""Test merges with the broadcast thresholds set to zero to force the large-table code paths."""

import pytest

from orderloom.model import ORDERS
from orderloom.operators import key_filter
from orderloom.operators.upserts import with_upsert_action
from orderloom.plans.restatements import RestatementLog
from orderloom.sources import layers
from orderloom.sources.warehouse import Warehouse
from tests.builders import collect_multiset, line, order, typed_shop
from tests.plans.support import VALID_ROWS, track_rows_shuffled


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(key_filter, "FEW_KEYS", 0)
    monkeypatch.setattr(layers, "BROADCAST_BYTES", 0)


def orders(spark, order_numbers, status):
    return typed_shop(
        spark, orders=[order(f"O{n}", status=status) for n in order_numbers]
    ).orders


def test_upsert_comparison_shuffles_only_rows_with_matching_keys(scattered):
    target_df = orders(scattered, range(1_000), "PLACED")
    source_df = orders(scattered, range(990, 2_000), "SHIPPED")
    changes = with_upsert_action(source_df, target_df, [ORDERS.key])
    with track_rows_shuffled(scattered) as rows_shuffled:
        assert collect_multiset(changes, "action") == {
            ("updated",): 10,
            ("inserted",): 1_000,
        }
    assert sum(rows_shuffled) < 200


def test_table_read_shuffles_only_updated_rows(scattered, folder):
    table = layers.VersionedTable(scattered, folder, ORDERS.schema)
    table.replace(orders(scattered, range(1_000), "PLACED"))
    table.upsert(orders(scattered, range(10), "SHIPPED"))
    with track_rows_shuffled(scattered) as rows_shuffled:
        assert collect_multiset(table.read(), "status") == {
            ("SHIPPED",): 10,
            ("PLACED",): 990,
        }
    assert sum(rows_shuffled) < 200


def test_orphan_line_is_restated_as_added_when_its_order_arrives(scattered, folder):
    warehouse = Warehouse(scattered, folder)
    existing_lines = [*VALID_ROWS["order_items"], line("late", price=7)]
    warehouse.replace(
        typed_shop(scattered, **VALID_ROWS | {"order_items": existing_lines})
    )
    incoming_lines = [line("late", price=20), line("late", price=30, item_id="I1")]
    export = typed_shop(
        scattered, orders=[order("late", time="2025-04-01")], order_items=incoming_lines
    )
    assert collect_multiset(
        RestatementLog(warehouse).merge_in_turn([("only", export)])
    ) == {
        (1, "2025-03", 300, 0, 0, 100, 0, 200): 1,
        (1, "2025-04", 0, 27, 30, 0, 0, 57): 1,
    }
