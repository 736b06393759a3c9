from datetime import date
from pathlib import Path

import pytest

from orderloom.analyses.sales import regional_running_revenue
from orderloom.model import ORDER_ITEMS, ORDERS
from orderloom.plans.changes import get_changed_orders
from orderloom.plans.merging import (
    merge_export,
    retry_quarantined_rows,
    commit_merge,
    upsert,
)
from orderloom.plans.product_history import ProductHistory
from orderloom.plans.views import PairCountView, RunningRevenueView
from orderloom.sources.layers import VersionedTable
from orderloom.synthetic.generators import synthetic_shop
from tests.builders import collect_multiset, line, collect_tuples, order, product
from tests.plans.support import (
    VALID_ROWS,
    collect_tables,
    with_failing_order_lines,
    track_rows_scanned,
)


def test_merge_is_atomic_restartable_and_idempotent(shop, warehouse):
    source = shop(
        orders=[
            order("O1"),
            order("O2", status="RETURNED"),
            order("O3"),
            order("O4", "stranger"),
        ],
        order_items=[line("O3", item_id="I4"), line("O4", item_id="I1")],
    )
    with pytest.raises(Exception, match="the job was stopped"):
        merge_export(warehouse, with_failing_order_lines(source))
    assert collect_tables(warehouse.open()) == collect_tables(shop(**VALID_ROWS))

    assert collect_tuples(merge_export(warehouse, source))[2:] == [
        ("orders", 1, 1, 1, 1, 3),
        ("order_items", 1, 0, 0, 1, 4),
    ]
    merged_tables = collect_tables(warehouse.open())
    assert collect_tuples(merge_export(warehouse, source))[2:] == [
        ("orders", 0, 0, 3, 1, 3),
        ("order_items", 0, 0, 1, 1, 4),
    ]
    assert collect_tables(warehouse.open()) == merged_tables


def test_quarantined_lines_are_retried_when_their_order_arrives(shop, warehouse):
    orphan_lines = [
        line("O3", item_id="early"),
        line("O3", item_id="corrected"),
        line("O4", item_id="still waiting"),
    ]
    commit_merge(warehouse, shop(order_items=orphan_lines))
    commit_merge(warehouse, shop(products=[product("P3")]))
    warehouse.compact()
    late_export = shop(
        orders=[order("O3")], order_items=[line("O3", quantity=7, item_id="corrected")]
    )
    assert sorted(collect_tuples(retry_quarantined_rows(warehouse, late_export))) == [
        ("order_items", "corrected", "superseded", None, True),
        ("order_items", "early", "recovered", None, True),
        ("order_items", "still waiting", "waiting", "order_id", False),
    ]
    retry_quarantined_rows(warehouse, late_export)

    loaded_lines = warehouse.open().order_items.filter("order_id = 'O3'")
    assert dict(collect_tuples(loaded_lines, "item_id", "quantity")) == {
        "early": 1,
        "corrected": 7,
    }
    assert collect_tuples(warehouse.quarantine(ORDER_ITEMS), "item_id") == [
        ("still waiting",)
    ]


def test_single_line_update_avoids_full_scan_and_rewrite(
    spark, shop, warehouse, folder
):
    def get_size_bytes(version):
        return sum(
            file.stat().st_size for file in Path(version.path).rglob("*.parquet")
        )

    base_version = warehouse.replace(
        synthetic_shop(spark, 1_000, 1_000, 300_000, 1, date(2026, 1, 1))
    )
    pair_view = PairCountView(spark, f"{folder}/pairs")
    lines = warehouse.open().order_items
    initial_view_version = pair_view.refresh(warehouse)
    old_line = lines.first()
    merge_version = commit_merge(
        warehouse,
        shop(
            order_items=[line(old_line.order_id, "P00000001", item_id=old_line.item_id)]
        ),
    )
    assert get_size_bytes(merge_version) < get_size_bytes(base_version) / 100

    with track_rows_scanned(spark) as rows_scanned:
        before, after = get_changed_orders(warehouse, [merge_version])
        assert collect_multiset(before.order_items) - collect_multiset(
            after.order_items
        ) == {tuple(old_line): 1}
    assert 0 < sum(rows_scanned) < lines.count() / 10
    assert (
        get_size_bytes(pair_view.refresh(warehouse))
        < get_size_bytes(initial_view_version) / 100
    )


def test_upsert_does_not_duplicate_redated_order_and_quarantines_conflicts(
    spark, shop, folder
):
    target = VersionedTable(spark, f"{folder}/orders", ORDERS.schema)
    target.replace(shop(orders=[order("O1"), order("O2")]).orders)
    redated_order = order("O1", "stranger", "2020-01-01")
    source_df = shop(
        orders=[redated_order, order("O2", region="EAST"), order("O2", region="WEST")]
    ).orders

    actions = upsert(target, ORDERS, source_df, f"{folder}/quarantine")
    assert dict(collect_tuples(actions, "order_id", "action")) == {
        "O1": "updated",
        "O2": "kept",
    }
    assert collect_multiset(target.read()) == collect_multiset(
        shop(orders=[redated_order, order("O2")]).orders
    )
    assert collect_multiset(
        spark.read.parquet(f"{folder}/quarantine/orders"), "outcome"
    ) == {("conflict",): 2}


def test_product_history_adds_a_version_per_change(spark, shop, folder):
    history = ProductHistory(spark, folder)
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    history.start(shop(products=[product("P1"), product("P2")]).products)
    history.extend(
        shop(products=[product("P1", cost=2), product("P3")]).products, january
    )
    versions = history.extend(
        shop(products=[product("P1", cost=None), product("P3")]).products, february
    )
    assert sorted(
        collect_tuples(
            versions, "product_id", "version", "cost_price", "valid_from", "valid_to"
        )
    ) == [
        ("P1", 1, 1, None, january),
        ("P1", 2, 2, january, february),
        ("P1", 3, None, february, None),
        ("P2", 1, 1, None, None),
        ("P3", 1, 1, january, None),
    ]


def test_views_refresh_after_incremental_merges_and_full_load(
    spark, shop, warehouse, folder, monkeypatch
):
    revenue_view = RunningRevenueView(spark, f"{folder}/revenue")
    pair_view = PairCountView(spark, f"{folder}/pairs")
    revenue_view.refresh(warehouse)
    initial_version = pair_view.refresh(warehouse)
    merge_export(warehouse, shop(order_items=[line("O2", "P2", item_id="I2")]))
    late_rows = {
        "products": [product("P3")],
        "order_items": [line("O3", "P3"), line("O3")],
    }
    merge_export(
        warehouse,
        shop(
            orders=[order("O2", status="CANCELLED"), order("O3", time="2025-01-01")],
            **late_rows,
        ),
    )

    with monkeypatch.context() as patch:
        for view in (revenue_view, pair_view):
            patch.setattr(
                view,
                "_build",
                lambda *_: pytest.fail("a merge must not cause a rebuild"),
            )
            assert view.refresh(warehouse) == view.refresh(warehouse)
    assert collect_multiset(revenue_view.read()) == collect_multiset(
        regional_running_revenue(warehouse.open())
    )
    assert collect_tuples(pair_view.changes_since(initial_version)) == [
        ("P1", "P3", 0, 1)
    ]

    warehouse.replace(shop(**VALID_ROWS))
    revenue_view.refresh(warehouse)
    assert sorted(collect_tuples(revenue_view.read(), "running_total")) == [
        (200,),
        (300,),
    ]
