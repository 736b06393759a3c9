from orderloom.plans.merging import commit_merge
from orderloom.plans.views import PairCountView
from tests.builders import line, collect_tuples, product
from tests.plans.support import VALID_ROWS, track_rows_shuffled


def test_does_not_shuffle_unaffected_pairs_or_single_update_changes(
    spark, shop, warehouse, folder
):
    lines = VALID_ROWS["order_items"] + [line("O2", f"Q{n}") for n in range(60)]
    warehouse.replace(shop(**VALID_ROWS | {"order_items": lines}))
    pair_view = PairCountView(spark, f"{folder}/pairs")
    initial_version = pair_view.refresh(warehouse)
    commit_merge(
        warehouse,
        shop(products=[product("P3")], order_items=[line("O1", "P3", item_id="I2")]),
    )
    with track_rows_shuffled(spark) as refresh_rows_shuffled:
        pair_view.refresh(warehouse)
    with track_rows_shuffled(spark) as report_rows_shuffled:
        assert sorted(collect_tuples(pair_view.changes_since(initial_version))) == [
            ("P1", "P2", 1, 0),
            ("P1", "P3", 0, 1),
        ]
    assert sum(refresh_rows_shuffled) < 100 and sum(report_rows_shuffled) == 0
