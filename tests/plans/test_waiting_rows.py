from orderloom.plans.merging import retry_quarantined_rows, commit_merge
from orderloom.sources.warehouse import Warehouse
from tests.builders import line, collect_tuples, order, typed_shop
from tests.plans.support import VALID_ROWS, track_rows_shuffled


def test_quarantine_retry_report_does_not_shuffle_warehouse(scattered, folder):
    warehouse = Warehouse(scattered, folder)
    warehouse.replace(
        typed_shop(
            scattered,
            **VALID_ROWS | {"order_items": [line("O1") for _ in range(2_000)]},
        )
    )
    commit_merge(
        warehouse, typed_shop(scattered, order_items=[line("O3", item_id="early")])
    )
    outcomes = retry_quarantined_rows(
        warehouse, typed_shop(scattered, orders=[order("O3")])
    )
    with track_rows_shuffled(scattered) as rows_shuffled:
        assert collect_tuples(outcomes) == [
            ("order_items", "early", "recovered", None, True)
        ]
    assert sum(rows_shuffled) < 200
