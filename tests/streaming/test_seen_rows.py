import pytest

from orderloom.model import ORDER_ITEMS, ORDERS
from orderloom.streaming.keyed_table import KeyedTable
from orderloom.streaming.revenue import daily_region_revenue
from tests.builders import line, collect_tuples, order
from tests.streaming.test_restarts import Inbox


def test_daily_revenue_uses_no_state_store_and_recovers_from_failed_totals_write(
    spark, tmp_path, monkeypatch
):
    inbox = Inbox(spark, tmp_path)
    job_dir = tmp_path / "job"

    def run_batch(orders, lines):
        job = daily_region_revenue(
            inbox.raw(ORDERS, *orders), inbox.raw(ORDER_ITEMS, *lines), str(job_dir)
        )
        return sorted(
            collect_tuples(job.catch_up(), "region_code", "line_count", "revenue")
        )

    duplicate_line = line("O1", None, item_id=None)
    assert run_batch([order("O1")], [duplicate_line, duplicate_line]) == [
        ("NORTH", 1, 100)
    ]
    assert not (job_dir / "checkpoint" / "state").exists()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(KeyedTable, "_write", lambda *_: 1 / 0)
        run_batch(
            [order("O1"), order("O1", region="EAST")],
            [duplicate_line, line("O1", price=5)],
        )
    assert run_batch([], []) == [("EAST", 2, 105), ("NORTH", 2, 105)]
