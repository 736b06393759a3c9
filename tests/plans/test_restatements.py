import pytest

from orderloom.plans.restatements import RestatementLog
from tests.builders import collect_multiset, line, order


def test_each_merge_is_logged_exactly_once_after_job_failure(
    shop, warehouse, monkeypatch
):
    redated_order = order("O2", time="2025-04-01")
    corrected_line = line("O1", price=90, item_id="I1")
    exports = [
        (
            "first",
            shop(
                orders=[redated_order],
                order_items=[corrected_line, line("O2", price=70, item_id="I3")],
            ),
        ),
        (
            "second",
            shop(
                orders=[order("O2", time=None)],
                order_items=[line("O1", quantity=-1, price=5)],
            ),
        ),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(RestatementLog, "_log", lambda *_: 1 / 0)
        RestatementLog(warehouse).merge_in_turn(exports)

    for _ in range(2):
        assert collect_multiset(RestatementLog(warehouse).merge_in_turn(exports)) == {
            (1, "2025-03", 300, 0, 0, 100, -10, 190): 1,
            (1, "2025-04", 0, 0, 70, 0, 0, 70): 1,
            (2, "2025-03", 190, -5, 0, 0, 0, 185): 1,
            (2, "2025-04", 70, 0, 0, 70, 0, 0): 1,
            (2, None, 0, 0, 70, 0, 0, 70): 1,
        }
    assert len(warehouse.history()) == 3
