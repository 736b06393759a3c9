"""Streaming restart tests. Jobs are recreated per batch, so they must resume from disk. Malformed data is synthetic."""

import csv
from datetime import date, datetime, timedelta
from itertools import count

import pytest

from orderloom.model import ORDER_ITEMS, ORDERS, UNKNOWN_CUSTOMER
from orderloom.sources import csv_records, folders
from orderloom.streaming import counters, ingestion, revenue, sessions
from orderloom.streaming.keyed_table import KeyedTable
from orderloom.streaming.runner import read_raw_stream, read_typed_stream
from tests.builders import (
    collect_multiset,
    line,
    collect_tuples,
    order,
    product,
    typed_shop,
)
from tests.plans.support import track_rows_scanned


class Inbox:
    """Writes files to a table's input directory and returns a new stream over all files in it."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.numbers = count()

    def raw(self, table, *rows):
        (self.root / table.name).mkdir(exist_ok=True)
        staging_path = self.root / "upload"
        with staging_path.open("w", newline="") as file:
            csv.writer(file).writerows([table.columns, *rows])
        staging_path.rename(self.root / table.name / f"{next(self.numbers)}.csv")
        return read_raw_stream(self.spark, str(self.root / table.name), table)

    def typed(self, table, *rows):
        typed_shop(self.spark, **{table.name: rows})[table].write.parquet(
            str(self.root / table.name), mode="append"
        )
        return read_typed_stream(self.spark, str(self.root / table.name), table)


@pytest.fixture
def inbox(spark, tmp_path_factory):
    return Inbox(spark, tmp_path_factory.mktemp("inbox"))


def test_cleaned_orders_are_appended_exactly_once(inbox, folder):
    ingestion.cleaned_orders(
        inbox.raw(ORDERS, order("O1", " "), order("O2")), folder
    ).catch_up()
    result_df = ingestion.cleaned_orders(
        inbox.raw(ORDERS, order("O2")), folder
    ).catch_up()
    assert collect_multiset(result_df, "order_id", "customer_id") == {
        ("O1", UNKNOWN_CUSTOMER): 1,
        ("O2", "C1"): 2,
    }


def test_large_file_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "SMALL_FILE_BYTES", 10_000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    order_ids = [f"O{number}" for number in range(1000)]
    orders = Inbox(session, tmp_path).raw(ORDERS, *map(order, order_ids))
    (tmp_path / "orders" / "0.csv").rename(
        tmp_path / "orders" / "odd [name] {1} 5%.csv"
    )
    result_df = ingestion.cleaned_orders(orders, str(tmp_path / "job")).catch_up()
    assert collect_multiset(result_df, "order_id") == {
        (order_id,): 1 for order_id in order_ids
    }
    assert len(result_df.inputFiles()) > 1


def test_parsed_but_uncommitted_file_is_not_duplicated_on_restart(
    inbox, folder, monkeypatch
):
    def move_then_fail(spark, path, new_path, original_move=folders.move):
        original_move(spark, path, new_path)
        if path.endswith(".parquet"):
            raise RuntimeError("the job was stopped")

    inbox.raw(ORDERS, order("O1"))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the job was stopped"
    ):
        patch.setattr(folders, "move", move_then_fail)
        ingestion.cleaned_orders(
            inbox.raw(ORDERS, order("O2")), folder
        ).start().awaitTermination(60)
    result_df = ingestion.cleaned_orders(
        inbox.raw(ORDERS, order("O3")), folder
    ).catch_up()
    assert sorted(collect_tuples(result_df, "order_id")) == [("O1",), ("O2",), ("O3",)]


def test_checkpoint_without_parsed_files_is_rejected(inbox, tmp_path):
    (tmp_path / "checkpoint").mkdir()
    with pytest.raises(ValueError, match="new folder"):
        ingestion.cleaned_orders(inbox.raw(ORDERS, order("O1")), str(tmp_path))


def test_running_job_picks_up_new_files(inbox, folder):
    job = ingestion.cleaned_orders(inbox.raw(ORDERS, order("O1")), folder)
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_tuples(job.read(), "order_id") == [("O1",)]
        inbox.raw(ORDERS, order("O2"))
        # Wait twice: the first call may return after a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert sorted(collect_tuples(job.read(), "order_id")) == [("O1",), ("O2",)]
    finally:
        query.stop()


def test_deduplicates_across_restarts(inbox, folder):
    def run_batch(*quantities):
        rows = [line("O1", None, quantity, item_id="I1") for quantity in quantities]
        return collect_multiset(
            ingestion.distinct_lines(inbox.raw(ORDER_ITEMS, *rows), folder).catch_up(),
            "quantity",
        )

    assert run_batch("2", "2", "x") == {(2,): 1, (None,): 1}
    assert run_batch("2.0", "", "3") == {(2,): 1, (None,): 1, (3,): 1}


def test_anomaly_counters_accumulate_across_restarts(inbox, folder):
    def run_batch(*rows):
        return set(
            collect_tuples(
                counters.item_anomaly_counters(
                    inbox.raw(ORDER_ITEMS, *rows), folder
                ).catch_up()
            )
        )

    assert run_batch(line("O1", quantity="-0.5"), line("O1", "", 0)) == {
        ("P1", 1, 1, 0, 0),
        (None, 1, 0, 1, 0),
    }
    assert run_batch(line("O1", None, discount=101)) == {
        ("P1", 1, 1, 0, 0),
        (None, 2, 0, 1, 1),
    }


def test_unmatched_line_is_counted_when_its_order_arrives(inbox, folder):
    def run_batch(orders, lines):
        job = revenue.daily_region_revenue(
            inbox.raw(ORDERS, *orders), inbox.raw(ORDER_ITEMS, *lines), folder
        )
        return collect_tuples(job.catch_up(), "line_count", "revenue")

    early_line = line("O1")
    assert run_batch([order(None)], [early_line, line(None)]) == []
    assert run_batch([order("O1")], [early_line]) == [(1, 100)]
    assert run_batch([order("O1", status="RETURNED")], [line("O1", price=5)]) == [
        (2, 105)
    ]


def test_written_but_uncommitted_batch_is_not_duplicated_on_restart(
    inbox, shop, folder, monkeypatch
):
    def run_batch(*rows):
        job = revenue.category_returns(
            inbox.typed(ORDER_ITEMS, *rows),
            shop(products=[product("P1")]).products,
            folder,
        )
        return collect_tuples(job.catch_up())

    def apply_then_fail(*args, original_apply=KeyedTable.apply):
        original_apply(*args)
        raise RuntimeError("the job was stopped")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the job was stopped"
    ):
        patch.setattr(KeyedTable, "apply", apply_then_fail)
        run_batch(line("O1", quantity=3), line("O1", "unlisted"))
    assert run_batch(line("O2", quantity=-1)) == [("Books", 3, 1, 25, 200)]


def test_late_order_updates_all_seven_sliding_windows(inbox, folder):
    counters.sliding_order_counts(
        inbox.typed(ORDERS, order("O1"), order("O2", time=None)), folder
    ).catch_up()
    late_order = order("O3", UNKNOWN_CUSTOMER, "2025-03-04 00:00", "CANCELLED")
    windows = sorted(
        collect_tuples(
            counters.sliding_order_counts(
                inbox.typed(ORDERS, late_order), folder
            ).catch_up()
        )
    )
    assert windows[6] == (date(2025, 3, 4), date(2025, 3, 10), "NORTH", 2, 1, 1)
    assert [row[3] for row in windows] == [1] * 6 + [2] + [1] * 6


def test_late_order_can_clear_risk_flag(inbox, folder):
    def run_batch(*order_times):
        orders = inbox.typed(
            ORDERS, *[order(str(time), time=time) for time in order_times]
        )
        return collect_tuples(counters.customer_risk(orders, folder).catch_up())

    assert run_batch("2025-03-02", "2025-01-01") == [
        ("C1", 2, date(2025, 3, 2), 60, "At Risk")
    ]
    assert run_batch("2025-02-01", None) == [("C1", 4, date(2025, 3, 2), 30, "Normal")]


def test_late_order_merges_two_sessions_and_deletes_originals(inbox, folder):
    def parse_time(time):
        return datetime.fromisoformat(f"2025-03-09 {time}")

    def run_batch(*order_times):
        orders = inbox.typed(
            ORDERS, *[order(time, time=parse_time(time)) for time in order_times]
        )
        return [
            row[1:]
            for row in sorted(
                collect_tuples(sessions.order_sessions(orders, folder).catch_up())
            )
        ]

    assert run_batch("01:10", "00:10") == [
        (parse_time("00:10"), parse_time("00:10"), 1),
        (parse_time("01:10"), parse_time("01:10"), 1),
    ]
    assert run_batch("00:40", "00:05", "01:40:01") == [
        (parse_time("00:05"), parse_time("01:10"), 4),
        (parse_time("01:40:01"), parse_time("01:40:01"), 1),
    ]


def test_rows_scanned_per_session_batch_do_not_grow_with_history(spark, shop, folder):
    table = sessions.SessionTable(spark, folder)
    rows_scanned_per_batch = []
    for batch_id in range(40):
        days = [
            date(2025, 1, 1) + timedelta(days=3 * batch_id - days_late)
            for days_late in (0, 2, 9)
        ]
        batch_df = shop(
            orders=[order("O1", f"C{n}", day) for n in range(10) for day in days]
        ).orders
        with track_rows_scanned(spark) as rows_scanned:
            table.apply(batch_df, batch_id, table.changes_by)
        rows_scanned_per_batch.append(sum(rows_scanned))
    assert 0 < max(rows_scanned_per_batch[25:]) <= max(rows_scanned_per_batch[5:15])
    assert table.read().groupBy().sum("order_count").first()[0] == 40 * 30


def test_sessions_merge_across_weekly_partitions(inbox, folder):
    for time in (
        "2025-01-01 23:40",
        "2025-01-02 00:35",
        "2025-01-02 00:05",
        "2025-01-02 01:05",
        "2025-01-01 23:10",
    ):
        result_df = sessions.order_sessions(
            inbox.typed(ORDERS, order("O1", time=time)), folder
        ).catch_up()
    assert collect_tuples(result_df) == [
        ("C1", datetime(2025, 1, 1, 23, 10), datetime(2025, 1, 2, 1, 5), 5)
    ]
