"""Metrics collected as a side effect and row numbers must stay correct when a task fails midway and is retried."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from orderloom.model import ORDERS
from orderloom.operators.keys import KeyCheck
from orderloom.operators.ordering import with_position
from orderloom.plans.cleaning import clean_export
from orderloom.sources.csv_files import CsvExport
from tests.builders import line, collect_tuples, order, raw_shop


def fail_first_attempt(df):
    """Return the same rows, failing each task's first attempt after it has emitted all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor was lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_cleaning_counts_and_writes_each_row_once(spark, folder):
    raw_tables = raw_shop(
        spark, order_items=[line("lost", quantity=-1) for _ in range(50)]
    )

    class FlakyExport(CsvExport):
        def read_raw(self):
            return raw_tables.replacing(
                order_items=fail_first_attempt(raw_tables.order_items)
            )

    report = dict(
        collect_tuples(
            clean_export(FlakyExport(spark, folder), folder), "metric", "row_count"
        )
    )
    assert (report["negative_quantities"], report["invalid_order_references"]) == (
        50,
        50,
    )
    assert CsvExport(spark, f"{folder}/cleaned").read_raw().order_items.count() == 50


def test_key_check_counts_each_row_once(shop):
    orders = shop(orders=[order(f"O{n % 40}") for n in range(50)]).orders
    check = KeyCheck.run(fail_first_attempt(orders), ORDERS, parents={})
    assert (check.row_count, check.failed) == (50, {"order_id": 20})


def test_positions_have_no_gaps(scattered):
    numbered_df = with_position(
        fail_first_attempt(scattered.range(1, 501)), [F.col("id")]
    )
    assert sorted(collect_tuples(numbered_df, "id", "position")) == [
        (n, n) for n in range(1, 501)
    ]
