"""Shared data and helpers for the warehouse job tests."""

from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import functions as F

from orderloom.model import TABLES
from tests.builders import collect_multiset, customer, line, order, product

VALID_ROWS = {
    "customers": [customer("C1")],
    "products": [product("P1"), product("P2")],
    "orders": [order("O1"), order("O2", time="2025-03-11")],
    "order_items": [
        line("O1", item_id="I1"),
        line("O1", "P2", item_id="I2"),
        line("O2", item_id="I3"),
    ],
}


def collect_tables(shop):
    return [collect_multiset(shop[table]) for table in TABLES]


def with_failing_order_lines(shop):
    """Return the same tables, except that reading the last one, ``order_items``, fails the job."""
    failing_col = F.when(
        F.col("item_id").isNotNull(), F.raise_error("the job was stopped")
    ).cast("string")
    return shop.replacing(
        order_items=shop.order_items.withColumn("item_id", failing_col)
    )


@contextmanager
def _track_stage_metric(spark, metric):
    sc = spark.sparkContext
    job_group = uuid4().hex
    counts = []
    sc.setJobGroup(job_group, "measured")
    yield counts
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for job_id in tracker.getJobIdsForGroup(job_group):
        # In a long session Spark evicts skipped stages immediately. They did no work, so they are safe to ignore.
        stage_ids = filter(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        counts += [
            getattr(status_store.lastStageAttempt(stage_id), metric)()
            for stage_id in stage_ids
        ]


def track_rows_scanned(spark):
    """Return a context manager yielding a list, populated on exit with the number of rows each stage read from files."""
    return _track_stage_metric(spark, "inputRecords")


def track_rows_shuffled(spark):
    """Like :func:`track_rows_scanned`, but count each stage's shuffle write records."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


def track_rows_written(spark):
    """Like :func:`track_rows_scanned`, but count the rows each stage wrote to files."""
    return _track_stage_metric(spark, "outputRecords")
