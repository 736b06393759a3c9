"""Sessionize orders that may arrive out of order.

Without a watermark, Spark's session windows can only emit their complete state. Here the session table is the state:
each batch merges its orders into the stored sessions and deletes any that a late order has merged into another.

A session is stored in every weekly partition in which an order could extend it, which is almost always just one. A
batch therefore reads and rewrites only the partitions of its own orders, regardless of the length of the history.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.dates import epoch_microseconds
from orderloom.functions.rules import has_named_customer, is_dated
from orderloom.streaming.keyed_table import DELETED, PART, KeyedTable
from orderloom.streaming.runner import StreamJob, build_merge_job

_COLUMNS = "customer_id string, session_start timestamp_ntz, session_end timestamp_ntz, order_count bigint"
_WEEK_MICROSECONDS = 7 * 86_400_000_000


def _week_index(timestamp_col: str, offset_us: int = 0) -> Column:
    return F.floor(
        (epoch_microseconds(F.col(timestamp_col)) + offset_us) / _WEEK_MICROSECONDS
    )


def session_changes(
    orders: DataFrame, sessions: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return upserts for the sessions that new orders create or update, and tombstones for superseded sessions.

    Orders in the same ``gap_minutes`` time bucket always share a session, so they are pre-aggregated into one interval.
    A customer's window therefore holds at most one interval and one session per bucket, regardless of order volume.
    """
    gap_us = gap_minutes * 60_000_000
    intervals = orders.groupBy(
        "customer_id",
        F.floor(epoch_microseconds(F.col("order_date")) / gap_us).alias("slot"),
    ).agg(
        F.min("order_date").alias("session_start"),
        F.max("order_date").alias("session_end"),
        F.count("*").alias("order_count"),
    )
    existing = sessions.join(orders, "customer_id", "left_semi").distinct()
    is_existing = F.col("slot").isNull()

    customer_window = Window.partitionBy("customer_id").orderBy("session_start", "slot")
    prev_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        intervals.unionByName(existing, allowMissingColumns=True)
        .withColumn(
            "after_pause",
            epoch_microseconds(F.col("session_start")) - epoch_microseconds(prev_end)
            > gap_us,
        )
        .withColumn("session", F.count_if("after_pause").over(customer_window))
        .groupBy("customer_id", "session")
        .agg(
            F.min("session_start").alias("start"),
            F.max("session_end").alias("session_end"),
            F.sum("order_count").alias("order_count"),
            F.collect_list(F.when(is_existing, F.col("session_start"))).alias(
                "old_starts"
            ),
            F.bool_and(is_existing).alias("untouched"),
        )
    )
    return (
        merged.filter(~F.col("untouched"))
        .withColumn(
            "session_start", F.explode(F.array_union("old_starts", F.array("start")))
        )
        .withColumn(
            PART,
            F.explode(
                F.sequence(
                    _week_index("start", -gap_us), _week_index("session_end", gap_us)
                )
            ),
        )
        .select(
            *sessions.columns,
            PART,
            (F.col("session_start") != F.col("start")).alias(DELETED),
        )
    )


class SessionTable(KeyedTable):
    """A keyed table of sessions, partitioned by week."""

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(
            spark,
            folder,
            StructType.fromDDL(_COLUMNS),
            ["customer_id", "session_start"],
        )
        self.gap_minutes = gap_minutes

    def read(self) -> DataFrame:
        """Return each session once, from the partition of the week in which it starts."""
        return (
            self.read_parts()
            .filter(F.col(PART) == _week_index("session_start"))
            .drop(PART)
        )

    def changes_by(self, orders: DataFrame) -> DataFrame:
        """Return the :func:`session_changes` for new orders. Their distinct weeks are few enough to collect."""
        weeks = [
            week
            for (week,) in orders.select(_week_index("order_date")).distinct().collect()
        ]
        return session_changes(
            orders, self.read_parts(weeks).drop(PART), self.gap_minutes
        )


def order_sessions(orders: DataFrame, folder: str, gap_minutes: int = 30) -> StreamJob:
    """Maintain each identified customer's sessions: consecutive orders at most ``gap_minutes`` apart."""
    table = SessionTable(orders.sparkSession, folder, gap_minutes)
    eligible_orders = orders.filter(is_dated() & has_named_customer()).select(
        "customer_id", "order_date"
    )
    return build_merge_job(eligible_orders, table, table.changes_by)
