"""Streaming commands that update a table as files arrive. Rerunning with the same output folder resumes the stream."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from orderloom.cli.parsing import Commands, show
from orderloom.model import ORDER_ITEMS, ORDERS, Table
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import counters, ingestion, revenue, sessions
from orderloom.streaming.runner import (
    FILES_PER_BATCH,
    StreamJob,
    read_raw_stream,
    read_typed_stream,
)


def _read_raw_stream(spark: SparkSession, args: Namespace, table: Table) -> DataFrame:
    return read_raw_stream(
        spark, f"{args.inbox}/{table.name}", table, args.files_per_batch
    )


def _read_typed_stream(spark: SparkSession, args: Namespace, table: Table) -> DataFrame:
    return read_typed_stream(
        spark, f"{args.inbox}/{table.name}", table, args.files_per_batch
    )


def _run(job: StreamJob, args: Namespace) -> None:
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        show(job.catch_up(), limit=10)


def clean_orders(spark: SparkSession, args: Namespace) -> None:
    """Clean raw CSV orders and append them to a table."""
    _run(
        ingestion.cleaned_orders(_read_raw_stream(spark, args, ORDERS), args.output),
        args,
    )


def distinct_lines(spark: SparkSession, args: Namespace) -> None:
    """Clean and deduplicate raw CSV order items and append them to a table."""
    _run(
        ingestion.distinct_lines(
            _read_raw_stream(spark, args, ORDER_ITEMS), args.output
        ),
        args,
    )


def item_anomalies(spark: SparkSession, args: Namespace) -> None:
    """Count returns, zero quantities and discounts above 100 per product in raw CSV order items."""
    _run(
        counters.item_anomaly_counters(
            _read_raw_stream(spark, args, ORDER_ITEMS), args.output
        ),
        args,
    )


def daily_region_revenue(spark: SparkSession, args: Namespace) -> None:
    """Join raw CSV orders to their items and sum revenue by region and day."""
    _run(
        revenue.daily_region_revenue(
            _read_raw_stream(spark, args, ORDERS),
            _read_raw_stream(spark, args, ORDER_ITEMS),
            args.output,
        ),
        args,
    )


def category_returns(spark: SparkSession, args: Namespace) -> None:
    """Track revenue and return rate per category from Parquet order items."""
    products = Warehouse(spark, args.warehouse).open().products
    _run(
        revenue.category_returns(
            _read_typed_stream(spark, args, ORDER_ITEMS), products, args.output
        ),
        args,
    )


def sliding_week_orders(spark: SparkSession, args: Namespace) -> None:
    """Count Parquet orders per region in seven-day sliding windows."""
    _run(
        counters.sliding_order_counts(
            _read_typed_stream(spark, args, ORDERS), args.output
        ),
        args,
    )


def customer_risk(spark: SparkSession, args: Namespace) -> None:
    """Track each customer's mean time between orders and risk flag from Parquet orders."""
    _run(
        counters.customer_risk(_read_typed_stream(spark, args, ORDERS), args.output),
        args,
    )


def order_sessions(spark: SparkSession, args: Namespace) -> None:
    """Group Parquet orders into shopping sessions."""
    _run(
        sessions.order_sessions(_read_typed_stream(spark, args, ORDERS), args.output),
        args,
    )


def add_commands(commands: Commands) -> None:
    """Register this module's subcommands and their arguments."""
    stream_commands = commands.group("stream", "Keep a table current as files arrive.")
    csv_jobs = (clean_orders, distinct_lines, item_anomalies, daily_region_revenue)
    parquet_jobs = (sliding_week_orders, customer_risk, order_sessions)
    parsers = [
        stream_commands.add(job, "inbox", "output") for job in csv_jobs + parquet_jobs
    ]
    parsers.append(
        stream_commands.add(category_returns, "inbox", "warehouse", "output")
    )
    for parser in parsers:
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch every '1 minute', say",
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            default=FILES_PER_BATCH,
            help="most files in one batch",
        )
