"""Commands that read from the warehouse: analyses, reports, SQL queries and ML models."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from orderloom.analyses import estimates, health, periods
from orderloom.analyses.catalogue import ANALYSES, STANDARD_ANALYSES
from orderloom.cli.parsing import (
    Commands,
    add_date_argument,
    add_period_arguments,
    show,
)
from orderloom.learning import jobs
from orderloom.learning.categories import predict_categories
from orderloom.learning.demand import category_demand_forecast
from orderloom.model import Shop
from orderloom.plans.publishing import publish_analyses
from orderloom.plans.views import PairCountView, RunningRevenueView
from orderloom.sources.catalog import copy_to_catalog
from orderloom.sources.scratch import scratch_folder
from orderloom.sources.tables import overwrite_table
from orderloom.sources.warehouse import Warehouse


def _open_warehouse(spark: SparkSession, args: Namespace) -> Shop:
    return Warehouse(spark, args.warehouse).open()


def _write_and_show(
    rows: DataFrame, args: Namespace, name: str = "predictions"
) -> None:
    show(overwrite_table(rows, f"{args.output}/{name}"), limit=10)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish analyses as tables. Defaults to the sixteen standard analyses."""
    show(publish_analyses(_open_warehouse(spark, args), args.output, args.only))


def report(spark: SparkSession, args: Namespace) -> None:
    """Show the KPIs and top three products for a period."""
    folder = args.output or scratch_folder(spark, "report")
    show(periods.store_period_report(_open_warehouse(spark, args), args.period, folder))
    show(spark.read.parquet(f"{folder}/top_products"))


def arrival_delays(spark: SparkSession, args: Namespace) -> None:
    """Write order arrival delays, measured in days since the order date."""
    _write_and_show(
        health.order_arrival_delays(
            _open_warehouse(spark, args).orders, spark.read.parquet(args.arrivals)
        ),
        args,
        "delays",
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against customers, products, orders and order_items."""
    result_df = _open_warehouse(spark, args).sql(args.statement, dict(args.bind))
    show(
        (
            overwrite_table(result_df, f"{args.output}/result")
            if args.output
            else result_df
        ),
        args.rows,
    )


def refresh_views(spark: SparkSession, args: Namespace) -> None:
    """Refresh the running revenue and pair count materialized views from the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    for name, view_cls in (
        ("running_revenue", RunningRevenueView),
        ("pair_counts", PairCountView),
    ):
        print(
            f"{name}: {view_cls(spark, f'{args.output}/{name}').refresh(warehouse).path}"
        )


def catalog(spark: SparkSession, args: Namespace) -> None:
    """Copy the warehouse into a Spark catalog database, bucketing orders and order items by order ID."""
    copy_to_catalog(_open_warehouse(spark, args), args.database, args.buckets)
    show(spark.sql("SHOW TABLES IN IDENTIFIER(:database)", {"database": args.database}))


def estimate(spark: SparkSession, args: Namespace) -> None:
    """Write daily customer sketches, value cutoffs and the estimates derived from them."""
    shop = _open_warehouse(spark, args)
    sketches = overwrite_table(
        estimates.daily_customer_sketches(shop), f"{args.output}/daily_sketches"
    )
    _write_and_show(
        estimates.approx_unique_customers(sketches), args, "unique_customers"
    )
    _write_and_show(
        estimates.approx_value_quartiles(shop, f"{args.output}/value_cutoffs"),
        args,
        "value_quartiles",
    )


def churn(spark: SparkSession, args: Namespace) -> None:
    """Predict which customers will place no order in the 90 days from the cutoff."""
    _write_and_show(
        jobs.predict_churn(_open_warehouse(spark, args), args.output, args.cutoff), args
    )


def cancellations(spark: SparkSession, args: Namespace) -> None:
    """Predict which orders placed on or after the cutoff will be cancelled."""
    _write_and_show(
        jobs.predict_cancellations(
            _open_warehouse(spark, args), args.output, args.cutoff
        ),
        args,
    )


def recommendations(spark: SparkSession, args: Namespace) -> None:
    """Recommend ten new products to each customer."""
    _write_and_show(
        jobs.recommend_products(_open_warehouse(spark, args), args.output, args.cutoff),
        args,
    )


def demand(spark: SparkSession, args: Namespace) -> None:
    """Forecast unit demand per category for the 28 days from the cutoff."""
    _write_and_show(
        category_demand_forecast(_open_warehouse(spark, args), args.cutoff), args
    )


def segments(spark: SparkSession, args: Namespace) -> None:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM)."""
    _write_and_show(
        jobs.segment_customers(_open_warehouse(spark, args), args.output), args
    )


def categories(spark: SparkSession, args: Namespace) -> None:
    """Predict each product's category from its name."""
    _write_and_show(predict_categories(_open_warehouse(spark, args).products), args)


def add_commands(commands: Commands) -> None:
    """Register this module's subcommands and their arguments."""
    commands.add(publish, "warehouse", "output").add_argument(
        "--only",
        nargs="+",
        choices=ANALYSES,
        default=list(STANDARD_ANALYSES),
        metavar="NAME",
        help="%(choices)s",
    )
    parser = commands.add(report, "warehouse")
    add_period_arguments(parser)
    parser.add_argument("--output", help="folder to store both results in")
    commands.add(arrival_delays, "warehouse", "arrivals", "output")

    parser = commands.add(sql, "warehouse")
    parser.add_argument(
        "statement", help="Spark SQL, with :name markers for parameters"
    )
    parser.add_argument(
        "--bind",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a parameter",
    )
    parser.add_argument("--rows", type=int, default=50, help="number of rows to show")
    parser.add_argument("--output", help="folder to store the whole result in")

    commands.add(refresh_views, "warehouse", "output")
    commands.add(estimate, "warehouse", "output")

    parser = commands.add(catalog, "warehouse")
    parser.add_argument("database", help="an existing database")
    parser.add_argument(
        "--buckets",
        type=int,
        default=64,
        help="about one per 500 MB of order lines (default: 64)",
    )

    model_commands = commands.group("learn", "Train a model and store its predictions.")
    for job in (churn, cancellations, recommendations, demand):
        add_date_argument(
            model_commands.add(job, "warehouse", "output"),
            "--cutoff",
            "learn only from the days before this one",
        )
    for job in (segments, categories):
        model_commands.add(job, "warehouse", "output")
