"""Argument parsing and output helpers shared by the subcommands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.analyses.periods import REPORT_TYPES

Job = Callable[[SparkSession, Namespace], None]

_FOLDER_HELP = {
    "export": "folder with the four tables as CSV",
    "deliveries": "folder with CSV files of one table",
    "arrivals": "Parquet log of each order_id and when it arrived_at the shop",
    "warehouse": "folder of the stored warehouse",
    "inbox": "folder in whose subfolders orders and order_items the files arrive",
    "output": "folder that the job's results go to",
}


class Commands:
    """Subcommand registry for a parser. Each subcommand uses its function's name, and its docstring as help text."""

    def __init__(self, parser: ArgumentParser):
        self._subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(self, job: Job, *folders: str) -> ArgumentParser:
        """Register a subcommand with the given positional folder arguments and return its parser."""
        parser = self._subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        parser.set_defaults(job=job)
        for folder in folders:
            parser.add_argument(folder, help=_FOLDER_HELP[folder])
        return parser

    def group(self, name: str, description: str) -> "Commands":
        """Register a command group with nested subcommands."""
        return Commands(
            self._subparsers.add_parser(name, help=description, description=description)
        )


def add_period_arguments(parser: ArgumentParser) -> None:
    """Add the report period arguments, which the command receives parsed as ``args.period``."""
    parser.add_argument("report_type", help=", ".join(REPORT_TYPES))
    parser.add_argument("start", help="first day, as yyyy-MM-dd")
    parser.add_argument("end", help="last day, as yyyy-MM-dd")


def add_date_argument(parser: ArgumentParser, option: str, help_text: str) -> None:
    """Add a date option that defaults to today."""
    parser.add_argument(
        option,
        type=date.fromisoformat,
        default=date.today(),
        help=f"{help_text} (default: today)",
    )


def show(df: DataFrame, limit: int = 50) -> None:
    """Print the first ``limit`` rows without truncating values."""
    df.show(limit, truncate=False)
