"""Command-line interface with one subcommand per job, each taking its input and output folders."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import SparkRuntimeException

from orderloom.analyses.periods import Period
from orderloom.cli import exports, insights, streams
from orderloom.cli.parsing import Commands
from orderloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Arguments are validated before Spark starts."""
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Order analytics on Apache Spark."
    )
    commands = Commands(parser)
    for module in (exports, insights, streams):
        module.add_commands(commands)

    args = parser.parse_args(argv)
    if "report_type" in args:
        try:
            args.period = Period.parse(args.report_type, args.start, args.end)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        args.job(build_session(), args)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        sys.exit(error.getMessageParameters()["errorMessage"])
