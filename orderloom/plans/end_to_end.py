"""Restartable end-to-end pipeline: clean, load, publish and report."""

import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.analyses.periods import Period, store_period_report
from orderloom.plans.cleaning import clean_export, cleaned_folder
from orderloom.plans.loading import load_with_quarantine
from orderloom.plans.publishing import publish_analyses
from orderloom.sources import folders
from orderloom.sources.csv_files import CsvExport
from orderloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _run_stage(
    spark: SparkSession, receipt: str, inputs: str, work: Callable[[], object]
) -> str:
    """Run a stage unless the completion marker at ``receipt`` shows it already finished with the same inputs.

    Returns the id of the run that produced the stage's output. Downstream stages include it in their inputs, so they
    rerun whenever this stage does. The marker is cleared first, so partial output is never treated as complete.
    """
    run_id, _, recorded_inputs = (
        folders.read_text_file(spark, receipt) or ""
    ).partition("\n")
    if recorded_inputs == inputs:
        logger.info("Skipping the finished stage %s", receipt)
        return run_id
    logger.info("Running the stage %s", receipt)
    folders.write_text_file(spark, receipt)
    work()
    run_id = uuid4().hex
    folders.write_text_file(spark, receipt, f"{run_id}\n{inputs}")
    return run_id


def export_to_report(
    export: CsvExport, warehouse_folder: str, output_folder: str, period: Period
) -> DataFrame:
    """Process a raw CSV export into cleaned files, a warehouse, the standard analyses and a period report.

    Rows that violate key constraints are quarantined. A rerun resumes the pipeline, skipping completed stages whose
    inputs are unchanged. Returns the period's metrics.
    """
    spark = export.spark
    warehouse = Warehouse(spark, warehouse_folder)
    cleaned_export = CsvExport(spark, cleaned_folder(output_folder))

    def run_stage(name: str, inputs: str, work: Callable[[], object]) -> str:
        return _run_stage(spark, f"{output_folder}/progress/{name}", inputs, work)

    def load() -> None:
        load_with_quarantine(warehouse, cleaned_export.read_typed(keep_empty_text=True))

    cleaning_run_id = run_stage(
        "clean", export.fingerprint(), lambda: clean_export(export, output_folder)
    )
    run_stage("load", f"{cleaning_run_id} {warehouse_folder}", load)
    version = warehouse.current()
    shop = warehouse.open(version)
    run_stage(
        "analyses",
        version.path,
        lambda: publish_analyses(shop, f"{output_folder}/analyses"),
    )
    run_stage(
        "report",
        f"{version.path} {period}",
        lambda: store_period_report(shop, period, f"{output_folder}/period"),
    )
    return spark.read.parquet(f"{output_folder}/period/figures")
