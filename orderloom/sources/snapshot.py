"""Readers for a snapshot folder of Parquet tables: a warehouse (``wh_*``) and two exports (``raw_*``, ``raw2_*``)."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import Shop


def warehouse(spark: SparkSession, folder: str) -> Shop:
    """Read the snapshot's typed warehouse tables, which have valid primary keys."""
    return Shop(
        lambda table: spark.read.schema(table.schema).parquet(
            f"{folder}/wh_{table.name}.parquet"
        )
    )


def export(spark: SparkSession, folder: str, prefix: str = "raw") -> Shop:
    """Read one of the snapshot's exports (the first by default) as unvalidated string columns."""
    return Shop(
        lambda table: spark.read.schema(table.text_schema).parquet(
            f"{folder}/{prefix}_{table.name}.parquet"
        )
    )


def order_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log of order arrival timestamps."""
    return spark.read.schema("order_id string, arrived_at timestamp_ntz").parquet(
        f"{folder}/order_arrivals.parquet"
    )


def product_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table of raw lines from many small product CSV files."""
    schema = "file_id bigint, line_no int, line_text string"
    return spark.read.schema(schema).parquet(f"{folder}/product_csv_lines.parquet")
