"""Helpers for plain Parquet tables and small DataFrames built from job metrics."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly the schema's columns from a Parquet table, regardless of partitioning. Planning opens no files."""
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in schema.names]
    return spark.read.schema(schema).parquet(path).select(quoted_names)


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. The schema is preserved even if the table is empty."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=partition_by
    )
    return read_table(df.sparkSession, path, df.schema)


def overwrite_partitioned_table(
    df: DataFrame, path: str, partition_column: str
) -> DataFrame:
    """Overwrite a partitioned table. Rebalancing limits small files and splits large partitions across tasks."""
    return overwrite_table(
        df.hint("rebalance", partition_column), path, partition_by=partition_column
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema_or_ddl: str | StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan. Using Arrow avoids starting Python workers."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
