"""Shop tables in the Spark catalog, for repeated analyses of the same data and for other SQL clients.

Orders and order lines are bucketed identically by order ID. This costs one shuffle on write, after which joins between
them and per-order aggregations need none. All lines of an order are then processed by one task, so this layout is
unsuitable for skewed data in which a single order has a large share of all lines.
"""

from pyspark.sql import SparkSession

from orderloom.model import ORDERS, TABLES, Shop, Table
from orderloom.operators.concurrency import map_concurrently


def open_catalog(spark: SparkSession, database: str) -> Shop:
    """Read the four shop tables from a catalog database."""
    return Shop(
        lambda table: spark.table(f"{database}.{table.name}").select(table.columns)
    )


def copy_to_catalog(shop: Shop, database: str, buckets: int) -> Shop:
    """Overwrite and return the four tables in an existing database. Aim for about 500 MB of order lines per bucket."""
    spark = shop.orders.sparkSession

    def copy_table(table: Table) -> None:
        writer = shop[table].write
        if ORDERS.key in table.columns:
            writer = (
                shop[table]
                .repartition(buckets, ORDERS.key)
                .write.bucketBy(buckets, ORDERS.key)
            )
        writer.saveAsTable(
            f"{database}.{table.name}", format="parquet", mode="overwrite"
        )

    map_concurrently(spark, copy_table, TABLES)
    return open_catalog(spark, database)
