"""Publish analysis results as tables."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame

from orderloom.analyses import totals
from orderloom.analyses.catalogue import ANALYSES, PARTITION_COLUMNS, STANDARD_ANALYSES
from orderloom.model import Shop
from orderloom.operators.concurrency import map_concurrently, run_concurrently
from orderloom.sources.tables import (
    literal_table,
    overwrite_table,
    overwrite_partitioned_table,
)

logger = logging.getLogger(__name__)


@contextmanager
def _cache_shared_totals(shop: Shop) -> Iterator[None]:
    """Cache the per-order and per-product revenue shared by nine of the standard analyses.

    Spark reuses a cache wherever an analysis builds the same plan. Materializing both up front keeps concurrent
    analyses from racing to compute them.
    """
    cached_totals = [
        totals.orders_with_lines(shop).persist(),
        totals.sold_products(shop).persist(),
    ]
    try:
        run_concurrently(shop.orders.sparkSession, *[df.count for df in cached_totals])
        yield
    finally:
        for df in cached_totals:
            df.unpersist()


def publish_analyses(
    shop: Shop, output_folder: str, names: Sequence[str] = tuple(STANDARD_ANALYSES)
) -> DataFrame:
    """Overwrite one table per analysis, and return each one's ``position``, name and ``row_count``."""
    if unknown := [name for name in names if name not in ANALYSES]:
        raise ValueError(
            f"Unknown analyses {unknown}; choose from {', '.join(ANALYSES)}."
        )
    spark, names = shop.orders.sparkSession, list(dict.fromkeys(names))

    def publish(name: str) -> int:
        df = ANALYSES[name](shop)
        path = f"{output_folder}/{name}"
        partition_col = PARTITION_COLUMNS.get(name)
        row_count = (
            overwrite_partitioned_table(df, path, partition_col)
            if partition_col
            else overwrite_table(df, path)
        ).count()
        logger.info("Published %d rows at %s", row_count, path)
        return row_count

    with (
        _cache_shared_totals(shop)
        if set(names) >= set(STANDARD_ANALYSES)
        else nullcontext()
    ):
        row_counts = map_concurrently(spark, publish, names)
    summary = [
        (position, *entry)
        for position, entry in enumerate(zip(names, row_counts), start=1)
    ]
    return literal_table(
        spark, summary, "position int, analysis string, row_count bigint"
    )
