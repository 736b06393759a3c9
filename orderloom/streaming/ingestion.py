"""Streaming ingestion jobs that clean raw rows."""

from pyspark.sql import DataFrame

from orderloom.cleaning.cleaners import clean_order_items, clean_orders
from orderloom.streaming.combiners import distinct_rows
from orderloom.streaming.runner import StreamJob, appending, reads_inboxes


@reads_inboxes
def cleaned_orders(raw_orders: DataFrame, folder: str) -> StreamJob:
    """Clean incoming orders and append them to a table. The job is stateless and keeps duplicates."""
    return appending(clean_orders(raw_orders), folder)


@reads_inboxes
def distinct_lines(raw_items: DataFrame, folder: str) -> StreamJob:
    """Clean, deduplicate and append order lines. Duplicates are dropped however late they arrive."""
    return appending(distinct_rows(clean_order_items(raw_items)), folder)
