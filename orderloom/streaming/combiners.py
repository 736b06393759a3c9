"""Map-side combining for the stateful operators that lack it.

Streaming deduplication and stream-stream joins shuffle every row by key, and adaptive query execution does not split
their skewed keys. Pre-aggregating each Arrow batch reduces it to one row per key before the shuffle.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def combine_within_partitions(
    df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Group each Arrow batch by ``keys`` and sum ``sum_cols``. Keys may still repeat across batches."""
    keys, sum_cols = list(keys), list(sum_cols)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "sum") for name in sum_cols])
            )
            aggregated = groups.select(
                keys + [f"{name}_sum" for name in sum_cols]
            ).rename_columns(keys + sum_cols)
            yield from aggregated.cast(batch.schema).to_batches()

    df = df.select(*keys, *sum_cols)
    return df.mapInArrow(aggregate_batches, df.schema)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate a stream. The state store retains every distinct row, hash-partitioned on all columns."""
    return combine_within_partitions(df, df.columns).dropDuplicates()
