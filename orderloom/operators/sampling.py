"""Exact-size random sampling, without sorting or shuffling the table."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_PASS = 12
_SORTABLE_ROWS = 100_000


def exact_sample_condition(
    df: DataFrame,
    random_value: Column,
    key: str,
    rate: float,
    sortable_rows: int = _SORTABLE_ROWS,
) -> Column:
    """Return a predicate that selects exactly ``floor(row count x rate)`` rows, those with the smallest random values.

    ``random_value`` is a uniform 64-bit number per row and ``key`` is a unique column. Histograms of the value's
    leading bits, each with at most 4,096 buckets, narrow down the cutoff until few enough rows remain to sort.
    """

    def compute_histogram(
        candidates_df: DataFrame, shift: int
    ) -> list[tuple[int, int]]:
        return sorted(
            candidates_df.groupBy(F.shiftright(random_value, shift)).count().collect()
        )

    shift = 64 - _BITS_PER_PASS
    histogram = compute_histogram(df, shift)
    cutoff_rank = int(sum(count for _, count in histogram) * Fraction(str(rate)))
    if cutoff_rank == 0:
        return F.lit(False)

    while True:
        for bucket, count in histogram:
            if cutoff_rank <= count:
                break
            cutoff_rank -= count
        df = df.filter(F.shiftright(random_value, shift) == bucket)
        if count <= sortable_rows or shift < _BITS_PER_PASS:
            break
        shift -= _BITS_PER_PASS
        histogram = compute_histogram(df, shift)

    cutoff_value, cutoff_key = (
        df.select(random_value.alias("draw"), key)
        .orderBy("draw", key)
        .offset(cutoff_rank - 1)
        .first()
    )
    return (random_value < cutoff_value) | (
        (random_value == cutoff_value) & (F.col(key) <= cutoff_key)
    )
