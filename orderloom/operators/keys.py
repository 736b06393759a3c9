"""Primary and foreign key validation in Spark, since Parquet enforces neither.

A check first finds the violations: the key values that break a constraint. This takes a single aggregation over
the key columns, regardless of skew. Only rows that may contain such a value are then joined to the violations,
so the valid majority of a table is neither shuffled nor copied.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderloom.functions.money import coalesce_zero
from orderloom.model import Table
from orderloom.operators.key_filter import KeyFilter
from orderloom.operators.rows import repeat_rows, union_all
from orderloom.sources.scratch import materialize_lookup_table, materialize

NULL_KEY = "null_key"
DUPLICATE = "copy"
CONFLICT = "conflict"
MISSING_PARENT = "missing_parent"
LOADED = "loaded"

# Possible outcomes for an input row, in order of precedence.
OUTCOMES = (NULL_KEY, DUPLICATE, CONFLICT, MISSING_PARENT, LOADED)


def find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the ``key_value`` and ``row_count`` of each null or duplicate key."""
    counts_df = df.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    return counts_df.filter(F.col("key_value").isNull() | (F.col("row_count") > 1))


def _count_column_values(
    df: DataFrame, columns: list[str], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``row_count`` for each ``column`` and ``value``, with a ``listed`` flag.

    ``listed`` is true if the value exists in that column's parent table. It is always false for null.
    """

    def unpivot_columns(
        source_df: DataFrame, names: list[str], is_parent: bool
    ) -> DataFrame:
        return source_df.unpivot([], names, "column", "value").withColumn(
            "of_parent", F.lit(is_parent)
        )

    parent_key_dfs = [
        unpivot_columns(parent_df, [key], is_parent=True).dropna()
        for key, parent_df in parents.items()
    ]
    return (
        union_all([unpivot_columns(df, columns, is_parent=False), *parent_key_dfs])
        .groupBy("column", "value")
        .agg(
            F.count_if(~F.col("of_parent")).alias("row_count"),
            F.bool_or("of_parent").alias("listed"),
        )
        .filter(F.col("row_count") > 0)
    )


def find_orphans(
    child_df: DataFrame, parents: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the child rows whose foreign key is null or has no matching parent."""
    missing_df = materialize_lookup_table(
        _count_column_values(child_df, [foreign_key], {foreign_key: parents})
        .filter(~F.col("listed"))
        .select("value")
    )
    return child_df.join(
        missing_df, F.col(foreign_key).eqNullSafe(F.col("value")), "left_semi"
    )


def _violation_count_name(column: str) -> str:
    """Return the name of the helper column that counts rows sharing an invalid value (null for valid values)."""
    return f"_rows_with_{column}"


def _has_violation(*columns: str) -> Column:
    return reduce(
        or_,
        (F.col(_violation_count_name(column)).isNotNull() for column in columns),
        F.lit(False),
    )


@dataclass(frozen=True)
class ViolationCounts:
    """Counts of rows that violate the primary key, at least one foreign key, or either."""

    rows_offered: int
    bad_key_rows: int
    bad_link_rows: int
    violating_rows: int


@dataclass(frozen=True)
class ValidationResult:
    """Input rows split into ``accepted`` and ``rejected``. Rejected rows have an ``outcome`` column."""

    accepted: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class KeyCheck:
    """A table's rows and key violations (``faults``). ``failed`` maps each failing column to its invalid row count."""

    table: Table
    rows: DataFrame
    row_count: int
    faults: DataFrame
    failed: dict[str, int]

    @classmethod
    def run(
        cls, df: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
    ) -> KeyCheck:
        """Validate the primary key and the foreign key to each given parent. Any parent row counts as a match."""
        parents_by_key = {
            parent.key: parent_df for parent, parent_df in parents.items()
        }
        columns = [table.key, *parents_by_key]
        is_primary_key = F.col("column") == table.key
        is_violation = F.when(
            is_primary_key, F.col("value").isNull() | (F.col("row_count") > 1)
        ).otherwise(~F.col("listed"))

        def count_rows_where(condition: Column) -> Column:
            return coalesce_zero(F.sum(F.when(condition, F.col("row_count"))))

        observation = Observation()
        value_counts_df = _count_column_values(df, columns, parents_by_key).observe(
            observation,
            count_rows_where(is_primary_key).alias("all_rows"),
            *[
                count_rows_where(is_violation & (F.col("column") == column)).alias(
                    column
                )
                for column in columns
            ],
        )
        violations_df = materialize_lookup_table(
            value_counts_df.filter(is_violation).drop("listed")
        )
        counts = observation.get
        failed_counts = {column: counts[column] for column in columns if counts[column]}
        return cls(
            table,
            df.select(table.columns),
            counts["all_rows"],
            violations_df,
            failed_counts,
        )

    def violations(self) -> ViolationCounts:
        """Count the invalid rows. Rescans only if several constraints failed, since their rows may overlap."""
        invalid_count = sum(self.failed.values())
        orphan_count = invalid_count - self._bad_key_rows
        if len(self.failed) > 1:
            count_exprs = F.count_if(_has_violation(*self._failed_links)), F.count_if(
                _has_violation(*self.failed)
            )
            orphan_count, invalid_count = (
                self._flagged(self.rows, *self.failed).agg(*count_exprs).first()
            )
        return ViolationCounts(
            self.row_count, self._bad_key_rows, orphan_count, invalid_count
        )

    def screen(self) -> ValidationResult:
        """Assign each row an outcome and split the rows into accepted and rejected.

        Exact duplicates are reduced to one row and the rest are rejected as ``copy``. Differing rows that share a key
        are all a ``conflict``, since the correct one is unknown. Accepted rows are read lazily from the input.
        """
        columns = self.table.columns
        violation_filter = KeyFilter(
            self.faults.select("value"), sum(self.failed.values())
        )
        candidates_df, valid_df = violation_filter.split_by_any(
            self.rows, list(self.failed)
        )
        distinct_df = materialize(self._distinct_with_outcomes(candidates_df))
        is_loaded = F.col("outcome") == LOADED
        duplicate_counts_df = distinct_df.withColumns(
            {
                "outcome": F.when(F.col("outcome") == NULL_KEY, NULL_KEY).otherwise(
                    DUPLICATE
                ),
                "occurrences": F.col("occurrences") - 1,
            }
        )
        duplicates_df = repeat_rows(
            duplicate_counts_df, "occurrences", output_rows=self._bad_key_rows
        )
        rejected_df = distinct_df.filter(~is_loaded).unionByName(duplicates_df)
        return ValidationResult(
            valid_df.union(distinct_df.filter(is_loaded).select(columns)),
            rejected_df.select(*columns, "outcome"),
        )

    @property
    def _bad_key_rows(self) -> int:
        return self.failed.get(self.table.key, 0)

    @property
    def _failed_links(self) -> list[str]:
        return [column for column in self.failed if column != self.table.key]

    def _flagged(self, df: DataFrame, *columns: str) -> DataFrame:
        for column in columns:
            violations_df = self.faults.filter(F.col("column") == column)
            lookup_df = violations_df.select(
                "value", F.col("row_count").alias(_violation_count_name(column))
            )
            df = df.join(
                lookup_df, F.col(column).eqNullSafe(F.col("value")), "left"
            ).drop("value")
        return df

    def _distinct_with_outcomes(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows, adding their ``occurrences`` count and the ``outcome`` of the first occurrence."""
        key = self.table.key
        distinct_df = df.groupBy(df.columns).agg(F.count("*").alias("occurrences"))
        outcome = (
            F.when(F.col(key).isNull(), NULL_KEY)
            .when(F.col("occurrences") < F.col(_violation_count_name(key)), CONFLICT)
            .when(_has_violation(*self._failed_links), MISSING_PARENT)
            .otherwise(LOADED)
        )
        flagged_df = self._flagged(distinct_df, key, *self._failed_links)
        return flagged_df.select(
            *self.table.columns, "occurrences", outcome.alias("outcome")
        )
