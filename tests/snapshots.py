"""Helpers for comparing the predefined queries with their plain SQL equivalents on a snapshot directory."""

import inspect
from collections import Counter

import duckdb

from orderloom.analyses import queries as analysis_queries
from orderloom.cleaning import queries as cleaning_queries
from orderloom.model import TABLES
from orderloom.plain_sql import has_plain_sql, load_plain_sql
from orderloom.plans import queries as plan_queries
from orderloom.streaming import queries as streaming_queries
from orderloom.synthetic import queries as synthetic_queries

SNAPSHOT_TABLES = [
    f"{prefix}_{table.name}" for prefix in ("wh", "raw", "raw2") for table in TABLES
]
SNAPSHOT_TABLES += ["product_csv_lines", "order_arrivals"]

QUERIES_WITH_SQL = {
    name: query
    for module in (
        analysis_queries,
        cleaning_queries,
        plan_queries,
        streaming_queries,
        synthetic_queries,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and has_plain_sql(name)
}


def connect(snapshot_dir):
    connection = duckdb.connect()
    for table in SNAPSHOT_TABLES:
        connection.read_parquet(f"{snapshot_dir}/{table}.parquet").create_view(table)
    return connection


def _to_multiset(table):
    """Return rows as a multiset. Round doubles to 14 significant digits, as Spark and DuckDB cast decimals slightly differently."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.14g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        zip(*[map(normalize, column.to_pylist()) for column in table.columns])
    )


def assert_matches_plain_sql(spark, query_name, snapshot_dir):
    assert_rows_match_plain_sql(
        QUERIES_WITH_SQL[query_name](spark, snapshot_dir).toArrow(),
        query_name,
        snapshot_dir,
    )


def assert_rows_match_plain_sql(actual, query_name, snapshot_dir):
    with connect(snapshot_dir) as connection:
        expected = connection.sql(load_plain_sql(query_name))
        actual_relation = connection.from_arrow(actual)
        assert (actual_relation.columns, actual_relation.types) == (
            expected.columns,
            expected.types,
        )
        actual_rows = _to_multiset(actual)
        expected_rows = _to_multiset(expected.to_arrow_table())
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"unexpected rows: {unexpected[:5]}, missing rows: {missing[:5]}"
