"""Compare approximate and exact results on tables large enough to force sketch compression."""

import math
from collections import Counter

import pytest

from orderloom.analyses import queries
from orderloom.plain_sql import load_plain_sql
from tests.builders import collect_tuples
from tests.snapshots import connect


@pytest.fixture(scope="module")
def snapshot(data_root):
    return f"{data_root}/sf0.1"


def run_reference_query(snapshot, query):
    with connect(snapshot) as connection:
        return connection.sql(query).fetchall()


def test_approx_unique_customers_are_within_five_percent(spark, snapshot):
    query = f"""
        SELECT report_type, start_date, total_orders, unique_customers FROM ({load_plain_sql("period_report_series")})
        UNION ALL SELECT 'all', NULL, count(*), count(DISTINCT customer_id) FROM wh_orders WHERE order_date IS NOT NULL
    """
    expected = {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2))
        for row in run_reference_query(snapshot, query)
    }
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_unique_customers(spark, snapshot))
    } == expected


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, snapshot):
    query = f"""
        SELECT region_code, strftime(order_date, '%Y-%m'), list(amount::DOUBLE ORDER BY amount)
        FROM ({load_plain_sql("order_values")}) GROUP BY ALL
    """
    values_by_group = {row[:2]: row[2] for row in run_reference_query(snapshot, query)}
    for region, month, count, *estimates in collect_tuples(
        queries.approx_order_value_percentiles(spark, snapshot)
    ):
        values = values_by_group.pop((region, month))
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_bound = values[max(math.floor((quantile - 0.005) * count), 1) - 1]
            upper_bound = values[min(math.ceil((quantile + 0.005) * count), count - 1)]
            assert lower_bound - 0.01 <= estimate <= upper_bound + 0.01
    assert not values_by_group


def test_approx_quartiles_are_ordered_and_nearly_equal_in_size(spark, snapshot):
    rows = collect_tuples(queries.approx_value_quartiles(spark, snapshot))
    assert {row[:2] for row in rows} == {
        row[:2]
        for row in run_reference_query(
            snapshot, load_plain_sql("customer_value_quartiles")
        )
    }
    quartiles = [row[2] for row in sorted(rows, key=lambda row: (-row[1], row[2]))]
    assert quartiles == sorted(quartiles)
    assert Counter(quartiles) == dict.fromkeys(
        (1, 2, 3, 4), pytest.approx(len(rows) / 4, abs=0.002 * len(rows))
    )
