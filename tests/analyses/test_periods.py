from datetime import date

import pytest

from orderloom.analyses import periods
from orderloom.analyses.periods import Period
from tests.builders import line, collect_tuples, order, product

MARCH = Period("monthly", date(2025, 3, 1), date(2025, 3, 31))
MARCH_FIGURES = ("monthly", MARCH.start, MARCH.end, 3, 350, 1, 200, 75)
MARCH_PRODUCTS = [(1, "First", 100), (2, "Second", 100), (3, None, 50)]


@pytest.fixture
def tables(shop):
    """Build tables with orders at the boundaries of the current and previous periods, and IDs out of date order."""
    return shop(
        products=[
            product("P2", name="Second"),
            product("P1", name="First"),
            product("P3", name=None),
        ],
        orders=[
            order("O5", time="2025-01-28 23:59:59"),
            order("O9", time="2025-01-29"),
            order("O1", time="2025-02-28 23:59:59"),
            order("O7", time="2025-03-01"),
            order("O2", "", "2025-03-31 23:59:59"),
            order("no lines", time="2025-03-31 23:59:59"),
            order("O3", time="2025-04-01"),
            order("O4", time=None),
        ],
        order_items=[line(key) for key in ("O5", "O9", "O1", "O7", "O3", "O4")]
        + [line("O2", "P2"), line("O2", "P3", price=50), line("O2", "unlisted")],
    )


def test_report_and_top_products(tables):
    assert collect_tuples(periods.period_report(tables, MARCH)) == [MARCH_FIGURES]
    assert collect_tuples(periods.period_top_products(tables, MARCH)) == MARCH_PRODUCTS


def test_written_report_includes_summary_and_top_products(spark, tables, folder):
    assert collect_tuples(periods.store_period_report(tables, MARCH, folder)) == [
        MARCH_FIGURES
    ]
    assert (
        collect_tuples(spark.read.parquet(f"{folder}/top_products")) == MARCH_PRODUCTS
    )


def test_empty_period_has_zero_totals_and_null_change(tables):
    report_df = periods.period_report(
        tables, Period.parse(" Daily ", "2020-01-01", "2020-01-01")
    )
    assert collect_tuples(report_df) == [
        ("daily", date(2020, 1, 1), date(2020, 1, 1), 0, 0, 0, 0, None)
    ]


def test_report_series_matches_individual_reports(tables):
    series = collect_tuples(periods.period_report_series(tables))
    weekly_rows = collect_tuples(
        periods.period_report(
            tables, Period("weekly", date(2025, 3, 31), date(2025, 4, 6))
        )
    )
    assert {MARCH_FIGURES, *weekly_rows} <= set(series)


@pytest.mark.parametrize(
    "arguments",
    [
        ("yearly", "2025-01-01", "2025-01-02"),
        ("daily", "2025-02-30", "2025-03-01"),
        ("daily", "2025-1-2", "2025-1-1"),
    ],
)
def test_invalid_periods_are_rejected(arguments):
    with pytest.raises(ValueError):
        Period.parse(*arguments)
