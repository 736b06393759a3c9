from datetime import date

import pytest

from orderloom.analyses import products
from orderloom.analyses import sales as analyses
from orderloom.model import UNKNOWN_CUSTOMER
from tests.builders import line, collect_tuples, order, product, build_sales


def test_category_revenue_excludes_only_exact_cancelled_status(shop):
    statuses = {"O1": "DELIVERED", "O2": "CANCELLED", "O3": None, "O4": "cancelled"}
    tables = shop(
        products=[product("P1"), product("P2", None)],
        orders=[order(key, status=status) for key, status in statuses.items()],
        order_items=[
            *map(line, statuses),
            line("O1", "P2", price=500),
            line("O1", "gone"),
            line("gone"),
        ],
    )
    assert collect_tuples(analyses.revenue_by_category(tables)) == [
        (None, 500),
        ("Books", 300),
    ]


@pytest.mark.parametrize(
    "times, months",
    [
        (
            ["2024-06-14 23:59:59", "2024-06-15", "2025-06-15 12:00", None],
            ["2024-06", "2025-06"],
        ),
        (["2023-02-28", "2023-03-01", "2024-02-29"], ["2023-03", "2024-02"]),
        ([None], []),
    ],
)
def test_monthly_counts_use_one_year_lookback_from_latest_order(shop, times, months):
    tables = shop(orders=[order(f"O{n}", time=time) for n, time in enumerate(times)])
    assert collect_tuples(analyses.monthly_order_counts(tables)) == [
        (month, 1) for month in months
    ]


def test_running_revenue_sorts_null_dates_first_and_skips_days_without_sales(shop):
    rows = [
        (-30, "C1", "2025-03-03"),
        (100, "C1", "2025-03-01"),
        (5, "C1", None),
        (9, "C1", "2025-03-02", "CANCELLED"),
    ]
    assert collect_tuples(
        analyses.regional_running_revenue(shop(**build_sales(*rows)))
    ) == [
        ("NORTH", None, 5, 5),
        ("NORTH", date(2025, 3, 1), 100, 105),
        ("NORTH", date(2025, 3, 3), -30, 75),
    ]


@pytest.mark.parametrize(
    "align, previous, growth", [("rows", 1, 1300), ("calendar", 2, 600)]
)
def test_yoy_missing_month_shifts_row_alignment_but_not_calendar_alignment(
    shop, align, previous, growth
):
    monthly_sales = [
        (n + 1, "C1", date(2024 + n // 12, n % 12 + 1, 1)) for n in range(14) if n != 5
    ]
    result = collect_tuples(
        analyses.year_over_year_revenue(shop(**build_sales(*monthly_sales)), align)
    )
    assert result[0] == ("2024", "01", 1, None, None)
    assert result[-1] == ("2025", "02", 14, previous, growth)


def test_reconciles_gross_to_net_revenue(shop):
    tables = shop(
        orders=[order("O1"), order("O2", UNKNOWN_CUSTOMER, status="CANCELLED")],
        order_items=[
            line("O1", quantity=2, discount=10),
            line("O1", quantity=-1, discount=10),
            line("O2", price=7),
        ],
    )
    assert collect_tuples(analyses.revenue_reconciliation(tables)) == [
        ("2025-03", 207, 20, 90, 97, 7, 7)
    ]


def test_cube_distinguishes_subtotals_from_nulls_and_counts_distinct_orders(shop):
    tables = shop(
        products=[product("P1"), product("P2", None)],
        orders=[order("O1"), order("O2", "")],
        order_items=[line("O1"), line("O1", "P2"), line("O2")],
    )
    cells = {row[:4]: row[4:] for row in collect_tuples(analyses.revenue_cube(tables))}
    assert cells[6, None, None, None] == (100, 1, 1)
    assert cells[7, None, None, None] == (300, 2, 1)


def test_margin_excludes_products_with_null_cost(shop):
    tables = shop(
        products=[product("P1", cost=30), product("P2", cost=None)],
        orders=[order("O1")],
        order_items=[line("O1", quantity=2), line("O1", "P2")],
    )
    assert collect_tuples(analyses.subcategory_margin(tables)) == [
        ("Books", "Poetry", 200, 60, 140, 70, 1)
    ]


def test_returns_are_measured_in_units(shop):
    quantities = {"P1": [2, -3], "P2": [2, -2], "P3": [0, None]}
    tables = shop(
        products=[product(key, category=key) for key in quantities],
        order_items=[
            line("any", key, units) for key in quantities for units in quantities[key]
        ],
    )
    assert collect_tuples(products.over_returned_products(tables)) == [
        ("P1", "Lamp", 2, 3)
    ]
    assert collect_tuples(products.category_return_rate(tables)) == [
        ("P1", 60),
        ("P2", 50),
        ("P3", None),
    ]


def test_products_are_dense_ranked_by_unrounded_revenue(shop):
    tables = shop(
        products=[product(f"P{n}") for n in range(1, 6)],
        order_items=[line("O1", f"P{n}") for n in (1, 2, 3)]
        + [line("O1", "P3", 1, "0.01", 90), line("O1", "P4", 0)],
    )
    ranks = collect_tuples(
        products.product_rank_in_category(tables), "total_revenue", "rank_in_category"
    )
    assert ranks == [(100, 1), (100, 2), (100, 2), (0, 3)]
