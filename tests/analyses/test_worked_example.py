"""Check the analyses against hand-calculated results on a small dataset."""

from datetime import date, datetime

import pytest

from orderloom.analyses import (
    cohorts,
    customer_activity,
    customer_value,
    products,
    sales,
)
from orderloom.model import UNKNOWN_CUSTOMER
from tests.builders import customer, line, collect_tuples, order, product


@pytest.fixture
def tables(shop):
    """Build tables with order totals of 12,000, 6,000, 150, 9,000 and -40, plus a final order with no lines."""
    return shop(
        customers=[
            customer("A", "2024-01-05"),
            customer("B", "2024-02-20"),
            customer("C", "2024-01-31"),
        ],
        products=[
            product("P1", "Books", "Atlas"),
            product("P2", "Home", "Lamp"),
            product("P3", None, None),
        ],
        orders=[
            order("O1", "A", "2024-01-07"),
            order("O2", "A", "2024-02-12", region="EAST"),
            order("O3", "B", "2024-02-18", "CANCELLED"),
            order("O4", UNKNOWN_CUSTOMER, "2025-01-06"),
            order("O5", "B", None, "PLACED"),
            order("O6", "B", "2024-04-01", "PLACED"),
        ],
        order_items=[
            line("O1", "P1", 2, 5_000, item_id="I1"),
            line("O1", "P2", 1, 4_000, 50, item_id="I2"),
            line("O2", "P1", 1, 1_000, item_id="I3"),
            line("O2", "P2", 1, 5_000, item_id="I4"),
            line("O3", "P2", 1, 50, item_id="I5"),
            line("O3", "P3", 1, 100, item_id="I6"),
            line("O4", "P1", 1, 9_000, item_id="I7"),
            line("O5", "unlisted", -1, 40, item_id="I8"),
        ],
    )


def test_product_year_over_year(tables):
    assert [
        row
        for row in sorted(collect_tuples(products.product_year_over_year(tables)))
        if row[0] == "P1"
    ] == [
        ("P1", "2024-01", 10_000, None, None),
        ("P1", "2024-02", 1_000, None, None),
        ("P1", "2025-01", 9_000, 10_000, -10),
    ]


def test_weekly_top_products(tables):
    assert sorted(collect_tuples(products.weekly_top_products(tables, n=2))) == [
        (date(2024, 1, 1), 1, "P1", "Atlas", 10_000),
        (date(2024, 1, 1), 2, "P2", "Lamp", 2_000),
        (date(2024, 2, 12), 1, "P2", "Lamp", 5_050),
        (date(2024, 2, 12), 2, "P1", "Atlas", 1_000),
        (date(2025, 1, 6), 1, "P1", "Atlas", 9_000),
    ]


def test_top_named_customers_by_region(tables):
    expected = [
        ("EAST", 1, "A", 6_000),
        ("NORTH", 1, "A", 12_000),
        ("NORTH", 2, "B", 110),
    ]
    assert (
        sorted(collect_tuples(customer_value.top_named_customers_by_region(tables)))
        == expected
    )


def test_spend_tier_transitions(tables):
    assert sorted(collect_tuples(customer_value.spend_tier_transitions(tables))) == [
        ("2024-02", "High", "Medium", 1),
        ("2024-02", "Inactive", "Low", 1),
        ("2024-03", "Low", "Inactive", 1),
        ("2024-03", "Medium", "Inactive", 1),
        ("2025-01", "Inactive", "Medium", 1),
    ]


def test_rfm_scores(tables):
    expected = [("A", 49, 2, 18_000, 2, 1, 1), ("B", 0, 2, 150, 1, 2, 2)]
    assert sorted(collect_tuples(customer_value.rfm_scores(tables))) == expected


def test_customer_profile(tables):
    assert sorted(collect_tuples(customer_activity.customer_profile(tables))) == [
        (
            "A",
            2,
            date(2024, 1, 7),
            date(2024, 2, 12),
            False,
            False,
            18_000,
            "Platinum",
            "At Risk",
            "Yes",
        ),
        (
            "B",
            3,
            date(2024, 2, 18),
            date(2024, 4, 1),
            True,
            True,
            110,
            "Silver",
            "At Risk",
            "Yes",
        ),
        ("C", 0, None, None, False, False, None, None, None, None),
    ]


def test_cohort_value_matrix(tables):
    assert sorted(collect_tuples(cohorts.cohort_value_matrix(tables))) == [
        ("2024-01", 0, 2, 1, 12_000, 6_000),
        ("2024-01", 1, 2, 1, 6_000, 9_000),
        ("2024-02", 0, 1, 1, 150, 150),
        ("2024-02", 2, 1, 1, 0, 150),
    ]


def test_order_line_fact(tables):
    order_time = datetime(2025, 1, 6)
    assert sorted(collect_tuples(sales.order_line_fact(tables)))[6:] == [
        (
            "I7",
            "O4",
            "P1",
            UNKNOWN_CUSTOMER,
            order_time,
            "2025-01",
            "DELIVERED",
            "NORTH",
            None,
            "Books",
            1,
            9e3,
        ),
        (
            "I8",
            "O5",
            "unlisted",
            "B",
            None,
            None,
            "PLACED",
            "NORTH",
            "REGULAR",
            None,
            -1,
            -40,
        ),
    ]
