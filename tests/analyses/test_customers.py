from datetime import date, timedelta

from orderloom.analyses import cohorts, customer_activity, customer_value
from orderloom.analyses.identity import customer_identity_groups
from orderloom.analyses.sequences import category_sequences
from orderloom.model import UNKNOWN_CUSTOMER
from tests.builders import customer, line, collect_tuples, order, product, build_sales


def day(offset):
    return date(2025, 1, 1) + timedelta(days=offset)


def test_top_customers_includes_unknown_customer_unless_excluded(shop):
    tables = shop(
        **build_sales(
            (900, ""),
            (500, UNKNOWN_CUSTOMER),
            (50, "C2", None, "CANCELLED"),
            (50, "C10"),
            (1, "C3"),
        )
    )
    assert collect_tuples(customer_value.top_customers(tables, 3)) == [
        (UNKNOWN_CUSTOMER, 500),
        ("C10", 50),
        ("C2", 50),
    ]
    assert collect_tuples(
        customer_value.top_customers(tables, 1, exclude_unknown=True)
    ) == [("C10", 50)]


def test_medium_spend_tier_bounds_are_inclusive(shop):
    amounts = ["-1", "4999.99", "5000", "10000", "10000.01"]
    tiers_df = customer_value.monthly_spend_tiers(
        shop(**build_sales(*[(amount, f"C{amount}") for amount in amounts]))
    )
    assert collect_tuples(tiers_df) == [
        ("2025-03", "High", 1),
        ("2025-03", "Low", 2),
        ("2025-03", "Medium", 2),
    ]


def test_quartiles_assign_remainder_to_first_buckets_and_break_ties_by_id(shop):
    quartiles_df = customer_value.customer_value_quartiles(
        shop(**build_sales(*[(5, f"C{n}") for n in range(10)]))
    )
    labels = ["Platinum"] * 3 + ["Gold"] * 3 + ["Silver"] * 2 + ["Bronze"] * 2
    assert collect_tuples(quartiles_df, "customer_id", "quartile_label") == [
        (f"C{n}", label) for n, label in enumerate(labels)
    ]


def test_cumulative_share_exceeds_100_percent_with_net_negative_customers(shop):
    shares_df = customer_value.revenue_concentration(
        shop(**build_sales((-20, "C1"), (80, "C2"), (40, "C3")))
    )
    assert collect_tuples(shares_df) == [
        ("C2", 80, 80, 80),
        ("C3", 40, 120, 120),
        ("C1", -20, 100, 100),
    ]


def test_delivered_status_requires_exact_match(shop):
    rows = [
        order("O1", "C1", status="delivered"),
        order("O2", "C2", status=None),
        order("O3", "C3"),
    ]
    rows += [order("O4", "C3", status="CANCELLED"), order("O5", "", status=None)]
    assert sorted(
        collect_tuples(customer_activity.customers_never_delivered(shop(orders=rows)))
    ) == [("C1",), ("C2",)]


def test_at_risk_requires_mean_gap_strictly_above_30_days(shop):
    offsets = {"C1": [30, 0], "C2": [0, None, 31], "C3": [0, 60, 0], "C4": [0]}
    rows = [
        (1, key, None if offset is None else day(offset))
        for key in offsets
        for offset in offsets[key]
    ]
    assert collect_tuples(customer_activity.order_gaps(shop(**build_sales(*rows)))) == [
        ("C1", day(0), None, None, "Normal"),
        ("C1", day(30), day(0), 30, "Normal"),
        ("C2", None, None, None, "At Risk"),
        ("C2", day(0), None, None, "At Risk"),
        ("C2", day(31), day(0), 31, "At Risk"),
        ("C3", day(0), None, None, "Normal"),
        ("C3", day(0), day(0), 0, "Normal"),
        ("C3", day(60), day(0), 60, "Normal"),
        ("C4", day(0), None, None, "Normal"),
    ]


def test_category_shift_sorts_lines_by_timestamp_then_id(shop):
    tables = shop(
        products=[product("P1"), product("P2", "Home"), product("P3", None)],
        orders=[
            order("O1", "C1"),
            order("O2", "C2"),
            order("O3", "C2", None),
            order("O4", "C3"),
        ],
        order_items=[line("O1", "P2", item_id="I9"), line("O1", "P1", item_id="I10")]
        + [line("O2"), line("O3", "P3"), line("O4", "P3")],
    )
    assert set(collect_tuples(customer_activity.category_shift(tables))) == {
        ("C1", "Books", "Home", "Yes"),
        ("C2", None, "Books", "Yes"),
        ("C3", None, None, "No"),
    }


def test_rolling_active_customers_counts_distinct_within_window(shop):
    tables = shop(
        **build_sales(
            (1, "C1", day(0)), (1, "C1", day(1)), (1, "C2", day(1)), (1, "C1", day(4))
        )
    )
    windows = collect_tuples(customer_activity.rolling_active_customers(tables, days=2))
    assert [row[2:] for row in sorted(windows)] == [
        (1, 1),
        (3, 2),
        (2, 2),
        (0, 0),
        (1, 1),
    ]


def test_cohort_retention_uses_calendar_months(shop):
    registration_dates = {
        "C1": "2024-01-31",
        "C2": "2024-01-31",
        "C3": "2024-02-01",
        "C4": "2024-03-01",
        "C5": None,
    }
    tables = shop(
        customers=[customer(*entry) for entry in registration_dates.items()],
        **build_sales(
            (1, "C1", "2024-02-01"),
            (1, "C1", "2024-02-01"),
            (1, "C4", "2024-08-01"),
            (1, "C5"),
        ),
    )
    assert collect_tuples(cohorts.cohort_retention(tables)) == [
        ("2024-01", 2, 0, 1, 0, 0, 0, 50, 0, 0),
        ("2024-03", 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_identity_groups_match_transitively_on_email_and_name(shop):
    # Names and email addresses are synthetic.
    accounts = [
        customer("C3", None, "Ann", "ann@example.com"),
        customer("C2", "2024-05-05", "Анна ", " ANN@example.com"),
        customer("C1", "2024-05-05", "анна", "invalid"),
        customer("C4", None, "Ann", "invalid"),
        customer(UNKNOWN_CUSTOMER),
    ]
    groups = sorted(collect_tuples(customer_identity_groups(shop(customers=accounts))))
    assert groups == [
        ("C1", "C1", 3),
        ("C2", "C1", 3),
        ("C3", "C1", 3),
        ("C4", "C4", 1),
    ]


def test_category_sequences_require_strictly_increasing_dates(shop):
    tables = shop(
        products=[product("P1"), product("P2", "Home")],
        orders=[
            order("O1", time="2025-01-01 09:00"),
            order("O2", time="2025-01-01 18:00"),
            order("O3", time=day(5)),
        ],
        order_items=[line("O1"), line("O2", "P2"), line("O3")],
    )
    assert sorted(collect_tuples(category_sequences(tables))) == [
        (["Books", "Books"], 1),
        (["Home", "Books"], 1),
    ]
