"""Tests for the data quality checks. All malformed values are synthetic."""

from datetime import datetime

from orderloom.cleaning import quality
from orderloom.cleaning.drift import export_drift
from tests.builders import (
    collect_multiset,
    customer,
    line,
    collect_tuples,
    order,
    product,
)


def test_invalid_emails_are_listed_once_per_row(raw):
    rows = [customer("C1"), *[customer("C2", email="a@")] * 2, customer("", email=None)]
    assert collect_multiset(quality.invalid_emails(raw(customers=rows).customers)) == {
        ("C2",): 2,
        (None,): 1,
    }


def test_orphan_check_requires_exact_non_null_key_match(raw):
    export = raw(
        orders=[order("O1"), order("O1"), order(None), order("")],
        order_items=[line("O1"), line("o1"), line("O1 "), line(None), line("")],
    )
    orphans_df = quality.orphan_order_items(export.order_items, export.orders)
    assert collect_multiset(orphans_df, "order_id") == {
        ("o1",): 1,
        ("O1 ",): 1,
        (None,): 2,
    }


def test_anomalies_are_counted_before_cleaning(raw):
    cases = [
        ("-0.5", "-5"),
        ("0.5", "100"),
        ("-0", "100.001"),
        ("0.0", "1200"),
        ("-x", "200%"),
        (None, None),
    ]
    items_df = raw(
        order_items=[
            line("O1", quantity=units, discount=discount) for units, discount in cases
        ]
    ).order_items
    assert collect_tuples(quality.item_anomaly_counts(items_df)) == [(1, 2, 2)]


def test_future_orders_are_strictly_after_cutoff(raw):
    rows = [
        order("O1", time="2026-01-01"),
        order("O2", time="01-01-2026 00:00:01"),
        order("O3", time=None),
    ]
    assert collect_tuples(
        quality.future_orders(raw(orders=rows).orders, datetime(2026, 1, 1)), "order_id"
    ) == [("O2",)]


def test_primary_key_violations(raw):
    export = raw(
        products=[product("P1"), product("P1"), product("p1"), product("")],
        orders=[order(None), order("")],
    )
    expected = {("products", "P1", 2), ("products", None, 1), ("orders", None, 2)}
    assert set(collect_tuples(quality.primary_key_violations(export))) == expected


def test_foreign_key_violations_do_not_cascade(raw):
    export = raw(
        customers=[customer("C1")],
        products=[product("P1")],
        orders=[order("O1", " C1 "), order("O2", None), order("O3", "gone")],
        order_items=[line("O3"), line("lost", None, item_id="I2")],
    )
    assert set(collect_tuples(quality.foreign_key_violations(export))) == {
        ("orders.customer_id", "O3", "gone"),
        ("order_items.order_id", "I2", "lost"),
        ("order_items.product_id", "I2", None),
    }


def test_column_profile_includes_duplicate_rows_and_empty_tables(raw):
    export = raw(
        products=[
            product("P1", name=name) for name in (" a", " a", "A", "𐐨𐐨𐐨", "", None)
        ]
    )
    profile = {
        row[:2]: row[2:] for row in collect_tuples(quality.column_profile(export))
    }
    assert len(profile) == 21
    assert profile["products", "product_name"] == (6, 2, 3, 2, 3)
    assert profile["orders", "status"] == (0, 0, 0, 0, None)


def test_drift_detects_changed_status_spelling_and_prices_in_cents(shop):
    baseline = shop(
        orders=[order("O1"), order("O2", status="CANCELLED")],
        order_items=[line("O1", price="19.99")],
    )
    incoming = shop(
        orders=[order("O3"), *[order("O4", status="CANCELED")] * 2],
        order_items=[line("O3", price=1999)],
    )
    drift = {
        row[1]: row[2:] for row in collect_tuples(export_drift(baseline, incoming))
    }
    assert drift["status"] == (2, 3, 66.67, "CANCELED")
    assert drift["price_digits"] == (1, 1, 100.0, "4")
    assert drift["region_code"] == (2, 3, 0.0, "NORTH")
    assert "category" not in drift
