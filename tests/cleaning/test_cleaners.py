"""Tests for the table cleaners. All malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from orderloom.cleaning import cleaners
from orderloom.model import TABLES, UNKNOWN_CUSTOMER, Shop
from orderloom.sources.csv_files import format_as_strings
from tests.builders import (
    collect_multiset,
    customer,
    line,
    collect_tuples,
    order,
    product,
)


def test_clean_orders_normalizes_dates_and_customer_ids_without_dropping_rows(raw):
    rows = [
        (" O1", "\xa0C1\t", "05-03-2025 10:00:00", "placed ", ""),
        ("", " ", "junk", None, None),
        (None,) * 5,
    ]
    assert collect_tuples(cleaners.clean_orders(raw(orders=rows).orders)) == [
        (" O1", "C1", datetime(2025, 3, 5, 10), "placed ", None),
        (None, UNKNOWN_CUSTOMER, None, None, None),
        (None, UNKNOWN_CUSTOMER, None, None, None),
    ]


def test_default_date_formats_take_precedence_over_fallback_formats(raw):
    orders_df = raw(
        orders=[
            order("O1", time=text)
            for text in ("05-03-2025", "03-25-2025", "09/03/25 00:30", "?")
        ]
    ).orders
    parsed = collect_tuples(
        cleaners.parse_order_dates(orders_df, ["MM-dd-yyyy", "dd/MM/yy HH:mm"]),
        "order_date",
    )
    assert parsed == [
        (datetime(2025, 3, 5),),
        (datetime(2025, 3, 25),),
        (datetime(2025, 3, 9, 0, 30),),
        (None,),
    ]


def test_product_names_are_stripped_and_title_cased(raw):
    rows = [
        product("P1", name="\n desk  LAMP 4k ", cost=" 1.005 "),
        product("P2", name=None, cost="1e10"),
    ]
    cleaned_df = cleaners.clean_products(raw(products=rows).products)
    assert collect_tuples(cleaned_df, "product_name", "cost_price") == [
        ("Desk  Lamp 4K", Decimal("1.01")),
        ("", None),
    ]


def test_clean_customers_preserves_name_case_and_invalid_emails(raw):
    rows = [
        customer("C1", "2024-02-30", " ann LEE\n", "nowhere"),
        customer("C2", "2024-02-29", " ", ""),
    ]
    assert collect_tuples(cleaners.clean_customers(raw(customers=rows).customers)) == [
        ("C1", "ann LEE", "nowhere", None, "REGULAR"),
        ("C2", "", None, date(2024, 2, 29), "REGULAR"),
        (
            UNKNOWN_CUSTOMER,
            "Unknown Customer",
            "unknown@example.com",
            date(1900, 1, 1),
            "REGULAR",
        ),
    ]


def test_placeholder_customer_is_added_only_if_missing(raw):
    assert collect_tuples(cleaners.clean_customers(raw().customers)) == [
        cleaners.PLACEHOLDER_CUSTOMER
    ]
    existing_placeholder_df = raw(
        customers=[customer(UNKNOWN_CUSTOMER, name="Guest")]
    ).customers
    assert collect_tuples(
        cleaners.clean_customers(existing_placeholder_df), "customer_name"
    ) == [("Guest",)]


def test_quantities_are_truncated_and_discounts_clamped(raw):
    cases = {
        ("2.0", "-5"): (2, 0),
        ("-2.7", "120"): (-2, 100),
        ("0", "1200"): (0, 100),
        ("-0.5", "99.995"): (0, 100),
        ("x", "10%"): (None, None),
        ("3000000000", None): (None, None),
    }
    items_df = raw(
        order_items=[
            line("O1", quantity=units, discount=discount) for units, discount in cases
        ]
    ).order_items
    assert collect_tuples(
        cleaners.clean_order_items(items_df), "quantity", "discount_percent"
    ) == list(cases.values())


def test_cleaning_matches_declared_schemas_and_is_idempotent(raw):
    cleaned_once = cleaners.clean_tables(
        raw(
            customers=[customer("C1", "soon", " Ann ")],
            products=[product("P1", name=" o'neil ßet"), product(None, name="")],
            orders=[order("O1", None, "01-02-2025"), order("O1", " C1", "")],
            order_items=[line("O1", "P1", "2.7", "1e-2", "1e3")],
        )
    )
    cleaned_twice = cleaners.clean_tables(
        Shop(lambda table: format_as_strings(cleaned_once[table]))
    )
    for table in TABLES:
        assert cleaned_once[table].schema.simpleString() == table.schema.simpleString()
        assert collect_multiset(cleaned_twice[table]) == collect_multiset(
            cleaned_once[table]
        )
