from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.model import UNKNOWN_CUSTOMER
from orderloom.plans.erasure import erase_inactive_customers
from orderloom.plans.merging import commit_merge
from orderloom.sources.warehouse import Warehouse
from tests.builders import (
    collect_multiset,
    customer,
    line,
    collect_tuples,
    order,
    product,
)

CUTOFF = date(2025, 1, 1)


@pytest.fixture
def filled(shop, warehouse):
    """Return a warehouse where the inactive customer appears in a snapshot, in change files and in quarantine."""
    orders = [
        order("O1", "inactive", "2024-12-31 23:59"),
        order("O2", "active", CUTOFF),
        order("O3", "undated", None),
    ]
    customers = [
        customer("inactive"),
        customer("active"),
        customer("undated"),
        customer("new", CUTOFF),
    ]
    warehouse.replace(
        shop(
            customers=customers,
            products=[product("P1")],
            orders=orders,
            order_items=[line("O1")],
        )
    )
    conflicting_orders = [
        order("O4", "inactive", status=status) for status in ("PLACED", "SHIPPED")
    ]
    commit_merge(
        warehouse,
        shop(
            customers=[customer("inactive", kind="VIP")] * 2, orders=conflicting_orders
        ),
    )
    return warehouse


def find_files_with_inactive_customer(warehouse):
    files = Path(warehouse.root).rglob("*.parquet")
    return [
        str(file)
        for file in files
        if "inactive" in str(pq.read_table(file).to_pylist())
    ]


def test_erasure_removes_customer_from_all_files_and_preserves_sales(filled):
    lines_before = collect_multiset(filled.open().order_items)
    erasure = erase_inactive_customers(filled, CUTOFF)
    assert sorted(collect_tuples(erasure.summary)) == [
        (UNKNOWN_CUSTOMER, "added", 0, 1),
        ("active", "kept", 1, 1),
        ("inactive", "erased", 1, 0),
        ("new", "kept", 0, 0),
        ("undated", "kept", 1, 1),
    ]
    assert erasure.earlier_copies == find_files_with_inactive_customer(filled) == []
    assert collect_multiset(
        erase_inactive_customers(filled, CUTOFF).summary, "action"
    ) == {("kept",): 4}
    assert collect_multiset(filled.open().order_items) == lines_before


def test_files_from_previous_runs_are_reported_but_not_deleted(spark, filled):
    files_with_customer = find_files_with_inactive_customer(filled)
    erasure = erase_inactive_customers(Warehouse(spark, filled.root), CUTOFF)
    assert files_with_customer and sorted(
        find_files_with_inactive_customer(filled)
    ) == sorted(files_with_customer)
    assert all(
        file.startswith(tuple(erasure.earlier_copies)) for file in files_with_customer
    )
