"""Check physical plan properties that results and timings on small datasets would not reveal."""

import re
from datetime import date

import pytest

from orderloom.analyses import customer_value, periods, products, sales
from orderloom.analyses.catalogue import STANDARD_ANALYSES
from orderloom.cleaning.cleaners import clean_tables
from orderloom.model import ORDER_ITEMS, ORDERS, PRODUCTS
from orderloom.operators.upserts import with_upsert_action
from orderloom.sources import snapshot
from orderloom.sources.catalog import copy_to_catalog
from tests.builders import collect_tuples


@pytest.fixture
def warehouse(scattered, data_root):
    return snapshot.warehouse(scattered, f"{data_root}/sf0.001")


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", STANDARD_ANALYSES)
def test_standard_analyses_avoid_python_udfs_and_use_equi_joins(warehouse, plan, name):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        plan(STANDARD_ANALYSES[name](warehouse)),
    )


@pytest.mark.parametrize(
    "table", [PRODUCTS, ORDERS, ORDER_ITEMS], ids=lambda table: table.name
)
def test_cleaning_does_not_shuffle(scattered, data_root, plan, table):
    cleaned_tables = clean_tables(snapshot.export(scattered, f"{data_root}/sf0.001"))
    assert not re.search("Exchange|Python", plan(cleaned_tables[table]))


def test_unused_columns_are_pruned(warehouse, plan):
    read_schemas = " ".join(
        re.findall("ReadSchema: (.*)", plan(sales.revenue_by_category(warehouse)))
    )
    assert "status" in read_schemas and not re.search(
        "item_id|customer_id|order_date|product_name", read_schemas
    )


def test_period_filter_is_pushed_down_to_order_and_line_scans(warehouse, plan):
    march = periods.Period("monthly", date(2025, 3, 1), date(2025, 3, 31))
    scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*)",
        plan(periods.period_over_period(warehouse, march)),
    )
    assert len(scans) == 2
    for filters, columns in scans:
        assert (
            f"GreaterThanOrEqual({'order_date' if 'order_date' in columns else 'order_id'}"
            in filters
        )


def test_top_n_limit_is_applied_before_shuffle(warehouse, plan):
    assert "TakeOrderedAndProject" in plan(customer_value.top_customers(warehouse))
    assert re.search(
        r"row_number\(\), 3, Partial", plan(products.weekly_top_products(warehouse))
    )


def test_large_upsert_shuffles_target_table_once(scattered, warehouse, data_root, plan):
    target_df = snapshot.warehouse(scattered, f"{data_root}/sf0.01").orders
    assert (
        plan(with_upsert_action(warehouse.orders, target_df, [ORDERS.key])).count(
            "sf0.01/wh_orders"
        )
        == 1
    )


def test_bucketed_orders_and_lines_join_without_shuffle(warehouse, plan):
    unbucketed_df = sales.regional_running_revenue(warehouse)
    bucketed_df = sales.regional_running_revenue(
        copy_to_catalog(warehouse, "default", buckets=3)
    )
    assert "hashpartitioning(order_id" in plan(unbucketed_df)
    assert "hashpartitioning(order_id" not in plan(bucketed_df)
    assert collect_tuples(bucketed_df) == collect_tuples(unbucketed_df)
