from datetime import date

import pandas as pd
import pytest

from orderloom.cleaning.quality import quality_report
from orderloom.model import TABLES, Shop
from orderloom.sources.csv_files import format_as_strings
from orderloom.synthetic.defects import inject_defects
from orderloom.synthetic.generators import synthetic_shop
from tests.builders import collect_multiset, collect_tuples

AS_OF = date(2026, 1, 1)


def assert_proportions(values, weights):
    expected = {
        value: weight / sum(weights.values()) for value, weight in weights.items()
    }
    assert values.value_counts(normalize=True).to_dict() == pytest.approx(
        expected, abs=0.02
    )


def test_generated_tables_have_valid_keys_and_expected_distributions(spark):
    shop = synthetic_shop(spark, 10_000, 500, 10_000, 42, AS_OF)
    customers, products, orders, lines = tables = [
        shop[table].toPandas() for table in TABLES
    ]
    assert all(
        table.iloc[:, 0].is_unique and table.notna().all(axis=None) for table in tables
    )
    assert (
        orders.customer_id.isin(customers.customer_id).all()
        and lines.product_id.isin(products.product_id).all()
    )
    assert set(lines.order_id) == set(orders.order_id)

    assert_proportions(
        customers.customer_type, {"REGULAR": 65, "PREMIUM": 25, "VIP": 10}
    )
    assert_proportions(
        orders.status,
        {"PLACED": 10, "SHIPPED": 15, "DELIVERED": 55, "CANCELLED": 10, "RETURNED": 10},
    )
    assert_proportions(
        orders.region_code, dict.fromkeys(["NORTH", "SOUTH", "EAST", "WEST"], 1)
    )
    assert_proportions(lines.quantity, dict.fromkeys(range(1, 6), 1))
    assert_proportions(lines.groupby("order_id").size(), dict.fromkeys(range(1, 5), 1))

    def days_ago(dates):
        return (pd.Timestamp(AS_OF) - pd.to_datetime(dates)) / pd.Timedelta(days=1)

    assert days_ago(orders.order_date).between(4, 540).all()
    assert days_ago(customers.registration_date).between(20, 720).all()
    assert (
        lines.unit_price.between(200, 60_000).all()
        and lines.discount_percent.between(0, 30).all()
    )
    assert products.cost_price.between(150, 50_000).all()
    assert list(products.groupby("category").subcategory.nunique()) == [3] * 4


def test_generated_rows_depend_on_seed_not_session_config(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.leafNodeDefaultParallelism", 7)
    other_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")

    def generate_rows(session, seed):
        shop = synthetic_shop(session, 9, 9, 200, seed, AS_OF)
        return collect_multiset(shop.orders), collect_multiset(shop.order_items)

    assert (
        generate_rows(spark, 1)
        == generate_rows(other_session, 1)
        != generate_rows(spark, 2)
    )


def test_quality_report_matches_injected_defects(spark):
    clean = synthetic_shop(spark, 500, 500, 800, 42, AS_OF)
    dirty = inject_defects(clean, seed=42)
    return_count = clean.order_items.count() * 3 // 100
    assert [count for _, count in collect_tuples(dirty.counts)] == [
        20,
        28,
        10,
        40,
        40,
        return_count,
    ]
    assert [count for _, _, count in collect_tuples(quality_report(dirty.tables))] == [
        40,
        0,
        48,
        10,
        0,
        return_count,
        0,
        0,
    ]

    dirty_repartitioned = inject_defects(
        Shop(lambda table: clean[table].repartition(5)), seed=42
    )
    changed_cells = {}
    for table in TABLES:
        clean_pdf, dirty_pdf, repartitioned_pdf = (
            format_as_strings(shop[table]).toPandas().set_index(table.key).sort_index()
            for shop in (clean, dirty.tables, dirty_repartitioned.tables)
        )
        assert dirty_pdf.equals(repartitioned_pdf)
        changed_cells |= {
            column: count
            for column, count in (clean_pdf != dirty_pdf).sum().items()
            if count
        }
    assert changed_cells == {
        "email": 10,
        "product_name": 48,
        "customer_id": 40,
        "order_date": 40,
        "quantity": return_count,
    }
