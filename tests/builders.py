"""Test data builders with defaults, so tests specify only the relevant values. All names and emails are synthetic."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import count

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from orderloom.model import Shop
from orderloom.sources.tables import literal_table

_item_numbers = count(1)


def customer(
    customer_id,
    registration_date="2024-01-01",
    name="Ann",
    email="ann@example.com",
    kind="REGULAR",
):
    return customer_id, name, email, registration_date, kind


def product(product_id, category="Books", name="Lamp", subcategory="Poetry", cost=1):
    return product_id, name, category, subcategory, cost


def order(
    order_id, customer_id="C1", time="2025-03-10", status="DELIVERED", region="NORTH"
):
    return order_id, customer_id, time, status, region


def line(order_id, product_id="P1", quantity=1, price=100, discount=0, **item):
    return (
        item.get("item_id", f"I{next(_item_numbers):07d}"),
        order_id,
        product_id,
        quantity,
        price,
        discount,
    )


def build_sales(*rows):
    """Build ``orders`` and ``order_items`` from ``(amount, *order_args)`` tuples, generating the order IDs."""
    return {
        "orders": [
            order(f"O{n:04d}", *order_args) for n, (_, *order_args) in enumerate(rows)
        ],
        "order_items": [
            line(f"O{n:04d}", price=amount) for n, (amount, *_) in enumerate(rows)
        ],
    }


def _cast_value(value, data_type):
    if value is None:
        return None
    match data_type:
        case DecimalType():
            return Decimal(str(value))
        case DateType():
            return date.fromisoformat(str(value))
        case TimestampNTZType():
            return datetime.fromisoformat(str(value))
    return value


def typed_rows(table, rows):
    return [
        tuple(
            _cast_value(value, field.dataType)
            for value, field in zip(row, table.schema)
        )
        for row in rows
    ]


def text_rows(rows):
    return [
        tuple(None if value is None else str(value) for value in row) for row in rows
    ]


def typed_shop(spark, **rows):
    return Shop(
        lambda table: literal_table(
            spark, typed_rows(table, rows.get(table.name, [])), table.schema
        )
    )


def raw_shop(spark, **rows):
    return Shop(
        lambda table: literal_table(
            spark, text_rows(rows.get(table.name, [])), table.text_schema
        )
    )


def collect_tuples(df, *columns):
    """Collect DataFrame rows as tuples, preserving row order."""
    return [
        tuple(row[name] for name in columns) if columns else tuple(row)
        for row in df.collect()
    ]


def collect_multiset(df, *columns):
    """Collect DataFrame rows as a multiset of tuples."""
    return Counter(collect_tuples(df, *columns))


def evaluate(spark, column_fn, texts):
    """Apply a column function to each input string and return a dict mapping inputs to results."""
    df = literal_table(spark, [(text,) for text in texts], "text string")
    return dict(
        collect_tuples(df.repartition(1).select("text", column_fn(F.col("text"))))
    )
