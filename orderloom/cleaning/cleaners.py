"""Cleaning transformations that fix values without dropping rows. Key constraints are enforced at load time.

Except for :func:`add_unknown_customer`, each is a projection that also works on streaming DataFrames.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    parse_date,
    parse_export_timestamp,
    parse_with_pattern,
)
from orderloom.functions.numerals import exceeds, is_negative, to_decimal, to_integer
from orderloom.functions.rules import is_anonymous
from orderloom.functions.text import empty_to_null, strip, title_case
from orderloom.model import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PERCENTAGE,
    PRICE,
    PRODUCTS,
    UNKNOWN_CUSTOMER,
    Shop,
)

# The customer row referenced by anonymous orders.
PLACEHOLDER_CUSTOMER = (
    UNKNOWN_CUSTOMER,
    "Unknown Customer",
    "unknown@example.com",
    date(1900, 1, 1),
    "REGULAR",
)

MAX_DISCOUNT = 100


def empty_cells_to_null(raw: DataFrame) -> DataFrame:
    """Replace empty strings with null. Exports treat the two as equivalent, and CSV cannot distinguish them."""
    return raw.select([empty_to_null(F.col(name)).alias(name) for name in raw.columns])


def parse_order_dates(
    orders: DataFrame, other_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse year-first and day-first dates, falling back to ``other_formats``. Unparseable dates become null."""
    raw_date = F.col("order_date")
    candidates = [
        parse_export_timestamp(raw_date),
        *(parse_with_pattern(raw_date, pattern) for pattern in other_formats),
    ]
    return orders.withColumn("order_date", F.coalesce(*candidates))


def fill_missing_customers(orders: DataFrame) -> DataFrame:
    """Trim customer IDs and fill missing ones with the placeholder customer ID."""
    customer_id = empty_to_null(strip(F.col("customer_id")))
    return orders.withColumn(
        "customer_id", F.coalesce(customer_id, F.lit(UNKNOWN_CUSTOMER))
    )


def normalized_product_name() -> Column:
    """Return the trimmed, title-cased product name. Null becomes an empty string."""
    return title_case(strip(F.coalesce("product_name", F.lit(""))))


def normalize_product_names(products: DataFrame) -> DataFrame:
    """Trim and title-case product names so they appear consistently in reports."""
    return products.withColumn("product_name", normalized_product_name())


def trim_customer_names(customers: DataFrame) -> DataFrame:
    """Trim customer names, preserving case and nulls. Blank names become empty strings."""
    return customers.withColumn("customer_name", strip(F.col("customer_name")))


def add_unknown_customer(customers: DataFrame) -> DataFrame:
    """Append the placeholder customer to a typed table if it is not already present."""
    placeholder = [
        F.lit(value).alias(name)
        for name, value in zip(CUSTOMERS.columns, PLACEHOLDER_CUSTOMER)
    ]
    row_if_missing = (
        customers.filter(is_anonymous()).groupBy().count().filter(F.col("count") == 0)
    )
    return customers.unionByName(row_if_missing.select(placeholder))


def cast_item_measures(items: DataFrame) -> DataFrame:
    """Truncate quantities to integers and round prices to cents. Returns and zero quantities are preserved."""
    return items.withColumns(
        {
            "quantity": to_integer(F.col("quantity")),
            "unit_price": to_decimal(F.col("unit_price"), PRICE),
        }
    )


def clamp_discounts(items: DataFrame) -> DataFrame:
    """Clamp discounts to [0, 100] before casting, since a value such as 1200 would overflow to null."""
    raw_discount = F.col("discount_percent")
    clamped = (
        F.when(is_negative(raw_discount), F.lit(0).cast(PERCENTAGE))
        .when(exceeds(raw_discount, MAX_DISCOUNT), F.lit(MAX_DISCOUNT).cast(PERCENTAGE))
        .otherwise(to_decimal(raw_discount, PERCENTAGE))
    )
    return items.withColumn("discount_percent", clamped)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Parse order dates and fill missing customer IDs."""
    return (
        empty_cells_to_null(raw)
        .transform(parse_order_dates)
        .transform(fill_missing_customers)
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Normalize product names and cast costs to decimals rounded to cents."""
    normalized_df = empty_cells_to_null(raw).transform(normalize_product_names)
    return normalized_df.withColumn(
        "cost_price", to_decimal(F.col("cost_price"), PRICE)
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Parse dates, trim names and add the placeholder customer. Invalid emails are kept for later correction."""
    parsed_df = empty_cells_to_null(raw).withColumn(
        "registration_date", parse_date(F.col("registration_date"))
    )
    return parsed_df.transform(trim_customer_names).transform(add_unknown_customer)


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Cast quantities and prices, and clamp discounts. Unparseable numbers become null."""
    return (
        empty_cells_to_null(raw)
        .transform(cast_item_measures)
        .transform(clamp_discounts)
    )


CLEANERS = {
    CUSTOMERS: clean_customers,
    PRODUCTS: clean_products,
    ORDERS: clean_orders,
    ORDER_ITEMS: clean_order_items,
}


def clean_tables(raw: Shop) -> Shop:
    """Return cleaned, typed versions of all four export tables."""
    return Shop(lambda table: CLEANERS[table](raw[table]))
