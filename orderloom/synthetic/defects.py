"""Inject realistic data quality defects into valid tables at exact rates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.draws import RowRandomGenerator
from orderloom.model import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TABLES, Shop
from orderloom.operators.concurrency import map_concurrently
from orderloom.operators.ordering import with_position
from orderloom.operators.rows import union_all
from orderloom.operators.sampling import exact_sample_condition
from orderloom.sources.csv_files import format_as_strings


@dataclass(frozen=True)
class DefectRates:
    """Defect frequencies: fixed intervals in ID order for names, and random sample fractions for the rest."""

    name_padded_every: int = 25
    name_upper_every: int = 17
    email_broken: float = 0.02
    customer_missing: float = 0.05
    date_day_first: float = 0.05
    quantity_negative: float = 0.03


@dataclass(frozen=True)
class DirtyExport:
    """The corrupted ``tables`` with string columns, and the ``counts`` of rows selected for each defect."""

    tables: Shop
    counts: DataFrame


# Target table for each defect.
_DEFECTS = {
    "name_padded": PRODUCTS,
    "name_upper": PRODUCTS,
    "email_broken": CUSTOMERS,
    "customer_missing": ORDERS,
    "date_day_first": ORDERS,
    "quantity_negative": ORDER_ITEMS,
}


def _defect_conditions(shop: Shop, seed: int, rates: DefectRates) -> dict[str, Column]:
    """Map each defect to the condition that selects its rows."""

    def build_condition(defect: str) -> Column:
        table = _DEFECTS[defect]
        return exact_sample_condition(
            shop[table],
            RowRandomGenerator(seed, F.col(table.key)).bits(defect),
            table.key,
            getattr(rates, defect),
        )

    random_defects = [
        defect for defect, table in _DEFECTS.items() if table is not PRODUCTS
    ]
    is_padded = F.col("position") % rates.name_padded_every == 0
    return {
        "name_padded": is_padded,
        "name_upper": (F.col("position") % rates.name_upper_every == 0) & ~is_padded,
        **dict(
            zip(
                random_defects,
                map_concurrently(
                    shop.orders.sparkSession, build_condition, random_defects
                ),
            )
        ),
    }


def _defect_replacements(seed: int) -> dict[str, tuple[str, Column]]:
    """Map each defect to its target string column and replacement expression. Nulls are preserved."""
    email = F.col("email")
    order_date = F.col("order_date")
    quantity = F.col("quantity")
    drop_at_sign = (
        RowRandomGenerator(seed, F.col("customer_id")).integer("email damage", 0, 1)
        == 0
    )
    without_domain = F.concat(F.substring_index(email, "@", 1), F.lit("@"))
    return {
        "name_padded": (
            "product_name",
            F.concat(F.lit("  "), F.lower("product_name"), F.lit("  ")),
        ),
        "name_upper": ("product_name", F.upper("product_name")),
        "email_broken": (
            "email",
            F.when(drop_at_sign, F.replace(email, F.lit("@"))).otherwise(
                without_domain
            ),
        ),
        "customer_missing": ("customer_id", F.lit(None)),
        "date_day_first": (
            "order_date",
            F.regexp_replace(order_date, r"\A(\d{4})-(\d\d)-(\d\d)", "$3-$2-$1"),
        ),
        "quantity_negative": (
            "quantity",
            (-F.abs(quantity.cast("long"))).cast("string"),
        ),
    }


def inject_defects(
    shop: Shop, seed: int, rates: DefectRates = DefectRates()
) -> DirtyExport:
    """Format valid tables as strings and inject defects. Row selection depends only on the keys and the seed."""
    conditions = _defect_conditions(shop, seed, rates)
    replacements = _defect_replacements(seed)
    tables = {table: format_as_strings(shop[table]) for table in TABLES}
    tables[PRODUCTS] = with_position(tables[PRODUCTS], [PRODUCTS.key])
    counts = union_all(
        tables[table].agg(
            F.lit(defect).alias("defect"),
            F.count_if(conditions[defect]).alias("row_count"),
        )
        for defect, table in _DEFECTS.items()
    )
    for defect, table in _DEFECTS.items():
        column, corrupted = replacements[defect]
        tables[table] = tables[table].withColumn(
            column, F.when(conditions[defect], corrupted).otherwise(F.col(column))
        )
    return DirtyExport(Shop(lambda table: tables[table].select(table.columns)), counts)
