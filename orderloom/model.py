"""The shop's data model: four tables with their primary and foreign keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Placeholder customer id used for all anonymous buyers.
UNKNOWN_CUSTOMER = "UNKNOWN_CUSTOMER"

# Expected values of the categorical columns.
CUSTOMER_TYPES = ("REGULAR", "PREMIUM", "VIP")
STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")
REGIONS = ("NORTH", "SOUTH", "EAST", "WEST")

TEXT = StringType()
PRICE = DecimalType(12, 2)
PERCENTAGE = DecimalType(5, 2)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key; each foreign key is named after its parent's key."""

    name: str
    schema: StructType
    parents: tuple[Table, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def text_schema(self) -> StructType:
        """The schema with every column typed as a string, as in a raw export."""
        return StructType([StructField(name, TEXT) for name in self.columns])


def build_schema(**types) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


CUSTOMERS = Table(
    "customers",
    build_schema(
        customer_id=TEXT,
        customer_name=TEXT,
        email=TEXT,
        registration_date=DateType(),
        customer_type=TEXT,
    ),
)
PRODUCTS = Table(
    "products",
    build_schema(
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        subcategory=TEXT,
        cost_price=PRICE,
    ),
)
ORDERS = Table(
    "orders",
    build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_date=TimestampNTZType(),
        status=TEXT,
        region_code=TEXT,
    ),
    parents=(CUSTOMERS,),
)
ORDER_ITEMS = Table(
    "order_items",
    build_schema(
        item_id=TEXT,
        order_id=TEXT,
        product_id=TEXT,
        quantity=IntegerType(),
        unit_price=PRICE,
        discount_percent=PERCENTAGE,
    ),
    parents=(ORDERS, PRODUCTS),
)

TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

# Tables in dependency order, parents first. Tables at the same level are independent of each other.
TABLES_BY_DEPENDENCY_LEVEL = ((CUSTOMERS, PRODUCTS), (ORDERS,), (ORDER_ITEMS,))


class Shop:
    """The four tables as raw or typed DataFrames. Loading is lazy and thread-safe, and happens once per table."""

    def __init__(self, open_table: Callable[[Table], DataFrame]):
        self._open_table = cache(open_table)
        self._opening = {table: Lock() for table in TABLES}

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Shop:
        """Create a shop from DataFrames keyed by table name. Tables that a job does not read may be omitted."""
        return cls(lambda table: dataframes[table.name])

    def __getitem__(self, table: Table) -> DataFrame:
        with self._opening[table]:
            return self._open_table(table)

    def parents(self, table: Table) -> dict[Table, DataFrame]:
        """Return the DataFrame of each parent table that ``table`` references."""
        return {parent: self[parent] for parent in table.parents}

    def replacing(self, **overrides: DataFrame) -> Shop:
        """Return a new shop with the given tables replaced, such as a filtered ``orders``."""
        return Shop(
            lambda table: (
                overrides[table.name] if table.name in overrides else self[table]
            )
        )

    def sql(
        self, statement: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Create or replace the temp views ``customers``, ``products``, ``orders`` and ``order_items``, then run SQL.

        Parameters are bound to ``:name`` markers and never interpolated into the statement.
        """
        for table in TABLES:
            self[table].createOrReplaceTempView(table.name)
        return self.orders.sparkSession.sql(statement, args=dict(parameters or {}))

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def order_items(self) -> DataFrame:
        return self[ORDER_ITEMS]
