"""Generate four related tables from row counts and a seed. Foreign keys come from random integers to avoid shuffles."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_literal
from orderloom.functions.draws import RowRandomGenerator
from orderloom.model import ORDER_ITEMS, PERCENTAGE, PRICE, REGIONS, Shop

# Subcategories by category.
CATALOGUE = {
    "Electronics": ["Audio", "Cameras", "Computers"],
    "Clothing": ["Coats", "Knitwear", "Sportswear"],
    "Home": ["Bathroom", "Lighting", "Tableware"],
    "Books": ["History", "Poetry", "Travel"],
}
PRODUCT_STYLES = [
    "Basic",
    "Compact",
    "Deluxe",
    "Everyday",
    "Family",
    "Heritage",
    "Signature",
]
PRODUCT_KINDS = ["Bundle", "Collection", "Edition", "Kit", "Selection", "Set"]
GIVEN_NAMES = [
    "Amara",
    "Bruno",
    "Chen",
    "Dalia",
    "Emil",
    "Farah",
    "Goran",
    "Hana",
    "Ines",
    "Jonas",
    "Kemi",
    "Luca",
]
FAMILY_NAMES = [
    "Adeyemi",
    "Berg",
    "Costa",
    "Dubois",
    "Evans",
    "Fischer",
    "Haddad",
    "Ito",
    "Novak",
    "Rao",
]

# Distributions of customer types and order statuses, in percent.
TYPE_SHARES = {"REGULAR": 65, "PREMIUM": 25, "VIP": 10}
STATUS_SHARES = {
    "PLACED": 10,
    "SHIPPED": 15,
    "DELIVERED": 55,
    "CANCELLED": 10,
    "RETURNED": 10,
}


def _format_id(prefix: str, number: Column, count: int) -> Column:
    """Format a prefixed ID, zero-padded to a fixed width per table so that IDs sort in numeric order."""
    return F.concat(
        F.lit(prefix), F.lpad(number.cast("string"), max(8, len(str(count))), "0")
    )


def synthetic_products(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate products uniformly distributed over the catalogue's subcategories, with costs from 150 to 50,000."""
    rng = RowRandomGenerator(seed, F.col("id"))
    category_pairs = [
        [category, subcategory]
        for category in CATALOGUE
        for subcategory in CATALOGUE[category]
    ]
    category_pair = F.col("shelf")
    name = F.concat_ws(
        " ",
        rng.choice("style", PRODUCT_STYLES),
        category_pair[1],
        rng.choice("kind", PRODUCT_KINDS),
        "id",
    )
    return (
        spark.range(1, count + 1)
        .withColumn("shelf", rng.choice("shelf", category_pairs))
        .select(
            _format_id("P", F.col("id"), count).alias("product_id"),
            name.alias("product_name"),
            category_pair[0].alias("category"),
            category_pair[1].alias("subcategory"),
            rng.amount("cost", 150, 50_000, PRICE).alias("cost_price"),
        )
    )


def synthetic_customers(
    spark: SparkSession, count: int, seed: int, as_of: date
) -> DataFrame:
    """Generate customers with valid, unique emails who registered 20 to 720 days before ``as_of``."""
    rng = RowRandomGenerator(seed, F.col("id"))
    names = [
        rng.choice("given name", GIVEN_NAMES),
        rng.choice("family name", FAMILY_NAMES),
    ]
    return spark.range(1, count + 1).select(
        _format_id("C", F.col("id"), count).alias("customer_id"),
        F.concat_ws(" ", *names).alias("customer_name"),
        F.concat(F.lower(F.concat_ws(".", *names, "id")), F.lit("@example.com")).alias(
            "email"
        ),
        F.date_sub(
            F.lit(as_of), rng.integer("registration", 20, 720).cast("int")
        ).alias("registration_date"),
        rng.weighted_choice("type", TYPE_SHARES).alias("customer_type"),
    )


def synthetic_orders(
    spark: SparkSession, count: int, num_customers: int, seed: int, as_of: date
) -> DataFrame:
    """Generate orders for randomly chosen customers, placed 4 to 540 days before ``as_of``."""
    rng = RowRandomGenerator(seed, F.col("id"))
    seconds_ago = rng.integer("time", 4 * 86_400, 540 * 86_400)
    return spark.range(1, count + 1).select(
        _format_id("O", F.col("id"), count).alias("order_id"),
        _format_id("C", rng.integer("customer", 1, num_customers), num_customers).alias(
            "customer_id"
        ),
        F.timestamp_add("SECOND", -seconds_ago, timestamp_literal(as_of)).alias(
            "order_date"
        ),
        rng.weighted_choice("status", STATUS_SHARES).alias("status"),
        rng.choice("region", REGIONS).alias("region_code"),
    )


def synthetic_order_items(orders: DataFrame, num_products: int, seed: int) -> DataFrame:
    """Generate one to four lines per order, with ``item_id``, the order columns and then the line columns."""
    line_numbers = F.sequence(
        F.lit(1), RowRandomGenerator(seed, F.col("order_id")).integer("lines", 1, 4)
    )
    item_id = F.concat(F.lit("I"), F.substr("order_id", F.lit(2)), "line")
    rng = RowRandomGenerator(seed, F.col("item_id"))
    return (
        orders.withColumn("line", F.explode(line_numbers))
        .select(item_id.alias("item_id"), *orders.columns)
        .withColumns(
            {
                "product_id": _format_id(
                    "P", rng.integer("product", 1, num_products), num_products
                ),
                "quantity": rng.integer("quantity", 1, 5).cast("int"),
                "unit_price": rng.amount("price", 200, 60_000, PRICE),
                "discount_percent": rng.amount("discount", 0, 30, PERCENTAGE),
            }
        )
    )


def synthetic_shop(
    spark: SparkSession,
    num_customers: int,
    num_products: int,
    num_orders: int,
    seed: int,
    as_of: date,
) -> Shop:
    """Generate valid tables of the given sizes. The output is deterministic regardless of cluster size."""
    if num_orders and not (num_customers and num_products):
        raise ValueError("Orders need at least one customer and one product.")
    orders = synthetic_orders(spark, num_orders, num_customers, seed, as_of)
    return Shop.of(
        customers=synthetic_customers(spark, num_customers, seed, as_of),
        products=synthetic_products(spark, num_products, seed),
        orders=orders,
        order_items=synthetic_order_items(orders, num_products, seed).select(
            ORDER_ITEMS.columns
        ),
    )
