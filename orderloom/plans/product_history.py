"""Product history as an SCD Type 2 dimension, for looking up a product's name and cost as of an order's date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructType

from orderloom.model import PRODUCTS, build_schema
from orderloom.operators.upserts import is_change, with_upsert_action
from orderloom.plans.merging import quarantine_invalid_keys
from orderloom.sources.layers import VersionedTable
from orderloom.sources.scratch import materialize

_KEY, *_ATTRIBUTES = PRODUCTS.schema
_SCHEMA = StructType(
    [
        _KEY,
        *build_schema(version=IntegerType()),
        *_ATTRIBUTES,
        *build_schema(valid_from=DateType(), valid_to=DateType()),
    ]
)


def _mark_current_from(products: DataFrame, day: date | None) -> DataFrame:
    validity = {
        "valid_from": F.lit(day).cast("date"),
        "valid_to": F.lit(None).cast("date"),
    }
    return products.withColumns(validity).select(_SCHEMA.names)


class ProductHistory(VersionedTable):
    """One row per product and ``version``. Each product has exactly one current row, whose ``valid_to`` is null."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, _SCHEMA, [PRODUCTS.key, "version"])

    def start(self, products: DataFrame) -> DataFrame:
        """Initialize the history with version 1 of each product and a null (unknown) ``valid_from``."""
        return self.replace(
            _mark_current_from(products.withColumn("version", F.lit(1)), day=None)
        )

    def extend(self, incoming: DataFrame, effective_date: date) -> DataFrame:
        """Merge cleaned products, closing each changed product's version and opening a new one on the effective date.

        Rows with a null or conflicting key are written to the ``quarantine`` folder. Returns the full history.
        """
        current = self.read().filter(F.col("valid_to").isNull())
        key = PRODUCTS.key
        accepted = quarantine_invalid_keys(
            incoming, PRODUCTS, f"{self.root}/quarantine"
        )
        changes = materialize(
            with_upsert_action(
                accepted, current.select(PRODUCTS.columns), [key]
            ).filter(is_change())
        )

        expired = current.join(changes, key, "left_semi").withColumn(
            "valid_to", F.lit(effective_date)
        )
        next_version = F.coalesce("version", F.lit(0)) + 1
        new_versions = changes.join(
            expired.select(key, "version"), key, "left"
        ).withColumn("version", next_version)
        self.upsert(
            materialize(
                expired.unionByName(_mark_current_from(new_versions, effective_date))
            )
        )
        return self.read()
