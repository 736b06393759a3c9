"""Deterministic random values derived from a seed and a row key, independent of partitioning and task retries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


@dataclass(frozen=True)
class RowRandomGenerator:
    """Generate hash-based random values per row. Different salts give independent values; reusing one repeats its value."""

    seed: int
    identity: Column

    def bits(self, salt: str) -> Column:
        """Return a uniformly distributed signed 64-bit integer."""
        return F.xxhash64(F.lit(f"{self.seed}/{salt}"), self.identity)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
        return F.pmod(self.bits(salt), F.lit(high - low + 1)) + low

    def amount(self, salt: str, low: int, high: int, data_type: DecimalType) -> Column:
        """Return a uniformly distributed amount with two decimal places between ``low`` and ``high``, inclusive."""
        return (
            self.integer(salt, low * 100, high * 100) * F.lit(Decimal("0.01"))
        ).cast(data_type)

    def choice(self, salt: str, values: Sequence) -> Column:
        return F.get(
            F.lit(list(values)), self.integer(salt, 0, len(values) - 1).cast("int")
        )

    def weighted_choice(self, salt: str, weights: Mapping[str, int]) -> Column:
        sample = self.integer(salt, 1, sum(weights.values()))
        cumulative_weights = accumulate(weights.values())
        return F.coalesce(
            *[
                F.when(sample <= threshold, value)
                for value, threshold in zip(weights, cumulative_weights)
            ]
        )
