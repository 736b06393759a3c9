"""Bloom filter that prunes non-matching rows before a join shuffles them.

The filter is a table of 64-bit words, where each key sets a few bits in a single word. Its size is bounded, so it
can always be broadcast. Adding keys only increases false positives, which the subsequent exact join removes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderloom.sources.scratch import materialize

MAX_WORDS = 2**20

# Up to this many keys, the filter is cheap enough that narrowing it does not pay off.
FEW_KEYS = 250_000

_KEYS_PER_WORD = 3
_BITS_PER_KEY = 3


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter sized for about ``count`` ``keys``, duplicates and nulls allowed. Each use rereads the keys."""

    keys: DataFrame
    count: int

    @classmethod
    def of(cls, keys_df: DataFrame) -> KeyFilter:
        """Build a filter, materializing and counting the keys in a single pass."""
        observation = Observation()
        materialized_df = materialize(
            keys_df.observe(observation, F.count("*").alias("keys"))
        )
        return cls(materialized_df, observation.get["keys"])

    def narrowed_to(self, stored_keys_df: DataFrame) -> KeyFilter:
        """Restrict a large filter to the stored keys to limit false positives. Only key columns are shuffled."""
        if self.count <= FEW_KEYS:
            return self
        # Force a sort-merge join: key-only files compress so well that Spark would wrongly choose a broadcast.
        return KeyFilter.of(
            self.keys.hint("merge").join(stored_keys_df, self.keys.columns)
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus some false positives."""
        return self._probed(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that are not :meth:`candidates`. These are guaranteed not to match any key."""
        return self._probed(rows, "left_anti")

    def split_by_any(
        self, rows: DataFrame, columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches on any of ``columns`` and non-matches. Requires a single-column key."""
        flagged_df = rows.withColumn("_hit", F.lit(False))
        for column in columns:
            joined_df = flagged_df.join(self._words, self._is_set([column]), "left")
            flagged_df = joined_df.withColumn(
                "_hit", F.col("_hit") | F.col("_word").isNotNull()
            ).drop("_word", "_bits")
        return flagged_df.filter("_hit").drop("_hit"), flagged_df.filter(
            "NOT _hit"
        ).drop("_hit")

    @cached_property
    def _words(self) -> DataFrame:
        word_index, bitmask = self._place(self.keys.columns)
        return F.broadcast(
            self.keys.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )

    def _place(self, columns: Sequence[str]) -> tuple[Column, Column]:
        """Return a key's word index and bitmask. Values are cast first because the hash depends on the data type."""
        key_hash = F.xxhash64(
            *[
                F.col(name).try_cast(field.dataType)
                for name, field in zip(columns, self.keys.schema)
            ]
        )
        bit_offsets = [
            F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
            for n in range(_BITS_PER_KEY)
        ]
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for offset in bit_offsets
        ]
        num_words = min(self.count // _KEYS_PER_WORD + 1, MAX_WORDS)
        return F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), num_words), reduce(
            lambda a, b: a.bitwiseOR(b), masks
        )

    def _is_set(self, columns: Sequence[str]) -> Column:
        word_index, bitmask = self._place(columns)
        return (word_index == F.col("_word")) & (
            F.bitwise_not("_bits").bitwiseAND(bitmask) == 0
        )

    def _probed(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self._words, self._is_set(self.keys.columns), how)
