"""Exact set membership using a Bloom filter cascade, as in Larisch et al., "CRLite" (2017).

The first filter holds the member keys. The second holds the first filter's false positives among the non-members, the
third holds the second's false positives among the members, and so on until a filter has none. The first filter that
rejects a key then determines its membership. The result is exact for every key in the universe the cascade was built
on, yet the cascade's size grows only with the member count and the logarithm of the universe size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import arrays
from orderloom.llm.kernels import make_kernel_udf
from orderloom.sources.scratch import materialize

MAX_CASCADE_BYTES = 64 * 2**20

_MAX_ERROR_RATE = 1 / 8


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level, stored in 64-bit ``words``. The seed makes its false positives independent of other levels."""

    seed: int
    probes: int
    words: np.ndarray

    @classmethod
    def sized_for(
        cls, seed: int, member_count: int, non_member_count: int
    ) -> BloomFilter:
        """Create an empty filter sized for at most about ``member_count / 2`` false positives among the non-members."""
        num_probes = math.ceil(
            -math.log2(min(_MAX_ERROR_RATE, member_count / (2 * non_member_count + 1)))
        )
        return cls(
            seed,
            num_probes,
            np.zeros(math.ceil(member_count * num_probes / math.log(2) / 64), np.int64),
        )

    def _positions(self, keys: pa.Array) -> np.ndarray:
        encoded_keys = keys.cast(pa.binary()).to_pylist()
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(key, self.seed) for key in encoded_keys],
            np.uint64,
        )
        probe_hashes = arrays.mix64(
            hashes[:, None]
            + np.arange(self.probes, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        )
        return (probe_hashes % np.uint64(64 * len(self.words))).astype(np.int64)

    def positions(self, keys: pa.Array) -> pa.Array:
        """Return the bit positions that each key hashes to."""
        return arrays.as_lists(
            self._positions(keys).ravel(), np.arange(len(keys) + 1) * self.probes
        )

    def accepts(self, keys: pa.Array) -> pa.Array:
        """Return whether all of each key's bits are set."""
        positions = self._positions(keys)
        return pa.array(
            (self.words[positions >> 6] >> (positions & 63) & 1).all(axis=1)
        )


@dataclass(frozen=True)
class BloomCascade:
    """An ordered sequence of Bloom filters. Levels at even indices hold member keys."""

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. A key is a member if an odd number of levels accept it before one rejects it."""
        is_member = np.zeros(len(keys), bool)
        pending_indices = np.arange(len(keys))
        for level in self.levels:
            pending_indices = pending_indices[
                level.accepts(keys.take(pending_indices)).to_numpy(zero_copy_only=False)
            ]
            is_member[pending_indices] ^= True
        return is_member

    def listed_among(self, key_lists: pa.Array) -> pa.Array:
        """Filter each list of keys to those that are members of the set."""
        keys, offsets = arrays.list_values(key_lists)
        encoded_keys = keys.dictionary_encode()
        is_member = self.contains(encoded_keys.dictionary)[
            encoded_keys.indices.to_numpy()
        ]
        return arrays.as_lists(
            keys.filter(is_member), arrays.lengths_to_offsets(is_member)[offsets]
        )


def _populate_filter(level: BloomFilter, members: DataFrame) -> None:
    """Set the members' bits. Bits are aggregated on the executors, so at most one row per filter word is collected."""
    positions_udf = make_kernel_udf(
        members.sparkSession, level.positions, "array<long>"
    )
    words = (
        members.select(F.explode(positions_udf(F.col("key"))).alias("position"))
        .groupBy(F.shiftright("position", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(position % 64)))").alias("bits"))
        .toArrow()
    )
    level.words[words["word"].to_numpy()] = words["bits"].to_numpy()


def build_cascade(
    member_keys: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade that separates ``member_keys`` from the rest of ``universe``. Both need a string ``key`` column.

    Null keys are dropped and the rest are deduplicated. Since the cascade is meant to be broadcast, ``ValueError`` is
    raised if it would exceed ``max_bytes``; the default is enough for about ten million keys.
    """
    members = materialize(member_keys.select("key").dropna().distinct())
    non_members = materialize(
        universe.select("key").dropna().distinct().join(members, "key", "left_anti")
    )
    member_count = members.count()
    non_member_count = non_members.count()
    levels: list[BloomFilter] = []
    while member_count:
        levels.append(
            level := BloomFilter.sized_for(len(levels), member_count, non_member_count)
        )
        if sum(bloom_filter.words.nbytes for bloom_filter in levels) > max_bytes:
            raise ValueError(
                f"The cascade needs more than {max_bytes} bytes. Split the list or raise max_bytes."
            )
        _populate_filter(level, members)
        accepts_udf = make_kernel_udf(universe.sparkSession, level.accepts, "boolean")
        members, non_members = (
            materialize(non_members.filter(accepts_udf(F.col("key")))),
            members,
        )
        member_count, non_member_count = members.count(), member_count
    return BloomCascade(tuple(levels))
