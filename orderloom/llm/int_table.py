"""A resizable hash table of non-negative 64-bit integer keys and values, with vectorized lookups and inserts."""

from __future__ import annotations

import numpy as np

from orderloom.llm.arrays import GOLDEN_GAMMA

ABSENT = np.iinfo(np.int64).max

_EMPTY_SLOT = -1


class IntHashTable:
    """An open-addressing hash table with linear probing and a maximum load factor of 0.5."""

    def __init__(self) -> None:
        self._allocate(10)

    def __len__(self) -> int:
        return self._size

    def _allocate(self, bits: int) -> None:
        self._bits, self._size = bits, 0
        self._keys, self._values = np.full(2**bits, _EMPTY_SLOT), np.full(
            2**bits, ABSENT
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the first empty slot in its probe sequence if the key is missing."""
        slots = (
            keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - self._bits)
        ).view(np.int64)
        pending = np.flatnonzero(self._keys.take(slots) != keys)
        while len(pending := pending[self._keys.take(slots[pending]) != _EMPTY_SLOT]):
            slots[pending] = (slots[pending] + 1) & (len(self._keys) - 1)
            pending = pending[self._keys.take(slots[pending]) != keys[pending]]
        return slots

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up an array of keys of any shape, returning ``ABSENT`` for missing keys."""
        return self._values.take(self._slots(keys.ravel())).reshape(keys.shape)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if 2 * (self._size + len(keys)) > len(self._keys):
            occupied = self._keys != _EMPTY_SLOT
            keys = np.concatenate([self._keys[occupied], keys])
            values = np.concatenate([self._values[occupied], values])
            self._allocate((3 * len(keys)).bit_length())
        self._size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]
