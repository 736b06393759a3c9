"""A byte-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

The transducer reads one character at a time. Its state holds everything later input can still affect: the current
word's character class, buffered characters not yet assigned to a word, and the bytes after the last finalized token
boundary. Each transition is annotated with the number of tokens it finalizes. BPE needs only bounded lookahead
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so the state space is finite. It is far too large
to enumerate, however, so each transition is compiled lazily on first use and cached in a lookup table.
"""

from __future__ import annotations

from functools import cached_property
from itertools import accumulate, pairwise, repeat

import numpy as np

from orderloom.llm.int_table import ABSENT, IntHashTable
from orderloom.llm.vocabulary import Vocabulary
from orderloom.llm.word_splitting import (
    CONTRACTIONS,
    SIGN,
    WHITESPACE,
    character_classes,
)

START = 0

# Surrogates never occur in text, so they serve as sentinels: the first for end of text, the rest for special tokens.
END = 0xD800
LAST_SPECIAL = 0xDFFF

_LOW_BITS = 24
_LOW_MASK = 2**_LOW_BITS - 1

# The current word's character class, the buffered characters, and the word's pending (uncounted) bytes.
State = tuple[int | None, str, bytes]
_BETWEEN_WORDS: State = (None, "", b"")


class Transducer:
    """A lazily compiled transition table. State ids are assigned in discovery order."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens = vocabulary.tokens
        self._ranks = {
            (tokens[left], tokens[right]): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self.forget()

    def __len__(self) -> int:
        return len(self._transitions)

    def forget(self) -> None:
        """Clear all compiled transitions, invalidating every state id except ``START``."""
        self._states, self._numbers = [_BETWEEN_WORDS], {_BETWEEN_WORDS: START}
        self._transitions = IntHashTable()
        self._known_boundaries: dict[bytes, int] = {}

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts."""
        keys = states << _LOW_BITS | symbols
        transitions = self._transitions.get(keys)
        if len(missing := np.flatnonzero(transitions == ABSENT)):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            compiled = np.array(
                [
                    self._compile(key >> _LOW_BITS, chr(key & _LOW_MASK))
                    for key in new_keys.tolist()
                ]
            )
            self._transitions.add(new_keys, compiled)
            transitions[missing] = compiled[inverse]
        return transitions >> _LOW_BITS, transitions & _LOW_MASK

    def _compile(self, state_id: int, symbol: str) -> int:
        state, emitted = self._read(self._states[state_id], symbol)
        target_id = self._numbers.setdefault(state, len(self._states))
        if target_id == len(self._states):
            self._states.append(state)
        return target_id << _LOW_BITS | emitted

    def _read(self, state: State, symbol: str) -> tuple[State, int]:
        """Apply the :mod:`word_splitting` rules to one character and return the next state and emitted token count."""
        word_class, buffered, pending = state
        if buffered.startswith("'"):
            return self._read_after_apostrophe(buffered + symbol)
        if END <= ord(symbol) <= LAST_SPECIAL:
            return _BETWEEN_WORDS, self._count(pending + buffered.encode()) + (
                ord(symbol) != END
            )

        symbol_class = self._classes[ord(symbol)]
        if symbol_class == word_class == WHITESPACE:
            return self._extend(WHITESPACE, symbol, pending + buffered.encode())
        if symbol_class == word_class:
            return self._extend(word_class, "", pending + symbol.encode())

        emitted = self._count(pending)
        if buffered == " ":
            return self._extend(symbol_class, "", (buffered + symbol).encode(), emitted)
        emitted += self._count(buffered.encode())
        if symbol_class == WHITESPACE or symbol == "'":
            return (symbol_class, symbol, b""), emitted
        return self._extend(symbol_class, "", symbol.encode(), emitted)

    def _read_after_apostrophe(self, buffered: str) -> tuple[State, int]:
        if buffered in CONTRACTIONS:
            return _BETWEEN_WORDS, self._count(buffered.encode())
        if any(contraction.startswith(buffered) for contraction in CONTRACTIONS):
            return (SIGN, buffered, b""), 0
        state, total = self._extend(SIGN, "", b"'")
        for symbol in buffered[1:]:
            state, emitted = self._read(state, symbol)
            total += emitted
        return state, total

    def _extend(
        self, word_class: int, buffered: str, word: bytes, emitted: int = 0
    ) -> tuple[State, int]:
        """Emit the leading tokens of a partial word that no further input can change.

        For any continuation, some token starts at or spans the current end of the word, and the bytes before that
        token merge as they would in isolation. A boundary is final if it occurs for every possible start of that token.
        """
        final_mask, prefixes = 0, self._token_beginnings
        if word not in prefixes:
            final_mask = self._boundaries(word)
            for start in range(1, len(word)):
                if final_mask and word[start:] in prefixes:
                    final_mask &= self._boundaries(word[:start])
        return (
            word_class,
            buffered,
            word[final_mask.bit_length() :],
        ), emitted + final_mask.bit_count()

    def _count(self, word: bytes) -> int:
        return self._boundaries(word).bit_count()

    def _boundaries(self, word: bytes) -> int:
        """Return a bitmask marking the last byte of each token in a complete word."""
        if (mask := self._known_boundaries.get(word)) is None:
            parts = [word[index : index + 1] for index in range(len(word))]
            while len(parts) > 1:
                ranks = list(map(self._ranks.get, pairwise(parts), repeat(ABSENT)))
                if (min_rank := min(ranks)) == ABSENT:
                    break
                index = ranks.index(min_rank)
                parts[index] += parts.pop(index + 1)
            mask = self._known_boundaries[word] = sum(
                1 << end - 1 for end in accumulate(map(len, parts))
            )
        return mask

    @cached_property
    def _token_beginnings(self) -> set[bytes]:
        merged = (left + right for left, right in self._ranks)
        return {token[:size] for token in merged for size in range(1, len(token))}

    @cached_property
    def _classes(self) -> bytes:
        return character_classes().tobytes()
