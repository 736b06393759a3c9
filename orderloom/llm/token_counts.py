"""Count tokens without materializing them by running a compiled tokenizer over many text chunks at once.

Texts are split into fixed-size chunks that run through the :class:`Transducer` in lockstep. A chunk's input state is
not known in advance, so each chunk gets a state map from every possible input state to the resulting output state
and token count. These maps compose associatively, so a parallel prefix scan combines a text's n chunks in log n
steps. One long text is therefore counted as fast as many short ones.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm import arrays
from orderloom.llm.documents import text_or_empty
from orderloom.llm.kernels import make_kernel_udf
from orderloom.llm.transducer import END, LAST_SPECIAL, START, Transducer
from orderloom.llm.vocabulary import Vocabulary

_BLOCK_BYTES = 2**21
_LOOKBACK = 24

# Each state map entry has a packed integer key: chunk index in the high bits, input state in the low bits.
_STATE_BITS = 32
_STATE_MASK = 2**_STATE_BITS - 1


def compose_maps(successors: np.ndarray, emitted: np.ndarray) -> np.ndarray:
    """Return the token count from each map entry to the end of its text, which is marked by a successor of -1.

    Uses a Hillis-Steele scan: after step k, every entry represents the composed maps of 2^k chunks.
    """
    successors = np.append(successors, -1)
    totals = np.append(emitted, 0)
    while (successors >= 0).any():
        totals = totals + totals[successors]
        successors = successors[successors]
    return totals[:-1]


def _count_successor_chunks(chunks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the subsequent chunks that receive each chunk's output states as candidate input states.

    States propagate to the next chunk, or to all consecutive identical chunks. In a long run of one character the
    state always depends on where the run started, so its chunks would otherwise be resolved sequentially.
    """
    indices = np.arange(len(chunks))
    run_ends = np.append(
        np.flatnonzero((chunks[1:] != chunks[:-1]).any(axis=1)), len(chunks)
    )
    repeats = run_ends[np.searchsorted(run_ends, indices)] - indices
    return np.minimum(
        np.maximum(repeats, 1), np.repeat(offsets[1:], np.diff(offsets)) - indices - 1
    )


class TokenCounter:
    """Counts tokens per text. Clears the transition cache once it exceeds ``max_transitions`` to limit memory use."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        chunk_size: int = 240,
        max_transitions: int = 750_000,
    ) -> None:
        if len(vocabulary.specials) > LAST_SPECIAL - END:
            raise ValueError(
                f"A tokenizer may have at most {LAST_SPECIAL - END} special tokens."
            )
        self._machine = Transducer(vocabulary)
        self._chunk_size = chunk_size
        self._max_transitions = max_transitions
        self._special_symbols = {
            special: chr(code)
            for code, special in enumerate(vocabulary.specials, END + 1)
        }
        self._special_pattern = re.compile(
            "|".join(map(re.escape, vocabulary.specials)) or "(?!)"
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self._machine) > self._max_transitions:
            self._machine.forget()
        chunks, offsets = self._chunks(texts)
        keys, successors, emitted = self._state_maps(chunks, offsets)
        text_starts = np.searchsorted(keys, offsets[:-1] << _STATE_BITS | START)
        return pa.array(compose_maps(successors, emitted)[text_starts], pa.int64())

    def _symbol_for(self, match: re.Match) -> str:
        return self._special_symbols[match[0]]

    def _chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of symbols per chunk and each text's row offset. Every text is padded with ``END``."""
        substituted = [
            self._special_pattern.sub(self._symbol_for, text)
            for text in texts.to_pylist()
        ]
        counts = [len(text) // self._chunk_size + 1 for text in substituted]
        joined = "".join(
            text.ljust(count * self._chunk_size, chr(END))
            for text, count in zip(substituted, counts)
        )
        symbols = np.array([joined]).view(np.uint32)[: len(joined)]
        return symbols.reshape(-1, self._chunk_size), arrays.lengths_to_offsets(
            np.array(counts, np.int64)
        )

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        totals = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            states, emitted = self._machine.advance(states, symbols)
            totals += emitted
        return states, totals

    def _state_maps(
        self, chunks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted keys of all state map entries, with each entry's successor index and token count.

        States usually converge within a word, so the tail of the previous chunk predicts a chunk's input state. The
        maps are then expanded until each one covers every output state of its predecessor.
        """
        predicted_states = np.roll(
            self._run(np.full(len(chunks), START), chunks[:, -_LOOKBACK:])[0], 1
        )
        predicted_states[offsets[:-1]] = START
        fanout = _count_successor_chunks(chunks, offsets)

        keys, targets, emitted = np.empty((3, 0), np.int64)
        new_keys = np.arange(len(chunks)) << _STATE_BITS | predicted_states
        while len(new_keys):
            chunk_ids = new_keys >> _STATE_BITS
            out_states, counts = self._run(new_keys & _STATE_MASK, chunks[chunk_ids])
            keys = np.append(keys, new_keys)
            emitted = np.append(emitted, counts)
            targets = np.append(
                targets,
                np.where(
                    fanout[chunk_ids] > 0,
                    (chunk_ids + 1) << _STATE_BITS | out_states,
                    -1,
                ),
            )
            _, unique_indices = np.unique(
                (chunk_ids + fanout[chunk_ids]) << _STATE_BITS | out_states,
                return_index=True,
            )
            chunk_ids = chunk_ids[unique_indices]
            out_states = out_states[unique_indices]
            candidates = arrays.concat_ranges(
                chunk_ids + 1, fanout[chunk_ids]
            ) << _STATE_BITS | np.repeat(out_states, fanout[chunk_ids])
            new_keys = np.setdiff1d(candidates, keys)

        order = np.argsort(keys)
        keys, targets = keys[order], targets[order]
        return (
            keys,
            np.where(targets < 0, -1, np.searchsorted(keys, targets)),
            emitted[order],
        )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the exact number of tokens in the fully encoded text, regardless of its length.

    A special token counts as one token. Null or empty text has 0 tokens. Rows are processed independently without a
    shuffle, so null ids, duplicate rows and empty tables need no special handling.
    """
    token_count_udf = make_kernel_udf(
        docs.sparkSession, TokenCounter(vocabulary), "long", _BLOCK_BYTES
    )
    return docs.withColumn("n_tokens", token_count_udf(text_or_empty()))
