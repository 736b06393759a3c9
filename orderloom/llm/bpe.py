"""Byte-pair encoding (BPE) and decoding on contiguous rank arrays.

Each word is represented as an array of token ids and a parallel array with the merge rank of every adjacent pair.
Each step merges the lowest-ranked pair and updates the ranks of the two neighbouring pairs. Words with the same
number of tokens are batched into one matrix for vectorized merging, and words are deduplicated within each block so
that each is merged once. Scanning is quadratic in word length, so the rare long words use a min-heap instead.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import arrays
from orderloom.llm.documents import text_or_empty
from orderloom.llm.int_table import ABSENT, IntHashTable
from orderloom.llm.kernels import make_kernel_udf
from orderloom.llm.vocabulary import Vocabulary
from orderloom.llm.word_splitting import character_starts, word_starts

SHORT_WORD_BYTES = 64

_BLOCK_BYTES = 2**21
_ID_BITS = 32
_ID_MASK = 2**_ID_BITS - 1


def _delete_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return a copy of the matrix with the entry at ``columns[i]`` removed from each row ``i``."""
    num_rows, width = matrix.shape
    return matrix[np.arange(width) != columns[:, None]].reshape(num_rows, width - 1)


class Encoder:
    """Encodes texts as lists of token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        left, right, merged = np.array(vocabulary.merges, np.int64).reshape(-1, 3).T
        # Pack the merged token id into the low bits of each rank; this preserves the rank order.
        pairs = left << _ID_BITS | right
        ranks = np.arange(len(merged)) << _ID_BITS | merged
        self._rank_of_pair = dict(zip(pairs.tolist(), ranks.tolist()))
        self._rank_table = IntHashTable()
        self._rank_table.add(pairs, ranks)
        self._byte_ids = np.array(vocabulary.byte_ids)
        self._special_ids = {
            special.encode(): vocabulary.special_ids[special]
            for special in vocabulary.specials
        }
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, self._special_ids)) or b"(?!)"
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = arrays.utf8_bytes(texts)
        special_matches = list(self._special_pattern.finditer(data.tobytes()))
        bounds = self._word_bounds(texts, [match.span() for match in special_matches])
        words = arrays.as_binaries(data, bounds).dictionary_encode()
        word_ids = words.indices.to_numpy()

        tokens, token_offsets = self._merge_words(*arrays.utf8_bytes(words.dictionary))
        token_counts = np.diff(token_offsets)
        special_word_ids = word_ids[
            np.searchsorted(bounds, [match.start() for match in special_matches])
        ]
        tokens[token_offsets[special_word_ids]] = [
            self._special_ids[match[0]] for match in special_matches
        ]
        token_counts[special_word_ids] = 1

        ids = tokens.take(
            arrays.concat_ranges(token_offsets[word_ids], token_counts[word_ids])
        )
        return arrays.as_lists(
            ids,
            arrays.lengths_to_offsets(token_counts[word_ids])[
                np.searchsorted(bounds, offsets)
            ],
        )

    @staticmethod
    def _word_bounds(
        texts: pa.Array, special_spans: list[tuple[int, int]]
    ) -> np.ndarray:
        """Return word byte offsets. A special token is one word, and the text on each side is split separately."""
        char_offsets = character_starts(arrays.utf8_bytes(texts)[0])
        code_points, offsets = arrays.code_points(texts)
        span_starts, span_ends = np.searchsorted(
            char_offsets, np.array(special_spans, np.int64).reshape(-1, 2)
        ).T
        is_word_start = word_starts(
            code_points, np.concatenate([offsets, span_starts, span_ends])
        )
        is_word_start[
            arrays.concat_ranges(span_starts + 1, span_ends - span_starts - 1)
        ] = False
        return char_offsets[is_word_start]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._rank_table.get(left << _ID_BITS | right)

    def _merge_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to every word and return the flattened token ids and per-word offsets."""
        byte_ids = self._byte_ids.take(data)
        lengths = np.diff(offsets)
        merged_batches = list(self._merge_short_words(byte_ids, offsets))
        for word_id in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            word_tokens = self._merge_long_word(
                byte_ids[offsets[word_id] : offsets[word_id + 1]].tolist()
            )
            merged_batches.append((np.array([word_id]), np.array([word_tokens])))

        token_counts = np.zeros(len(lengths), np.int64)
        for word_ids, word_tokens in merged_batches:
            token_counts[word_ids] = word_tokens.shape[1]
        token_offsets = arrays.lengths_to_offsets(token_counts)
        tokens = np.empty(token_offsets[-1], np.int32)
        for word_ids, word_tokens in merged_batches:
            tokens[token_offsets[word_ids, None] + np.arange(word_tokens.shape[1])] = (
                word_tokens
            )
        return tokens, token_offsets

    def _merge_short_words(
        self, byte_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word ids, token matrix) batches. Shorter words are added as merges reduce the matrix width."""
        lengths = np.diff(offsets)
        max_width = lengths[lengths <= SHORT_WORD_BYTES].max(initial=1)
        word_ids = np.empty(0, int)
        tokens = np.empty((0, max_width), int)
        ranks = np.empty((0, max_width - 1), int)
        for width in range(max_width, 0, -1):
            new_word_ids = np.flatnonzero(lengths == width)
            new_tokens = byte_ids[offsets[new_word_ids, None] + np.arange(width)]
            word_ids = np.concatenate([word_ids, new_word_ids])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            can_merge = ranks.min(axis=1, initial=ABSENT) != ABSENT
            yield word_ids[~can_merge], tokens[~can_merge]
            if width > 1:
                word_ids = word_ids[can_merge]
                tokens, ranks = self._delete_best_boundary(
                    tokens[can_merge], ranks[can_merge]
                )

    def _delete_best_boundary(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(tokens))
        best = ranks.argmin(axis=1)
        tokens[rows, best] = ranks[rows, best] & _ID_MASK
        tokens = _delete_per_row(tokens, best + 1)
        ranks = _delete_per_row(ranks, best)
        for neighbour in (best - 1, best):
            in_bounds = (neighbour >= 0) & (neighbour < ranks.shape[1])
            row = rows[in_bounds]
            boundary = neighbour[in_bounds]
            ranks[row, boundary] = self._ranks(
                tokens[row, boundary], tokens[row, boundary + 1]
            )
        return tokens, ranks

    def _merge_long_word(self, tokens: list[int | None]) -> list[int]:
        size = len(tokens)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_pair_rank(pos: int) -> int:
            if pos < 0 or tokens[pos] is None or next_pos[pos] == size:
                return ABSENT
            return self._rank_of_pair.get(
                tokens[pos] << _ID_BITS | tokens[next_pos[pos]], ABSENT
            )

        heap = sorted(
            (rank, pos) for pos in range(size) if (rank := get_pair_rank(pos)) != ABSENT
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != get_pair_rank(pos):
                continue
            tokens[pos], tokens[next_pos[pos]] = rank & _ID_MASK, None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_pair_rank(neighbour)) != ABSENT:
                    heapq.heappush(heap, (rank, neighbour))
        return [token for token in tokens if token is not None]


class Decoder:
    """Decodes lists of token ids into texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._contents = pa.array([*vocabulary.tokens, b""], pa.binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.list_values(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        empty_token_id = len(self._contents) - 1
        tokens = self._contents.take(
            np.where((ids < 0) | (ids > empty_token_id), empty_token_id, ids)
        )
        data, token_offsets = arrays.utf8_bytes(tokens)
        contents = arrays.as_binaries(data, token_offsets[offsets]).to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in contents], pa.string()
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full text into a ``token_ids`` column, without extra tokens, padding or truncation.

    Special token strings map to their token ids. Null or empty text produces an empty list. Rows are encoded
    independently without a shuffle, so null ids, duplicate rows and empty tables need no special handling.
    """
    encode_udf = make_kernel_udf(
        docs.sparkSession, Encoder(vocabulary), "array<int>", _BLOCK_BYTES
    )
    return docs.withColumn("token_ids", encode_udf(text_or_empty()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` column.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decode_udf = make_kernel_udf(df.sparkSession, Decoder(vocabulary), "string")
    return df.withColumn("decoded", decode_udf(F.col("token_ids")))


def _round_trip(
    encoder: Encoder, decoder: Decoder, packed: bool, texts: pa.Array
) -> pa.Array:
    id_lists = encoder(texts)
    decoded = decoder(id_lists)
    if packed:
        ids, offsets = arrays.list_values(id_lists)
        id_lists = arrays.as_binaries(ids.to_numpy().astype("<u4"), 4 * offsets)
    return arrays.as_structs(token_ids=id_lists, decoded=decoded)


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, using one Python worker per task instead of two.

    If ``packed`` is true, ``token_ids`` is a byte string of little-endian 32-bit integers, as in a training shard.
    """
    kernel = partial(_round_trip, Encoder(vocabulary), Decoder(vocabulary), packed)
    result_type = f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
    result = make_kernel_udf(docs.sparkSession, kernel, result_type, _BLOCK_BYTES)(
        text_or_empty()
    )
    fields = {name: F.col("decoded")[name] for name in ("token_ids", "decoded")}
    return docs.withColumn("decoded", result).withColumns(fields)
