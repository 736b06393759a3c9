"""Cross-document substring deduplication using content-defined chunking.

Each text is hashed with a gear rolling hash (Xia et al., "FastCDC", 2016) and split after every word whose final hash
is the minimum of some sliding window of words. Chunk boundaries depend only on nearby words, so the interior of a
passage produces the same chunks wherever it occurs, regardless of word length.

Chunks are matched by digest. Each run of shared chunks is a seed, which is extended as far as a match could reach into
adjacent chunks. Within each seed, every word n-gram of the minimum match length is compared across documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm import arrays
from orderloom.llm.documents import (
    DOCUMENT_KEY,
    bind,
    document_key,
    text_or_empty,
    join_document_results,
)
from orderloom.llm.hot_keys import skew_aware_join, is_sampled_hot_key
from orderloom.llm.kernels import make_kernel_udf
from orderloom.sources.scratch import materialize, replace_materialized

# With 16-bit entries, the gear hash depends on the last 16 bytes, and therefore on at most 8 preceding words.
_GEAR_BYTES = 16
_GEAR_WORDS = _GEAR_BYTES // 2
_GEAR_TABLE = arrays.mix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)

_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    re.sub(rb"\s", b" ", bytes(range(256)).lower()), np.uint8
)

# Code point ranges of scripts written without spaces: Thai, Lao, Tibetan and Myanmar; Khmer; kana; Han.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [(0x0E00, 0x10A0), (0x1780, 0x1800), (0x3040, 0x3100), (0x3400, 0xA000)]
)

_CHUNK_FIELDS = "start: int, size: int, digest: long, word: int, words: int, reach_start: int, reach_end: int"
_SPAN_FIELDS = "start: int, end: int, chunk: int, digest: long, wording: long"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` after each byte, doubling the window width on each pass."""
    hashes, width = _GEAR_TABLE.take(data), 1
    while width < _GEAR_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    window: int,
) -> np.ndarray:
    """Reduce each full sliding window to one value by combining two possibly overlapping subwindows."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in normalized texts. In scripts without spaces, each character is a word."""
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    three_byte_starts = np.flatnonzero(data >> 4 == 0b1110)
    high, middle, low = (data[three_byte_starts + i].astype(np.int32) for i in range(3))
    code_points = (high & 0x0F) << 12 | (middle & 0x3F) << 6 | low & 0x3F
    unspaced_starts = three_byte_starts[
        np.searchsorted(_UNSPACED_SCRIPT_RANGES, code_points, "right") % 2 == 1
    ]
    is_boundary[1:-1] = is_space[1:] | is_space[:-1]
    is_boundary[offsets] = is_boundary[unspaced_starts] = is_boundary[
        unspaced_starts + 3
    ] = True
    return (
        np.flatnonzero(is_boundary[:-1] & ~is_space),
        np.flatnonzero(is_boundary[1:] & ~is_space) + 1,
    )


class _Words:
    """Tokenized texts, ignoring ASCII case and whitespace. The first and last words extend to the text boundaries."""

    def __init__(self, texts: pa.Array):
        raw_bytes, text_offsets = arrays.utf8_bytes(texts)
        data = _BYTE_NORMALIZATION_TABLE.take(raw_bytes)
        starts, ends = _word_bounds(data, text_offsets)
        self.offsets = np.searchsorted(starts, text_offsets)
        self.rows = arrays.row_numbers(self.offsets)
        is_first = np.diff(self.rows, prepend=-1) > 0
        is_last = np.diff(self.rows, append=len(texts)) > 0
        self.starts = np.where(is_first, 0, starts - text_offsets[self.rows]).astype(
            np.int32
        )
        self.ends = (
            np.where(is_last, text_offsets[self.rows + 1], ends)
            - text_offsets[self.rows]
        ).astype(np.int32)
        self.next_starts = np.where(is_last, self.ends, np.roll(self.starts, -1))

        word_bytes = data[data != ord(" ")]
        byte_offsets = arrays.lengths_to_offsets(ends - starts)
        self.hashes = arrays.row_hashes(word_bytes, byte_offsets)
        # Pad the start of each text so that its gear hashes are independent of adjacent texts in the block.
        padding = np.where(is_first, _GEAR_BYTES, 1)
        padded_bytes = np.insert(
            word_bytes, np.repeat(byte_offsets[:-1], padding), ord(" ")
        )
        self.gears = gear_hashes(padded_bytes)[np.cumsum(ends - starts + padding) - 1]


@dataclass(frozen=True)
class Chunker:
    """Split text after each word that has the minimum hash in a sliding window of ``window`` words, including ties.

    Chunks average half a window. Between the minima of its first and last windows, a passage of ``min_words`` is split
    identically in any context, so all but its first ``lead`` and last ``tail`` words are in chunks common to all copies.
    """

    window: int = 16
    min_words: int = 51

    def __post_init__(self) -> None:
        if self.window < 1 or self.seed_words < 1:
            raise ValueError(
                f"Expected a positive window, and room for two and {_GEAR_WORDS} more words: {self}"
            )

    @property
    def lead(self) -> int:
        return _GEAR_WORDS + self.window

    @property
    def tail(self) -> int:
        return self.window - 1

    @property
    def seed_words(self) -> int:
        return self.min_words - self.lead - self.tail

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's chunks, with ``start`` and ``size`` in UTF-8 bytes and a ``digest``.

        ``word`` is the index of the chunk's first word, and ``words`` is its word count.
        ``reach_start`` and ``reach_end`` are its byte offsets after extending it by ``lead`` and ``tail`` words.
        """
        words = _Words(texts)
        bounds, digests = self._chunks(words)
        first = bounds[:-1]
        last = bounds[1:] - 1
        rows = words.rows[bounds[:-1]]
        chunks = arrays.as_structs(
            start=words.starts[first],
            size=words.next_starts[last] - words.starts[first],
            digest=digests,
            word=(first - words.offsets[rows]).astype(np.int32),
            words=np.diff(bounds).astype(np.int32),
            reach_start=words.starts[
                np.maximum(first - self.lead, words.offsets[rows])
            ],
            reach_end=words.ends[
                np.minimum(last + self.tail, words.offsets[rows + 1] - 1)
            ],
        )
        return arrays.as_lists(chunks, np.searchsorted(bounds, words.offsets))

    def stretches(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``min_words``-word n-grams, with byte offsets ``start`` and ``end`` and hash ``wording``.

        ``chunk`` and ``digest`` are the start offset and digest of the chunk containing the word after the first
        ``lead`` words. Identical n-grams share this chunk.
        """
        words = _Words(texts)
        bounds, digests = self._chunks(words)
        counts = np.maximum(np.diff(words.offsets) - self.min_words + 1, 0)
        first = arrays.concat_ranges(words.offsets[:-1], counts)
        chunk_indices = arrays.row_numbers(bounds)[first + self.lead]
        ngram_hashes = _sliding_reduce(
            lambda left, right: arrays.mix64(arrays.mix64(left) + right),
            words.hashes,
            self.min_words,
        )
        ngrams = arrays.as_structs(
            start=words.starts[first],
            end=words.ends[first + self.min_words - 1],
            chunk=words.starts[bounds[chunk_indices]],
            digest=digests[chunk_indices],
            wording=ngram_hashes[first].view(np.int64),
        )
        return arrays.as_lists(ngrams, arrays.lengths_to_offsets(counts))

    def _chunks(self, words: _Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk boundaries as word offsets, and the chunk digests."""
        # Zero-pad between texts so that only windows entirely within one text determine the boundaries.
        positions = np.arange(len(words.rows)) + self.window * (words.rows + 1)
        hashes = np.insert(words.gears, np.repeat(words.offsets, self.window), 0)
        max_of_minima = _sliding_reduce(
            np.maximum, _sliding_reduce(np.minimum, hashes, self.window), self.window
        )
        cut_points = (
            np.flatnonzero(words.gears == max_of_minima[positions - self.window + 1])
            + 1
        )
        bounds = np.union1d(words.offsets, cut_points)
        index_in_chunk = arrays.concat_ranges(
            np.zeros(len(bounds) - 1, np.int64), np.diff(bounds)
        ).view(np.uint64)
        return bounds, arrays.row_sums(
            arrays.mix64(words.hashes + index_in_chunk), bounds
        ).view(np.int64)


def content_chunks(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return one row per chunk, with ``doc_id``, ``text_hash`` and the chunker's output fields."""
    chunks_udf = make_kernel_udf(
        docs.sparkSession, chunker, f"array<struct<{_CHUNK_FIELDS}>>"
    )
    chunked = docs.select(*document_key(), chunks_udf(text_or_empty()).alias("chunks"))
    return chunked.select(*DOCUMENT_KEY, F.inline("chunks"))


def _find_cross_document_duplicates(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return rows whose ``digest`` and ``extra_keys`` occur in multiple documents, with the smallest id as ``first``.

    Expects a materialized DataFrame. Most rows are shuffled only once, by digest. Hot digests would skew the
    partitions, so their rows are joined to a per-key aggregate instead.
    """
    keys = ["digest", *extra_keys]
    is_hot = is_sampled_hot_key(df, "digest")
    min_id = F.min("doc_id")
    max_id = F.max("doc_id")
    key_window = Window.partitionBy(*keys)
    hot_df = df.filter(is_hot)
    cold_df = df.filter(~is_hot).repartition("digest")
    hot_stats = hot_df.groupBy(keys).agg(
        min_id.alias("first"), max_id.alias("last"), F.count("*").alias("occurrences")
    )
    return (
        cold_df.withColumns(
            {"first": min_id.over(key_window), "last": max_id.over(key_window)}
        )
        .unionByName(skew_aware_join(hot_df, hot_stats, keys).drop("occurrences"))
        .filter(F.col("first") < F.col("last"))
    )


def _find_seed_spans(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return each document's extended runs of shared chunks as ``seeds``. Every duplicate n-gram lies within a seed."""
    chunks = materialize(content_chunks(docs, chunker).drop("start", "size"))
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("word")
    starts_run = F.lag(F.col("word") + F.col("words")).over(doc_window) < F.col("word")
    seeds = (
        _find_cross_document_duplicates(chunks)
        .withColumn("run", F.count_if(starts_run).over(doc_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(
            F.struct(
                F.min("reach_start").alias("start"), F.max("reach_end").alias("end")
            ).alias("seed"),
            (F.max(F.col("word") + F.col("words")) - F.min("word")).alias("words"),
        )
        .filter(F.col("words") >= chunker.seed_words)
    )
    return replace_materialized(
        chunks, seeds.groupBy(DOCUMENT_KEY).agg(F.collect_list("seed").alias("seeds"))
    )


def _split_into_segments(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return one row per n-gram within a seed, with offsets relative to the document."""

    def build_excerpt_columns(result: Column) -> dict[str, Column]:
        def extract_excerpt(content: Column, seed: Column) -> Column:
            text = F.substring(content, seed["start"] + 1, seed["end"] - seed["start"])
            return F.struct(seed["start"].alias("shift"), text.alias("excerpt"))

        def extract_all_excerpts(content: Column) -> Column:
            return F.transform(
                result["seeds"], lambda seed: extract_excerpt(content, seed)
            )

        return {
            "excerpts": F.when(
                result.isNotNull(),
                bind(text_or_empty().cast("binary"), extract_all_excerpts),
            )
        }

    ngrams_udf = make_kernel_udf(
        docs.sparkSession, chunker.stretches, f"array<struct<{_SPAN_FIELDS}>>"
    )
    return (
        join_document_results(
            docs, _find_seed_spans(docs, chunker), build_excerpt_columns, rare=True
        )
        .select(*document_key(), "excerpts")
        .select(*DOCUMENT_KEY, F.inline("excerpts"))
        .select(*DOCUMENT_KEY, "shift", ngrams_udf(F.col("excerpt")).alias("stretches"))
        .select(*DOCUMENT_KEY, "shift", F.inline("stretches"))
        .withColumns(
            {name: F.col(name) + F.col("shift") for name in ("start", "end", "chunk")}
        )
        .drop("shift")
    )


def _find_duplicate_spans(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return each document's ``shared_bytes`` (covered by n-grams in other documents) and the ``spans`` to remove."""
    ngrams = materialize(
        _split_into_segments(
            docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull()), chunker
        )
    )
    is_copy = F.col("doc_id") > F.col("first")
    span_bounds = [F.min("start").alias("start"), F.max("end").alias("end")]
    kinds = F.when(is_copy, F.array(F.lit("shared"), F.lit("copied"))).otherwise(
        F.array(F.lit("shared"))
    )
    span_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("start")
    starts_run = F.lag("end").over(span_window) < F.col("start")
    # N-grams around the same chunk overlap and are in the same task, so merge them into one row before the shuffle.
    runs = (
        _find_cross_document_duplicates(ngrams, "wording")
        .withColumn("kind", F.explode(kinds))
        .groupBy(*DOCUMENT_KEY, "kind", "chunk")
        .agg(*span_bounds)
        .withColumn("run", F.count_if(starts_run).over(span_window))
        .groupBy(*DOCUMENT_KEY, "kind", "run")
        .agg(*span_bounds)
    )
    is_copied_span = F.col("kind") == "copied"
    duplicate_spans = runs.groupBy(DOCUMENT_KEY).agg(
        F.sum(F.when(~is_copied_span, F.col("end") - F.col("start"))).alias(
            "shared_bytes"
        ),
        F.sort_array(
            F.collect_list(F.when(is_copied_span, F.struct("start", "end")))
        ).alias("spans"),
    )
    return replace_materialized(ngrams, duplicate_spans)


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(content))
    retained_parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(retained_parts, "")


def dedup_substrings(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Remove ``text`` passages of at least ``chunker.min_words`` words that also occur in a document with a smaller id.

    Adds ``removed_spans`` (start and end UTF-8 offsets into the original text), their total size ``removed_bytes``,
    and ``shared_bytes``, which also counts passages retained as the first occurrence. Passages are matched in full,
    from first word to last, and shorter duplicates are retained. Words are split on ASCII whitespace, except in
    Chinese, Japanese, Thai and similar scripts, where each character is a word. Matching ignores ASCII case and
    whitespace. Repetition within a single document is not deduplicated.

    All rows are returned. Null or empty texts and rows with a null id are unchanged. Rows that share an id are treated
    as one document. Texts are chunked in full regardless of length.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.array())
        deduplicated_text = bind(
            text_or_empty().cast("binary"),
            lambda content: _remove_spans(content, spans),
        )
        zero = F.lit(0).cast("long")
        return {
            "text": F.when(F.size(spans) > 0, deduplicated_text).otherwise(
                F.col("text")
            ),
            "shared_bytes": F.coalesce(result["shared_bytes"], zero),
            "removed_bytes": F.aggregate(
                spans, zero, lambda acc, span: acc + span["end"] - span["start"]
            ),
            "removed_spans": spans,
        }

    return join_document_results(
        docs, _find_duplicate_spans(docs, chunker), build_output_columns, rare=True
    )
