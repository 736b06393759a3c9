"""Near-duplicate document clustering with SetSketch and locality-sensitive hashing (LSH).

1. Sketch each text's shingles, then deduplicate identical texts, keeping the smallest id as the representative.
2. Split the registers into LSH bands. Texts that match on an entire band share a bucket.
3. Within each bucket, merge texts into candidate groups unless their estimated similarity is clearly too low.
4. Within each candidate group, compute exact Jaccard similarity. Only these verified matches mark duplicates.

Neither comparison stage materializes all pairs in a bucket or candidate group; see :mod:`linking`.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import arrays, set_sketch
from orderloom.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    filter_documents,
    text_or_empty,
    join_document_results,
)
from orderloom.llm.hot_keys import skew_aware_join
from orderloom.llm.kernels import make_kernel_udf
from orderloom.llm.linking import BlockSize, spanning_links
from orderloom.operators.components import find_connected_components
from orderloom.operators.rows import join_aggregate
from orderloom.sources.scratch import materialize_lookup_table, materialize

# Prune a pair only if its estimated similarity is this many standard errors below the threshold.
_ESTIMATE_MARGIN = 6
_SHINGLES_PER_PRODUCT = 4096


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array with per-text offsets."""
    words, word_offsets = arrays.split_words(pc.ascii_lower(texts))
    lengths = np.diff(word_offsets)
    padded_lengths = np.maximum(lengths, shingle_words)
    shingle_counts = np.where(
        lengths > 0, np.maximum(lengths - shingle_words + 1, 1), 0
    )
    word_hashes = arrays.pad_rows(
        arrays.row_hashes(*arrays.utf8_bytes(words)), word_offsets, padded_lengths, 0
    )
    hashes = word_hashes
    for shift in range(1, shingle_words):
        hashes = arrays.mix64(hashes[:-1]) + word_hashes[shift:]
    hashes = hashes[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(padded_lengths)[:-1], shingle_counts
        )
    ]
    offsets = arrays.lengths_to_offsets(shingle_counts)

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], arrays.lengths_to_offsets(is_first[:-1])[offsets]


def _shingle_overlap_matrix(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Return exact (not hash-based) pairwise counts of shared shingles, with the set sizes on the diagonal."""
    shingle_ids = defaultdict(count().__next__)
    shingle_sets = []
    for text in texts:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*[words[shift:] for shift in range(min(shingle_words, len(words)))]),
        )
        shingle_sets.append(
            np.fromiter(map(shingle_ids.__getitem__, set(shingles)), np.int64)
        )
    sizes = [len(shingles) for shingles in shingle_sets]
    rows, shingles = np.repeat(np.arange(len(shingle_sets)), sizes), np.concatenate(
        shingle_sets
    )

    is_shared = np.bincount(shingles) > 1
    rows = rows[is_shared[shingles]]
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for batch_start in range(0, n_shared := is_shared.sum(), _SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (len(shingle_sets), min(_SHINGLES_PER_PRODUCT, n_shared - batch_start)),
            np.float32,
        )
        in_batch = (columns >= batch_start) & (
            columns < batch_start + _SHINGLES_PER_PRODUCT
        )
        incidence[rows[in_batch], columns[in_batch] - batch_start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps


@dataclass(frozen=True)
class SimilarityConfig:
    """Match texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``min_percent``.

    LSH misses a pair with similarity s with probability (1 - s^band_registers)^bands. With the defaults, that is
    3 in a million at 80% and 7 in a billion at 85%.
    """

    min_percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 5

    @property
    def registers(self) -> int:
        """The number of registers per sketch."""
        return self.bands * self.band_registers

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's sketch as a struct of ``n_shingles`` and binary-packed ``registers``."""
        hashes, offsets = _shingle_hashes(texts, self.shingle_words)
        registers = set_sketch.sketch(hashes, offsets, self.registers).view(np.uint8)
        packed = arrays.as_binaries(
            registers.ravel(), np.arange(len(texts) + 1) * registers.shape[1]
        )
        return arrays.as_structs(n_shingles=np.diff(offsets), registers=packed)

    def plausible(
        self, sketches: pa.Array
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a pairwise predicate that selects candidate matches by estimated Jaccard similarity."""
        registers = (
            arrays.utf8_bytes(sketches.field("registers"))[0]
            .view("<u2")
            .reshape(-1, self.registers)
        )
        sizes = sketches.field("n_shingles").to_numpy()
        threshold = self.min_percent / 100
        std_error = math.sqrt(threshold * (1 - threshold) / self.registers)
        cutoff = threshold - _ESTIMATE_MARGIN * max(std_error, 1 / self.registers)
        return (
            lambda a, b: set_sketch.estimate_jaccard(
                registers[a], sizes[a], registers[b], sizes[b]
            )
            >= cutoff
        )

    def confirmed(
        self, texts: pa.Array
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a pairwise predicate that checks exact Jaccard similarity against the threshold."""
        overlaps = _shingle_overlap_matrix(
            texts.cast(pa.binary()).to_pylist(), self.shingle_words
        )
        sizes = overlaps.diagonal()
        is_match = 100 * overlaps >= self.min_percent * (
            sizes[:, None] + sizes - overlaps
        )
        return lambda a, b: is_match[np.ix_(a, b)]


def _sketch_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch_udf = make_kernel_udf(
        docs.sparkSession, similarity.sketches, "n_shingles long, registers binary"
    )
    return materialize(
        docs.select(
            *document_key(),
            F.unhex(F.md5("text")).alias("digest"),
            sketch_udf(text_or_empty()).alias("sketch"),
        ).select(F.col("doc_id").cast("long"), "text_hash", "digest", "sketch.*")
    )


def _find_candidate_groups(
    unique_docs: DataFrame, similarity: SimilarityConfig, block_size: BlockSize
) -> DataFrame:
    """Return the ``doc_id`` and candidate ``group`` of each unique document that may have a near duplicate."""
    band_bytes = 2 * similarity.band_registers
    band = F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    buckets = unique_docs.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    ).select(
        F.xxhash64("band", band).alias("group"),
        *DOCUMENT_KEY,
        block_size.share(F.length("registers")).alias("share"),
    )
    sketches = unique_docs.select(
        *DOCUMENT_KEY, F.struct("n_shingles", "registers").alias("payload")
    )
    components = find_connected_components(
        spanning_links(buckets, sketches, similarity.plausible), "doc_id"
    )
    member_id = F.explode(F.array("doc_id", "component"))
    return components.select(
        member_id.alias("doc_id"), F.col("component").alias("group")
    ).distinct()


def _find_duplicate_components(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block_size: BlockSize,
) -> DataFrame:
    """Return the document key and ``component_id`` of each document connected to one with a smaller id."""
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    unique_docs = materialize(
        valid_sketches.groupBy("digest", "text_hash", "n_shingles", "registers").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("occurrences")
        )
    )
    candidates = materialize_lookup_table(
        unique_docs.select(DOCUMENT_KEY).join(
            _find_candidate_groups(unique_docs, similarity, block_size), "doc_id"
        )
    )
    texts = materialize(
        candidates.join(
            docs.select(*document_key(), text_or_empty().alias("payload")), DOCUMENT_KEY
        )
        .distinct()
        .withColumn("share", block_size.share(F.octet_length("payload")))
    )
    edges = spanning_links(
        texts.drop("payload"),
        texts.select(*DOCUMENT_KEY, "payload"),
        similarity.confirmed,
    )

    digest_components = (
        unique_docs.join(find_connected_components(edges, "doc_id"), "doc_id", "left")
        .filter(F.col("component").isNotNull() | (F.col("occurrences") > 1))
        .select(
            "digest",
            F.coalesce("component", "doc_id").alias("component_id"),
            "occurrences",
        )
    )
    labelled = skew_aware_join(
        valid_sketches.select(*DOCUMENT_KEY, "digest"), digest_components, ["digest"]
    )
    return (
        labelled.filter(F.col("component_id") < F.col("doc_id"))
        .select(*DOCUMENT_KEY, "component_id")
        .distinct()
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row. Ids must be integers.

    ``component_id`` is the smallest id in a connected component of matches, and only that document is kept. Texts
    are split on ASCII whitespace and ASCII-lowercased. They are compared in full regardless of length, and a text
    shorter than the shingle size forms a single shingle.

    Null texts and texts without words have no shingles. These rows and rows with a null id never match and are
    always kept. Duplicate rows all get the same result.
    """
    sketches = _sketch_documents(docs, similarity)
    components = _find_duplicate_components(docs, sketches, similarity, block_size)
    return join_aggregate(sketches, components, DOCUMENT_KEY, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return the documents that :func:`group_near_duplicates` marks as ``kept``, unchanged."""

    def add_kept_flag(df: DataFrame) -> DataFrame:
        components = _find_duplicate_components(
            df, _sketch_documents(df, similarity), similarity, block_size
        )
        return join_document_results(
            df, components, lambda result: {"kept": result.isNull()}, rare=True
        )

    return filter_documents(docs, add_kept_flag, F.col("kept"))
