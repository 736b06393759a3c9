"""Link similar documents within each group without materializing all pairs.

A large group is hash-partitioned into blocks, and its leader is replicated to every block. Each task compares the
documents of one block in memory and returns only a spanning forest. Documents connected to the leader within their
block need no further comparison with each other, so a group of near-duplicates takes linear time at any size. Only
the remaining unmatched documents are compared against every block of their group. Comparisons are not capped, so the
links produce the same connected components as an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import arrays
from orderloom.llm.documents import DOCUMENT_KEY
from orderloom.llm.hot_keys import skew_aware_join
from orderloom.llm.kernels import make_kernel_udf
from orderloom.operators.rows import join_aggregate, repartition_for_expansion
from orderloom.sources.scratch import materialize

# Takes a tile's payloads and returns a function that maps two arrays of document indices to a boolean match matrix.
Comparison = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class BlockSize:
    """Approximate block size limits in rows and payload bytes. A block is full when it reaches either limit."""

    rows: int = 400
    payload_bytes: int = 2**20

    def share(self, payload_bytes: Column) -> Column:
        """Return the fraction of a block's capacity that one document uses."""
        return F.least(
            F.greatest(payload_bytes / self.payload_bytes, F.lit(1 / self.rows)),
            F.lit(0.5),
        )


def _local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _connect_tiles(compare: Comparison, among_hosts: bool, tiles: pa.Array) -> pa.Array:
    """Compute connected components within each tile, adding ``root`` and ``reaches_guest`` to every member.

    Members flagged ``is_guest`` are the queries, and are compared with the remaining members, the candidates.
    ``reaches_guest`` is true if a member's component contains a query. If ``among_hosts`` is true, candidates that
    match no query are also compared with all candidates.
    """
    members, offsets = arrays.list_values(tiles)
    is_query = members.field("is_guest").to_numpy(zero_copy_only=False)
    roots = np.arange(len(members))
    for start, end in pairwise(offsets):
        is_similar = compare(members.field("payload")[start:end])
        queries = np.flatnonzero(is_query[start:end])
        candidates = np.flatnonzero(~is_query[start:end])
        matches = is_similar(queries, candidates)
        if (
            among_hosts
            and len(candidates) > 1
            and len(unmatched := candidates[~matches.any(axis=0)])
        ):
            queries = np.append(queries, unmatched)
            matches = np.vstack([matches, is_similar(unmatched, candidates)])
        rows, columns = matches.nonzero()
        roots[start:end] = start + _local_roots(
            end - start, queries[rows], candidates[columns]
        )
    components = arrays.as_structs(
        **{name: members.field(name) for name in (*DOCUMENT_KEY, "share")},
        root=members.field("doc_id").take(roots),
        reaches_guest=np.isin(roots, roots[is_query]),
    )
    return arrays.as_lists(components, offsets)


def _compare_tiles(
    assignments: DataFrame, payloads: DataFrame, compare: Comparison, among_hosts: bool
) -> DataFrame:
    result_type = "array<struct<doc_id: long, text_hash: long, share: double, root: long, reaches_guest: boolean>>"
    connect_udf = make_kernel_udf(
        assignments.sparkSession,
        partial(_connect_tiles, compare, among_hosts),
        result_type,
    )
    member = F.struct(*DOCUMENT_KEY, "share", "is_guest", "payload")
    tile_key = ["group", "blocks", "tile"]
    return (
        repartition_for_expansion(
            assignments.join(payloads.hint("merge"), DOCUMENT_KEY), *tile_key
        )
        .groupBy(tile_key)
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .select("group", "blocks", F.inline(connect_udf(F.col("members"))))
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Add ``leader`` and ``blocks`` to each member, dropping singleton groups and deduplicating identical groups."""
    groups = (
        members.groupBy("group")
        .agg(
            F.count("*").alias("occurrences"),
            F.min_by("text_hash", "doc_id").alias("leader"),
            F.bit_xor(F.xxhash64(*DOCUMENT_KEY)).alias("roster"),
            F.ceil(F.sum("share")).alias("blocks"),
        )
        .filter(F.col("occurrences") > 1)
        .groupBy("occurrences", "leader", "roster")
        .agg(F.min("group").alias("group"), F.max("blocks").alias("blocks"))
    )
    return skew_aware_join(members, groups.drop("roster"), ["group"])


def _explode_target_blocks(replicate: Column, count_col: str) -> Column:
    block_id = F.pmod(F.xxhash64(F.lit(count_col), "text_hash"), F.col(count_col))
    return F.explode(
        F.when(replicate, F.sequence(F.lit(0), F.col(count_col) - 1)).otherwise(
            F.array(block_id)
        )
    )


def spanning_links(
    members: DataFrame, payloads: DataFrame, compare: Comparison
) -> DataFrame:
    """Return links (``doc_id``, ``root``) that span the connected components of similar documents in each group.

    ``members`` has distinct rows of ``group``, the document key and the document's :meth:`BlockSize.share`.
    ``payloads`` has one row per document key, with the ``payload`` passed to ``compare``. Both are read repeatedly.
    """
    grouped = materialize(_assign_blocks(members))
    is_query = F.col("is_guest")
    flagged = grouped.withColumn("is_guest", F.col("text_hash") == F.col("leader"))
    components = materialize(
        _compare_tiles(
            flagged.withColumn("tile", _explode_target_blocks(is_query, "blocks")),
            payloads,
            compare,
            True,
        )
    )
    links = components.select("doc_id", "root")

    unmatched = components.filter((F.col("blocks") > 1) & ~F.col("reaches_guest"))
    if unmatched.isEmpty():
        return links
    columns = ["group", "blocks", *DOCUMENT_KEY, "share"]
    combined = unmatched.select(*columns, F.lit(True).alias("is_guest")).union(
        grouped.select(*columns, F.lit(False))
    )
    assignments = (
        join_aggregate(
            combined,
            unmatched.groupBy("group").agg(
                F.ceil(F.sum("share")).alias("stray_blocks")
            ),
            "group",
        )
        .withColumn("block", _explode_target_blocks(is_query, "blocks"))
        .withColumn("stray_block", _explode_target_blocks(~is_query, "stray_blocks"))
        .withColumn("tile", F.col("stray_block") * F.col("blocks") + F.col("block"))
    )
    return links.union(
        _compare_tiles(assignments, payloads, compare, False).select("doc_id", "root")
    )
