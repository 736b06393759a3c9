"""Exact top-k inner product search on a pivot-distance index (Jagadish et al., "iDistance", 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. For a range of such distances (an annulus),
the triangle inequality gives a lower bound on the distance to a query, and hence an upper bound on the score. The
search scans annuli in descending order of score bound and stops once none can beat the current k-th best score.

Each query first probes the cell of its nearest pivot, then uses the k-th best score found there to prune the other
cells. Large cells and large query sets are split into blocks and cogrouped; neither side is broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from orderloom.llm import arrays
from orderloom.llm.kernels import make_kernel_udf
from orderloom.llm.training import bounded_sample
from orderloom.operators.rows import repartition_for_expansion
from orderloom.sources.scratch import materialize

_MAX_SQUARED_NORM = 2.0**62
_NO_SCORE = -(2**63) + 1
_ANNULUS_ROWS = 256
_SAMPLE_ROWS_PER_PIVOT = 64
_PIVOT_REFINEMENTS = 8

# Bounds are widened by this fraction of the squared norms involved to allow for floating-point rounding error.
_ROUNDING_SLACK = 1e-6

_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    values, offsets = arrays.list_values(vectors)
    return arrays.pad_rows(
        values.to_numpy(), offsets, np.full(len(vectors), width), 0
    ).reshape(len(vectors), width)


def _max_dimension(*vectors: pa.Array) -> int:
    return max(
        np.diff(arrays.list_values(array)[1]).max(initial=0) for array in vectors
    )


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points, dtype=float).sum(axis=1)


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    n_dims = min(points.shape[1], pivots.shape[1])
    squared_distances = (
        _squared_norms(points)[:, None]
        + _squared_norms(pivots)
        - 2 * points[:, :n_dims] @ pivots[:, :n_dims].T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _pivot_keys(pivots: np.ndarray, vectors: pa.Array) -> pa.Array:
    distances = _distances(_to_padded_matrix(vectors, _max_dimension(vectors)), pivots)
    return arrays.as_structs(
        pivot=distances.argmin(axis=1).astype(np.int32), distance=distances.min(axis=1)
    )


@dataclass(frozen=True)
class Annuli:
    """Groups of vectors, each summarized by its pivot, range of pivot distances and maximum squared norm."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    squared_norm: np.ndarray

    def score_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score in each annulus, using 2 q.x = |q|^2 + |x|^2 - |q - x|^2."""
        pivot_distances = _distances(queries, self.pivots)
        min_distances = np.maximum(
            np.maximum(pivot_distances - self.outer, self.inner - pivot_distances), 0
        )
        norms = _squared_norms(queries)[:, None] + self.squared_norm
        return (norms - min_distances**2) / 2 + _ROUNDING_SLACK * (
            norms + _squared_norms(self.pivots)
        )

    def bound_lists(self, vectors: pa.Array) -> pa.Array:
        """Compute :meth:`score_bounds` with Arrow list arrays as input and output."""
        bounds = self.score_bounds(_to_padded_matrix(vectors, _max_dimension(vectors)))
        return arrays.as_lists(
            bounds.ravel(), np.arange(len(bounds) + 1) * bounds.shape[1]
        )


def _search_block(
    pivots: np.ndarray, k: int, skip_own_id: bool, asking: pa.Table, indexed: pa.Table
) -> pa.Table:
    """Return each query's top-k matches in one block of a cell, excluding scores below the query's ``floor``."""
    if not len(asking) or not len(indexed):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), pa.array([], pa.int64()))
        )
    indexed = indexed.sort_by("distance")
    vector_arrays = [table["vector"].combine_chunks() for table in (asking, indexed)]
    queries, vectors = (
        _to_padded_matrix(array, _max_dimension(*vector_arrays))
        for array in vector_arrays
    )
    query_ids = asking["id"].to_numpy()
    ids = indexed["id"].to_numpy()
    thresholds = asking["floor"].to_numpy().copy()

    starts = np.arange(0, len(ids), _ANNULUS_ROWS)
    distances = indexed["distance"].to_numpy()
    maxima = [
        np.maximum.reduceat(values, starts)
        for values in (distances, _squared_norms(vectors))
    ]
    bounds = Annuli(
        pivots[[indexed["pivot"][0].as_py()]], distances[starts], *maxima
    ).score_bounds(queries)
    if max(_squared_norms(queries).max(), maxima[1].max()) < 2**53:
        queries, vectors = queries.astype(float), vectors.astype(float)

    best_scores = np.full((len(queries), k), _NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    for next_annulus in np.argsort(-bounds, axis=1).T:
        is_active = bounds[np.arange(len(queries)), next_annulus] >= thresholds
        if not is_active.any():
            break
        for annulus in np.unique(next_annulus[is_active]):
            rows = np.flatnonzero(is_active & (next_annulus == annulus))
            annulus_slice = slice(starts[annulus], starts[annulus] + _ANNULUS_ROWS)
            scores = (queries[rows] @ vectors[annulus_slice].T).astype(np.int64)
            if skip_own_id:
                scores[query_ids[rows, None] == ids[annulus_slice]] = _NO_SCORE
            has_candidate = scores.max(axis=1) >= thresholds[rows]
            rows = rows[has_candidate]
            scores = scores[has_candidate]
            all_ids = np.hstack(
                [best_ids[rows], np.broadcast_to(ids[annulus_slice], scores.shape)]
            )
            all_scores = np.hstack([best_scores[rows], scores])
            order = np.lexsort((all_ids, -all_scores))[:, :k]
            best_scores[rows], best_ids[rows] = (
                np.take_along_axis(array, order, 1) for array in (all_scores, all_ids)
            )
            thresholds[rows] = np.maximum(thresholds[rows], best_scores[rows, -1])

    found = (best_scores >= thresholds[:, None]) & (best_scores > _NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[found.nonzero()[0]],
            "vec_id": best_ids[found],
            "score": best_scores[found],
        }
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        df.select(
            F.col("vec_id").cast("long").alias("id"),
            F.col("vector").cast("array<long>"),
        )
        .withColumn("squared_norm", squared_norm)
        .filter(F.col("id").isNotNull() & (F.col("squared_norm") <= _MAX_SQUARED_NORM))
    )


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations. Pivots affect only pruning efficiency, never the search results."""
    pivots = sample[:n_pivots].astype(float) if len(sample) else np.zeros((1, 0))
    for _ in range(_PIVOT_REFINEMENTS):
        assignments = _distances(sample, pivots).argmin(axis=1)
        for pivot in np.unique(assignments):
            pivots[pivot] = sample[assignments == pivot].mean(axis=0)
    return pivots


def _hash_to_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(block_count_col))


def _explode_all_blocks(block_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class PivotIndex:
    """An index of pivot-keyed vectors in shared storage, with the pivots and one row of cell statistics per pivot."""

    entries: DataFrame
    cells: DataFrame
    pivots: np.ndarray
    block_rows: int

    def search(
        self, queries: DataFrame, k: int, skip_own_id: bool = False
    ) -> DataFrame:
        """Return up to ``k`` top-scoring matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties go to the smaller id. ``queries`` follows the same schema and rules as the input to :func:`build_index`.
        If several queries share an id, the smallest vector is used. An empty index or query set returns no rows.
        """
        unique_queries = (
            _filter_valid_vectors(queries)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        initial_probes = materialize(
            _with_pivot_keys(unique_queries, self.pivots).select(
                "id", "vector", "pivot"
            )
        )
        initial_matches = materialize(
            _rank_top_k(
                self._visit(
                    initial_probes.withColumn("floor", F.lit(_NO_SCORE)), k, skip_own_id
                ),
                k,
            )
        )

        thresholds = initial_matches.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id"), F.col("score").alias("floor")
        )
        bounds_udf = make_kernel_udf(
            queries.sparkSession,
            self._cell_annuli().bound_lists,
            "array<double>",
            2**16,
        )
        remaining_probes = materialize(
            initial_probes.join(thresholds, "id", "left")
            .withColumn("floor", F.coalesce("floor", F.lit(_NO_SCORE)))
            .select(
                "*", F.posexplode(bounds_udf(F.col("vector"))).alias("cell", "bound")
            )
            .filter(
                (F.col("cell") != F.col("pivot")) & (F.col("bound") >= F.col("floor"))
            )
            .select("id", "vector", F.col("cell").alias("pivot"), "floor")
        )
        return _rank_top_k(
            initial_matches.drop("rank").unionByName(
                self._visit(remaining_probes, k, skip_own_id)
            ),
            k,
        )

    def _cell_annuli(self) -> Annuli:
        cells = self.cells.toArrow()
        stats = np.zeros((3, len(self.pivots)))
        stats[:, cells["pivot"].to_numpy()] = [
            cells[name].to_numpy() for name in ("inner", "outer", "squared_norm")
        ]
        return Annuli(self.pivots, *stats)

    def _visit(self, probes: DataFrame, k: int, skip_own_id: bool) -> DataFrame:
        """Search each probed cell by cogrouping every query block with every block of the cell's vectors."""
        query_block_counts = probes.groupBy("pivot").agg(
            F.ceil(F.count("*") / self.block_rows).alias("query_blocks")
        )
        block_counts = F.broadcast(
            materialize(
                query_block_counts.join(self.cells.select("pivot", "blocks"), "pivot")
            )
        )

        def group_by_block_pair(
            df: DataFrame, value_col: str, block: Column, query_block: Column
        ) -> GroupedData:
            group_keys = ["pivot", "block", "query_block"]
            columns = ["id", "vector", value_col]
            replicated = df.join(block_counts, "pivot").select(
                "pivot", block, query_block, *columns
            )
            return repartition_for_expansion(
                replicated.toDF(*group_keys, *columns), *group_keys
            ).groupBy(group_keys)

        query_groups = group_by_block_pair(
            probes,
            "floor",
            _explode_all_blocks("blocks"),
            _hash_to_block("query_blocks"),
        )
        index_groups = group_by_block_pair(
            self.entries,
            "distance",
            _hash_to_block("blocks"),
            _explode_all_blocks("query_blocks"),
        )
        search_block = partial(_search_block, self.pivots, k, skip_own_id)
        return query_groups.cogroup(index_groups).applyInArrow(
            lambda left, right: search_block(left, right), _MATCH_SCHEMA
        )


def _with_pivot_keys(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    keys_udf = make_kernel_udf(
        df.sparkSession,
        partial(_pivot_keys, pivots),
        "pivot int, distance double",
        2**16,
    )
    return df.select("*", keys_udf(F.col("vector")).alias("key")).select(
        *df.columns, "key.*"
    )


def build_index(
    vectors: DataFrame, max_pivots: int = 256, block_rows: int = 4096
) -> PivotIndex:
    """Build an index from a DataFrame with a ``vec_id`` column and an integer array column ``vector``.

    Pivots are fitted on a sample of at most 64 rows per pivot, and ``max_pivots`` also bounds the amount of data
    collected or broadcast. Each task holds about ``block_rows`` vectors and as many queries, even if many are equal.

    Rows are deduplicated, and short or empty vectors are zero-padded. A row is excluded if its id, vector or any
    component is null, or if the vector's norm is so large that its scores could overflow 64 bits.
    """
    valid_df = materialize(_filter_valid_vectors(vectors).distinct())
    n_pivots = min(max_pivots, math.isqrt(valid_df.count()) // 4 + 1)
    sample = bounded_sample(
        valid_df.select("id", "vector", F.lit(0).alias("label")),
        n_pivots * _SAMPLE_ROWS_PER_PIVOT,
    )
    points = sample["vector"].combine_chunks()
    pivots = _fit_pivots(_to_padded_matrix(points, _max_dimension(points)), n_pivots)

    entries = materialize(_with_pivot_keys(valid_df, pivots))
    cells = entries.groupBy("pivot").agg(
        F.min("distance").alias("inner"),
        F.max("distance").alias("outer"),
        F.max("squared_norm").alias("squared_norm"),
        F.ceil(F.count("*") / block_rows).alias("blocks"),
    )
    return PivotIndex(entries, materialize(cells), pivots, block_rows)


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x), or to null if it is not finite."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < math.inf, F.floor(scaled))

    return F.transform(embedding, quantize_component)
