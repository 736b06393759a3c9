import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm.pivot_index import Annuli, build_index, quantize
from orderloom.sources.tables import literal_table
from tests.builders import collect_tuples
from tests.llm.corpus import with_colliding_columns


def table(spark, rows):
    return with_colliding_columns(
        literal_table(spark, list(rows), "vec_id long, vector array<long>")
    )


def brute_force_top_k(rows, queries, k):
    def find_top_k(query_id, query):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        return [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]

    return sorted(match for query in queries for match in find_top_k(*query))


@pytest.mark.parametrize("max_pivots, block_rows", [(2, 4096), (16, 40)])
def test_search_matches_brute_force_with_clusters_ties_and_skew(
    scattered, max_pivots, block_rows
):
    rng = np.random.default_rng(0)
    points = rng.integers(-60, 60, (6, 3))[rng.integers(6, size=3000)] + rng.integers(
        -9, 10, (3000, 3)
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = build_index(table(scattered, rows), max_pivots, block_rows)
    matches = index.search(table(scattered, rows[::20]), k=5, skip_own_id=True)
    assert sorted(collect_tuples(matches)) == brute_force_top_k(rows, rows[::20], 5)


def test_score_bounds_hold_and_prune_distant_annulus():
    points = np.random.default_rng(1).normal([100, 0], 3, (200, 2))
    distances = np.linalg.norm(points - [100, 0], axis=1)
    queries = np.array([[100, 0], [-100, 0], [0, 1]])
    annulus = Annuli(
        np.array([[100.0, 0]]),
        distances.min(),
        distances.max(),
        np.square(points).sum(axis=1).max(),
    )
    bounds = annulus.score_bounds(queries)[:, 0]
    assert (bounds >= (queries @ points.T).max(axis=1)).all() and bounds[1] < 0


def test_handles_edge_cases_and_scores_beyond_double_precision(spark):
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [5]),
        (4, []),
        (5, [0, 0, 7]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [1, 1]), (8, [2**40, 0])]
    df = table(spark, valid_rows * 2 + invalid_rows)
    assert sorted(
        collect_tuples(build_index(df).search(df, k=9, skip_own_id=True))
    ) == brute_force_top_k(valid_rows, valid_rows, 9)


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [3])])
    index = build_index(single_row_df)
    assert collect_tuples(index.search(single_row_df, k=1)) == [(1, 1, 1, 9)]
    assert (
        collect_tuples(index.search(empty_df, k=1))
        == collect_tuples(build_index(empty_df).search(single_row_df, k=1))
        == []
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = literal_table(
        spark, [([0.5, -0.001, math.nan, -math.inf, None],)], "embedding array<float>"
    )
    assert collect_tuples(df.select(quantize(F.col("embedding"), 256))) == [
        ([128, -1, None, None, None],)
    ]
