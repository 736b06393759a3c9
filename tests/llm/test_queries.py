"""Validate the predefined queries on a snapshot against plain SQL, the tokenizers library and held-out labels."""

from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from orderloom.llm import queries
from orderloom.plain_sql import load_plain_sql
from tests.builders import collect_tuples

SQL_QUERY_NAMES = [
    "url_verdicts",
    "top_inner_products",
    "line_dedup",
    "near_duplicate_groups",
    "benchmark_contamination",
]


@pytest.fixture
def snapshot(data_root):
    return f"{data_root}/sf0.01"


def read_column_by_doc_id(folder, table, column):
    rows = pq.read_table(f"{folder}/{table}.parquet")
    return dict(zip(rows["doc_id"].to_pylist(), rows[column].to_pylist()))


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_plain_sql(scattered, snapshot, name):
    arrow_table = getattr(queries, name)(scattered, snapshot).toArrow()
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages", "benchmark"):
            connection.read_parquet(f"{snapshot}/{table}.parquet").create_view(table)
        actual = connection.from_arrow(arrow_table)
        expected = connection.sql(load_plain_sql(name))
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert sorted(actual.fetchall()) == sorted(expected.fetchall())


def test_token_queries_match_reference_tokenizer(spark, snapshot, library):
    digests, counts = [], []
    for doc_id, text in sorted(
        read_column_by_doc_id(snapshot, "documents", "text").items()
    ):
        content = text.encode()
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        digests.append(
            (doc_id, len(ids), sha256(ids).hexdigest(), sha256(content).hexdigest())
        )
        counts.append((doc_id, len(content), len(ids), len(ids) > 1024))
    assert sorted(collect_tuples(queries.bpe_round_trip(spark, snapshot))) == digests
    assert sorted(collect_tuples(queries.token_counts(spark, snapshot))) == counts


def test_substring_dedup_byte_counts_reconcile_with_input(spark, snapshot):
    texts = read_column_by_doc_id(snapshot, "documents", "text")
    rows = queries.substring_dedup(spark, snapshot).collect()
    assert (
        len(rows) == len(texts)
        and 0 < sum(row.removed_bytes > 0 for row in rows) < len(rows) / 4
    )
    assert all(
        len(row.text.encode()) + row.removed_bytes == len(texts[row.doc_id].encode())
        for row in rows
    )


def test_language_id_accuracy_on_held_out_documents(spark, snapshot):
    labels = read_column_by_doc_id(snapshot, "documents", "lang")
    rows = queries.language_predictions(spark, snapshot).collect()
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    labels = read_column_by_doc_id(f"{data_root}/sf0.1", "labels", "toxic")
    scores_df = queries.toxicity_scores(spark, f"{data_root}/sf0.1")
    held_out = [
        (labels.get(row.doc_id), row.predicted)
        for row in scores_df.collect()
        if row.held_out
    ]
    false_positive_rate, recall = (
        np.mean([prediction for label, prediction in held_out if label == class_id])
        for class_id in (0, 1)
    )
    assert recall > 0.9 and false_positive_rate < 0.03
