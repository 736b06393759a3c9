"""Native Spark helpers shared by the operators: text expressions and joins of results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.rows import join_aggregate
from orderloom.sources.scratch import materialize_lookup_table

# The hash distinguishes different texts that share an id.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def document_key() -> list[Column]:
    """Return the expressions that compute a document's ``DOCUMENT_KEY`` columns."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. Uses the much faster ``lower`` when the text cannot contain non-ASCII uppercase."""
    may_have_non_ascii_upper = text.rlike(r"[^\x00-\xBF\xDF-\xFF]")
    return F.when(
        may_have_non_ascii_upper, F.translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(F.lower(text))


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    rare: bool = False,
) -> DataFrame:
    """Left-join documents to ``results``, which has at most one row per ``DOCUMENT_KEY``, and add derived columns.

    ``build_columns`` receives the matching row as a struct, or null for an unmatched document. If ``rare`` is true,
    the results are materialized, and broadcast if small enough, to avoid shuffling the texts.
    """
    temp_name = "_" * max(map(len, docs.columns)) + "finding"
    result_structs = results.select(F.struct("*").alias(temp_name))
    result = F.col(temp_name)
    join_condition = F.col("doc_id").eqNullSafe(result["doc_id"]) & (
        F.xxhash64("text") == result["text_hash"]
    )
    if rare:
        joined = docs.join(
            materialize_lookup_table(result_structs), join_condition, "left"
        )
    else:
        joined = join_aggregate(docs, result_structs, join_condition, "left")
    return joined.withColumns(dict(build_columns(result))).drop(temp_name)


def filter_documents(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the documents whose ``operator`` output satisfies ``condition``, with only their original columns."""
    annotated = operator(docs.select("doc_id", "text", F.struct("*").alias("document")))
    return annotated.filter(condition).select("document.*")
