"""Deduplicate boilerplate lines across documents, such as menus, cookie notices and licence headers.

Only line hashes and positions are aggregated and joined. The texts are shuffled once, to join the positions to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import (
    DOCUMENT_KEY,
    bind,
    document_key,
    lower_ascii,
    text_or_empty,
    join_document_results,
)
from orderloom.llm.hot_keys import skew_aware_join
from orderloom.sources.scratch import materialize

_WHITESPACE = " \t\n\v\f\r"

# Two halves of a 128-bit hash, since a 64-bit hash would have collisions among the lines of a large corpus.
_LINE_HASH = ["hash_high", "hash_low"]


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(*document_key(), "text").select(
        *DOCUMENT_KEY, F.posexplode(_split_lines()).alias("position", "line")
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(_WHITESPACE))).filter(
        F.length("line") >= min_chars
    )
    return stripped.withColumn("line", lower_ascii(F.col("line"))).select(
        *DOCUMENT_KEY,
        "position",
        *[
            F.xxhash64(F.lit(seed), "line").alias(name)
            for seed, name in enumerate(_LINE_HASH)
        ],
    )


def common_line_positions(
    docs: DataFrame, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Return one row per document that has lines to drop, with their zero-based ``positions``."""
    line_hashes = materialize(_hash_lines(docs, min_chars))
    common_lines = (
        line_hashes.groupBy(_LINE_HASH)
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            F.max("doc_id").alias("keeper"),
            F.count("*").alias("occurrences"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    dropped = skew_aware_join(line_hashes, common_lines, _LINE_HASH).filter(
        ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    )
    return dropped.groupBy(DOCUMENT_KEY).agg(
        F.collect_set("position").alias("positions")
    )


def _remove_lines(lines: Column, positions: Column) -> Column:
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), positions
    )
    return F.array_join(
        F.transform(remaining_positions, lambda position: lines[position]), "\n"
    )


def dedup_lines(
    docs: DataFrame, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A to Z. A line of at
    least ``min_chars`` characters that occurs in at least ``min_documents`` documents is kept only in the document
    with the largest id, which retains all of its occurrences.

    Every row is returned. Null or empty text counts as one empty line and is unchanged; a text with all lines removed
    becomes empty. Rows that share an id count as one document. Rows with a null id do not count towards
    ``min_documents``, but their common lines are still removed. Runtime is linear in the text length.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        positions = result["positions"]
        deduplicated_text = bind(
            _split_lines(), lambda lines: _remove_lines(lines, positions)
        )
        return {
            "text": F.when(positions.isNull(), F.col("text")).otherwise(
                deduplicated_text
            ),
            "n_lines": F.size(_split_lines()).cast("long"),
            "n_dropped": F.coalesce(F.array_size(positions), F.lit(0)).cast("long"),
        }

    return join_document_results(
        docs, common_line_positions(docs, min_documents, min_chars), build_columns
    )
