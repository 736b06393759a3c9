"""Queries that run each operator on a snapshot folder with its standard settings.

Alongside the shop tables, a snapshot contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
Large output values are reported as digests so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import bpe
from orderloom.llm.decontamination import flag_contaminated
from orderloom.llm.documents import text_or_empty
from orderloom.llm.language_id import identify_language, train_language_network
from orderloom.llm.line_dedup import dedup_lines
from orderloom.llm.near_dedup import SimilarityConfig, group_near_duplicates
from orderloom.llm.pivot_index import build_index, quantize
from orderloom.llm.substring_dedup import dedup_substrings
from orderloom.llm.token_counts import count_tokens
from orderloom.llm.toxicity import score_toxicity, train_toxicity_classifier
from orderloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from orderloom.llm.vocabulary import load_vocabulary
from orderloom.sources.tables import literal_table

CONTEXT_TOKENS = 1024

# Each rule is (host, path, verdict).
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long passages that also occur in a document with a smaller id, and report shared and removed bytes."""
    deduplicated = dedup_substrings(_table(spark, folder, "documents"))
    shares_passage = (F.col("shared_bytes") > 0).alias("shares_passage")
    return deduplicated.select(
        "doc_id",
        shares_passage,
        "shared_bytes",
        "removed_bytes",
        "removed_spans",
        "text",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``URL_RULES`` and return the verdict for each page."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize embeddings to steps of 1/256 and, for every 50th, return the top five others by inner product."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return build_index(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5, skip_own_id=True
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``CONTEXT_TOKENS``."""
    counts_df = count_tokens(_table(spark, folder, "documents"), load_vocabulary())
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's line count, number of boilerplate lines dropped and a digest of the remaining text."""
    deduplicated = dedup_lines(_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group at an 85% similarity threshold, and whether it is kept."""
    return group_near_duplicates(
        _table(spark, folder, "documents"), SimilarityConfig(min_percent=85)
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids (32-bit little-endian) and decoded text."""
    return bpe.encode_and_decode(
        _table(spark, folder, "documents"), load_vocabulary(), packed=True
    ).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = _table(spark, folder, "documents")
    held_out = _in_fold(2, folds=4)
    return identify_language(
        docs, train_language_network(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. Labels for the 20% marked ``held_out`` are excluded from training."""
    docs = _table(spark, folder, "documents")
    held_out = _in_fold(0, folds=5)
    classifier = train_toxicity_classifier(
        docs, _table(spark, folder, "labels").filter(~held_out)
    )
    score = F.col("toxicity")
    return score_toxicity(docs, classifier).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    flagged = flag_contaminated(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "containment", "item_ids")
