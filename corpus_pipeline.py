"""Turn raw documents into training tokens: filter by language, deduplicate, decontaminate and encode.

Each stage reads the previous stage's output. That output is stored as Parquet in the session's shared checkpoint
directory until the next stage is materialized, so losing an executor only requires rerunning its active tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import bpe
from orderloom.llm.decontamination import decontaminate
from orderloom.llm.documents import text_or_empty
from orderloom.llm.language_id import filter_by_language, train_language_network
from orderloom.llm.line_dedup import dedup_lines
from orderloom.llm.near_dedup import drop_near_duplicates
from orderloom.llm.vocabulary import load_vocabulary
from orderloom.sources.scratch import replace_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the documents' ``lang`` labels and keep those it assigns mostly to one language.

    Null texts and texts without letters are dropped. Filtering uses the prediction, not the document's own label,
    which may be null. If no document is labeled, there are no known languages and all documents are dropped.
    """
    return filter_by_language(docs, train_language_network(docs))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars`` for the texts that changed.

    Documents reduced to whitespace by this step are dropped. All other rows are kept, including null or empty texts.
    """
    deduped = dedup_lines(
        docs.select("doc_id", "text", F.struct("*").alias("document"))
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    should_keep = (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    return (
        deduped.filter(should_keep)
        .select(document.alias("document"))
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity). Texts without words are always kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``. Texts without words are kept."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, ``n_tokens`` and a round-trip decoding check. Null text is treated as empty."""
    return bpe.encode_and_decode(docs, load_vocabulary()).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty()).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_common_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Identical rows are kept or dropped together, extra columns reach the last stage, and empty input yields no rows.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs
