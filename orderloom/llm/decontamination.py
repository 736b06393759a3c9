"""Detect benchmark contamination in training documents using size-partitioned MinHash containment search.

A short item inside a long document has high containment but very low Jaccard similarity, so no single signature
length suits all pairs. As in Zhu et al., "LSH Ensemble" (2016), sets are partitioned by size, and each partition's
search parameters are derived from its bounds and the containment threshold. A signature is a bottom-k MinHash: the k
smallest hashes of a set's shingles.

- An item's signature is longer than the number of shingles a match may be missing, so it always contains the
  smallest hash that the item shares with a matching document.
- For a document with at most u shingles, o of them shared, the probability that this hash is not among its k smallest
  is at most (1 - k/u)^o. Each pair of partitions is searched to a depth k that makes this probability small enough.

Candidate pairs with overlapping signatures are then verified against the shingle text. Items shorter than one shingle
need no signature and are matched exactly against the document's word n-grams of the same length. Only built-in Spark
functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import (
    DOCUMENT_KEY,
    bind,
    document_key,
    filter_documents,
    text_or_empty,
    join_document_results,
)
from orderloom.operators.rows import union_all
from orderloom.sources.scratch import materialize_lookup_table

_WORD = r"[\p{L}\p{M}\p{N}]+"
_PARTITION_RATIO = 1.2


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD), 0)


@dataclass(frozen=True)
class ContainmentSearch:
    """Match criteria and the allowed false negative probability for a match at exactly ``min_containment``."""

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_containment <= 1
            or not 0 <= self.miss_chance < 1
        ):
            raise ValueError(
                f"Expected a positive width, a containment in (0, 1] and a chance in [0, 1): {self}"
            )

    def shingles(self, encode: Callable[[Column], Column]) -> Column:
        """Return the text's distinct shingles, applying ``encode`` to each shingle's array of words."""

        def build_shingles(words: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
            )
            shingles = F.transform(
                starts, lambda start: encode(F.slice(words, start, self.shingle_words))
            )
            return F.when(F.size(words) > 0, F.array_distinct(shingles)).otherwise(
                F.array()
            )

        return bind(_words(), build_shingles)

    def spelled_out(self) -> Column:
        """Return the text's distinct shingles as strings of space-separated words."""
        return self.shingles(lambda words: F.array_join(words, " "))

    def sorted_hashes(self) -> Column:
        """Return the shingle hashes in ascending order, so that any bottom-k signature is a prefix."""
        return F.sort_array(self.shingles(F.xxhash64))

    def item_signature_length(self, size: Column) -> Column:
        """Return one more than the number of shingles a match of the partition's largest item may be missing."""
        _, max_size = _partition_bounds(size)
        return (max_size - F.floor(max_size * self.min_containment) + 1).cast("int")

    def searched_share(self, size: Column) -> Column:
        """Return the fraction k/u of a document partition's upper bound to search for this item size's partition."""
        min_size, _ = _partition_bounds(size)
        min_overlap = F.greatest(min_size * self.min_containment, F.lit(1))
        return 1 - F.pow(F.lit(self.miss_chance), 1 / min_overlap)


def _partition_bounds(size: Column) -> tuple[Column, Column]:
    """Return the lower and upper size bounds of a set's partition. Partition widths grow geometrically."""
    partition = F.floor(F.log(_PARTITION_RATIO, F.greatest(size, F.lit(1))))
    return F.floor(F.pow(F.lit(_PARTITION_RATIO), partition)), F.ceil(
        F.pow(F.lit(_PARTITION_RATIO), partition + 1)
    )


def _find_candidates(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch
) -> DataFrame:
    """Return documents whose signature overlaps an item's, with the matching item keys as ``candidates``."""
    size = F.size("hashes")
    item_index = materialize_lookup_table(
        items.select("item_key", search.sorted_hashes().alias("hashes")).select(
            "item_key",
            search.searched_share(size).alias("share"),
            F.explode(F.slice("hashes", 1, search.item_signature_length(size))).alias(
                "minimum"
            ),
        )
    )
    max_search_fraction = item_index.agg(F.max("share")).first()[0] or 0.0
    signature = F.slice(
        "hashes", 1, F.ceil(F.col("upper_size") * max_search_fraction).cast("int")
    )
    # Make the size non-nullable, or Spark would push a null check down to the scan and shingle every text twice.
    upper_size = F.coalesce(_partition_bounds(size)[1], F.lit(0))
    doc_minhashes = (
        docs.select(*document_key(), search.sorted_hashes().alias("hashes"))
        .withColumn("upper_size", upper_size)
        .select(
            *DOCUMENT_KEY,
            "upper_size",
            F.posexplode(signature).alias("depth", "minimum"),
        )
    )
    matches = doc_minhashes.join(item_index, "minimum").filter(
        F.col("depth") < F.col("upper_size") * F.col("share")
    )
    return matches.groupBy(DOCUMENT_KEY).agg(
        F.collect_set("item_key").alias("candidates")
    )


def _match_long_items(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch
) -> DataFrame:
    """Return matches for items that are at least one shingle long."""
    shingle_strings = search.spelled_out()
    item_shingles = items.select(
        "item_key", "item_id", shingle_strings.alias("shingles")
    ).select(
        "item_key",
        "item_id",
        F.size("shingles").alias("item_size"),
        F.posexplode("shingles").alias("nth", "shingle"),
    )
    candidate_docs = join_document_results(
        docs.select("doc_id", "text"),
        _find_candidates(docs, items, search),
        lambda result: {"candidates": result["candidates"]},
        rare=True,
    ).filter(F.col("candidates").isNotNull())
    return (
        candidate_docs.select(*document_key(), "candidates", "text")
        .select(
            *DOCUMENT_KEY, "candidates", F.explode(shingle_strings).alias("shingle")
        )
        .join(materialize_lookup_table(item_shingles), "shingle")
        .filter(F.array_contains("candidates", F.col("item_key")))
        .groupBy(*DOCUMENT_KEY, "item_key", "item_id", "item_size")
        .agg(F.count_distinct("nth").alias("shared"))
        .select(
            *DOCUMENT_KEY,
            "item_id",
            (F.col("shared") / F.col("item_size")).alias("containment"),
        )
        .filter(F.col("containment") >= search.min_containment)
    )


def _match_short_items(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch, lengths: list[int]
) -> DataFrame:
    """Return exact phrase matches for items shorter than one shingle. ``lengths`` lists their word counts."""
    phrases = materialize_lookup_table(
        items.select("item_key", "item_id", F.array_join(_words(), " ").alias("phrase"))
    )
    ngrams = F.concat(
        *[replace(search, shingle_words=length).spelled_out() for length in lengths]
    )
    return (
        docs.select(*document_key(), "text")
        .select(*DOCUMENT_KEY, F.explode(ngrams).alias("phrase"))
        .join(phrases, "phrase")
        .distinct()
        .select(*DOCUMENT_KEY, "item_id", F.lit(1.0).alias("containment"))
    )


def find_contained_items(
    docs: DataFrame, benchmark: DataFrame, search: ContainmentSearch
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``item_id`` and the exact ``containment`` for each document-item match."""
    items = benchmark.select(
        "item_id", "text", F.xxhash64("item_id", "text").alias("item_key")
    ).distinct()
    word_count = F.size(_words())
    is_short = word_count.between(1, search.shingle_words - 1)
    matches = [_match_long_items(docs, items.filter(~is_short), search)]
    if lengths := benchmark.filter(is_short).agg(F.collect_set(word_count)).first()[0]:
        matches.append(
            _match_short_items(docs, items.filter(is_short), search, lengths)
        )
    return union_all(matches)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and their maximum ``containment`` (0 if none match).

    ``benchmark`` must have ``item_id`` and ``text``. Words are lowercased sequences of letters and digits, so matching
    ignores case, spacing and punctuation. Containment is the fraction of an item's distinct shingles found anywhere in
    a document, regardless of its length. An item shorter than one shingle matches with a containment of 1 wherever its
    words appear consecutively, so an item that is a single common word flags every document containing that word.

    Every row is returned and evaluated on its text only, even if its id is null or duplicated. Texts that are null or
    have no words never match. Duplicate items count once, and an item with a null id flags documents but is omitted
    from ``item_ids``. An empty benchmark flags no documents.
    """
    matches_by_doc = (
        find_contained_items(docs, benchmark, search)
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "item_ids": F.coalesce(result["item_ids"], F.array()),
            "containment": F.coalesce(result["containment"], F.lit(0.0)),
        }

    return join_document_results(docs, matches_by_doc, build_columns, rare=True)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop the documents flagged by :func:`flag_contaminated` and return the rest unchanged."""
    return filter_documents(
        docs,
        lambda df: flag_contaminated(df, benchmark, search),
        ~F.col("contaminated"),
    )
