"""Bag-of-subwords toxicity scoring (based on Joulin et al., "Bag of Tricks for Efficient Text Classification").

Each word is represented by its character n-grams, including boundary markers. The n-grams are hashed into an
embedding table, mean-pooled per text and classified by a linear softmax layer. The embeddings and the layer are
trained jointly. An unseen misspelling still shares most of its embeddings with the intended word.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import arrays
from orderloom.llm.documents import text_or_empty
from orderloom.llm.kernels import iter_blocks, make_kernel_udf
from orderloom.llm.training import Adam, bounded_sample, cross_entropy_gradient, softmax
from orderloom.sources.scratch import materialize

_BLOCK_BYTES = 2**21


@dataclass(frozen=True)
class SubwordClassifierSettings:
    """Hyperparameters. Training uses at most ``max_documents`` untruncated texts and ``max_bytes`` in total.

    ``sparsity`` shrinks the embeddings of uninformative n-grams to zero so they cannot outweigh a few toxic words.
    """

    ngram_sizes: tuple[int, ...] = (3, 4, 5, 6)
    buckets: int = 2**20
    dimensions: int = 4
    max_documents: int = 4000
    max_bytes: int = 12 * 2**20
    steps: int = 80
    learning_rate: float = 1.5
    sparsity: float = 0.003


def _word_ngrams(
    words: pa.Array, settings: SubwordClassifierSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all n-grams in word order, and the n-gram count per word."""
    code_points, offsets = arrays.code_points(
        pc.binary_join_element_wise("<", words, ">", "")
    )
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(code_points)
    )
    hashes = np.zeros(len(code_points), np.uint64)
    hashes_by_size = {}
    for size in range(1, max(settings.ngram_sizes) + 1):
        hashes_by_size[size] = hashes = arrays.mix64(
            hashes + np.roll(code_points, 1 - size)
        )
    in_bounds = remaining_chars[:, None] >= np.array(settings.ngram_sizes)
    buckets = np.stack([hashes_by_size[size] for size in settings.ngram_sizes], axis=1)[
        in_bounds
    ] % np.uint64(settings.buckets)
    return buckets.astype(np.int32), arrays.row_sums(in_bounds.sum(axis=1), offsets)


class SubwordBags:
    """N-gram bags stored as text-to-word and word-to-n-gram mappings, so each distinct word is hashed only once."""

    def __init__(self, texts: pa.Array, settings: SubwordClassifierSettings) -> None:
        words, self._text_offsets = arrays.split_words(pc.utf8_lower(texts))
        encoded_words = pc.ascii_trim(words, punctuation).dictionary_encode()
        self._words = encoded_words.indices.to_numpy()
        ngram_blocks = [
            _word_ngrams(block, settings)
            for block in iter_blocks(encoded_words.dictionary, 2**16)
        ]
        self.buckets, self._word_sizes = map(np.concatenate, zip(*ngram_blocks))
        self._sizes = np.maximum(
            arrays.row_sums(self._word_sizes[self._words], self._text_offsets), 1
        )

    def mean(self, per_bucket: np.ndarray) -> np.ndarray:
        """Average the per-bucket values over each text's n-grams. Texts without n-grams get 0."""
        per_word = arrays.row_sums(
            per_bucket[self.buckets], arrays.lengths_to_offsets(self._word_sizes)
        )
        return arrays.row_sums(per_word[self._words], self._text_offsets) / self._sizes

    def mean_gradient(self, per_text: np.ndarray) -> np.ndarray:
        """Apply the transpose of :meth:`mean`, distributing each text's value across its buckets."""
        per_word = np.bincount(
            self._words, np.repeat(per_text / self._sizes, np.diff(self._text_offsets))
        )
        return np.bincount(self.buckets, np.repeat(per_word, self._word_sizes))


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary classifier with one embedding per hash bucket and a softmax layer over labels 0 and 1."""

    settings: SubwordClassifierSettings
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def logits(self, bags: SubwordBags) -> np.ndarray:
        """Compute logits. The layer is linear, so it is applied before pooling; only the logit difference matters."""
        logit_diffs = bags.mean(
            self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        )
        return np.outer(logit_diffs, [0, 1]) + self.biases

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        return pa.array(softmax(self.logits(SubwordBags(texts, self.settings)))[:, 1])


def fit_classifier(
    texts: pa.Array,
    labels: np.ndarray,
    settings: SubwordClassifierSettings = SubwordClassifierSettings(),
) -> SubwordClassifier:
    """Fit a classifier by minimizing class-balanced cross-entropy while regularizing the embeddings towards zero.

    Frequent n-grams have noisier gradients, so the penalty scales with the square root of n-gram frequency.
    """
    bags = SubwordBags(texts, settings)
    is_seen = np.bincount(bags.buckets, minlength=settings.buckets) > 0
    bags.buckets = (np.cumsum(is_seen) - 1)[bags.buckets]
    sample_weights = 1 / (2 * np.bincount(labels)[labels])
    penalties = settings.sparsity * np.sqrt(bags.mean_gradient(sample_weights**2))

    seen_embeddings = np.zeros((is_seen.sum(), settings.dimensions), np.float32)
    biases = np.zeros(2)
    weights = (
        np.random.default_rng(0)
        .standard_normal((settings.dimensions, 2))
        .astype(np.float32)
    )
    model = SubwordClassifier(settings, seen_embeddings, weights, biases)
    optimizer = Adam([seen_embeddings, weights, biases], epsilon=1e-12)
    for step in range(settings.steps if len(labels) else 0):
        logit_grads = (
            cross_entropy_gradient(model.logits(bags), labels) * sample_weights[:, None]
        )
        bucket_grads = np.outer(bags.mean_gradient(logit_grads[:, 1]), [-1, 1]).astype(
            np.float32
        )
        shrinkage = (
            penalties
            * np.linalg.norm(np.diff(weights))
            / np.sqrt(np.einsum("ij,ij->i", seen_embeddings, seen_embeddings) + 1)
        )
        embedding_grads = (
            bucket_grads @ weights.T
            + seen_embeddings * shrinkage.astype(np.float32)[:, None]
        )
        learning_rate = settings.learning_rate * min(1, 3 * (1 - step / settings.steps))
        optimizer.step(
            [
                embedding_grads,
                seen_embeddings.T @ bucket_grads,
                logit_grads.sum(axis=0),
            ],
            learning_rate,
        )

    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    embeddings[is_seen] = seen_embeddings
    return SubwordClassifier(settings, embeddings, weights, biases)


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: SubwordClassifierSettings = SubwordClassifierSettings(),
) -> SubwordClassifier:
    """Train on documents whose ``toxic`` value in ``labels`` is 0 or 1, sampling both classes equally where possible.

    Rows with a null id, text or label are skipped, and duplicates count once. The id is used only for sampling, and
    training is deterministic. If there are no usable rows, the model scores every text 0.5.
    """
    labelled = labels.select(
        F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("label")
    )
    sampled_labels = bounded_sample(
        labelled.filter(F.col("label").isin(0, 1)), settings.max_documents
    )
    texts = docs.filter(F.col("text").isNotNull()).select(
        F.col("doc_id").alias("id"), text_or_empty().alias("text")
    )
    sample = bounded_sample(
        materialize(
            texts.join(
                F.broadcast(docs.sparkSession.createDataFrame(sampled_labels)), "id"
            )
        ),
        settings.max_documents,
        cost=F.octet_length("text") * (settings.max_documents / settings.max_bytes),
    )
    return fit_classifier(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), settings
    )


def score_toxicity(docs: DataFrame, classifier: SubwordClassifier) -> DataFrame:
    """Add ``toxicity``, the probability (0 to 1) that the full text is toxic, assuming equal class priors.

    Words are lowercased and stripped of leading and trailing ASCII punctuation. Text that is null or has no words is
    scored from the softmax biases alone. Rows are scored independently without a shuffle, so null ids, duplicate rows
    and empty tables need no special handling.
    """
    toxicity_udf = make_kernel_udf(
        docs.sparkSession, classifier, "double", _BLOCK_BYTES
    )
    return docs.withColumn("toxicity", toxicity_udf(text_or_empty()))
