"""Language identification using a small byte-level convolutional network (based on Kim, 2014).

Filters of several widths are convolved over a fixed-length window of UTF-8 bytes, followed by max pooling, a linear
layer and a softmax. Each text is split into consecutive windows, and their probabilities are averaged. Byte-level
input needs neither a tokenizer nor an alphabet, so the model can learn any script.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import arrays
from orderloom.llm.documents import filter_documents, text_or_empty
from orderloom.llm.kernels import make_kernel_udf
from orderloom.llm.training import Adam, bounded_sample, cross_entropy_gradient, softmax

UNDETERMINED = "und"

# This byte never occurs in UTF-8.
_PADDING = 0xFF
_IS_LETTER_BYTE = np.array(
    [bytes([byte]).isalpha() or 0x80 <= byte < _PADDING for byte in range(256)]
)

# Small enough for a batch's activations to fit in the CPU cache.
_BATCH_WINDOWS = 64


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Training samples ``windows_per_document`` windows from each of at most ``max_documents`` documents.
    """

    window: int = 96
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 8
    max_documents: int = 8000
    windows_per_document: int = 4
    steps: int = 500
    learning_rate: float = 0.03


def _convolve(bank: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Convolve one-hot bytes using one row lookup per filter tap. The result has shape (position, window, filter)."""
    num_positions = len(windows) - len(bank) + 1
    activations = bank[0].take(windows[:num_positions], axis=0)
    for tap in range(1, len(bank)):
        activations += bank[tap].take(windows[tap : tap + num_positions], axis=0)
    return activations


def _split_into_windows(
    texts: pa.Array, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one padded, ASCII-lowercased window per row, and each text's row offset."""
    data, offsets = arrays.utf8_bytes(texts)
    counts = -(-np.diff(offsets) // window_size)
    lowered = np.frombuffer(data.tobytes().lower(), np.uint8)
    return arrays.pad_rows(lowered, offsets, counts * window_size, _PADDING).reshape(
        -1, window_size
    ), arrays.lengths_to_offsets(counts)


@dataclass(frozen=True)
class LanguageNetwork:
    """A CNN with one filter bank per width, shaped (tap, byte, filter), and a linear layer over the pooled features."""

    languages: list[str]
    window: int
    banks: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Predict each text's most likely ``language`` and its ``score``, weighting windows by letter byte count."""
        if not self.languages:
            return arrays.as_structs(
                language=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
            )
        windows, offsets = _split_into_windows(texts, self.window)
        features = np.empty((len(windows), len(self.weights)), np.float32)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = windows[start : start + _BATCH_WINDOWS].T.astype(np.intp, order="C")
            features[start : start + _BATCH_WINDOWS] = np.hstack(
                [_convolve(b, batch).max(axis=0) for b in self.banks]
            )
        probabilities = softmax(
            np.maximum(features, 0).astype(float) @ self.weights + self.biases
        )
        votes = arrays.row_sums(
            probabilities * _IS_LETTER_BYTE[windows].sum(axis=1, keepdims=True), offsets
        )

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(has_letter, votes.argmax(axis=1), len(self.languages))
        scores = np.divide(
            votes.max(axis=1),
            votes.sum(axis=1),
            out=np.zeros(len(texts)),
            where=has_letter,
        )
        return arrays.as_structs(
            language=pa.array([*self.languages, UNDETERMINED]).take(predictions),
            score=scores,
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss with respect to the filter banks, weights and biases."""
        feature_maps = [_convolve(bank, windows.T) for bank in self.banks]
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = cross_entropy_gradient(
            features @ self.weights + self.biases, labels
        ) / len(labels)
        feature_grads = np.hsplit(
            logit_grads @ self.weights.T * (features > 0), len(self.banks)
        )

        bank_grads = [np.zeros_like(bank) for bank in self.banks]
        for bank_grad, feature_map, feature_grad in zip(
            bank_grads, feature_maps, feature_grads
        ):
            max_pos = feature_map.argmax(axis=0)
            for tap, grad in enumerate(bank_grad):
                np.add.at(
                    grad,
                    (
                        np.take_along_axis(windows, max_pos + tap, 1),
                        np.arange(grad.shape[1]),
                    ),
                    feature_grad,
                )
        return [*bank_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]


def _sample_windows(settings: NetworkSettings) -> Column:
    """Sample windows at pseudorandom offsets. Some extend past the end of the text, like the last one at inference."""
    text_bytes = F.col("text").cast("binary")
    hashes = [F.xxhash64("id", F.lit(i)) for i in range(settings.windows_per_document)]
    starts = [
        F.pmod(hash_value, F.length(text_bytes)).cast("int") + 1
        for hash_value in hashes
    ]
    return F.array(
        *[F.substring(text_bytes, start, settings.window) for start in starts]
    )


def train_language_network(
    labelled: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> LanguageNetwork:
    """Train a network on a language-balanced sample of a table with ``doc_id``, ``text`` and ``lang``.

    Rows with a null in any of these columns or with no letters are skipped. The id is only used for sampling, and
    training is deterministic. If there are no usable rows, the network has an empty language list.
    """
    examples = labelled.select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("label")
    )
    sampled_windows = F.when(F.col("text").rlike(r"\p{L}"), _sample_windows(settings))
    sample = bounded_sample(
        examples, settings.max_documents, ["label", sampled_windows.alias("pieces")]
    ).drop_null()
    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    windows, _ = _split_into_windows(
        sample["pieces"].combine_chunks().flatten(), settings.window
    )
    labels = np.repeat(labels, settings.windows_per_document)

    rng = np.random.default_rng(0)
    shapes = [(width, 256, settings.filters_per_width) for width in settings.widths]
    shapes += [
        (len(settings.widths) * settings.filters_per_width, len(languages)),
        len(languages),
    ]
    *banks, weights, biases = parameters = [
        0.1 * rng.standard_normal(shape, np.float32) for shape in shapes
    ]
    network = LanguageNetwork(
        languages.tolist(), settings.window, banks, weights, biases
    )
    optimizer = Adam(parameters)
    for step in range(settings.steps if len(languages) > 1 else 0):
        batch_indices = rng.integers(len(labels), size=2 * _BATCH_WINDOWS)
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        optimizer.step(
            network.gradients(windows[batch_indices], labels[batch_indices]),
            learning_rate,
        )
    return network


def identify_language(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``lang_score``, based only on the full text.

    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if the network has no
    languages. Ties are broken by language sort order. Rows are scored independently without a shuffle, so null ids,
    duplicate rows and empty tables need no special handling.
    """
    predict_udf = make_kernel_udf(
        docs.sparkSession, network, "language string, score double"
    )
    scored_docs = docs.withColumn("lang_pred", predict_udf(text_or_empty()))
    prediction = F.col("lang_pred")
    return scored_docs.withColumns(
        {"lang_pred": prediction["language"], "lang_score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    network: LanguageNetwork,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the documents predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Documents are returned unchanged. ``languages`` defaults to all languages the network was trained on.
    """
    is_allowed = F.col("lang_pred").isin(
        network.languages if languages is None else languages
    )
    return filter_documents(
        docs,
        lambda df: identify_language(df, network),
        is_allowed & (F.col("lang_score") >= min_score),
    )
