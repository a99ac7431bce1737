"""Predict a quality label from the text alone, with word vectors learned by random indexing.

Every token has a fixed sparse random index vector, and its word vector is the sum of the index vectors
of its neighbours over the whole corpus (Kanerva, Kristoferson and Holst, 2000). A document's features are the
mean, standard deviation and autocorrelation of its word vectors. A two-layer network maps them to a logit,
which is calibrated by temperature scaling on held-out labels (Guo et al., 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import (
    to_list_array,
    flatten_list_array,
    pack_rows,
    padded,
    mix64,
    split_batches,
    unpack,
)
from ordermart.llm.documents import select_id_and_text
from ordermart.llm.perceptron import Adam, Perceptron
from ordermart.llm.words import LETTER_OR_DIGIT, NOT_SPACE, TokenizedTexts, split_words
from ordermart.sources.scratch import materialize, working_tables

_VECTOR_BLOCKS = 256
_TOKENS_PER_BATCH = 2048
_CALIBRATE_ONE_IN = 5
_LAGS = (1, 2, 3)

# Ensures that a text of one repeated word, which has zero variance, gets an autocorrelation of 1.
_VARIANCE_EPSILON = 1e-3


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters for the quality classifier.

    Tokens are hashed to `buckets` word vectors, so the model's size does not depend on the corpus.
    The network is trained on at most `max_training_rows` labelled documents, sampled by a hash of the id.
    """

    buckets: int = 2**15
    dimensions: int = 64
    nonzeros: int = 2
    window: int = 2
    hidden_units: int = 64
    max_training_rows: int = 50_000
    steps: int = 4000
    batch_rows: int = 128
    learning_rate: float = 0.003
    weight_decay: float = 0.001
    seed: int = 0


class QualityModel(NamedTuple):
    """A network over standardized document features, with its calibration temperature."""

    mean: np.ndarray
    scale: np.ndarray
    network: Perceptron
    temperature: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, settings: ClassifierSettings
    ) -> "QualityModel":
        """Train the model, holding out every fifth row for calibration.

        If the training split has only one class, the model predicts the smoothed class frequency.
        """
        rng = np.random.default_rng(settings.seed)
        smoothed_counts = np.bincount(labels, minlength=2) + 1
        network = Perceptron.untrained(
            features.shape[1], settings.hidden_units, smoothed_counts, rng
        )
        is_holdout = np.arange(len(labels)) % _CALIBRATE_ONE_IN == _CALIBRATE_ONE_IN - 1
        train_features = features[~is_holdout]
        train_labels = labels[~is_holdout]
        if len(np.unique(train_labels)) < 2:
            return cls(np.float32(0), np.float32(1), network, 1.0)

        model = cls(
            train_features.mean(axis=0), train_features.std(axis=0) + 1e-4, network, 1.0
        )
        inputs = (train_features - model.mean) / model.scale
        optimizer = Adam(network)
        for step in range(settings.steps):
            batch = rng.integers(len(train_labels), size=settings.batch_rows)
            gradients, _ = network.gradients(inputs[batch].T, train_labels[batch])
            regularized_grads = [
                grad + settings.weight_decay * param
                for grad, param in zip(gradients, network)
            ]
            optimizer.step(
                regularized_grads, settings.learning_rate * (1 - step / settings.steps)
            )
        return model._replace(
            temperature=fit_temperature(
                model.logits(features[is_holdout]), labels[is_holdout]
            )
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds of label 1, given one row of features per document."""
        _, logits = self.network.forward(
            ((features - self.mean) / self.scale).T.astype(np.float64)
        )
        return (logits[1] - logits[0]) / self.temperature


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Return `doc_id` and `score`, the probability of label 1, for every row. `labels` has `doc_id` and `label`.

    Labels other than 0 and 1, and those without a matching document, are ignored. An id with both labels is
    treated as 0, and an id with multiple texts trains on one of them. Without any labels, every score is 0.5.
    A null or empty text has all-zero features and is scored like any other.
    """
    texts = select_id_and_text(documents)
    with working_tables(documents.sparkSession, "quality-classifier") as store:
        features = store(pool_documents(texts, word_vectors(texts, settings)))
        model = QualityModel.fit(
            *_training_sample(features, labels, settings), settings
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                logits = model.logits(
                    _unpack_feature_matrix(batch["features"], settings)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": np.exp(-np.logaddexp(0, -logits)),
                    }
                )

        return materialize(
            features.mapInArrow(score_partition, "doc_id long, score double"),
            "quality-scores",
        )


def word_vectors(texts: DataFrame, settings: ClassifierSettings) -> np.ndarray:
    """Compute one unit vector per bucket from all texts. Each task builds partial sums, which Spark then merges."""
    table_size = settings.buckets * settings.dimensions
    block_offsets = np.linspace(0, table_size, _VECTOR_BLOCKS + 1).astype(np.int64)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(table_size, np.int64)
        for batch in split_batches(batches):
            _accumulate_context_vectors(table, _tokens(batch["text"]), settings)
        if table.any():
            yield pa.record_batch(
                {
                    "start": block_offsets[:-1],
                    "sums": to_list_array(table, block_offsets),
                }
            )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + flatten_list_array(batch["sums"])[0].to_numpy().reshape(
                len(batch), -1
            ).sum(axis=0)
        yield pa.record_batch(
            {
                "start": batch["start"][:1],
                "sums": to_list_array(total, np.array([0, len(total)])),
            }
        )

    schema = "start long, sums array<long>"
    totals = (
        texts.select("text")
        .mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(merge_sums, schema)
        .toArrow()
    )
    table = (
        flatten_list_array(totals.sort_by("start")["sums"])[0].to_numpy()
        if len(totals)
        else np.zeros(table_size)
    )
    vectors = table.reshape(settings.buckets, settings.dimensions).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_documents(texts: DataFrame, vectors: np.ndarray) -> DataFrame:
    """Return `doc_id` and `features` (packed floats) for each document.

    The features are the mean and standard deviation of the token vectors, followed by their autocorrelation
    at lags of one, two and three tokens. Only the autocorrelation captures consecutive repeated words.
    """

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = _pool_vectors(_tokens(batch["text"]), vectors)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "features": pack_rows(features)}
            )

    return texts.mapInArrow(pool_partition, "doc_id long, features binary")


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes log-loss. Labels are smoothed so perfect separation cannot drive it to 0."""
    if not len(labels):
        return 1.0
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )

    def log_loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return float(min(np.geomspace(0.1, 10, 201), key=log_loss))


def _tokens(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts, keeping runs of punctuation as tokens because they are a strong quality signal."""
    return split_words(texts, LETTER_OR_DIGIT, NOT_SPACE)


def _accumulate_context_vectors(
    table: np.ndarray, tokens: TokenizedTexts, settings: ClassifierSettings
) -> None:
    hashes = tokens.hashes()
    padded_ids, _ = padded(tokens.ids + 1, tokens.bounds, settings.window)

    def gather(vocab_values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], vocab_values.astype(np.int64)])[padded_ids]

    row_offsets = gather(hashes % np.uint64(settings.buckets)) * settings.dimensions
    is_token = padded_ids > 0
    for _ in range(settings.nonzeros):
        hashes = mix64(hashes)
        columns = gather(hashes % np.uint64(settings.dimensions))
        signs = gather(np.where(hashes >> np.uint64(63), 1, -1))
        for distance in range(1, settings.window + 1):
            left = slice(None, -distance)
            right = slice(distance, None)
            for token, neighbour in ((left, right), (right, left)):
                np.add.at(
                    table,
                    row_offsets[token] + columns[neighbour],
                    signs[neighbour] * is_token[token],
                )


def _pool_vectors(tokens: TokenizedTexts, vectors: np.ndarray) -> np.ndarray:
    bucket_ids = (tokens.hashes() % np.uint64(len(vectors))).astype(np.intp)[tokens.ids]
    moment_sums = np.zeros((2, len(tokens.bounds) - 1, vectors.shape[1]))
    lag_products = np.zeros((len(tokens.bounds) - 1, len(_LAGS)))
    for doc_index, doc_bucket_ids in enumerate(
        np.split(bucket_ids, tokens.bounds[1:-1])
    ):
        for start in range(0, len(doc_bucket_ids), _TOKENS_PER_BATCH):
            extended_chunk = vectors.take(
                doc_bucket_ids[start : start + _TOKENS_PER_BATCH + max(_LAGS)], axis=0
            )
            chunk = extended_chunk[:_TOKENS_PER_BATCH]
            moment_sums[0, doc_index] += np.einsum("ij->j", chunk)
            moment_sums[1, doc_index] += np.einsum("ij,ij->j", chunk, chunk)
            lagged_chunks = (
                extended_chunk[lag : lag + _TOKENS_PER_BATCH] for lag in _LAGS
            )
            lag_products[doc_index] += [
                np.einsum("ij,ij->", chunk[: len(lagged)], lagged)
                for lagged in lagged_chunks
            ]
    token_counts = np.maximum(np.diff(tokens.bounds), 1)[:, None]
    mean, mean_square = moment_sums / token_counts
    variance = np.maximum(mean_square - mean**2, 0)
    pair_counts = token_counts - np.array(_LAGS)
    dissimilarity = mean_square.sum(axis=1, keepdims=True) - lag_products / np.maximum(
        pair_counts, 1
    )
    correlation = np.where(
        pair_counts > 0,
        1 - dissimilarity / (variance.sum(axis=1, keepdims=True) + _VARIANCE_EPSILON),
        0,
    )
    return np.hstack([mean, np.sqrt(variance), correlation]).astype(np.float32)


def _training_sample(
    features: DataFrame, labels: DataFrame, settings: ClassifierSettings
) -> tuple[np.ndarray, np.ndarray]:
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("long").alias("label")
    )
    matched_labels = valid_labels.join(features.select("doc_id").distinct(), "doc_id")
    candidates = matched_labels.withColumn("draw", F.xxhash64("doc_id") / 2.0**64)
    # `draw` is uniform from -0.5 to 0.5. Pre-filter rows far above the cutoff so they never reach the single final task.
    fraction = 2 * (settings.max_training_rows + 100) / max(candidates.count(), 1)
    sampled_labels = (
        candidates.filter(F.col("draw") < fraction - 0.5)
        .orderBy("draw", "doc_id")
        .limit(settings.max_training_rows)
    )
    grouped_examples = features.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        *sampled_labels.columns
    )
    sample = (
        grouped_examples.agg(F.min("features").alias("features"))
        .orderBy("draw", "doc_id")
        .toArrow()
    )
    return (
        _unpack_feature_matrix(sample["features"], settings),
        sample["label"].to_numpy(),
    )


def _unpack_feature_matrix(
    features: pa.Array | pa.ChunkedArray, settings: ClassifierSettings
) -> np.ndarray:
    return unpack(features, np.float32)[0].reshape(
        -1, 2 * settings.dimensions + len(_LAGS)
    )
