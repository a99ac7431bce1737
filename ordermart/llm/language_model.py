"""Score documents by their masked pseudo-likelihood under a small network trained on the corpus itself.

Each token is masked in turn and predicted from its left and right context:

    P(word | context) = P(word class | context) * P(word | word class)

The network predicts the first factor. The most frequent words each get their own class, and the rest are
bucketed by suffix. The second factor comes from exact word counts over the corpus. Frequent-word counts
are shipped in the task closure and rare-word counts are joined, so no word is out of vocabulary.

Each epoch is one pass over the deduplicated texts, split into phases. Within a phase, shards train in
parallel from the same weights and their updates are averaged. Texts are sharded and ordered by content,
so the model does not depend on how the input is partitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack,
    padded,
    mix64,
    split_batches,
    sums,
    unpack,
)
from ordermart.llm.documents import select_id_and_text
from ordermart.llm.perceptron import Adam, Perceptron
from ordermart.llm.words import NOT_SPACE, split_words
from ordermart.operators.joins import lookup
from ordermart.sources.scratch import materialize, working_tables

# A word is frequent if its relative frequency is at least 1 / N, which caps the frequent vocabulary at N words.
FREQUENT_ONE_IN = 4_000_000

# Phase boundaries within an epoch, in 64ths of the texts. Early phases are short because shards still diverge.
_PHASE_BOUNDS = (0, 1, 4, 16, 64)
_FIXED_POINT_SCALE = 2**16
_TOKENS_PER_BATCH = 1024


@dataclass(frozen=True)
class ModelSettings:
    """Network architecture and training hyperparameters."""

    window: int = 2
    input_words: int = 1024
    output_words: int = 48
    endings: int = 48
    dimensions: int = 8
    hidden_units: int = 32
    epochs: int = 1
    shard_tokens: int = 500_000
    batch_tokens: int = 1024
    learning_rate: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.output_words <= self.input_words < 2**16 - self.endings:
            raise ValueError(
                "Predicted words must be among the input words, and all symbols must fit in 16 bits."
            )


class Vocabulary(NamedTuple):
    """Frequent words, sorted by hash. Symbol 0 pads text boundaries; suffix buckets and then words follow."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    class_of_symbol: np.ndarray
    class_counts: np.ndarray


class WindowNetwork(NamedTuple):
    """A perceptron over the concatenated embeddings of the symbols in a context window."""

    embeddings: np.ndarray
    layers: Perceptron
    window: int

    def weights(self) -> np.ndarray:
        """Return all weights as a flat vector."""
        return np.concatenate(
            [param.ravel() for param in (self.embeddings, *self.layers)]
        )

    def with_weights(self, weights: np.ndarray) -> "WindowNetwork":
        """Return a network with the same architecture and a copy of the given weights."""
        params = (self.embeddings, *self.layers)
        chunks = np.split(
            weights.astype(np.float32), np.cumsum([param.size for param in params[:-1]])
        )
        embeddings, *layers = (
            chunk.reshape(param.shape)
            for chunk, param in zip(chunks, params, strict=True)
        )
        return WindowNetwork(embeddings, Perceptron(*layers), self.window)

    def log_probabilities(
        self, symbols: np.ndarray, offsets: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each token's class given its context."""
        padded_symbols, positions = padded(symbols, offsets, self.window)
        log_probs = np.empty(len(symbols), np.float32)
        for start in range(0, len(symbols), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            inputs = self._embed(self._neighbours(padded_symbols, positions[batch]))
            log_probs[batch] = self.layers.log_probabilities(inputs, classes[batch])
        return log_probs

    def train(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        classes: np.ndarray,
        settings: ModelSettings,
    ) -> None:
        """Train in place for one pass over the shuffled tokens, with linear learning rate decay."""
        padded_symbols, positions = padded(symbols, offsets, self.window)
        order = np.random.default_rng(settings.seed).permutation(len(symbols))
        optimizer = Adam([self.embeddings, *self.layers])
        for start in range(0, len(order), settings.batch_tokens):
            batch = order[start : start + settings.batch_tokens]
            context = self._neighbours(padded_symbols, positions[batch])
            layer_grads, input_grads = self.layers.gradients(
                self._embed(context), classes[batch]
            )
            grads_by_dim = input_grads.reshape(len(self.embeddings), -1)
            embedding_grads = [
                np.bincount(context.ravel(), row, self.embeddings.shape[1])
                for row in grads_by_dim
            ]
            learning_rate = settings.learning_rate * (1 - start / len(order))
            optimizer.step(
                [np.array(embedding_grads, np.float32), *layer_grads], learning_rate
            )

    def _neighbours(
        self, padded_symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        context_offsets = np.array(
            [[offset] for offset in range(-self.window, self.window + 1) if offset]
        )
        return padded_symbols[positions + context_offsets].astype(np.intp)

    def _embed(self, context: np.ndarray) -> np.ndarray:
        return self.embeddings.take(context, axis=1).reshape(-1, context.shape[1])


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the word counts (`word`, `ending`, `count`) of its training corpus."""

    network: WindowNetwork
    vocabulary: Vocabulary
    word_counts: DataFrame
    settings: ModelSettings

    def score(self, documents: DataFrame) -> DataFrame:
        """Score new documents as in `score_corpus`. Words unseen in training get a pseudocount of 0.5."""
        with working_tables(documents.sparkSession, "language-model") as materializer:
            return _score(
                materializer(_encode(documents, self.vocabulary, self.settings)), self
            )


def score_corpus(
    documents: DataFrame, settings: ModelSettings = ModelSettings()
) -> tuple[DataFrame, LanguageModel]:
    """Train a model on the documents and return their scores along with the model.

    Every row, regardless of its id, gets `doc_id`, `n_tokens`, the total `log_likelihood` in nats, and the
    per-token `pseudo_perplexity`, which is lower for more typical text. Text is split on ASCII whitespace
    and A-Z is lowercased. Null or empty text has a log-likelihood of 0 and a null perplexity.
    """
    counts = materialize(_count_words(documents, settings), "word-counts")
    vocabulary = _vocabulary(counts, settings)
    with working_tables(documents.sparkSession, "language-model") as materializer:
        encoded = materializer(_encode(documents, vocabulary, settings))
        model = LanguageModel(
            _train(encoded, vocabulary, settings), vocabulary, counts, settings
        )
        return _score(encoded, model), model


def _count_words(documents: DataFrame, settings: ModelSettings) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"], NOT_SPACE)
            columns = [
                words.hashes().view(np.int64),
                _suffix_buckets(words.vocabulary, settings),
                np.bincount(words.ids),
            ]
            yield pa.record_batch(columns, ["word", "ending", "count"])

    partial_counts = (
        select_id_and_text(documents)
        .select("text")
        .mapInArrow(count, "word long, ending int, count long")
    )
    return partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))


def _suffix_buckets(words: pa.Array, settings: ModelSettings) -> np.ndarray:
    """Assign each word to a bucket by hashing its last two bytes."""
    data, offsets = unpack(words, np.uint8)
    suffixes = (
        data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(np.uint64)
        * np.uint64(256)
        + data[offsets[1:] - 1]
    )
    return (mix64(suffixes) % np.uint64(settings.endings)).astype(np.int32)


def _vocabulary(counts: DataFrame, settings: ModelSettings) -> Vocabulary:
    bucket_counts = np.zeros(settings.endings, np.int64)
    for bucket, count in counts.groupBy("ending").sum("count").collect():
        bucket_counts[bucket] = count
    frequent = (
        counts.filter(F.col("count") >= ceil(bucket_counts.sum() / FREQUENT_ONE_IN))
        .toArrow()
        .sort_by("word")
    )
    hashes, suffix_buckets, frequencies = (
        frequent[name].to_numpy() for name in ("word", "ending", "count")
    )

    input_indices = np.argsort(-frequencies, kind="stable")[: settings.input_words]
    output_indices = input_indices[: settings.output_words]
    symbols = (1 + suffix_buckets).astype(np.uint16)
    classes = suffix_buckets.copy()
    symbols[input_indices] = 1 + settings.endings + np.arange(len(input_indices))
    classes[output_indices] = settings.endings + np.arange(len(output_indices))
    np.subtract.at(
        bucket_counts, suffix_buckets[output_indices], frequencies[output_indices]
    )
    class_of_symbol = np.concatenate(
        [[0], np.arange(settings.endings), classes[input_indices]]
    )
    class_counts = np.concatenate([bucket_counts, frequencies[output_indices]])
    return Vocabulary(hashes, frequencies, symbols, class_of_symbol, class_counts)


def _encode(
    documents: DataFrame, vocabulary: Vocabulary, settings: ModelSettings
) -> DataFrame:
    """Encode each text as its symbols, the summed log-counts of its frequent words, and its rare-word hashes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"], NOT_SPACE)
            hashes = words.hashes().view(np.int64)
            vocab_indices = (
                pc.index_in(hashes, pa.array(vocabulary.hashes))
                .fill_null(-1)
                .to_numpy()
            )
            is_frequent = vocab_indices >= 0
            symbols = (1 + _suffix_buckets(words.vocabulary, settings)).astype(
                np.uint16
            )
            log_counts = np.zeros(len(hashes))
            symbols[is_frequent] = vocabulary.symbols[vocab_indices[is_frequent]]
            log_counts[is_frequent] = np.log(
                vocabulary.counts[vocab_indices[is_frequent]]
            )
            is_rare = ~is_frequent[words.ids]
            columns = {
                "doc_id": batch["doc_id"],
                "symbols": pack(symbols[words.ids], words.bounds),
                "log_counts": sums(log_counts[words.ids], words.bounds),
                "rare_words": to_list_array(
                    hashes[words.ids[is_rare]],
                    lengths_to_offsets(is_rare)[words.bounds],
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, symbols binary, log_counts double, rare_words array<long>"
    return (
        select_id_and_text(documents)
        .mapInArrow(encode, schema)
        .withColumn("row", F.monotonically_increasing_id())
    )


def _train(
    encoded: DataFrame, vocabulary: Vocabulary, settings: ModelSettings
) -> WindowNetwork:
    rng = np.random.default_rng(settings.seed)
    embeddings = rng.normal(
        0, 0.3, (settings.dimensions, len(vocabulary.class_of_symbol))
    ).astype(np.float32)
    n_inputs = 2 * settings.window * settings.dimensions
    layers = Perceptron.untrained(
        n_inputs, settings.hidden_units, np.maximum(vocabulary.class_counts, 1), rng
    )
    network = WindowNetwork(embeddings, layers, settings.window)

    texts = encoded.select("symbols").filter(F.length("symbols") > 0)
    shards_per_bucket = (
        vocabulary.class_counts.sum() / _PHASE_BOUNDS[-1] / settings.shard_tokens
    )
    for epoch in range(settings.epochs):
        bucket = F.pmod(F.hash(F.lit(epoch), "symbols"), F.lit(_PHASE_BOUNDS[-1]))
        for low, high in pairwise(_PHASE_BOUNDS):
            phase_texts = texts.filter(bucket.between(low, high - 1)).distinct()
            shard = F.pmod(
                F.xxhash64("symbols"),
                F.lit(ceil(shards_per_bucket * (high - low)) or 1),
            )
            network = _train_phase(
                network,
                phase_texts.withColumn("shard", shard),
                vocabulary.class_of_symbol,
                settings,
            )
    return network


def _train_phase(
    network: WindowNetwork,
    shards: DataFrame,
    class_of_symbol: np.ndarray,
    settings: ModelSettings,
) -> WindowNetwork:
    """Train the shards in parallel and apply the average of their updates, weighted by token count.

    Updates are summed as fixed-point integers so the result does not depend on aggregation order.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        symbols, offsets = unpack(shard.sort_by("symbols")["symbols"], np.uint16)
        local_network = network.with_weights(network.weights())
        local_network.train(symbols, offsets, class_of_symbol[symbols], settings)
        shard_weight = ceil(_FIXED_POINT_SCALE * len(symbols) / settings.batch_tokens)
        deltas = np.rint(
            (local_network.weights() - network.weights()) * shard_weight
        ).astype(np.int64)
        return pa.table(
            {
                "changes": to_list_array(
                    np.append(deltas, shard_weight), np.array([0, len(deltas) + 1])
                )
            }
        )

    shard_updates = shards.groupBy("shard").applyInArrow(
        train_shard, "changes array<long>"
    )
    exploded = shard_updates.select(F.posexplode("changes").alias("cell", "change"))
    totals = (
        exploded.groupBy("cell")
        .agg(F.sum("change").alias("total"))
        .toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
    )
    return (
        network.with_weights(network.weights() + totals[:-1] / totals[-1])
        if len(totals)
        else network
    )


def _score(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    network = model.network
    class_of_symbol = model.vocabulary.class_of_symbol
    log_class_counts = np.log(np.maximum(model.vocabulary.class_counts, 1))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "symbols"):
            symbols, offsets = unpack(batch["symbols"], np.uint16)
            classes = class_of_symbol[symbols]
            token_scores = (
                network.log_probabilities(symbols, offsets, classes)
                - log_class_counts[classes]
            )
            partial = sums(token_scores, offsets) + batch["log_counts"].to_numpy()
            columns = {
                "row": batch["row"],
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "partial": partial,
            }
            yield pa.record_batch(columns)

    partial_scores = encoded.drop("rare_words").mapInArrow(
        predict, "row long, doc_id long, n_tokens long, partial double"
    )
    rare_words = lookup(
        encoded.select("row", F.explode("rare_words").alias("word")),
        model.word_counts,
        "word",
    )
    log_count = (F.log(F.coalesce("count", F.lit(0.5))) * _FIXED_POINT_SCALE**2).cast(
        "long"
    )
    rare_words = rare_words.groupBy("row").agg(
        (F.sum(log_count) / _FIXED_POINT_SCALE**2).alias("rare")
    )

    total = F.col("partial") + F.coalesce("rare", F.lit(0.0))
    perplexity = F.exp(-F.try_divide(total, "n_tokens")).alias("pseudo_perplexity")
    scores = partial_scores.join(rare_words, "row", "left").select(
        "doc_id", "n_tokens", total.alias("log_likelihood"), perplexity
    )
    return materialize(scores, "likelihoods")
