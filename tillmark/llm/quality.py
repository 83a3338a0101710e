"""A supervised quality classifier on subword embeddings (based on Joulin et al., 2017, and Bojanowski et al., 2017).

Words, word bigrams and character n-grams are hashed into an embedding table. A document is represented by the mean of
its embeddings, which a softmax layer maps to label probabilities. Executors train model replicas on shards of the
sample with stochastic gradient descent (SGD), and the replicas are averaged after every epoch.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.labels import sample_labelled_documents
from tillmark.llm.runtime import select_id_and_text, map_batches, map_texts, text_chunks
from tillmark.llm.words import (
    TextSpans,
    TextBuffer,
    mix_hash,
    counts_to_offsets,
    concat_ranges,
    extend_rolling_hashes,
)
from tillmark.session import materialise

_CHARACTER_NGRAMS = range(2, 5)
_ERROR_TOLERANCE = 1e-3

# Replicas are averaged in pieces of this many weights, so that no single row or group holds an entire model.
_WEIGHTS_PER_PIECE = 1 << 12


@dataclass(frozen=True)
class TrainingConfig:
    """Classifier hyperparameters: model size, training sample limit and gradient descent settings."""

    buckets: int = 1 << 17
    dimensions: int = 8
    max_documents: int = 12_000
    shard_documents: int = 2_000
    epochs: int = 3
    min_steps_per_epoch: int = 4_000
    embedding_rate: float = 16.0
    # A low output-layer learning rate keeps the replicas' embedding spaces aligned, so they can be averaged.
    output_rate: float = 0.01
    seed: int = 0


class _SubwordFeatures(NamedTuple):
    """Hashed features for a chunk of texts. Word-level features are computed once per distinct word."""

    words: TextSpans
    word_types: np.ndarray
    pair_buckets: np.ndarray
    feature_types: np.ndarray
    feature_buckets: np.ndarray

    @classmethod
    def of(cls, chunk: pa.Array, n_buckets: int) -> Self:
        texts = TextBuffer.of(chunk)
        words = texts.words()
        word_types, vocab_hashes = pd.factorize(words.hashes)
        vocab_indices = np.empty(len(vocab_hashes), np.int64)
        vocab_indices[word_types] = np.arange(len(word_types))

        # Concatenate the distinct words with a space on each side to mark word boundaries in the n-grams.
        lengths = (words.ends - words.starts)[vocab_indices] + 1
        vocab_bytes = np.frombuffer(texts.data + b" ", np.uint8)[
            concat_ranges(words.starts[vocab_indices], lengths)
        ]
        vocab_bytes[counts_to_offsets(lengths)[1:] - 1] = ord(" ")
        vocab_text = " " + vocab_bytes.tobytes().decode(errors="replace")
        code_points = np.frombuffer(vocab_text.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        is_space = code_points == ord(" ")
        type_ids = np.cumsum(is_space) - 1
        ngrams = code_points
        within_word = np.ones(len(code_points), bool)
        types = [np.arange(len(vocab_hashes))]
        hashes = [vocab_hashes]
        for length in _CHARACTER_NGRAMS:
            ngrams = extend_rolling_hashes(ngrams[:-1], code_points[length - 1 :])
            within_word = within_word[:-1]
            types.append(type_ids[: len(ngrams)][within_word])
            hashes.append(mix_hash(ngrams[within_word]))
            within_word = within_word & ~is_space[length - 1 :]

        # Hash bigrams by the difference of their word hashes, so all bigrams of identical words share one embedding.
        prev_hashes = np.roll(words.hashes, 1)
        prev_hashes[words.offsets[:-1][words.counts > 0]] = 0
        bigrams = mix_hash(words.hashes - prev_hashes) % n_buckets
        features = np.concatenate(hashes) % n_buckets
        return cls(
            words,
            word_types,
            bigrams.view(np.int64),
            np.concatenate(types),
            features.view(np.int64),
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of `bucket_values` over each text's features, or 0 for a text with no words."""
        text_ids = self.words.owners
        n_texts = len(self.words.counts)
        sums = np.bincount(self.feature_types, bucket_values[self.feature_buckets])[
            self.word_types
        ]
        sums = sums + bucket_values[self.pair_buckets]
        counts = np.bincount(self.feature_types)[self.word_types] + 1
        return np.bincount(text_ids, sums, n_texts) / np.maximum(
            np.bincount(text_ids, counts, n_texts), 1
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        by_type = self.feature_buckets[np.argsort(self.feature_types, stable=True)]
        sizes = np.bincount(self.feature_types)
        starts = counts_to_offsets(sizes)
        for start, end in pairwise(self.words.offsets):
            types = self.word_types[start:end]
            features = np.concatenate(
                [
                    by_type[concat_ranges(starts[types], sizes[types])],
                    self.pair_buckets[start:end],
                ]
            )
            buckets, counts = np.unique(features.astype(np.int32), return_counts=True)
            yield buckets, (counts / max(len(features), 1)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class QualityModel(NamedTuple):
    """A binary classifier with one embedding per hash bucket, and output weights and biases for the two labels."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, training: TrainingConfig) -> Self:
        """Create a model that scores every text 0.5. Embeddings start at zero, so unseen features add no signal."""
        output = np.random.default_rng(training.seed).normal(
            0, training.dimensions**-0.5, (training.dimensions, 2)
        )
        embeddings = np.zeros((training.buckets, training.dimensions), np.float32)
        return cls(embeddings, output.astype(np.float32), np.zeros(2, np.float32))

    def to_bytes(self) -> bytes:
        """Serialize the model in NumPy's `.npz` format."""
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Deserialize a model written by `to_bytes`."""
        return cls(**np.load(io.BytesIO(content)))

    def weights(self) -> np.ndarray:
        """Return all model parameters as a flat array."""
        return np.concatenate([param.ravel() for param in self])

    def with_weights(self, weights: np.ndarray) -> Self:
        """Return a model of the same shape with parameters taken from the flat `weights` array."""
        params = np.split(weights, np.cumsum([param.size for param in self])[:-1])
        return self._make(
            new.reshape(old.shape) for new, old in zip(params, self, strict=True)
        )

    def descend(
        self,
        buckets: np.ndarray,
        frequencies: np.ndarray,
        label: int,
        training: TrainingConfig,
    ) -> None:
        """Apply one in-place SGD step on a single document's log loss.

        The embedding update is divided by the L2 norm of `frequencies`; otherwise it would be tiny for long texts.
        """
        vectors = self.embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ self.output + self.bias)
        error[label] -= 1
        if abs(error[label]) < _ERROR_TOLERANCE:
            return
        direction = frequencies / np.linalg.norm(frequencies)
        self.embeddings[buckets] = vectors - np.outer(
            direction, training.embedding_rate * (self.output @ error)
        )
        self.output[:] -= (
            training.output_rate * np.outer(hidden, error) / (1 + hidden @ hidden)
        )
        self.bias[:] -= training.output_rate * error

    def _scored(self, df: DataFrame) -> DataFrame:
        # The output layer is linear, so it can be applied to each bucket once instead of to each document's mean.
        logits = df.sparkSession.sparkContext.broadcast(
            (self.embeddings @ self.output).T.copy()
        )
        bias = self.bias

        def predict_proba(chunk: pa.Array) -> list[np.ndarray]:
            features = _SubwordFeatures.of(chunk, logits.value.shape[1])
            return [
                _softmax(
                    np.column_stack([features.means(values) for values in logits.value])
                    + bias
                )[:, 1]
            ]

        return map_texts(df, predict_proba, "score double")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability of label 1, for each row's full text. Does not shuffle.

        Null or blank texts map to the zero vector, so only the biases determine their score. Null and duplicate ids
        are preserved.
        """
        return self._scored(select_id_and_text(docs))

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows whose `score` is at least `threshold`, preserving all input columns."""
        nested_df = docs.select(
            F.struct("*").alias("doc"), F.col("text").cast("string")
        )
        return (
            self._scored(nested_df).where(F.col("score") >= threshold).select("doc.*")
        )


def _average_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for piece, replicas in zip(
            batch["piece"].to_pylist(), batch["copies"], strict=True
        ):
            total = sum(
                np.frombuffer(replica["weights"], np.float32)
                for replica in replicas.as_py()
            )
            yield [[piece], [(total / len(replicas)).tobytes()]]


def _average_weights(pieces: DataFrame) -> np.ndarray:
    """Average the shards' weights on the executors in a deterministic order, collecting only the mean."""
    replicas = pieces.groupBy("piece").agg(
        F.sort_array(F.collect_list(F.struct("shard", "weights"))).alias("copies")
    )
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    means = map_batches(
        replicas.coalesce(parallelism), _average_pieces, "piece int, weights binary"
    ).collect()
    return np.concatenate(
        [np.frombuffer(row.weights, np.float32) for row in sorted(means)]
    )


def _train_epoch(
    model: QualityModel, shards: DataFrame, passes: int, training: TrainingConfig
) -> QualityModel:
    """Train one replica per shard, iterating over its documents `passes` times, and return the averaged model."""
    broadcast_model = shards.sparkSession.sparkContext.broadcast(model.to_bytes())

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        replica = None
        rng = np.random.default_rng(training.seed)
        for chunk, rows in text_chunks(batches):
            replica = replica or QualityModel.from_bytes(broadcast_model.value)
            bags = list(_SubwordFeatures.of(chunk, len(replica.embeddings)).bags())
            labels = rows["label"].to_pylist()
            for index in rng.permutation(passes * len(bags)) % len(bags):
                replica.descend(*bags[index], labels[index], training)
        if replica:
            weights = replica.weights()
            shard_id = TaskContext.get().partitionId()
            for piece, values in enumerate(
                np.split(
                    weights, range(_WEIGHTS_PER_PIECE, len(weights), _WEIGHTS_PER_PIECE)
                )
            ):
                yield [[piece], [shard_id], [values.tobytes()]]

    mean_weights = _average_weights(
        map_batches(shards, train_shard, "piece int, shard int, weights binary")
    )
    broadcast_model.destroy()
    return model.with_weights(mean_weights)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a classifier on up to `training.max_documents` documents that have a `label` of 0 or 1 in `labels`.

    Null and conflicting labels are ignored, and texts are deduplicated. With no labels, returns an untrained model.
    """
    sample = sample_labelled_documents(docs, labels, training.max_documents)
    model = QualityModel.untrained(training)
    n_docs = sample.count()
    if not n_docs:
        return model
    n_shards = math.ceil(min(n_docs, training.max_documents) / training.shard_documents)
    row_hash = F.xxhash64("text", "label")
    shards = sample.repartitionById(
        n_shards, F.pmod(row_hash, F.lit(n_shards)).cast("int")
    )
    shards = materialise(shards.sortWithinPartitions(row_hash))
    passes = math.ceil(training.min_steps_per_epoch * n_shards / n_docs)
    for epoch in range(training.epochs):
        rate = training.embedding_rate * (1 - epoch / training.epochs)
        model = _train_epoch(
            model,
            shards,
            passes,
            replace(training, embedding_rate=rate, seed=training.seed + epoch),
        )
    return model
