"""Quality classifier: a calibrated two-layer network over pooled random-indexing embeddings.

The word vectors are learned from the whole corpus. Only the network is trained on a bounded sample
of labelled documents; a fifth of that sample is held out for temperature scaling (Guo et al., 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.llm.columns import text_or_empty
from quillwort.llm.random_indexing import WordVectors
from quillwort.llm.text_batches import (
    SLICE_BYTES,
    broadcast_model,
    byte_lengths,
    make_arrow_udf,
    slices_by_size,
)
from quillwort.plans.batches import flatten_lists, to_list_array

HIDDEN_UNITS = 32
STEPS = 1500
BATCH_SIZE = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
# Group lasso penalty on each feature's weights, so that small training sets select few features.
FEATURE_PENALTY = 5e-3
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.5, 8, 97)
# Clip standardized features to this bound so that an outlier cannot dominate the hidden layer.
MAX_DEVIATIONS = 6


@dataclass(frozen=True)
class Network:
    """Binary classifier with standardized inputs, one ReLU hidden layer and a sigmoid output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> "Network":
        """Train with Adam and calibrate. If a class is missing, predict the smoothed class prior."""
        n_features = features.shape[1]
        is_holdout = (
            np.arange(len(labels)) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
        )
        x, y = features[~is_holdout], labels[~is_holdout]
        prior_logit = np.log([(y.sum() + 1) / (len(y) - y.sum() + 1)])
        if len(set(y)) < 2:
            baseline_weights = (
                np.zeros((n_features, 1)),
                np.zeros(1),
                np.zeros(1),
                prior_logit,
            )
            return cls(np.zeros(n_features), np.ones(n_features), baseline_weights)

        rng = np.random.default_rng(seed)
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
        output_weights = rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS)
        weights = (hidden_weights, np.zeros(HIDDEN_UNITS), output_weights, prior_logit)
        network = cls(x.mean(axis=0), x.std(axis=0) + 1e-6, weights)
        network._train(x, y, rng)
        if not is_holdout.any():
            return network
        margins = network.logits(features[is_holdout]) * (2 * labels[is_holdout] - 1)
        losses = np.logaddexp(0, -margins / TEMPERATURES[:, None]).mean(axis=1)
        return replace(network, temperature=float(TEMPERATURES[losses.argmin()]))

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the logits before temperature scaling."""
        return self._forward(features)[-1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each array in ``weights``."""
        inputs, hidden, logits = self._forward(features)
        error = (_sigmoid(logits) - labels) / len(labels)
        hidden_error = np.outer(error, self.weights[2]) * (hidden > 0)
        return [
            inputs.T @ hidden_error,
            hidden_error.sum(axis=0),
            error @ hidden,
            error.sum()[None],
        ]

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = np.clip(
            (features - self.mean) / self.scale, -MAX_DEVIATIONS, MAX_DEVIATIONS
        )
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def _train(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in self.weights
        ]
        for step in range(1, STEPS + 1):
            batch = rng.integers(len(labels), size=BATCH_SIZE)
            lr = (
                LEARNING_RATE
                * (1 - step / STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = self.gradients(features[batch], labels[batch])
            feature_norms = np.linalg.norm(self.weights[0], axis=1, keepdims=True)
            gradients[0] += FEATURE_PENALTY * self.weights[0] / (feature_norms + 1e-8)
            for weight, gradient, (first_moment, second_moment) in zip(
                self.weights, gradients, moments
            ):
                gradient += WEIGHT_DECAY * weight
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weight -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents using only their text. The model has a fixed size of about 10 MB."""

    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Fit word vectors on all ``docs``, and train the network on ``labels (doc_id, label)``.

        At most ``max_examples`` labelled documents, sampled by id hash, are collected to the driver
        as pooled vectors. Labels other than 0 and 1, null or unknown ids and ids with conflicting
        labels are ignored. Duplicate rows count once. With no labels, every score is 0.5.
        """
        vectors = WordVectors.fit(docs)
        broadcast_vectors = broadcast_model(docs.sparkSession, vectors)

        def pool(texts: pa.Array) -> Iterator[pa.Array]:
            for pooled in _pool_embeddings(broadcast_vectors.value, texts):
                yield to_list_array(
                    pooled.ravel(), np.full(len(pooled), pooled.shape[1])
                )

        valid_labels = labels.select("doc_id", "label").filter(
            "doc_id IS NOT NULL AND label IN (0, 1)"
        )
        mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
        matched_labels = mean_labels.filter("label IN (0, 1)").join(
            docs.select("doc_id").distinct(), "doc_id"
        )
        hashed_labels = matched_labels.withColumn(
            "draw", F.xxhash64("doc_id", F.lit(seed))
        )
        sampled_labels = hashed_labels.orderBy("draw").limit(max_examples)
        examples = (
            docs.select("doc_id", text_or_empty().alias("text"))
            .join(F.broadcast(sampled_labels), "doc_id")
            .select(
                "draw",
                "label",
                make_arrow_udf(pool, "array<double>")("text").alias("pooled"),
            )
            .distinct()
            .orderBy("draw", "pooled")
            .limit(max_examples)
            .toArrow()
        )
        features = flatten_lists(examples["pooled"]).reshape(-1, vectors.n_features)
        return cls(vectors, Network.fit(features, examples["label"].to_numpy(), seed))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1. Null text is treated as empty."""
        broadcast_classifier = broadcast_model(docs.sparkSession, self)

        def score(texts: pa.Array) -> Iterator[pa.Array]:
            for pooled in _pool_embeddings(broadcast_classifier.value.vectors, texts):
                # Round because floating-point error in a matmul depends on the rest of the batch.
                yield pa.array(
                    broadcast_classifier.value.network.probabilities(pooled).round(9)
                )

        return docs.withColumn(
            "score", make_arrow_udf(score, "double")(text_or_empty())
        )


def _pool_embeddings(vectors: WordVectors, texts: pa.Array) -> Iterator[np.ndarray]:
    return (
        vectors.pool(texts[part])
        for part in slices_by_size(byte_lengths(texts), SLICE_BYTES)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
