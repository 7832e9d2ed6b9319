"""Quality scoring with logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches". Shards of the examples are
trained in parallel and their states averaged after each epoch (McDonald et al., iterative parameter mixing).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, lit, pmod, xxhash64

from stallhouse.llm.batches import binary_column, slice_bounds, split_text_batches
from stallhouse.llm.labels import get_consistent_labels
from stallhouse.llm.storage import releasing_shuffles, stored
from stallhouse.llm.words import GOLDEN, TokenizedTexts, mix64, split_words

FEATURE_BITS = 18
_BIAS = 1 << FEATURE_BITS
# Added to the word count when normalising features, so that very short texts count as weak evidence.
_DAMPING_WORDS = 4
_ENTRY = np.dtype([("feature", "<u4"), ("value", "<f4")])
_SHARD_BYTES = 32 << 20
# Maps letters and digits to their character class; any other ASCII byte maps to itself.
_BYTE_KIND = np.array(
    [
        ord(
            "a"
            if c.islower() or c > "\x7f"
            else "A" if c.isupper() else "0" if c.isdigit() else c
        )
        for c in map(chr, range(256))
    ],
    np.uint64,
)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with per-coordinate learning rate ``alpha / (beta + sqrt(n))`` and L1/L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights, which are exactly zero wherever ``abs(z) <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place from one training example."""
        old_z, old_n = z[features], n[features]
        weights = self.weights(old_z, old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = old_n + gradient * gradient
        z[features] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )
        n[features] = new_n


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _extract_features(words: TokenizedTexts) -> list[np.ndarray]:
    """Return four hashed features per word: the unigram and bigram ending at it, both as tokens and as word shapes.

    A shape encodes a word's length, the character classes of its first and last bytes, and whether it repeats earlier
    text. Shapes let the model generalise to words not seen in training.
    """
    prev_hashes = words.previous(words.hashes)
    bigrams = prev_hashes * GOLDEN + words.hashes + np.uint64(1)
    repeat_flags = 2 * ~words.is_first(bigrams) + (prev_hashes == words.hashes)
    char_classes = (
        _BYTE_KIND[words.data[words.starts]] << np.uint64(8)
        | _BYTE_KIND[words.data[words.ends - 1]]
    )
    length_bucket = np.minimum((words.ends - words.starts + 1) // 3, 7)
    shapes = mix64(
        char_classes << np.uint64(8)
        | (4 * length_bucket + repeat_flags).astype(np.uint64)
    )
    shape_bigrams = words.previous(shapes) * GOLDEN + shapes + np.uint64(1)
    ngrams = (words.hashes, bigrams, shapes, shape_bigrams)
    return [
        (ngram * GOLDEN >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        for ngram in ngrams
    ]


def _sparse_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = split_words(batch["text"], lower=False)
        text_bases = np.arange(len(batch) + 1) * 2 * _BIAS
        word_bases = text_bases[words.owners()]
        keys = np.concatenate(
            [
                text_bases[:-1] + _BIAS,
                *[word_bases + feature for feature in _extract_features(words)],
            ]
        )
        keys, counts = np.unique(keys, return_counts=True)
        text_idx, features = np.divmod(keys, 2 * _BIAS)
        entries = np.empty(len(keys), _ENTRY)
        entries["feature"] = features
        entries["value"] = np.where(
            features == _BIAS, 1, counts / (words.counts()[text_idx] + _DAMPING_WORDS)
        )
        vectors = binary_column(
            entries.view(np.uint64), np.searchsorted(keys, text_bases)
        )
        yield pa.record_batch(
            [batch["doc_id"], batch["label"], vectors], ["doc_id", "label", "vector"]
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 25_000,
    epochs: int = 2,
    min_updates: int = 2_000,
    learner: Ftrl = Ftrl(),
) -> np.ndarray:
    """Train the hashed feature weights on ``labels`` (doc_id, label; 1 is good). Features come from the text only.

    The training set is the ``max_examples`` labelled ids with the smallest hashes, deduplicated to one text per id. In
    each epoch a shard iterates over its examples until it has made at least ``min_updates`` updates, so that small
    training sets also converge. With no examples, all weights are zero.
    """
    sampled_labels = (
        get_consistent_labels(labels)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select(col("doc_id").cast("long"), "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    vectors = texts.mapInArrow(_sparse_vectors, "doc_id long, label int, vector binary")
    examples = stored(
        vectors.groupBy("doc_id", "label").agg(F.min("vector").alias("vector")),
        "quality-examples",
    )
    num_shards = math.ceil(
        (examples.agg(F.sum(length("vector"))).first()[0] or 1) / _SHARD_BYTES
    )
    sort_key = xxhash64(lit("order"), "doc_id")
    examples = examples.select(
        pmod(sort_key, lit(num_shards)).alias("shard"),
        sort_key.alias("turn"),
        "label",
        "vector",
    )

    state = np.zeros((2, _BIAS + 1))
    for _ in range(epochs):
        state = (
            state
            + _sum_shard_updates(examples, state, learner, min_updates) / num_shards
        )
    return learner.weights(*state)


def _sum_shard_updates(
    examples: DataFrame, state: np.ndarray, learner: Ftrl, min_updates: int
) -> np.ndarray:
    """Train every shard from the same initial state and return the sum of the state deltas."""
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        z, n = state_bc.value.copy()
        vectors = shard["vector"]
        labels = shard["label"].to_pylist()
        for row in np.tile(
            np.argsort(shard["turn"].to_numpy()), math.ceil(min_updates / len(shard))
        ).tolist():
            entries = np.frombuffer(vectors[row].as_buffer(), _ENTRY)
            learner.update(
                z,
                n,
                entries["feature"].astype(np.int64),
                entries["value"].astype(float),
                labels[row],
            )
        changed = np.flatnonzero(z != state_bc.value[0])
        return pa.table(
            {
                "feature": changed,
                "z": (z - state_bc.value[0])[changed],
                "n": (n - state_bc.value[1])[changed],
            }
        )

    deltas = examples.groupBy("shard").applyInArrow(
        train_shard, "feature long, z double, n double"
    )
    with releasing_shuffles(examples.sparkSession):
        features, *sums = (
            deltas.groupBy("feature").agg(F.sum("z"), F.sum("n")).toArrow().columns
        )
    state_bc.unpersist()
    total_delta = np.zeros_like(state)
    total_delta[:, features.to_numpy()] = [column.to_numpy() for column in sums]
    return total_delta


def with_quality_score(
    docs: DataFrame, weights: np.ndarray, name: str = "score"
) -> DataFrame:
    """Add or replace a column with the probability that the full text is good quality. Requires no shuffle.

    Rows are scored independently, regardless of id. Null and empty texts are scored on the bias term alone, and an
    untrained model scores every row 0.5.
    """
    weights_bc = docs.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        margins = np.zeros(len(texts))
        for rows in slice_bounds(texts):
            words = split_words(texts[rows], lower=False)
            dot_products = words.totals(
                sum(weights_bc.value[feature] for feature in _extract_features(words))
            )
            margins[rows] = dot_products / (words.counts() + _DAMPING_WORDS)
        return pa.array(_sigmoid(margins + weights_bc.value[_BIAS]))

    return docs.withColumn(name, quality_score("text"))
