"""Toxicity scoring with two Kneser-Ney bigram language models, trained on toxic and ordinary text respectively.

Each class ``c`` interpolates its own bigram and continuation counts with continuation counts shared by both classes::

    P_c(w | v) = (count_c(v w) - D) / count_c(v .) + backoff_c(v) * P_c(w)
    P_c(w)     = (types_c(. w) - D) / types_c(. .) + backoff_c    * P_shared(w)

An n-gram keeps per-class counts only if it is significant, meaning the difference between the classes passes the
Bayesian information criterion (BIC). The probability mass of all other n-grams, rare or neutral, is pooled with the
discounts into the shared distribution, where it favours neither class. Words are identified by 64-bit hashes, and all
counts stay in Spark tables. Scoring needs only the significant n-grams, which are broadcast when they fit the limit and
joined to the texts otherwise. Both strategies produce the same scores.

To keep duplicates from biasing the model, an n-gram counts once per text in both training and scoring, and
near-duplicates of a labelled text share a total weight of one. Otherwise every phrase in a heavily duplicated toxic
text would be learned as toxic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    log,
    posexplode,
    shiftleft,
    struct,
    tanh,
    when,
    zeroifnull,
)

from stallhouse.llm.batches import (
    list_column,
    lengths_to_offsets,
    run_starts,
    slice_bounds,
    split_text_batches,
)
from stallhouse.llm.expressions import TEXT_KEY, with_text_key, join_text_results
from stallhouse.llm.labels import get_consistent_labels
from stallhouse.llm.storage import releasing_shuffles, stored
from stallhouse.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    mix64,
    split_words,
    compute_rolling_hashes,
)
from stallhouse.operators.joins import broadcast_if_few, bloom_filter_rows, skew_join
from stallhouse.operators.rows import union_all

# Minimum vocabulary size assumed for smoothing, so small training sets leave enough probability mass for unseen words.
_LEAST_VOCABULARY = 1 << 21
_TEXT_START = 0
# Placeholder for the missing half of a bigram in word-only and context-only entries.
_WILDCARD_ID = 1
_CLASSES = ("ordinary", "toxic")
_LOG_RATIO_RESOLUTION = 10_000
_NUM_MINHASHES = 4
# Shuffling all counts takes more space than the corpus, so words are counted in passes that each free their shuffle data.
_COUNTING_TURNS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models (one column per class in each table) and the sigmoid mapping their log ratio to a score.

    For each class, P(word | context) is the product of the word's ``shared`` count in ``vocabulary`` (the discount for
    out-of-vocabulary words), ``scale``, and the ``factors`` for the word, context and bigram (1 if absent). Factors too
    large for one machine are stored in ``factor_table`` instead of ``keys`` and ``factors``, in which case the methods
    of this class do not apply them.
    """

    vocabulary: DataFrame | None
    scale: np.ndarray
    keys: np.ndarray
    factors: np.ndarray
    factor_table: DataFrame | None = None
    slope: float = 1.0
    intercept: float = 0.0

    def likelihoods(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return P(word | context) for the ordinary and toxic classes, divided by the word's shared count."""
        result = np.tile(self.scale, (len(words), 1))
        if len(self.keys):
            for keys in _build_factor_keys(contexts, words):
                positions = self.keys.searchsorted(keys)
                matched = np.flatnonzero(self.keys.take(positions, mode="clip") == keys)
                result[matched] *= self.factors[positions[matched]]
        return result

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean toxic-to-ordinary log-likelihood ratio over its distinct bigrams, or NaN if none."""
        words, contexts, word_ids = _extract_bigram_ids(texts)
        is_first = words.is_first(_key(contexts, word_ids))
        ordinary, toxic = np.log(self.likelihoods(contexts, word_ids)).T
        return words.totals((toxic - ordinary) * is_first) / np.where(
            words.counts() > 0, words.totals(is_first), np.nan
        )


def _extract_bigram_ids(
    texts: pa.Array,
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    words = split_words(texts, NOT_ALPHANUMERIC)
    word_ids = words.hashes.view(np.int64)
    return words, words.previous(word_ids, _TEXT_START), word_ids


def _key(contexts: np.ndarray | int, words: np.ndarray | int) -> np.ndarray:
    return contexts << 1 ^ words


def _key_column() -> Column:
    return shiftleft("context", 1).bitwiseXOR(col("word")).alias("key")


def _build_factor_keys(contexts: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    return [
        _key(_WILDCARD_ID, words),
        _key(contexts, _WILDCARD_ID),
        _key(contexts, words),
    ]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], turn: int
) -> Iterator[pa.RecordBatch]:
    """Yield weighted document frequencies per class for the words in pass ``turn`` and the bigrams ending in them."""
    for batch in split_text_batches(batches, 1 << 22):
        pairs, weights = [], []
        for chunk in split_text_batches([batch]):
            words, contexts, word_ids = _extract_bigram_ids(chunk["text"])
            weights_by_class = (
                np.eye(2)[chunk["label"].to_numpy()]
                * chunk["weight"].to_numpy()[:, None]
            )
            in_pass = word_ids % _COUNTING_TURNS == turn
            for context_ids in (contexts, np.full_like(word_ids, _WILDCARD_ID)):
                mask = words.is_first(_key(context_ids, word_ids)) & in_pass
                pairs.append((context_ids[mask], word_ids[mask]))
                weights.append(weights_by_class.take(words.owners()[mask], axis=0))
        contexts, word_ids = np.concatenate(pairs, axis=1)
        order = np.argsort(_key(contexts, word_ids))
        contexts = contexts[order]
        word_ids = word_ids[order]
        group_starts = run_starts(contexts, word_ids)
        sums = [
            np.add.reduceat(class_weights[order], group_starts)
            for class_weights in np.concatenate(weights).T
        ]
        counts = pa.record_batch(
            [contexts[group_starts], word_ids[group_starts], *sums],
            ["context", "word", *_CLASSES],
        )
        # Sort by context to improve shuffle compression.
        yield counts.take(np.argsort(contexts[group_starts]))


def _compute_minhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with a MinHash signature of its five-word shingles. Near-duplicates share at least one hash."""
    multipliers = mix64(np.arange(1, _NUM_MINHASHES + 1, dtype=np.uint64))[
        :, None
    ] | np.uint64(1)
    for batch in split_text_batches(batches):
        words = split_words(batch["text"], NOT_ALPHANUMERIC)
        texts = (words.hashes[start:end] for start, end in pairwise(words.offsets))
        shingles = (
            compute_rolling_hashes(text, min(max(len(text), 1), 5)) for text in texts
        )
        minhashes = np.concatenate(
            [
                (multipliers * hashes).min(axis=1, initial=2**64 - 1)
                for hashes in shingles
            ]
        )
        signatures = list_column(
            minhashes.view(np.int64), np.arange(len(batch) + 1) * _NUM_MINHASHES
        )
        yield batch.drop_columns("text").append_column("least", signatures)


def _build_weighted_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    def with_text(doc_labels: DataFrame) -> DataFrame:
        texts = docs.select(col("doc_id").cast("long"), "text")
        return skew_join(
            texts, broadcast_if_few(stored(doc_labels, "toxicity-labels")), "doc_id"
        )

    hashed = with_text(get_consistent_labels(labels)).mapInArrow(
        _compute_minhashes, "doc_id long, label int, least array<long>"
    )
    hashed = stored(hashed.withColumn("least", explode("least")), "toxicity-copies")
    bucket_sizes = skew_join(
        hashed, hashed.groupBy("least", "label").count(), ["least", "label"]
    )
    return with_text(
        bucket_sizes.groupBy("doc_id", "label").agg(
            (1 / F.max("count")).alias("weight")
        )
    ).drop("doc_id")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    discount: float = 0.75,
    broadcast_limit: int = 1_000_000,
) -> ToxicityModel:
    """Train and calibrate both language models on all labelled rows (``labels`` has doc_id and label; 1 is toxic).

    Text is the only feature. Factors are held in memory if there are at most ``broadcast_limit`` and stay in a
    materialized table otherwise; this affects only performance. If either class has no examples, the two models are
    identical and every text scores the smoothed proportion of toxic labels.
    """
    examples = _build_weighted_examples(docs, labels)
    counts = union_all(
        _materialize_ngram_counts(examples, turn) for turn in range(_COUNTING_TURNS)
    )
    with releasing_shuffles(docs.sparkSession):
        model = _fit_language_models(counts, discount, broadcast_limit)
        return _calibrate_model(model, examples)


def _materialize_ngram_counts(examples: DataFrame, turn: int) -> DataFrame:
    schema = "context long, word long, ordinary double, toxic double"
    partial_counts = examples.mapInArrow(partial(_count_ngrams, turn=turn), schema)
    return stored(
        partial_counts.groupBy("context", "word").agg(*_class_sum_exprs()),
        "toxicity-counts",
    )


def _class_sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _CLASSES]


def _collect_class_totals(counts: DataFrame) -> list[float]:
    return [total or 0 for total in counts.agg(*_class_sum_exprs()).first()]


def _fit_language_models(
    counts: DataFrame, discount: float, broadcast_limit: int
) -> ToxicityModel:
    bigrams = counts.filter(col("context") != _WILDCARD_ID)
    words = counts.filter(col("context") == _WILDCARD_ID)
    vocabulary = stored(_build_vocabulary(bigrams, words, discount), "toxicity-words")
    vocab_size, shared_total, *class_mass = (
        total or 0
        for total in vocabulary.agg(
            count("*"), F.sum("shared"), *_class_sum_exprs()
        ).first()
    )
    scale = (1 - np.array(class_mass)) / (
        shared_total + discount * max(_LEAST_VOCABULARY - vocab_size, 1)
    )

    factor_table = stored(
        _build_factor_table(
            vocabulary, _compute_discounted_bigram_probs(bigrams, discount), scale
        ),
        "toxicity-factors",
    )
    can_broadcast = factor_table.count() <= broadcast_limit
    keys, *factors = (
        column.to_numpy()
        for column in factor_table.filter(lit(can_broadcast))
        .toArrow()
        .sort_by("key")
        .columns
    )
    return ToxicityModel(
        vocabulary,
        scale,
        keys,
        np.column_stack(factors),
        None if can_broadcast else factor_table,
    )


def _build_vocabulary(
    bigrams: DataFrame, words: DataFrame, discount: float
) -> DataFrame:
    """Return each word's ``shared`` count and, if significant (``telling``), its per-class probability before backoff."""
    continuation_counts = bigrams.groupBy("word").agg(
        *[count_if(col(name) > 0).alias(name) for name in _CLASSES]
    )
    continuation_counts = stored(continuation_counts, "toxicity-types")
    flagged = continuation_counts.join(
        _filter_significant_ngrams(words).select("word", lit(True).alias("telling")),
        "word",
        "left",
    )
    prob_exprs = [
        f"IF(telling, greatest({name} - {discount}D, 0) / {max(total, 1)}, 0) AS {name}"
        for name, total in zip(_CLASSES, _collect_class_totals(continuation_counts))
    ]
    shared_expr = f"IF(telling, 0, ordinary + toxic) + {discount}D AS shared"
    return flagged.fillna({"telling": False}).selectExpr(
        "word", "telling", shared_expr, *prob_exprs
    )


def _compute_discounted_bigram_probs(bigrams: DataFrame, discount: float) -> DataFrame:
    """Return the discounted per-class probability of each significant bigram, before backoff."""
    context_totals = bigrams.groupBy("context").agg(
        struct(*_class_sum_exprs()).alias("after")
    )
    prob_exprs = [
        f"greatest({name} - {discount}D, 0) / greatest(after.{name}, 1) AS {name}"
        for name in _CLASSES
    ]
    return skew_join(
        _filter_significant_ngrams(bigrams), context_totals, "context"
    ).selectExpr("context", "word", *prob_exprs)


def _build_factor_table(
    vocabulary: DataFrame, bigrams: DataFrame, scale: np.ndarray
) -> DataFrame:
    """Return probability multipliers by ``key`` for significant words, context backoffs and significant bigrams."""
    bigrams = stored(bigrams, "toxicity-bigrams")
    base_probs = {
        name: col("shared") * float(class_scale)
        for name, class_scale in zip(_CLASSES, scale)
    }
    words = vocabulary.filter("telling").withColumns(
        {name: 1 + col(name) / base_probs[name] for name in _CLASSES}
    )
    contexts = bigrams.groupBy("context").agg(
        *[(1 - F.sum(name)).alias(name) for name in _CLASSES]
    )

    unigram = struct(
        *[(col(name) + base_probs[name]).alias(name) for name in _CLASSES]
    ).alias("unigram")
    bigrams = skew_join(bigrams, vocabulary.select("word", unigram), "word")
    bigrams = skew_join(
        bigrams,
        contexts.select("context", struct(*_CLASSES).alias("backoff")),
        "context",
    )
    bigrams = bigrams.withColumns(
        {
            name: expr(f"1 + {name} / backoff.{name} / unigram.{name}")
            for name in _CLASSES
        }
    )

    factors = bigrams.unionByName(words, allowMissingColumns=True).unionByName(
        contexts, allowMissingColumns=True
    )
    return factors.fillna(_WILDCARD_ID, ["context", "word"]).select(
        _key_column(), *_CLASSES
    )


def _filter_significant_ngrams(counts: DataFrame) -> DataFrame:
    """Keep the n-grams whose G statistic exceeds the BIC penalty for one additional parameter."""
    totals = _collect_class_totals(counts)
    pooled_count = col("ordinary") + col("toxic")

    def g_term(name: str, total: int) -> Column:
        expected = pooled_count * (total / max(sum(totals), 1))
        return when(col(name) > 0, 2 * col(name) * log(col(name) / expected)).otherwise(
            0.0
        )

    g_statistic = g_term(_CLASSES[0], totals[0]) + g_term(_CLASSES[1], totals[1])
    return counts.filter(g_statistic > math.log(sum(totals) + 2))


def _with_log_ratio(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        vars(replace(model, vocabulary=None, factor_table=None))
    )

    @arrow_udf("double")
    def log_ratio(texts: pa.Array) -> pa.Array:
        local_model = ToxicityModel(**broadcast_params.value)
        ratios = np.concatenate(
            [
                [],
                *[
                    local_model.log_ratios(texts[row_slice])
                    for row_slice in slice_bounds(texts)
                ],
            ]
        )
        return pa.array(ratios, mask=np.isnan(ratios))

    if model.factor_table is None:
        return docs.withColumn("log_ratio", log_ratio("text"))
    with_contributions = join_text_results(
        docs, _compute_log_ratio_contributions(docs, model.factor_table)
    )
    return with_contributions.withColumn(
        "log_ratio", log_ratio("text") + zeroifnull("log_ratio")
    )


def _compute_log_ratio_contributions(
    docs: DataFrame, factor_table: DataFrame
) -> DataFrame:
    """Return, per text key, the amount the factors add to the baseline ``log_ratio`` computed from the scale alone."""
    schema = ", ".join(
        [*[f"{name} long" for name in TEXT_KEY], "bigrams long", "keys array<long>"]
    )
    texts = with_text_key(docs.select("text")).mapInArrow(
        _extract_distinct_bigrams, schema
    )
    factor_keys = texts.select(
        *TEXT_KEY, "bigrams", posexplode("keys").alias("place", "key")
    )
    factor_log_ratios = factor_table.select(
        "key", log(col("toxic") / col("ordinary")).alias("gain")
    )
    matched = skew_join(
        bloom_filter_rows(factor_keys, factor_table, "key").distinct(),
        factor_log_ratios,
        "key",
    )
    return matched.groupBy(*TEXT_KEY).agg(
        F.sum(col("gain") / col("bigrams")).alias("log_ratio")
    )


def _extract_distinct_bigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its distinct bigram count (``bigrams``) and the factor ``keys`` of those bigrams."""
    for batch in split_text_batches(batches):
        words, contexts, word_ids = _extract_bigram_ids(batch["text"])
        is_first = words.is_first(_key(contexts, word_ids))
        keys = np.column_stack(
            _build_factor_keys(contexts[is_first], word_ids[is_first])
        )
        offsets = lengths_to_offsets(is_first)[words.offsets]
        with_counts = batch.drop_columns("text").append_column(
            "bigrams", pa.array(np.diff(offsets))
        )
        yield with_counts.append_column(
            "keys", list_column(keys.ravel(), offsets * keys.shape[1])
        )


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit Platt scaling to a histogram of the examples' log ratios. Fixed-width bins bound the histogram's size."""
    bin_col = (
        F.round(col("log_ratio") * _LOG_RATIO_RESOLUTION).cast("long").alias("step")
    )
    by_bin = (
        _with_log_ratio(examples, model)
        .select(bin_col, "label", "weight")
        .groupBy("step")
    )
    histogram = (
        by_bin.agg(F.sum("weight"), expr("sum(label * weight)")).toArrow().drop_null()
    )
    bins, weights, toxic_weights = (
        column.to_numpy() for column in histogram.sort_by("step").columns
    )
    positives = toxic_weights.sum()
    negatives = weights.sum() - toxic_weights.sum()
    targets = toxic_weights * (positives + 1) / (positives + 2) + (
        weights - toxic_weights
    ) / (negatives + 2)
    design = np.column_stack([bins / _LOG_RATIO_RESOLUTION, np.ones(len(bins))])

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return weights @ np.logaddexp(0, logits) - targets @ logits

    params = np.array([0.0, math.log((positives + 1) / (negatives + 1))])
    for _ in range(50):
        scores = 0.5 + 0.5 * np.tanh(0.5 * design @ params)
        hessian = design.T * (weights * scores * (1 - scores)) @ design + 1e-9 * np.eye(
            2
        )
        newton_step = np.linalg.solve(hessian, design.T @ (weights * scores - targets))
        params = min(
            (params - newton_step / 2**halvings for halvings in range(12)), key=loss
        )
    return replace(model, slope=float(params[0]), intercept=float(params[1]))


def with_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the length-normalised ``log_ratio`` and toxicity ``score`` columns, computed over each full text.

    Text is split on non-alphanumeric ASCII characters, and A-Z is lowercased. Rows are scored independently of each
    other and of their ids, with no shuffle unless the model has a ``factor_table``. Null texts and texts without words
    get a null ratio and a score of 0.
    """
    score = 0.5 + 0.5 * tanh(0.5 * (model.slope * col("log_ratio") + model.intercept))
    return _with_log_ratio(docs, model).withColumn("score", coalesce(score, lit(0.0)))
