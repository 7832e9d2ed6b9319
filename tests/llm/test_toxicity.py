"""Test the class-conditional language models used for toxicity scoring. The insults are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stallhouse.llm import toxicity
from stallhouse.llm.toxicity import train_toxicity_model, with_toxicity_score
from stallhouse.llm.words import split_words
from tests.llm.support import (
    EDGE_CASE_COLUMN_NAMES,
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_labels_df,
    make_edge_case_rows,
    random_words,
)

# The last insult is toxic only as a bigram: its words are benign individually and in reverse order.
INSULTS = ["Grobnik!", "snarlwit", "go away"]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    true_labels = [rng.random() < 0.2 for _ in range(1500)]

    def make_text(is_toxic):
        words = [
            *random_words(rng, rng.randint(30, 60)),
            *[rng.choice(INSULTS if is_toxic else ["", "", "away go"])] * 3,
        ]
        return " ".join(rng.sample(words, len(words)))

    return [
        *enumerate(map(make_text, true_labels)),
        *make_edge_case_rows(rng),
    ], true_labels


def train_on_corpus(spark, corpus, **train_kwargs):
    rows, true_labels = corpus
    labels_df = make_labels_df(
        spark,
        [
            *enumerate(map(int, true_labels[:1100])),
            (9000, 1),
            (9001, 0),
            (9005, 0),
            (9006, None),
        ],
    )
    return train_toxicity_model(
        make_documents_df(spark, rows, ["label", "key"]), labels_df, **train_kwargs
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_on_corpus(spark, corpus)


def test_classifies_held_out_texts_including_by_word_order(spark, corpus, model):
    rows, true_labels = corpus
    docs_df = make_documents_df(spark, rows, ["score", "log_ratio"])
    scores = with_toxicity_score(docs_df, model).select("doc_id", "score").collect()
    assert sort_rows(row[:1] for row in scores) == sort_rows(row[:1] for row in rows)
    assert all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert (
        np.mean(
            [
                (scores[doc_id] >= 0.3) == true_labels[doc_id]
                for doc_id in range(1100, 1500)
            ]
        )
        > 0.96
    )
    assert scores[9000] == scores[9001] == scores[9002] == 0
    assert scores[9004] < 0.3


def test_scores_match_when_bigrams_exceed_broadcast_limit(spark, corpus, model):
    join_model = train_on_corpus(spark, corpus, broadcast_limit=len(model.keys) - 1)
    assert (
        join_model.factor_table.count() == len(model.keys) > len(join_model.keys) == 0
    )

    rows = corpus[0]
    docs_df = make_documents_df(
        spark, rows + rows[:50], ["log_ratio", "key", "row", *EDGE_CASE_COLUMN_NAMES]
    )
    expected, actual = (
        sort_rows(
            with_toxicity_score(docs_df, scoring_model).drop("log_ratio").collect()
        )
        for scoring_model in (model, join_model)
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=1e-5
    )
    assert with_toxicity_score(make_documents_df(spark, []), join_model).collect() == []


def assert_valid_distributions(model, vocabulary_size):
    vocabulary = model.vocabulary.toPandas()
    unseen_hashes = np.arange(2, 2 + vocabulary_size - len(vocabulary)) << 32
    word_hashes = np.append(vocabulary.word, unseen_hashes)
    shared_factors = np.append(vocabulary.shared, np.full(len(unseen_hashes), 0.75))
    for context in [
        0,
        12345,
        *split_words(pa.array(["go away grobnik"])).hashes.view(np.int64),
    ]:
        probabilities = (
            model.likelihoods(np.full_like(word_hashes, context), word_hashes)
            * shared_factors[:, None]
        )
        assert probabilities.min() > 0
        assert probabilities.sum(axis=0, dtype=float) == pytest.approx([1, 1], abs=1e-4)


def test_both_class_models_are_valid_distributions_for_any_context(model):
    assert_valid_distributions(model, 1 << 21)


def test_vocabulary_can_exceed_size_assumed_by_smoothing(
    spark, corpus, model, monkeypatch
):
    monkeypatch.setattr(toxicity, "_LEAST_VOCABULARY", 100)
    retrained_model = train_on_corpus(spark, corpus)
    assert retrained_model.vocabulary.count() == model.vocabulary.count() > 100
    assert_valid_distributions(retrained_model, model.vocabulary.count() + 1)


def test_hash_prefix_collision_does_not_make_benign_word_toxic(model):
    insult_prefix, benign_prefix = split_words(
        pa.array(["grobnik tame55492"])
    ).hashes >> np.uint64(64 - 21)
    assert insult_prefix == benign_prefix
    texts = [f"qqq {word} zzz" for word in ("grobnik", "tame55492", "yyy")]
    insult_ratio, collision_ratio, unseen_ratio = model.log_ratios(pa.array(texts))
    assert collision_ratio == pytest.approx(unseen_ratio, abs=1e-5)
    assert collision_ratio < 0 < insult_ratio


def test_unseen_words_back_off_equally_and_log_ratio_is_length_invariant(model):
    texts = ["qqq zzz", "yyy xxx", "qqq grobnik zzz " * 500, "qqq GROBNIK, zzz " * 5000]
    unseen_ratio, other_unseen_ratio, insult_ratio, long_insult_ratio = (
        model.log_ratios(pa.array(texts))
    )
    assert unseen_ratio == pytest.approx(other_unseen_ratio, abs=1e-5)
    assert unseen_ratio < 0 < insult_ratio == pytest.approx(long_insult_ratio, abs=1e-4)


def test_near_duplicates_of_toxic_text_do_not_make_its_benign_words_toxic(
    spark, corpus
):
    (rows, true_labels), rng = corpus, random.Random(2)
    benign_text = " ".join(f"plain{i}" for i in range(300))
    near_duplicates = [
        (20_000 + i, f"{replace_random_words(rng, benign_text, 1)} snarlwit")
        for i in range(40)
    ]
    labels_df = make_labels_df(
        spark,
        [
            *enumerate(map(int, true_labels)),
            *[(doc_id, 1) for doc_id, _ in near_duplicates],
        ],
    )
    model = train_toxicity_model(
        make_documents_df(spark, rows + near_duplicates), labels_df
    )
    [(score,)] = (
        with_toxicity_score(make_documents_df(spark, [(1, benign_text)]), model)
        .select("score")
        .collect()
    )
    assert score < 0.3


def test_single_class_labels_give_every_text_the_smoothed_prior(spark):
    docs_df = make_documents_df(
        spark, [(1, "one text"), (2, "another text"), (3, "unlabelled")]
    )
    model = train_toxicity_model(docs_df, make_labels_df(spark, [(1, 0), (2, 0)]))
    assert [
        row.score for row in with_toxicity_score(docs_df, model).collect()
    ] == pytest.approx([0.25] * 3)


def test_multi_pass_counting_halves_largest_shuffle_and_produces_same_model(
    spark, corpus, model, monkeypatch
):
    examples_df = make_documents_df(spark, corpus[0]).selectExpr(
        "text", "0 AS label", "1D AS weight"
    )
    rows_per_pass = [
        toxicity._materialize_ngram_counts(examples_df, pass_index).count()
        for pass_index in range(toxicity._COUNTING_TURNS)
    ]
    monkeypatch.setattr(toxicity, "_COUNTING_TURNS", 1)
    assert (
        max(rows_per_pass) < 0.6 * sum(rows_per_pass)
        and sum(rows_per_pass)
        == toxicity._materialize_ngram_counts(examples_df, 0).count()
    )
    single_pass_model = train_on_corpus(spark, corpus)
    assert np.array_equal(single_pass_model.keys, model.keys)
    assert single_pass_model.factors == pytest.approx(
        model.factors
    ) and single_pass_model.scale == pytest.approx(model.scale)


@pytest.mark.parametrize("text, expected", [(None, 0), ("x", 2)])
def test_ngram_counting_handles_empty_pass(text, expected):
    batch = pa.record_batch(
        {"text": pa.array([text], pa.string()), "label": [1], "weight": [1.0]}
    )
    batches_per_pass = [
        toxicity._count_ngrams(iter([batch]), pass_index)
        for pass_index in range(toxicity._COUNTING_TURNS)
    ]
    assert (
        sum(len(counts) for batches in batches_per_pass for counts in batches)
        == expected
    )
