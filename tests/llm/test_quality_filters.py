"""Test text statistics, learned rules and the FTRL classifier. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from stallhouse.llm import quality_classifier
from stallhouse.llm.labels import get_consistent_labels
from stallhouse.llm.quality_classifier import (
    Ftrl,
    train_quality_model,
    with_quality_score,
)
from stallhouse.llm.quality_rules import (
    Condition,
    Rule,
    apply_rules,
    classify_with_learned_rules,
    learn_rules,
)
from stallhouse.llm.text_statistics import with_text_statistics
from stallhouse.operators.rows import create_local_df
from tests.llm.support import (
    assert_no_python_udfs,
    make_documents_df,
    sort_rows,
    make_labels_df,
    make_edge_case_rows,
    random_text,
    random_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
]


def brute_force_statistics(text):
    word_pattern = re.compile("[^ \t-\r]+")
    text = text or ""
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "a",
        "b",
        "📦",
        "é#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\v",
        "\u00a0",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)]
    rows = [
        *enumerate([*texts, "a a a", "a a a a", "ab c d a bc d", "do re " * 5000]),
        *make_edge_case_rows(rng),
    ]
    statistics_df = with_text_statistics(
        make_documents_df(spark, rows, ["n_words", "words"])
    )
    assert_no_python_udfs(statistics_df)
    expected = [(doc_id, *brute_force_statistics(text)) for doc_id, text in rows]
    assert sort_rows(
        statistics_df.select("doc_id", *COUNT_COLUMNS[:5]).collect()
    ) == sort_rows(expected)


def test_keeps_only_consistent_labels(spark):
    labels = [
        (1, 1),
        (1, 1),
        (1, None),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
    ]
    assert sort_rows(
        get_consistent_labels(make_labels_df(spark, labels)).collect()
    ) == [(1, 1), (5, 0)]


def make_statistics_df(spark, rows):
    filled_rows = [
        (doc_id, *[row.get(name, 0) for name in COUNT_COLUMNS])
        for doc_id, row in enumerate(rows)
    ]
    return create_local_df(
        spark,
        filled_rows,
        ", ".join(f"{name} long" for name in ["doc_id", *COUNT_COLUMNS]),
    )


def test_recovers_ground_truth_rules_from_noisy_labels(spark):
    rng = random.Random(2)
    rows = [
        {
            "n_words": 200,
            "word_chars": 1000,
            **{
                name: rng.randrange(100)
                for name in ("n_symbols", "n_capitals", "n_digits")
            },
        }
        for _ in range(6000)
    ]
    true_labels = [
        not (row["n_symbols"] >= 85 or row["n_capitals"] >= 70 and row["n_digits"] < 30)
        for row in rows
    ]
    noisy_labels = [
        (doc_id, int(label != (rng.random() < 0.03)))
        for doc_id, label in enumerate(true_labels[:4000])
    ]
    rules = learn_rules(
        make_statistics_df(spark, rows),
        make_labels_df(spark, noisy_labels),
        max_conditions=3,
    )
    assert len(rules) <= 3
    assert Condition("symbols_per_mille", True, 85) in [
        rule.conditions[0] for rule in rules
    ]
    held_out = sorted(
        apply_rules(make_statistics_df(spark, rows), rules)
        .filter("doc_id >= 4000")
        .collect()
    )
    assert np.mean([row.kept == true_labels[row.doc_id] for row in held_out]) > 0.98


def test_reports_first_matching_rule_and_applies_exact_base_filter_thresholds(spark):
    rules = [
        Rule((Condition("words", True, 70),)),
        Rule((Condition("words", True, 60), Condition("words", False, 90))),
    ]
    rows = [
        {"n_words": n_words, "n_repeat_words": n_repeat_words}
        for n_words, n_repeat_words in ((49, 0), (50, 25), (50, 26), (60, 0), (70, 0))
    ]
    assert [
        row[-3:]
        for row in sorted(apply_rules(make_statistics_df(spark, rows), rules).collect())
    ] == [
        (True, False, None),
        (False, True, None),
        (True, False, None),
        (False, False, "words >= 60 AND words < 90"),
        (False, False, "words >= 70"),
    ]


def test_only_base_filter_applies_without_negative_examples(spark):
    rows = make_edge_case_rows(random.Random(3))
    classified_df = classify_with_learned_rules(
        make_documents_df(spark, rows, ["kept", "label"]),
        make_labels_df(spark, [(9005, 1), (9000, 1)]),
    )
    expected = [(doc_id, len((text or "").split()) >= 50) for doc_id, text in rows]
    assert sort_rows(classified_df.select("doc_id", "kept").collect()) == sort_rows(
        expected
    )


def test_single_ftrl_update_matches_manual_calculation():
    optimizer, (z, n) = Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5), np.zeros((2, 3))
    optimizer.update(z, n, np.array([0, 2]), np.array([1.0, 0.1]), label=1)
    assert [*z, *n] == pytest.approx([-0.5, 0, -0.05, 0.25, 0, 0.0025])
    assert optimizer.weights(z, n).tolist() == [pytest.approx(0.4 / 2), 0, 0]


def test_classifier_generalizes_with_sharded_training(spark, monkeypatch):
    rng = random.Random(4)
    spam_generators = [
        lambda words: "### ".join(words),
        lambda words: " ".join(words[:3] * 20),
        lambda words: " ".join(rng.choice([word, "buy now"]) for word in words),
    ]
    true_labels = [rng.random() < 0.7 for _ in range(600)]
    texts = [
        (
            random_text(rng, rng.randint(20, 90))
            if label
            else rng.choice(spam_generators)(random_words(rng, 50))
        )
        for label in true_labels
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(rng)]
    docs_df = make_documents_df(spark, rows, ["score", "label", "vector"])
    labels_df = make_labels_df(
        spark,
        [*enumerate(map(int, true_labels[:400])), (9000, 1), (9005, 1), (9006, 1)],
    )
    monkeypatch.setattr(quality_classifier, "_SHARD_BYTES", 200_000)
    model = train_quality_model(docs_df, labels_df, max_examples=350)
    scores = with_quality_score(docs_df, model).select("doc_id", "score").collect()
    assert sort_rows(row[:1] for row in scores) == sort_rows(row[:1] for row in rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert (
        np.mean(
            [
                (dict(scores)[doc_id] >= 0.5) == true_labels[doc_id]
                for doc_id in range(400, 600)
            ]
        )
        >= 0.98
    )
