"""An interpretable quality filter: a list of threshold rules, learned by sequential covering.

Rules are grown by FOIL gain on two thirds of the labelled documents and pruned on the rest (Cohen, "Fast Effective
Rule Induction"). Spark aggregates over all labelled rows; only bounded-size histograms are collected to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    length,
    lit,
    pmod,
    posexplode,
    rpad,
    substring,
    when,
    xxhash64,
)

from stallhouse.llm.labels import get_consistent_labels
from stallhouse.llm.storage import stored
from stallhouse.llm.text_statistics import with_text_statistics
from stallhouse.operators.joins import skew_join

# Features are integers, so thresholds behave identically in training and inference.
FEATURES = {
    "words": "n_words",
    "characters_per_100_words": "100 * word_chars DIV greatest(n_words, 1)",
    "words_per_line": "n_words DIV greatest(n_lines, 1)",
    "symbols_per_mille": "1000 * n_symbols DIV greatest(word_chars, 1)",
    "capitals_per_mille": "1000 * n_capitals DIV greatest(word_chars, 1)",
    "digits_per_mille": "1000 * n_digits DIV greatest(word_chars, 1)",
    "repeated_lines_per_mille": "1000 * n_dup_lines DIV greatest(n_lines, 1)",
    "repeated_words_per_mille": "1000 * n_repeat_words DIV greatest(n_words, 1)",
}
_THRESHOLD_DIGITS = 2


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature >= threshold`` if ``at_least`` is true, otherwise ``feature < threshold``."""

    feature: str
    at_least: bool
    threshold: int

    def holds(self) -> Column:
        value = expr(FEATURES[self.feature])
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """Rejects the documents that meet all of its conditions."""

    conditions: tuple[Condition, ...] = ()

    def fires(self) -> Column:
        return reduce(
            and_, [condition.holds() for condition in self.conditions], lit(True)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


class _Coverage(NamedTuple):
    """Counts of the bad and good documents that a rule covers in the growing and pruning sets."""

    bad: int = 0
    good: int = 0
    pruning_bad: int = 0
    pruning_good: int = 0

    def plus(self, other: _Coverage, factor: int = 1) -> _Coverage:
        return _Coverage(
            *[count + factor * other_count for count, other_count in zip(self, other)]
        )

    def gain_over(self, baseline: _Coverage) -> float:
        if not self.bad:
            return 0.0
        return self.bad * math.log2(
            self.bad
            * (baseline.bad + baseline.good)
            / (baseline.bad * (self.bad + self.good))
        )

    def worth(self) -> float:
        """Return the precision on the pruning set, Laplace-smoothed towards 0.5 for small samples."""
        return (self.pruning_bad + 1) / (self.pruning_bad + self.pruning_good + 2)


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build an ordered CASE expression over the text statistics that returns the first matching rule, or null."""
    no_rule = when(lit(False), lit(None).cast("string"))
    return reduce(
        lambda case_expr, rule: case_expr.when(rule.fires(), str(rule)), rules, no_rule
    )


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    max_rules: int = 10,
    max_conditions: int = 4,
    min_covered: int = 2,
) -> list[Rule]:
    """Learn rules that match documents labelled 0, training each on the documents that no earlier rule covers.

    Learning stops when a rule covers fewer than ``min_covered`` bad documents or is wrong more often than right.
    Returns an empty list if either class has no examples. Duplicate rows count once, and ties are broken in favour of
    the condition with the widest gap around its threshold.
    """
    labelled = skew_join(statistics, get_consistent_labels(labels), "doc_id").distinct()
    examples = stored(
        labelled.withColumn("pruning", pmod(xxhash64("doc_id"), lit(3)) == 0),
        "rule-examples",
    )
    rules: list[Rule] = []
    while len(rules) < max_rules:
        candidates = list(
            _grow_rule(
                examples.filter(first_matching_rule(rules).isNull()), max_conditions
            )
        )
        if not candidates:
            break
        rule, coverage = max(
            reversed(candidates), key=lambda candidate: candidate[1].worth()
        )
        num_bad = coverage.bad + coverage.pruning_bad
        num_good = coverage.good + coverage.pruning_good
        if coverage.worth() < 0.5 or num_bad <= num_good or num_bad < min_covered:
            break
        rules.append(rule)
    return rules


def _grow_rule(
    examples: DataFrame, max_conditions: int
) -> Iterator[tuple[Rule, _Coverage]]:
    """Yield the rule and its coverage after each added condition, until it covers no good growing-set document."""
    rule = Rule()
    for _ in range(max_conditions):
        best = max(
            _candidate_conditions(examples.filter(rule.fires())),
            key=lambda candidate: candidate[:2],
            default=None,
        )
        if best is None or best[0] <= 0:
            return
        _, _, condition, coverage = best
        rule = Rule((*rule.conditions, condition))
        yield rule, coverage
        if not coverage.good:
            return


def _candidate_conditions(
    examples: DataFrame,
) -> Iterator[tuple[float, float, Condition, _Coverage]]:
    """Yield (FOIL gain, relative gap, condition, coverage) for every condition that splits the examples."""
    for feature, histogram in _histograms(examples).items():
        total = reduce(_Coverage.plus, histogram.values())
        cumulative = _Coverage()
        values = sorted(histogram)
        for low, high in zip(values, values[1:]):
            cumulative = cumulative.plus(histogram[low])
            midpoint = _round_down_threshold((low + high + 1) // 2)
            threshold = midpoint if midpoint > low else high
            for at_least, coverage in (
                (True, total.plus(cumulative, -1)),
                (False, cumulative),
            ):
                gap = (high - low) / values[-1]
                yield coverage.gain_over(total), gap, Condition(
                    feature, at_least, threshold
                ), coverage


def _round_down_threshold(value: int) -> int:
    return int(str(value)[:_THRESHOLD_DIGITS].ljust(len(str(value)), "0"))


def _histograms(examples: DataFrame) -> dict[str, dict[int, _Coverage]]:
    """Build a histogram per feature, binned to two significant digits (fewer than 1,700 bins for 64-bit values)."""
    values = posexplode(
        array(*[expr(sql_expr) for sql_expr in FEATURES.values()])
    ).alias("feature", "value")
    digits = col("value").cast("string")
    rounded = rpad(substring(digits, 1, _THRESHOLD_DIGITS), length(digits), "0").cast(
        "long"
    )
    count_exprs = [
        count_if((col("pruning") == pruning) & (col("label") == label))
        for pruning in (False, True)
        for label in (0, 1)
    ]
    bin_counts = (
        examples.select("label", "pruning", values)
        .groupBy("feature", rounded)
        .agg(*count_exprs)
    )
    feature_names = list(FEATURES)
    histograms = defaultdict(dict)
    for feature_idx, value, *counts in sorted(bin_counts.collect()):
        histograms[feature_names[feature_idx]][value] = _Coverage(*counts)
    return histograms


def apply_rules(
    statistics: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive), ``kept``, and the first learned ``rule`` that matches."""
    word_count = col("n_words")
    base_failed = (word_count < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * word_count
    )
    rule = first_matching_rule(rules)
    return statistics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & rule.isNull(), "rule": rule}
    )


def classify_with_learned_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn rules from ``labels`` (doc_id, label; 1 is good) and return each row's text statistics and filter result.

    Returns one row per input row, including duplicates and null ids; columns other than ``doc_id`` and ``text`` are
    ignored. Null and empty texts have no words and fail the base filter. Long texts are never truncated, and empty
    input produces empty output.
    """
    statistics = stored(
        with_text_statistics(docs.select("doc_id", "text")).drop("text"),
        "text-statistics",
    )
    return apply_rules(statistics, learn_rules(statistics, labels))
