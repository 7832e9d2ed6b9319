"""Scanning texts for licences and rights notices with ordered signature rules, from built-in functions alone."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    exists,
    expr,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
)

from stallhouse.llm.expressions import (
    let,
    index_array,
    text_or_empty,
    with_struct_fields,
)
from stallhouse.llm.license_rules import REACH, RULES, Rule

BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Add, or replace, each whole text's ``n_words``, ``detections`` and ``phrases``. Nothing is shuffled.

    Words are split at all ASCII but letters and digits, have A-Z in lower case and are counted from 0. A rule is tried
    only where its keyword stands. A detection has a ``label``, a ``confidence``, the number of its ``rule`` and the
    words from ``start`` up to ``end``. One that lies within another is suppressed; if two of the rest overlap, or two
    are equally long, the earlier rule wins. ``phrases`` has the ``start`` and ``label`` of every place where one of the
    plain phrases stands, and nothing suppresses those.

    Every row is scanned on its own, whatever its id, in time linear in its length. Null and empty texts have no words
    and empty lists, and no documents give no rows.
    """
    keywords = {rule.keyword for rule in rules} | {
        phrase.partition(" ")[0] for phrase in phrases
    }

    def keyword_places(words: Column) -> Column:
        def place(start: Column) -> Column:
            ahead = concat(array_join(F.slice(words, start + 1, REACH), " "), lit(" "))
            return struct(
                start.alias("start"),
                words[start].alias("keyword"),
                ahead.alias("ahead"),
            )

        starts = F.filter(
            index_array(size(words)), lambda start: words[start].isin(sorted(keywords))
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            transform(starts, place).alias("phrases"),
        )

    def phrase_at(place: Column) -> Column:
        labels = [
            when(place["ahead"].startswith(f"{phrase} "), label)
            for phrase, label in phrases.items()
        ]
        return struct(
            place["start"].alias("start"),
            coalesce(*labels, lit(None).cast("string")).alias("label"),
        )

    def contains(other: Column, one: Column) -> Column:
        return (other["start"] < one["start"]) & (other["end"] >= one["end"])

    def overrules(other: Column, one: Column) -> Column:
        return (
            (other["start"] < one["end"])
            & (one["start"] < other["end"])
            & (other["rule"] < one["rule"])
        )

    def labelled(found: Column) -> Column:
        return F.filter(found, lambda one: one["label"].isNotNull())

    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    places = with_struct_fields(
        docs, let(regexp_extract_all(lowered, lit(_WORD), 0), keyword_places)
    )
    detections = _suppress_overlaps(
        _suppress_overlaps(_longest_matches("phrases", rules), contains), overrules
    )
    return places.withColumns(
        {
            "detections": labelled(detections),
            "phrases": labelled(transform("phrases", phrase_at)),
        }
    )


def _longest_matches(places: str, rules: Sequence[Rule]) -> Column:
    """At each place, the longest match among the rules of its keyword. Each task compiles a pattern once."""

    def quoted(text: str | None) -> str:
        return (
            "CAST(NULL AS STRING)"
            if text is None
            else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
        )

    attempts = defaultdict(list)
    for number, rule in enumerate(rules):
        matched = f"regexp_extract(place.ahead, {quoted(f'^(?:{rule.pattern}) ')}, 0)"
        attempts[rule.keyword].append(
            f"named_struct('matched', {matched}, 'priority', {-number}, 'label', {quoted(rule.label)}, "
            f"'confidence', {rule.confidence}D, 'start', place.start)"
        )
    # Matches at one place are prefixes of each other, so the greatest string is the longest.
    cases = " ".join(
        f"WHEN {quoted(keyword)} THEN array({', '.join(tried)})"
        for keyword, tried in attempts.items()
    )
    best = expr(
        f"transform({places}, place -> array_max(CASE place.keyword {cases} END))"
    )
    return transform(
        F.filter(best, lambda match: match["matched"] != ""),
        lambda match: struct(
            match["label"].alias("label"),
            match["confidence"].alias("confidence"),
            (-match["priority"]).alias("rule"),
            match["start"].alias("start"),
            (match["start"] + regexp_count(match["matched"], lit(" "))).alias("end"),
        ),
    )


def _suppress_overlaps(
    detections: Column, beats: Callable[[Column, Column], Column]
) -> Column:
    """The detections that no other beats. They start at different words, so any that overlap are near in the list."""

    def survivors(found: Column) -> Column:
        def unbeaten(one: Column, index: Column) -> Column:
            near = F.slice(found, greatest(index + 1 - REACH, lit(1)), 2 * REACH + 1)
            return ~exists(near, lambda other: beats(other, one))

        return F.filter(found, unbeaten)

    return let(detections, survivors)
