"""Test the license scan against hand-labeled cases and a brute-force implementation. The notices are synthetic."""

import random
import re

from stallhouse.llm.license_rules import REACH, RULES, Rule
from stallhouse.llm.licenses import BASE_PHRASES, scan_licenses
from tests.llm.support import (
    assert_no_python_udfs,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
)

NOTICES = {
    "Licensed under the GNU General Public License, version 3.": ["gpl-3.0"],
    "Lesser General Public License as published by the Free Software Foundation; either version 2.1": [
        "lgpl-2.1"
    ],
    "GNU Affero General Public Licence": ["agpl"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Photo: CC BY-NC-SA 4.0, text: CC-BY": ["cc-by-nc-sa", "cc-by"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Copyright © 2019 Lumford. ALL RIGHTS\nRESERVED. Tous droits réservés.": [
        "copyright",
        "reserved",
        "reserved",
    ],
    "This text is not in the public domain, and the MIT license plate is no licence.": [],
    "a general public licensee, accby, all rights reservedé": [],
}


def collect_detected_labels(scanned_df):
    return [
        [detection.label for detection in row.detections]
        for row in scanned_df.orderBy("doc_id").collect()
    ]


def brute_force_license_scan(text):
    words = [
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    ]
    keywords, candidates, phrases = {rule.keyword for rule in RULES}, [], []
    for start in (start for start, word in enumerate(words) if word in keywords):
        lookahead = " ".join(words[start : start + REACH]) + " "
        phrases += [
            (start, label)
            for phrase, label in BASE_PHRASES.items()
            if lookahead.startswith(f"{phrase} ")
        ]
        matches = [
            (rule_index, re.match(f"(?:{rule.pattern}) ", lookahead))
            for rule_index, rule in enumerate(RULES)
        ]
        candidates += [
            (rule_index, start, start + match[0].count(" "))
            for rule_index, match in matches
            if match
        ]

    def is_subsumed_by(span, other):
        return (
            other[1] <= span[1]
            and span[2] <= other[2]
            and (span[1:] != other[1:] or other[0] < span[0])
        )

    maximal_spans = [
        span
        for span in candidates
        if not any(is_subsumed_by(span, other) for other in candidates)
    ]
    selected_spans = [
        a
        for a in maximal_spans
        if not any(b[0] < a[0] and b[1] < a[2] and a[1] < b[2] for b in maximal_spans)
    ]
    return (
        len(words),
        phrases,
        [span for span in selected_spans if RULES[span[0]].label],
    )


def test_rules_are_unique_and_start_with_a_literal_keyword():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 200
    assert all(
        re.fullmatch(r"\w+|©", rule.keyword)
        and rule.pattern[len(rule.keyword) + 1 :][:1] != "?"
        for rule in RULES
    )


def test_detects_expected_labels_in_sample_notices(spark):
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(NOTICES)))
    assert_no_python_udfs(scanned_df)
    assert collect_detected_labels(scanned_df) == list(NOTICES.values())


def test_earlier_rule_takes_precedence_unless_contained_in_a_longer_match(spark):
    rules = [
        Rule("first", "b c", 1),
        Rule("overlapping", "a b", 1),
        Rule("tied", "b [c]", 1),
        Rule("it's long", "x b c", 1),
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, enumerate(["a b c", "a b", "x b c"])),
        rules,
        phrases={},
    )
    assert collect_detected_labels(scanned_df) == [
        ["first"],
        ["overlapping"],
        ["it's long"],
    ]


def test_scan_matches_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        " ".join(words[start:])
        for notice in NOTICES
        for words in [notice.split()]
        for start in range(len(words))
    ]
    texts = [
        " ".join(rng.choice(fragments)[: rng.randint(5, 120)] for _ in range(12))
        for _ in range(60)
    ]
    rows = [
        *enumerate([*texts, "cc by " * 200, "ALL RİGHTS RESERVED \u212a"]),
        *make_edge_case_rows(rng),
    ]
    actual = [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.phrases)),
            [detection[2:] for detection in row.detections],
        )
        for row in scan_licenses(
            make_documents_df(spark, rows, ["phrases", "detections", "place"])
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force_license_scan(text)) for doc_id, text in rows
    )
