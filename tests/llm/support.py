"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

from stallhouse.operators.rows import create_local_df

SYLLABLES = [
    "an",
    "ber",
    "ci",
    "dö",
    "el",
    "fu",
    "gé",
    "ho",
    "ix",
    "ju",
    "ka",
    "lo",
    "mu",
    "ña",
    "or",
    "語",
]
# Names that collide with the operators' internal columns, and one that needs quoting.
EDGE_CASE_COLUMN_NAMES = [
    "_text_high",
    "_text_low",
    "_route",
    "_spans",
    "the longest name, with a.dot",
]


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(random_words(rng, word_count))


def replace_random_words(rng: random.Random, text: str, edit_count: int) -> str:
    """Return the text with ``edit_count`` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), edit_count):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(
    rng: random.Random, long_text_words: int = 20_000
) -> list[tuple]:
    """Build rows with null, empty, blank and very long texts, null ids, a duplicate row and an id with two texts."""
    duplicate_row = (9005, random_text(rng, 90))
    text_edge_cases = [
        (9000, None),
        (9001, ""),
        (9002, " \n\t "),
        (9003, "x"),
        (9004, random_text(rng, long_text_words)),
    ]
    return [
        *text_edge_cases,
        duplicate_row,
        duplicate_row,
        (9006, random_text(rng, 70)),
        (9006, random_text(rng, 60)),
        (None, random_text(rng, 80)),
        (None, None),
    ]


def make_documents_df(spark, rows, extra_columns=()):
    """Create a DataFrame of (doc_id, text) rows, with optional extra columns for testing column name collisions."""
    schema = ", ".join(
        ["doc_id long", "text string", *[f"`{name}` string" for name in extra_columns]]
    )
    return create_local_df(
        spark, [(*row, *["extra"] * len(extra_columns)) for row in rows], schema
    )


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def assert_no_python_udfs(df):
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
