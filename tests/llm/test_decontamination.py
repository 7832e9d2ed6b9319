"""Test spaced-seed matching against a brute-force comparison of every benchmark item at every position."""

import random
import re

import pytest

from stallhouse.llm import decontamination
from stallhouse.llm.decontamination import (
    SpacedSeeds,
    benchmark_overlaps,
    decontaminate,
)
from stallhouse.operators.rows import create_local_df
from tests.llm.support import (
    assert_no_python_udfs,
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    random_text,
)


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def brute_force_matches(text, items):
    words = re.findall(r"\w+", (text or "").lower())
    matches = set()
    for item_id, item_text in items:
        item_words = re.findall(r"\w+", (item_text or "").lower())
        window_size, max_mismatches = (
            (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
        )
        starts = {
            position - index
            for position, word in enumerate(words)
            for index, item_word in enumerate(item_words)
            if word == item_word
        }
        for start in starts if len(item_words) >= 8 else ():
            is_match = [
                0 <= start + index < len(words) and words[start + index] == word
                for index, word in enumerate(item_words)
            ]
            matching_offsets = [
                offset
                for offset in range(len(item_words) - window_size + 1)
                if is_match[offset : offset + window_size].count(False)
                <= max_mismatches
            ]
            if matching_offsets:
                last_position = (
                    min(start + matching_offsets[-1] + window_size, len(words)) - 1
                )
                matches.add(
                    (
                        item_id,
                        max(start + matching_offsets[0], 0),
                        last_position,
                        sum(is_match),
                        len(item_words),
                    )
                )
    return sort_rows(matches)


@pytest.mark.parametrize("broadcast", [True, False])
def test_overlaps_match_brute_force_with_and_without_broadcast(
    spark, monkeypatch, broadcast
):
    rng = random.Random(1)
    items = [
        (item_id, random_text(rng, length))
        for item_id, length in enumerate([7, 8, 12, 13, 13, 14, 20, 40])
    ]
    texts = [text.upper().replace(" ", ",\n") for _, text in items] + [
        items[-1][1][40:],
        "la " * 60,
    ]
    for _ in range(250):
        passage = replace_random_words(rng, rng.choice(items)[1], rng.randint(0, 5))
        texts.append(
            f"{random_text(rng, rng.randint(0, 9))} {passage} {random_text(rng, rng.randint(0, 9))}"
        )
    items += [
        items[-1],
        (None, items[3][1]),
        (7, random_text(rng, 15)),
        (8, None),
        (9, ""),
        (10, "la " * 14),
    ]
    rows = [
        *enumerate(texts),
        (None, texts[5]),
        (5, texts[5]),
        *make_edge_case_rows(rng, 2000),
    ]
    if not broadcast:
        monkeypatch.setattr(
            decontamination, "broadcast_if_few", lambda df, *_: df.hint("merge")
        )

    overlaps_df = benchmark_overlaps(
        make_documents_df(spark, rows, ["overlaps", "seed", "item_id"]),
        make_benchmark_df(spark, items),
    )
    assert_no_python_udfs(overlaps_df)
    expected = [(doc_id, brute_force_matches(text, items)) for doc_id, text in rows]
    assert 100 < sum(bool(matches) for _, matches in expected) < 200
    assert sort_rows(
        (row.doc_id, sort_rows(row.overlaps)) for row in overlaps_df.collect()
    ) == sort_rows(expected)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask finds"):
        SpacedSeeds(masks=("111111",))


def test_empty_benchmark_removes_no_documents(spark):
    docs = make_documents_df(
        spark, make_edge_case_rows(random.Random(2)), ["overlaps", "row"]
    )
    assert sort_rows(
        decontaminate(docs, make_benchmark_df(spark, [])).collect()
    ) == sort_rows(docs.collect())
