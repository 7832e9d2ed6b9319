"""Test the suffix-array repeat search against a brute-force count of every sliding window."""

import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from stallhouse.llm.batches import lengths_to_offsets
from stallhouse.llm.repeats import remove_repeats, find_repeat_groups, without_repeats
from stallhouse.llm.short_passages import find_repeated_short_passages
from stallhouse.llm.suffix_array import (
    Tile,
    split_into_tiles,
    collapse_duplicate_spans,
    maximal_repeats,
)
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    random_text,
)
from tests.test_costs import recorded_stages


def brute_force_remove_repeats(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if window_counts[text[start : start + min_length]] > 1:
                removed_mask[start : start + min_length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, spans, np.frombuffer(text, np.uint8)[~removed_mask].tobytes()


def test_removal_matches_brute_force_with_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr("stallhouse.llm.repeats._SEGMENT_WINDOWS", 700)
    rng = random.Random(1)
    passage = random_text(rng, 90)
    base_text = random_text(rng, 250)
    at_threshold = "".join(rng.choices("abcdef", k=400))
    texts = [
        f"{random_text(rng, rng.randint(0, 60))} {passage} {random_text(rng, rng.randint(0, 60))}"
        for _ in range(25)
    ]
    texts += [
        replace_random_words(rng, base_text, rng.randint(0, 3)) for _ in range(25)
    ]
    texts += [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{at_threshold[1:]}6",
        at_threshold[:399],
        at_threshold[:399],
        "a" * 400,
        "b" * 401,
        "do re " * 900,
    ]
    texts += [
        f"{random_text(rng, 9)} {repeat} {random_text(rng, 20)} {repeat}"
        for repeat in [random_text(rng, 80)]
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(rng)]
    result_df = remove_repeats(
        make_documents_df(spark, rows, ["removed", "kept", "start", "bucket"]),
        max_variants=4,
    )
    assert result_df.columns == ["doc_id", "text", "kept", "start", "bucket", "removed"]
    actual = [
        (row.doc_id, [list(span) for span in row.removed], bytes(row.kept))
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_remove_repeats(rows, 400))


def brute_force_passages(rows, min_words):
    """Yield each document's merged repeat spans that contain at least ``min_words`` words.

    A repeated substring counts if it has at least ``min_words`` words or is ``5 * min_words`` bytes long.
    """
    texts = [(text or "").encode() for _, text in rows]
    max_length = 5 * min_words
    repeat_masks = [np.zeros(len(text), bool) for text in texts]
    for length in range(1, max_length + 1):
        window_counts = Counter(
            text[start : start + length]
            for text in texts
            for start in range(len(text) - length + 1)
        )
        for text, mask in zip(texts, repeat_masks):
            for start in range(len(text) - length + 1):
                window = text[start : start + length]
                if window_counts[window] > 1 and (
                    length == max_length or len(window.split()) >= min_words
                ):
                    mask[start : start + length] = True
    for (doc_id, _), text, mask in zip(rows, texts, repeat_masks):
        spans = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, [
            [start, end]
            for start, end in spans
            if len(text[start:end].split()) >= min_words
        ]


@pytest.mark.parametrize("min_length", [24, 40, 64])
def test_removal_and_passage_detection_match_brute_force_across_min_lengths(
    spark, min_length
):
    rng = random.Random(5)
    # Synthetic blocks of short, long and periodic words, sliced at random so that repeats end mid-word and mid-character.
    blocks = [
        " ".join(rng.choices(["a", "bc", "def", "é", "è"], k=30)) for _ in range(3)
    ]
    blocks += [
        random_text(rng, 25),
        random_text(rng, 25),
        "to " * 40,
        "".join(rng.choices("abcdef", k=150)),
    ]

    def sample_excerpt():
        return (
            rng.choice("éĩ")
            + rng.choice(blocks)[rng.randrange(40) :][: rng.randint(10, 120)]
            + rng.choice("éè")
        )

    texts = [
        "".join(
            sample_excerpt() + random_text(rng, rng.randint(0, 2)) for _ in range(4)
        )
        for _ in range(20)
    ]
    rows = [*enumerate([*texts, texts[0]]), *make_edge_case_rows(rng, 100)]
    result_rows = remove_repeats(
        make_documents_df(spark, rows, ["source", "origin"]),
        min_length,
        passage_words=8,
    ).collect()
    removals = [
        (row.doc_id, [list(span) for span in row.removed], bytes(row.kept))
        for row in result_rows
    ]
    assert sort_rows(removals) == sort_rows(
        brute_force_remove_repeats(rows, min_length)
    )
    passages = [
        (row.doc_id, [list(span) for span in row.passages]) for row in result_rows
    ]
    assert sort_rows(passages) == sort_rows(brute_force_passages(rows, 8))


def test_text_outside_repeated_passages_is_searched_only_once(spark):
    rng = random.Random(6)
    passage = random_text(rng, 90)
    docs_df = make_documents_df(
        spark,
        list(
            enumerate([passage, passage, *[random_text(rng, 1000) for _ in range(20)]])
        ),
    )
    with recorded_stages(spark) as passage_only_stages:
        without_repeats(docs_df, min_length=250, min_words=50)
    with recorded_stages(spark) as combined_stages:
        result_df = remove_repeats(docs_df, min_length=400, passage_words=50)
    assert sum(stage.outputRecords() for stage in combined_stages) < 1.1 * sum(
        stage.outputRecords() for stage in passage_only_stages
    )
    assert sorted(
        row.doc_id for row in result_df.collect() if row.removed and row.passages
    ) == [0, 1]


def test_short_passage_search_writes_rows_per_word_not_per_byte(spark):
    rng = random.Random(7)
    passage = " ".join("".join(rng.choices("abcdefgh", k=3)) for _ in range(149))
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"{delimiter}{passage}{delimiter}")
            for doc_id, delimiter in enumerate("0123456789")
        ],
    )
    with recorded_stages(spark) as stages:
        spans = find_repeated_short_passages(
            docs_df, min_words=50, max_length=249
        ).collect()
    assert sum(stage.outputRecords() for stage in stages) < 3 * 10 * 100
    covered_offsets = defaultdict(set)
    for *key, start, end in spans:
        covered_offsets[tuple(key)].update(range(start, end))
    assert list(covered_offsets.values()) == [set(range(1, len(passage) + 1))] * 10


def test_repeats_within_a_document_write_fewer_rows_than_occurrences(spark):
    text = random_text(random.Random(8), 60) * 500
    with recorded_stages(spark) as stages:
        [row] = remove_repeats(make_documents_df(spark, [(1, f"<{text}>")])).collect()
    assert sum(stage.outputRecords() for stage in stages) < 100
    assert bytes(row.kept) == b"<>"


def test_repeat_group_contains_all_occurrences_at_full_length(spark):
    rng = random.Random(2)
    long_text, short_text = (
        random_text(rng, n_words).encode("ascii", "ignore").decode()
        for n_words in (300, 30)
    )
    rows = [
        (1, f"A{long_text}B"),
        (2, f"CC{long_text}D{short_text}E"),
        (3, f"{long_text}F"),
        (4, f"{short_text}G{short_text}H"),
        (5, random_text(rng, 99)),
    ]
    result_rows = sorted(
        find_repeat_groups(
            make_documents_df(spark, rows), min_length=60, max_variants=2
        ).collect()
    )
    groups = sorted(
        [row[1:] for row in group]
        for _, group in groupby(result_rows, lambda row: row.group_id)
    )
    assert groups == [
        [(1, 1, len(long_text)), (2, 2, len(long_text)), (3, 0, len(long_text))],
        [
            (2, len(long_text) + 3, len(short_text)),
            (4, 0, len(short_text)),
            (4, len(short_text) + 1, len(short_text)),
        ],
    ]


def test_repeat_groups_are_maximal_and_cover_removed_bytes(spark):
    rng = random.Random(3)
    blocks = [random_text(rng, rng.randint(2, 200)) for _ in range(6)] + ["ab" * 40]
    rows = [(doc_id, "".join(rng.choices(blocks, k=4))) for doc_id in range(12)]
    texts = [text.encode() for _, text in rows]
    covered_offsets = defaultdict(set)
    result_rows = sorted(
        find_repeat_groups(make_documents_df(spark, rows), min_length=30).collect()
    )
    for _, group in groupby(result_rows, lambda row: row.group_id):
        occurrences, (length,) = map(
            set, zip(*[((row.doc_id, row.start), row.length) for row in group])
        )
        [repeat] = {
            texts[doc_id][start : start + length] for doc_id, start in occurrences
        }
        pattern = re.compile(b"(?=%s)" % re.escape(repeat))
        assert occurrences == {
            (i, match.start())
            for i, text in enumerate(texts)
            for match in pattern.finditer(text)
        }
        assert (
            len({texts[doc_id][:start][-1:] or doc_id for doc_id, start in occurrences})
            > 1
        )
        assert (
            len(
                {
                    texts[doc_id][start + length :][:1] or doc_id
                    for doc_id, start in occurrences
                }
            )
            > 1
        )
        for doc_id, start in occurrences:
            covered_offsets[doc_id].update(range(start, start + length))
    for doc_id, spans, _ in brute_force_remove_repeats(rows, 30):
        assert covered_offsets[doc_id] == {
            offset for span in spans for offset in range(*span)
        }


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    passage = "0123456789abcdefghijklmnopqrstuvwxyz"
    rows = [(1, f"xé{passage}éx"), (2, f"yĩ{passage}èy"), (3, None), (4, passage)]
    result_df = without_repeats(
        make_documents_df(spark, rows, ["removed"]), min_length=30
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, "xééx", "extra"),
        (2, "yĩèy", "extra"),
        (3, None, "extra"),
        (4, "", "extra"),
    ]


@given(st.lists(st.text("ab", max_size=60), max_size=4), st.integers(1, 12))
def test_each_window_belongs_to_one_tile_and_equal_windows_share_an_anchor(
    texts, n_candidates
):
    data = "".join(texts).encode()
    offsets = lengths_to_offsets(np.array(list(map(len, texts)), np.int64))
    windows, anchors_by_window = [], defaultdict(set)
    for text_index, start, end, anchor in zip(
        *split_into_tiles(np.frombuffer(data, np.uint8), offsets, 12, n_candidates)
    ):
        for window_start in range(start, end - 11):
            windows.append((text_index, window_start - offsets[text_index]))
            anchors_by_window[data[window_start : window_start + 12]].add(
                anchor - window_start
            )
    assert windows == [
        (i, window_start)
        for i, text in enumerate(texts)
        for window_start in range(len(text) - 11)
    ]
    assert all(
        len(anchors) == 1 and 0 <= min(anchors) < n_candidates
        for anchors in anchors_by_window.values()
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(1, 4), st.integers(1, 3)), max_size=20
    )
)
def test_collapsing_duplicate_spans_preserves_counts_and_repeat_coverage(spans):
    hashes, start_deltas, counts = np.array(spans, np.int64).reshape(-1, 3).T
    starts = np.cumsum(start_deltas)
    counts_by_hash = np.bincount(hashes, counts)
    kept_indices, merged_counts, tail_lengths = collapse_duplicate_spans(
        hashes, starts, starts + 3, counts
    )
    assert (
        np.bincount(hashes[kept_indices], merged_counts).tolist()
        == counts_by_hash.tolist()
    )
    is_repeated = counts_by_hash[hashes] > 1
    covered_offsets = {
        starts[i] + offset
        for i, tail_length in zip(kept_indices, tail_lengths)
        if is_repeated[i]
        for offset in range(3 + tail_length)
    }
    assert covered_offsets == {
        start + offset for start in starts[is_repeated] for offset in range(3)
    }


@given(
    st.sets(st.tuples(st.text("ab", max_size=4), st.text("ab", max_size=4)), max_size=8)
)
@example({("aaba", ""), ("abaa", "a"), ("aba", ""), ("abaa", "")})
def test_interval_scan_reports_exactly_the_maximal_repeats(contexts):
    tiles = [
        Tile(variant, len(left), 1, f"{left}#{right}".encode())
        for variant, (left, right) in enumerate(contexts)
    ]
    occurrences = defaultdict(set)
    for tile in tiles:
        for start in range(tile.anchor + 1):
            for end in range(max(tile.anchor + 1, start + 3), len(tile.text) + 1):
                occurrences[tile.text[start:end]].add((tile.variant, start))

    def is_maximal(text):
        extensions = [
            extension
            for letter in (b"a", b"b")
            for extension in (letter + text, text + letter)
        ]
        return len(occurrences[text]) > max(
            1, *[len(occurrences.get(extension, ())) for extension in extensions]
        )

    assert dict(maximal_repeats(tiles, 3)) == {
        text: positions for text, positions in occurrences.items() if is_maximal(text)
    }
