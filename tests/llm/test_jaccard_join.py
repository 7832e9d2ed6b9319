"""Test the Jaccard join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest

from stallhouse.llm.jaccard_join import JaccardJoin
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    random_text,
    random_words,
)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1) if words else 0)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = []
    for length, max_edits in ((200, 3), (120, 4), (60, 2)):
        base_text = random_text(rng, length)
        texts += [
            replace_random_words(rng, base_text, rng.randint(1, max_edits))
            for _ in range(30)
        ]
    sliding_words = random_words(rng, 400)
    boilerplate = random_text(rng, 100)
    texts += [
        " ".join(sliding_words[start : start + 100])
        for start in rng.sample(range(300), 45)
    ]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(5, 30))}" for _ in range(20)
    ]
    boundary_words = [f"w{i}" for i in range(105)]
    texts += [
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[:104]),
        " ".join(boundary_words[::-1][:83]),
        " ".join(boundary_words[::-1][:104]),
    ]
    texts += ["Two Words", "two\twords ", "two words more", "Été x", "été x"]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), *make_edge_case_rows(rng)]


@pytest.fixture(scope="module")
def expected(rows):
    """Return the minimum doc id per shingle set, the links between sets, and each set's connected component."""
    min_id_by_set = {shingle_set(text): None for _, text in rows if shingle_set(text)}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_set[shingle_set(text)] = doc_id
    links = [
        (a, b)
        for a, b in combinations(min_id_by_set, 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    components = {shingles: frozenset([shingles]) for shingles in min_id_by_set}
    for a, b in links:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return min_id_by_set, links, components


@pytest.fixture(scope="module")
def join(spark, rows):
    return JaccardJoin(
        make_documents_df(spark, rows, ["size", "node", "place", "row"]),
        part_size=4,
        segment_size=3,
    )


def get_min_id(min_id_by_set, members):
    return min(
        (
            min_id_by_set[member]
            for member in members
            if min_id_by_set[member] is not None
        ),
        default=None,
    )


def test_components_match_brute_force(join, rows, expected):
    min_id_by_set, _, components = expected
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    expected_rows = [
        (
            doc_id,
            len(shingles),
            get_min_id(min_id_by_set, components[shingles]) if shingles else doc_id,
        )
        for doc_id, shingles in doc_shingles
    ]
    assert sort_rows(join.components().collect()) == sort_rows(expected_rows)


def test_links_match_brute_force_including_pairs_at_threshold(join, expected):
    min_id_by_set, links, _ = expected
    expected_rows = [
        (*sorted([min_id_by_set[a], min_id_by_set[b]]), len(a & b) / len(a | b))
        for a, b in links
    ]
    assert 0.8 in [similarity for _, _, similarity in expected_rows]
    assert sort_rows(join.links().collect()) == sort_rows(expected_rows)


def test_keeps_one_row_per_component_and_all_empty_documents(join, rows, expected):
    min_id_by_set, _, components = expected
    deduplicated_df = join.one_per_component()
    assert deduplicated_df.columns == ["doc_id", "text", "size", "node", "place", "row"]
    representative_ids = [
        (get_min_id(min_id_by_set, members),)
        for members in set(components.values())
        if any(members)
    ]
    empty_doc_ids = [(doc_id,) for doc_id, text in rows if not shingle_set(text)]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        representative_ids + empty_doc_ids
    )


def test_links_near_duplicates_when_an_unmatched_set_shares_their_rare_shingles(spark):
    texts = []
    for seed in range(25):
        rng = random.Random(seed)
        prefix = random_words(rng, 100)
        suffix = random_words(rng, 60)
        # The third text has no unique shingles, but shares its suffix only with a text too dissimilar to match any other.
        word_lists = [
            prefix + random_words(rng, 5),
            prefix + random_words(rng, 5),
            prefix + suffix,
            prefix[-4:] + suffix + random_words(rng, 300),
        ]
        texts += map(" ".join, word_lists)
    pairs = combinations(enumerate(map(shingle_set, texts)), 2)
    links = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in pairs
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    assert [link[:2] for link in links] == [
        (doc_id, doc_id + 1) for doc_id in range(0, 100, 4)
    ]

    join = JaccardJoin(make_documents_df(spark, list(enumerate(texts))))
    assert sort_rows(join.links().collect()) == sort_rows(links)
    components = dict(join.components().select("doc_id", "component_id").collect())
    assert components == {doc_id: doc_id - (doc_id % 4 == 1) for doc_id in range(100)}
    assert sorted(row.doc_id for row in join.one_per_component().collect()) == sorted(
        set(components.values())
    )
