"""Test bin completion against an exhaustive search, and packed sequences against the input documents."""

import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stallhouse.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from stallhouse.llm.packing import tokenize_and_chunk, pack_chunks, assemble_sequences
from stallhouse.llm.tokenization import tokenizer_file
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    random_text,
)
from tests.llm.test_tokens import encode_with_reference


def optimal_bin_count(sizes, capacity):
    @cache
    def solve_subset(subset):
        def pack_item_last(item):
            bin_count, load = solve_subset(subset - {item})
            return (
                (bin_count, load + sizes[item])
                if load + sizes[item] <= capacity
                else (bin_count + 1, sizes[item])
            )

        return min(map(pack_item_last, subset), default=(0, capacity))

    return solve_subset(frozenset(range(len(sizes))))[0]


@settings(max_examples=250, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 40), max_size=10)
    | st.lists(st.integers(8, 21), min_size=7, max_size=10)
)
@example([20, 16, 16, 12, 8, 8])
def test_small_instances_are_packed_optimally(sizes):
    bins = complete_bins(sizes, 40, effort=10**6)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(sum(items) <= 40 for items in bins)
    assert bin_count_lower_bound(sizes, 40) <= len(bins) == optimal_bin_count(sizes, 40)


def test_bin_completion_matches_or_beats_best_fit_with_zero_search_budget():
    rng = random.Random(1)
    sizes = [rng.randint(250, 500) for _ in range(3000)]
    assert len(complete_bins(sizes, 1024, effort=0)) < len(
        best_fit_decreasing(sizes, 1024)
    )
    assert len(complete_bins([341] * 3000 + [1] * 3000, 1024, effort=0)) == 1002
    assert len(complete_bins([400] * 3001, 1024, effort=0)) == 1501


def test_packed_sequences_preserve_document_token_ids(spark):
    rng = random.Random(2)
    boundary_texts = [" a" * 63, " a" * 64, " a" * 127]
    rows = [
        *enumerate(
            [
                *boundary_texts,
                *[random_text(rng, rng.randint(1, 40)) for _ in range(300)],
            ]
        ),
        *make_edge_case_rows(rng, 3000),
    ]
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, rows, ["length", "ids"]),
        tokenizer_file(),
        end_id=2,
        capacity=64,
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'extra' AS serial", "'extra' AS offset"),
        capacity=64,
        group_size=100,
    )
    packed_rows = packed_df.orderBy("offset").collect()

    expected = []
    for doc_id, text in rows:
        token_ids = np.array(encode_with_reference(text, 2), "<u4")
        bounds = [0, *range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)]
        expected += [
            (doc_id, i, start, end - start, token_ids[start:end].tobytes())
            for i, (start, end) in enumerate(zip(bounds, bounds[1:]))
        ]
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(expected)

    sequence_bytes = defaultdict(bytes)
    for row in packed_rows:
        assert 4 * row.offset == len(sequence_bytes[row.sequence_id])
        sequence_bytes[row.sequence_id] += row.ids
    assert max(map(len, sequence_bytes.values())) == 4 * 64
    assert len(sequence_bytes) < 1.02 * sum(row.length for row in packed_rows) / 64
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequence_bytes


def test_rejects_chunks_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            spark.sql("SELECT explode(array(0, 1, 1024, 1025, NULL)) AS length")
        )
