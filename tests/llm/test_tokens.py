"""Test tokenization, the ORC token store and the separator scan."""

import json
import random
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from stallhouse.llm.token_counts import count_tokens
from stallhouse.llm.token_store import (
    compute_checksums,
    read_token_store,
    write_token_store,
)
from stallhouse.llm.tokenization import (
    _safe_split_points,
    encoder_factory,
    tokenizer_file,
)
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    random_text,
)
from tests.support import session_settings

FRAGMENTS = [
    *" \n\t\r.,!#'aZ1é語📦\x00\x1f\x85\u00a0\u2003\u3000",
    " ",
    " ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TRICKY_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


@cache
def library(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(tokenizer_file(name))


def encode_with_reference(text, end_id, name="byte_bpe_50k.json"):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


def encode_to_lists(encoder, texts):
    encoded_slices = encoder.encode(
        pa.record_batch([pa.array(texts, pa.string())], ["text"])
    )
    return [
        ids[start:end].tolist()
        for _, ids, offsets in encoded_slices
        for start, end in zip(offsets, offsets[1:])
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_reference_tokenizer_on_full_texts(spark, name):
    encoder = encoder_factory(spark, tokenizer_file(name), end_id=7)()

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.none() | TRICKY_TEXT, max_size=5))
    def assert_matches_reference(texts):
        assert encode_to_lists(encoder, texts) == [
            encode_with_reference(text, 7, name) for text in texts
        ]

    assert_matches_reference()
    unicode_texts = [
        f" a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x500)
    ]
    assert encode_to_lists(encoder, unicode_texts) == [
        encode_with_reference(text, 7, name) for text in unicode_texts
    ]
    multi_slice_texts = [
        random_text(random.Random(seed), 70_000) if seed % 2 else None
        for seed in range(5)
    ]
    assert encode_to_lists(encoder, multi_slice_texts) == [
        encode_with_reference(text, 7, name) for text in multi_slice_texts
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(TRICKY_TEXT)
def test_safe_split_points_preserve_pre_tokenization(text):
    def pre_tokenize(chunk):
        return [word for word, _ in library().pre_tokenizer.pre_tokenize_str(chunk)]

    data = text.encode()
    split_points = _safe_split_points(
        np.frombuffer(data, np.uint8), np.array([0, len(data)])
    )
    assert [
        word
        for start, end in zip(split_points, split_points[1:])
        for word in pre_tokenize(data[start:end].decode())
    ] == pre_tokenize(text)


def test_added_token_containing_space_is_not_split(spark, tmp_path):
    tokenizer_config = json.loads(Path(tokenizer_file()).read_text())
    tokenizer_config["added_tokens"].append(
        {**tokenizer_config["added_tokens"][0], "id": 50257, "content": "two words"}
    )
    (tmp_path / "tokenizer.json").write_text(json.dumps(tokenizer_config))
    assert encode_to_lists(
        encoder_factory(spark, str(tmp_path / "tokenizer.json"), 0)(), ["two words"]
    ) == [[50257, 0]]


def test_token_store_round_trips_ids_in_document_order(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        *[
            (doc_id, random_text(rng, 20) + "!")
            for doc_id in rng.sample(range(-50, 5000), 200)
        ],
        *make_edge_case_rows(rng),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            make_documents_df(spark, rows, ["shard", "ids", "origin"]),
            str(tmp_path),
            tokenizer_file(),
            end_id=0,
        )
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 1

    tokens_df = read_token_store(spark, str(tmp_path))
    stored_rows = tokens_df.orderBy("start").collect()
    assert sort_rows((row.doc_id, row.ids) for row in stored_rows) == sort_rows(
        (doc_id, encode_with_reference(text, 0)) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate([len(row.ids) for row in stored_rows[:-1]], initial=0)
    )
    expected_checksums = [
        (*row[:3], zlib.crc32(np.array(row.ids, "<u4"))) for row in stored_rows
    ]
    assert sort_rows(compute_checksums(tokens_df).collect()) == sort_rows(
        expected_checksums
    )


def count_scanned_rows(df):
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.apply(0).metrics().apply("numOutputRows").value()


def test_stripes_are_read_in_parallel_and_lookups_use_index_and_bloom_filter(
    spark, tmp_path
):
    docs_df = spark.range(0, 24_000, 2).selectExpr(
        "id AS doc_id", "repeat(concat(' ', id), 9) AS text"
    )
    write_token_store(
        docs_df,
        str(tmp_path),
        tokenizer_file(),
        0,
        stripe_bytes=20_000,
        rows_per_index_entry=1000,
    )
    [orc_path] = tmp_path.glob("tokens/*.orc")
    assert orc.ORCFile(orc_path).nstripes > 2
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert (
            read_token_store(spark, str(tmp_path))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 2
        )
        assert (
            0
            < count_scanned_rows(read_token_store(spark, str(tmp_path), [12_346]))
            <= 1000
        )
        assert count_scanned_rows(read_token_store(spark, str(tmp_path), [12_345])) == 0


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), ("<u4", 1000)]
)
def test_separator_scan_handles_documents_spanning_blocks(
    spark, tmp_path, dtype, block_tokens
):
    rng, expected = random.Random(2), []
    for name, n_trailing in (("a.bin", 0), ("b c%.bin", 5)):
        lengths = [rng.choice([1, 1, 2, 7, 8, 60]) for _ in range(40)]
        # 0x0100 followed by 0x0001 contains the separator's bytes, but not aligned to a token ID boundary.
        ids = [
            token
            for length in lengths
            for token in [*([0x0100, 0x0001] * length)[: length - 1], 0x0101]
        ]
        np.array(ids + [3] * n_trailing, dtype).tofile(tmp_path / name)
        token_counts = lengths + [n_trailing] * bool(n_trailing)
        doc_spans = enumerate(zip(accumulate(token_counts, initial=0), token_counts))
        expected += [
            (name[0], ordinal, start, n_tokens, ordinal < 40)
            for ordinal, (start, n_tokens) in doc_spans
        ]
    (tmp_path / "empty.bin").touch()
    (tmp_path / "notes.txt").write_text("odd")
    result_rows = count_tokens(
        spark, str(tmp_path), 0x0101, dtype, block_tokens=block_tokens
    ).collect()
    assert sorted((Path(row.file).name[0], *row[1:]) for row in result_rows) == expected


def test_empty_directory_returns_no_documents_and_truncated_file_raises(
    spark, tmp_path
):
    assert count_tokens(spark, str(tmp_path), 0).isEmpty()
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="no whole number"):
        count_tokens(spark, str(tmp_path), 0)
