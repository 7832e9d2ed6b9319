"""Test the pipeline on injected cases and every query on sample and empty tables. All texts are synthetic."""

import hashlib
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stallhouse.concurrency import run_concurrently
from stallhouse.llm import queries
from stallhouse.llm.__main__ import main
from stallhouse.llm.storage import stored
from tests.llm.support import (
    EDGE_CASE_COLUMN_NAMES,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    random_words,
)
from tests.llm.test_tokens import encode_with_reference
from tests.support import assert_plan_scales

SCORE_COLUMNS = "held_out:boolean,score:double,predicted:int"
EXPECTED_COLUMNS = {
    queries.quality_rule_verdicts: (
        "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean,rule:string"
    ),
    queries.repeat_removal: "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string,n_passage_bytes:bigint",
    queries.quality_scores: SCORE_COLUMNS,
    queries.stored_token_checksums: "start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.license_findings: (
        "n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,labels:string,score:double"
    ),
    queries.toxicity_scores: SCORE_COLUMNS,
    queries.near_duplicate_components: "n_shingles:bigint,component_id:bigint",
    queries.packed_pieces: "piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    queries.benchmark_contamination: "contaminated:boolean,n_items:bigint,item_id:bigint,matched_words:bigint",
}


def write_tables(data_dir, labels=(), benchmark=(), docs=()):
    table_specs = {
        "documents": (
            docs,
            {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()},
        ),
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (benchmark, {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, (rows, column_types) in table_specs.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_injected_cases(spark, tmp_path):
    rng = random.Random(1)
    clean = {doc_id: random_text(rng, rng.randint(60, 200)) for doc_id in range(60)}
    low_quality = {
        doc_id: "### ".join(random_words(rng, 80)) for doc_id in range(60, 90)
    }
    passage = random_text(rng, 60)
    question = random_text(rng, 20)
    prefix = random_text(rng, 90)
    suffix = random_text(rng, 90)
    injected = {
        100: clean[0],
        101: clean[1] + " extra",
        104: f"{random_text(rng, 70)} {replace_random_words(rng, question, 1)}",
    }
    injected |= {102: f"{prefix}.{passage}", 103: f"{passage},{suffix}"}
    rows = [
        *clean.items(),
        *low_quality.items(),
        *injected.items(),
        *make_edge_case_rows(rng, 4000),
    ]
    labels = [
        (doc_id, int(doc_id not in low_quality), 0)
        for doc_id in [*range(20, 80), 9000, 9001, 9002, 9004]
    ]
    data_dir = write_tables(tmp_path, labels, [(1, question)])

    docs_df = make_documents_df(
        spark,
        rows,
        [
            "score",
            "size",
            "row",
            "removed",
            "overlaps",
            "length",
            *EDGE_CASE_COLUMN_NAMES,
        ],
    )
    docs_df = docs_df.selectExpr("*", "BIGINT(length(text)) AS n_chars")
    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    (
        input_rows,
        quality_filtered,
        deduplicated,
        repeats_removed,
        decontaminated,
        packed,
    ) = (df.collect() for df in stage_dfs)

    def get_dropped_ids(before, after):
        return {row.doc_id for row in before} - {row.doc_id for row in after}

    assert get_dropped_ids(input_rows, quality_filtered) == set(low_quality)
    assert get_dropped_ids(quality_filtered, deduplicated) == {100, 101}
    assert len(deduplicated) == len(quality_filtered) - 3
    changed = {
        row.doc_id: (row.text, row.n_chars)
        for row in set(repeats_removed) - set(deduplicated)
    }
    assert changed == {
        102: (f"{prefix}.", len(prefix) + 1),
        103: (f",{suffix}", len(suffix) + 1),
    }
    assert get_dropped_ids(deduplicated, decontaminated) == {104}
    assert {row[name] for row in decontaminated for name in EDGE_CASE_COLUMN_NAMES} == {
        "extra"
    }
    assert sum(row.length for row in packed) == sum(
        len(encode_with_reference(row.text, 2)) for row in decontaminated
    )


def test_passage_removal_requires_fifty_words_and_does_not_combine_shorter_repeats(
    spark,
):
    rng = random.Random(4)

    def make_passage(n_words, word_length):
        return " ".join(
            "".join(rng.choices("abcdefgh", k=word_length)) for _ in range(n_words)
        )

    shortest = make_passage(50, 1)
    undelimited = f"éa {make_passage(48, 3)} bé"
    repeated_in_doc = make_passage(70, 2)
    below_threshold = make_passage(49, 3)
    first_half = make_passage(30, 3)
    second_half = make_passage(30, 3)
    cases = [
        (shortest, ""),
        (f"1 {shortest} 2", "1  2"),
        (f"3{undelimited}4", "34"),
        (f"5{undelimited}6", "56"),
    ]
    cases += [(f"7{repeated_in_doc}8{repeated_in_doc}9", "789")]
    unchanged = [
        f"x{below_threshold}",
        f"{below_threshold}y",
        f"{first_half} {second_half}",
        f"{first_half} X",
        f"Y {second_half}",
        "",
        None,
    ]
    texts, expected = zip(*cases, *zip(unchanged, unchanged))
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, make_documents_df(spark, list(enumerate(texts))), ""
    )
    assert dict(result_df.collect()) == dict(enumerate(expected))


def test_empty_tables_return_no_rows_with_expected_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path)

    def check_query(query):
        result_df = query(spark, data_dir)
        assert_plan_scales(result_df)
        assert result_df.collect() == []
        return result_df.schema.simpleString()

    schemas = run_concurrently(
        spark, [*EXPECTED_COLUMNS, corpus_pipeline.run], check_query
    )
    assert [schemas[query] for query in EXPECTED_COLUMNS] == [
        f"struct<doc_id:bigint,{columns}>" for columns in EXPECTED_COLUMNS.values()
    ]


@pytest.mark.parametrize(
    ("query", "kind", "folds", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", 3, 1, 0.99),
        (queries.toxicity_scores, "toxic", 4, 2, 0.98),
    ],
)
def test_held_out_accuracy_on_sample_corpus(
    spark, large_sample_dir, query, kind, folds, fold, accuracy
):
    scores = query(spark, large_sample_dir).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        pq.read_table(f"{large_sample_dir}/labels.parquet").to_pandas()
    )
    assert (held_out.predicted == held_out[kind]).mean() > accuracy


def test_cli_saves_license_findings_with_base_phrase_positions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, docs=[(1, "All rights reserved? No: CC-BY-SA, or cc by."), (2, None)]
    )
    main(["license_findings", "--data", data_dir, "--save", str(tmp_path / "result")])
    assert sorted(
        tuple(row.values()) for row in pq.read_table(tmp_path / "result").to_pylist()
    ) == [
        (1, 10, 3, 0, 8, "cc-by,reserved", "cc-by,cc-by-sa,reserved", 0.9),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_repeats_are_measured_in_bytes_and_can_split_multibyte_characters(
    spark, tmp_path
):
    shared_text = "".join(random.Random(2).choices("abcdefgh", k=399))
    data_dir = write_tables(
        tmp_path, docs=[(1, f"1{shared_text}é"), (2, f"{shared_text}è"), (3, None)]
    )
    expected = [
        (1, 402, 400, 1, b"1\xa9"),
        (2, 401, 400, 1, b"\xa8"),
        (3, 0, 0, 0, b""),
    ]
    actual = sorted(map(tuple, queries.repeat_removal(spark, data_dir).collect()))
    assert actual == [
        (*counts, hashlib.sha256(kept_bytes).hexdigest(), 0)
        for *counts, kept_bytes in expected
    ]


def test_repeated_fifty_word_passage_is_reported_below_removal_threshold(
    spark, tmp_path
):
    rng = random.Random(3)
    passage_specs = [(60, 5), (50, 3), (49, 6), (70, 6)]
    # Synthetic fixed-length words. Each passage appears in two documents, with different delimiters.
    passages = [
        " ".join(
            "".join(rng.choices("abcdefgh", k=word_length)) for _ in range(n_words)
        )
        for n_words, word_length in passage_specs
    ]
    texts = [
        *[
            f"{delimiter}{passage}{delimiter}"
            for passage in passages
            for delimiter in "12"
        ],
        random_text(rng, 200),
    ]
    result_df = queries.repeat_removal(
        spark, write_tables(tmp_path, docs=list(enumerate(texts)))
    ).orderBy("doc_id")
    byte_counts = [(row.n_removed, row.n_passage_bytes) for row in result_df.collect()]
    assert byte_counts == [(0, 359)] * 2 + [(0, 199)] * 2 + [(0, 0)] * 2 + [
        (489, 489)
    ] * 2 + [(0, 0)]
