"""Tests for CSV files, stored tables and scratch storage. All malformed files are synthetic."""

import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stallhouse import scratch
from stallhouse.operators.rows import create_local_df
from stallhouse.sources import csv_records
from stallhouse.sources.csv_files import scan_csv, csv_writer
from stallhouse.sources.csv_records import FILE_PATH_COLUMN, scan_records
from stallhouse.sources.exports import open_flat_exports
from stallhouse.sources.schemas import COUNT, ORDERS, SELLERS, TEXT, columns
from stallhouse.sources.tables import MONTH_COLUMN, KeyedTable, Table, TotalsTable
from tests.support import session_settings, to_sorted_tuples

TRICKY_TEXT = st.text(
    alphabet=",\"\\\r\n\t #'a0\u00a0\ufeff\u2028é📦\x00", min_size=1, max_size=6
)
TRICKY_ROWS = st.lists(
    st.tuples(st.none() | TRICKY_TEXT, st.none() | TRICKY_TEXT),
    min_size=150,
    max_size=200,
)
FEW_LARGE_EXAMPLES = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
TWO_TEXT_COLUMNS = columns(first=TEXT, second=TEXT)


@FEW_LARGE_EXAMPLES
@given(rows=TRICKY_ROWS)
def test_csv_round_trips_special_characters_with_scan_csv_and_stdlib_reader(
    spark, tmp_path_factory, rows
):
    folder = tmp_path_factory.mktemp("csv") / "data"
    source_df = create_local_df(spark, rows, TWO_TEXT_COLUMNS)
    csv_writer(source_df.coalesce(1)).save(str(folder))
    assert to_sorted_tuples(
        scan_csv(spark, [str(folder)], TWO_TEXT_COLUMNS).drop(FILE_PATH_COLUMN)
    ) == to_sorted_tuples(source_df)

    [part_file] = folder.glob("*.csv")
    parsed_rows = list(
        csv.reader(io.StringIO(part_file.read_bytes().decode(), newline=""))
    )
    assert parsed_rows == [
        ["first", "second"],
        *[[value or "" for value in row] for row in rows],
    ]


@FEW_LARGE_EXAMPLES
@given(rows=TRICKY_ROWS)
def test_large_file_is_split_on_record_boundaries(spark, tmp_path_factory, rows):
    rows = [*rows[:70], ("longer than\n" * 60, "several blocks"), *rows[70:]]
    path = tmp_path_factory.mktemp("csv") / "large.csv"
    with path.open("w", newline="", encoding="utf-8") as stream:
        csv.writer(stream, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(
            [TWO_TEXT_COLUMNS.names, *rows]
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        result_df = scan_csv(spark, [str(path)], TWO_TEXT_COLUMNS, whole_file_bytes=200)
    assert len(result_df.inputFiles()) > 5
    assert to_sorted_tuples(result_df.drop(FILE_PATH_COLUMN)) == to_sorted_tuples(
        create_local_df(spark, rows, TWO_TEXT_COLUMNS)
    )


def test_scan_records_preserves_raw_text_regardless_of_length(spark, tmp_path):
    long_record = '2,"' + "long, " * 600_000 + '"'
    records = [
        "id,text",
        '1,"two\nlines, ""quoted"""',
        long_record,
        '3,"dos\r\nline"',
        "4,",
        "5,a,b",
    ]
    (tmp_path / "file.csv").write_bytes(
        "".join(f"{record}\n" for record in records).encode()
    )
    actual = to_sorted_tuples(
        scan_records(spark, [str(tmp_path)]), "record_text", "is_first"
    )
    assert actual == sorted((record, record == records[0]) for record in records)


def parse_records_by_line(content):
    """Split CSV content into records line by line, as a reference for scan_records."""
    lines, records, pending_lines = content.removeprefix("\ufeff").split("\n"), [], []
    for line in lines if lines[-1] else lines[:-1]:
        pending_lines.append(line)
        if "".join(pending_lines).count('"') % 2 == 0:
            records.append("\n".join(pending_lines))
            pending_lines = []
    return [record.removesuffix("\r") for record in records + pending_lines[:1]]


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_record_boundaries_match_for_split_and_whole_file_reads(
    spark, tmp_path, whole_file_bytes
):
    rng, expected = random.Random(1), []
    for file_index in range(25):
        content = "".join(
            rng.choices(
                ['"', "\n", "\r", "\r\n", "a", "é,", "\ufeff"],
                [file_index / 9, 3, 1, 2, 4, 2, 2],
                k=90,
            )
        )
        (tmp_path / f"{file_index}.csv").write_bytes(content.encode())
        expected += [
            (f"{file_index}.csv", i == 0, text)
            for i, text in enumerate(parse_records_by_line(content))
        ]
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "40",
            "spark.sql.files.maxPartitionNum": "5",
        },
    ):
        records_df = scan_records(spark, [str(tmp_path)], whole_file_bytes)
    assert sorted(
        (Path(path).name, *rest)
        for path, *rest in to_sorted_tuples(records_df.drop("file_stamp"))
    ) == sorted(expected)


def test_unbalanced_quote_does_not_merge_rest_of_large_file_into_one_record(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 1000)
    (tmp_path / "file.csv").write_text(
        "".join(
            f"{line}\n"
            for line in ["id", '1"', *["2"] * 5000, '3"', "4", '"5', *["6"] * 5000]
        )
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert to_sorted_tuples(
            scan_records(spark, [str(tmp_path)]), "record_text"
        ) == [('"5',), ('1"',), ("4",), ("id",)]


@pytest.mark.parametrize(
    "content",
    ["b,a\n1,x\n", "a,b\nx\n", "a,b\nx,1,2\n", "a,b\nx,one\n", "a,b\nx,99999999999\n"],
)
def test_scan_csv_fails_on_invalid_header_field_count_or_value(
    spark, tmp_path, content
):
    (tmp_path / "file.csv").write_text(content)
    with pytest.raises(Exception, match="No record of a, b|Unreadable b"):
        scan_csv(
            spark, [str(tmp_path / "file.csv")], columns(a=TEXT, b=COUNT)
        ).collect()


def test_flat_exports_support_custom_csv_file_names(spark, tmp_path):
    quoted_header = ",".join(f'"{name}"' for name in SELLERS.columns)
    (tmp_path / "shops [old].csv").write_bytes(
        f"\ufeff{quoted_header}\r\ns1,00420, lumford ,\r\n".encode()
    )
    exports = open_flat_exports(spark, str(tmp_path), {"sellers": "shops [old].csv"})
    assert to_sorted_tuples(exports(SELLERS)) == [("s1", "00420", " lumford ", None)]
    with pytest.raises(FileNotFoundError, match="No export of orders"):
        exports(ORDERS)


def test_replace_months_preserves_files_in_other_partitions(spark, tmp_path):
    def make_df(*rows):
        return create_local_df(spark, rows, f"value int, {MONTH_COLUMN} string")

    table = Table(spark, str(tmp_path / "table"))
    table.replace(make_df((1, "2018-01"), (2, "2018-02"), (3, "2018-03")))
    january_files = sorted((tmp_path / "table" / f"{MONTH_COLUMN}=2018-01").iterdir())
    table.replace_months(
        make_df((20, "2018-02"), (40, "2018-04")),
        ["2018-02", "2018-03", "2018-04", "2018-05"],
    )
    assert to_sorted_tuples(table.read()) == [
        (1, "2018-01"),
        (20, "2018-02"),
        (40, "2018-04"),
    ]
    assert (
        sorted((tmp_path / "table" / f"{MONTH_COLUMN}=2018-01").iterdir())
        == january_files
    )


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    Table(spark, str(tmp_path / "table")).replace(
        create_local_df(spark, [], f"value int, {MONTH_COLUMN} string")
    )
    assert Table(spark, str(tmp_path / "table")).read().dtypes == [
        ("value", "int"),
        (MONTH_COLUMN, "string"),
    ]


def test_upserts_stay_consistent_after_compaction_retries_and_failed_write(
    spark, tmp_path
):
    schema = columns(key=TEXT, value=COUNT)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_deltas=2)
    assert to_sorted_tuples(table.read()) == []
    expected = {}
    for version, changes in enumerate(
        [{"a": 1, None: 1}, {"a": 2}, {"b": 3, None: 3}, {"a": None}, {"c": 5}]
    ):
        table.upsert(create_local_df(spark, [("abandoned", 0)], schema), version)
        table.upsert(create_local_df(spark, changes.items(), schema), version)
        expected |= changes
        assert sorted(to_sorted_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    suffixes = [folder.suffix for folder in sorted(tmp_path.iterdir())]
    assert suffixes == [".whole", ".delta", ".delta", ".whole", ".delta"]

    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(1).selectExpr("'a' AS key", "INT(raise_error('lost')) AS value")
        )
    assert dict(to_sorted_tuples(table.read())) == expected


def test_totals_accumulate_across_compaction_and_stay_null_without_values(
    spark, tmp_path
):
    schema = columns(key=TEXT, value=COUNT)
    table = TotalsTable(spark, str(tmp_path), schema, ["key"], max_deltas=1)
    for version in (0, 1, 2, 2, 3):
        table.upsert(
            create_local_df(spark, [(None, 10**version), ("no value", None)], schema),
            version,
        )
    assert to_sorted_tuples(table.read()) == [("no value", None), (None, 1111)]


def test_temp_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (Path(scratch.create_temp_folder(spark, "test")) for _ in range(2))
    assert first != second
    assert first.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(
        master="spark://cluster:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
