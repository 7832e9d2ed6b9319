"""Tests for backfills and loads using files on disk. The malformed files are synthetic."""

from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest

from stallhouse.landing import backfill
from stallhouse.landing.archive import FILES_SCHEMA, RECORDS_SCHEMA, LandingArchive
from stallhouse.landing.extracts import scan_extracts
from stallhouse.landing.validation import bad_records
from stallhouse.landing.zone import LandingZone
from stallhouse.operators.rows import create_local_df
from stallhouse.sources.schemas import ALL_SOURCES, ORDERS, PAYMENTS, REVIEWS, SELLERS
from stallhouse.sources.tables import MONTH_COLUMN, Table
from stallhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_spec,
    make_item,
    order,
    make_raw_tables,
    session_settings,
    make_small_marketplace,
    fetch_sql_rows,
    to_sorted_tuples,
)

SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def land(spark, tmp_path_factory):
    """Return a factory that creates a landing zone from a mapping of file names to lines."""

    def create_zone(files):
        landing_dir = tmp_path_factory.mktemp("landing")
        for name, lines in files.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_bytes(
                "".join(f"{line}\n" for line in lines).encode()
            )
        return LandingZone(spark, str(landing_dir))

    return create_zone


def make_payment_csv_lines(*order_ids):
    return [
        PAYMENTS.header,
        *[f"{order_id},1,voucher,1.0,9.90" for order_id in order_ids],
    ]


def read_stored_payments(warehouse):
    return to_sorted_tuples(
        warehouse.raw_table(PAYMENTS).read(), MONTH_COLUMN, "order_id"
    )


def read_manifest_rows(warehouse):
    return to_sorted_tuples(
        warehouse.manifest.read(), "table_name", "partition_key", "row_count"
    )


def test_validation_accepts_only_valid_calendar_dates(spark):
    years = (1900, 2000, 2018, 2020)
    candidates = [
        f"{year}-{month:02d}-{day:02d}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    valid_dates = {
        str(date(year, 1, 1) + timedelta(days=offset))
        for year in years
        for offset in range(366)
    }
    records = [
        (index, "orders", f"o1,c1,created,{day} 23:59:59,,,,")
        for index, day in enumerate(candidates)
    ]
    bad_df = bad_records(create_local_df(spark, records, RECORDS_SCHEMA))
    assert [
        candidates[index] for (index,) in to_sorted_tuples(bad_df, "record_id")
    ] == [day for day in candidates if day not in valid_dates]


def test_blank_line_is_bad_record_on_disk_and_in_archive(spark, land):
    files_df = create_local_df(
        spark, [("sellers.csv", SELLERS.header, None)], FILES_SCHEMA
    )
    restored = LandingArchive(
        files_df, create_local_df(spark, [(1, "sellers.csv", "")], RECORDS_SCHEMA)
    ).restore()
    for inspection in (restored, land({"sellers.csv": [SELLERS.header, ""]}).inspect()):
        assert to_sorted_tuples(inspection.bad_records, "reason", "record_text") == [
            ("field_count", "")
        ]


def test_backfill_overwrites_previous_run_and_audit_flags_orphans(spark, tmp_path):
    backfill.write_landing_zone(
        spark, make_raw_tables(spark, **make_small_marketplace()), str(tmp_path)
    )
    read_raw = make_raw_tables(
        spark,
        orders=[
            order("o1", "2018-03-31 23:59"),
            order("o1", "2018-04-01"),
            order("undated", None),
        ],
        order_items=[
            make_item("o1"),
            make_item("o1"),
            make_item("undated"),
            make_item("unknown"),
            make_item(""),
        ],
    )
    zone = backfill.write_landing_zone(spark, read_raw, str(tmp_path))
    assert sorted(name for name in zone.files() if "2018" in name) == [
        "order_items_2018-04.csv",
        "orders_2018-04.csv",
    ]
    assert to_sorted_tuples(
        backfill.partition_row_audit(spark, read_raw, str(tmp_path))
    ) == [
        ("order_items", 5, 2, 3, 1, "MISMATCH"),
        ("orders", 3, 2, 1, 1, "MISMATCH"),
        ("payments", 0, 0, 0, 0, "OK"),
        ("reviews", 0, 0, 0, 0, "OK"),
    ]


def get_local_path(spark, landing_dir, extract):
    return Path(
        LandingZone(spark, str(landing_dir))
        .files()[extract.file_name]
        .path.removeprefix("file:")
    )


def read_archived_lines(data_dir):
    lines_by_file = defaultdict(list)
    for _, name, text in fetch_sql_rows(
        data_dir, "SELECT record_id, file_name, record_text FROM landing_records"
    ):
        lines_by_file[name].append(text)
    files = fetch_sql_rows(data_dir, "SELECT file_name, header_line FROM landing_files")
    return {
        name: [] if header is None else [header, *lines_by_file[name]]
        for name, header in files
    }


def test_restored_files_match_archive_byte_for_byte(spark, awkward_dir, tmp_path):
    archived_lines = read_archived_lines(awkward_dir)
    extracts = LandingArchive.open(spark, awkward_dir).restore(str(tmp_path)).extracts
    assert len(extracts) == 15
    for extract in extracts:
        [part_file] = get_local_path(spark, tmp_path, extract).rglob("part-*.txt")
        assert part_file.read_bytes().decode() == "".join(
            f"{line}\n" for line in archived_lines[extract.file_name]
        )


def test_large_archived_file_is_restored_as_multiple_part_files(
    spark, awkward_dir, tmp_path
):
    extracts = (
        LandingArchive.open(spark, awkward_dir, [REVIEWS])
        .restore(str(tmp_path), part_bytes=4000)
        .extracts
    )
    assert (
        max(
            len(list(get_local_path(spark, tmp_path, extract).iterdir()))
            for extract in extracts
        )
        > 5
    )
    reviews_df = scan_extracts(spark, REVIEWS, extracts).withColumnRenamed(
        MONTH_COLUMN, "partition_month"
    )
    assert_matches_spec(reviews_df, "landing_scan_reviews", awkward_dir)
