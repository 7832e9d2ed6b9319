"""Validate landed files and select the ones to load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    when,
)

from stallhouse.functions.numbers import zero_if_null
from stallhouse.landing.validation import is_bad_record, validate_records
from stallhouse.sources.schemas import ALL_SOURCES, MONTHLY_SOURCES, SNAPSHOT_SOURCES

SNAPSHOT_PARTITION = "whole"
LOAD = "load"
SUPERSEDED = "superseded"
BAD_NAME = "bad_name"
BAD_HEADER = "bad_header"
BAD_RECORDS = "bad_records"
MALFORMED = (BAD_HEADER, BAD_RECORDS)
REJECTED_STATUSES = (BAD_NAME, *MALFORMED)

_MONTHLY_NAME = rf"(?s)\A({'|'.join(s.name for s in MONTHLY_SOURCES)})_([0-9]{{4}}-(?:0[1-9]|1[0-2])).*\.csv\z"
_SNAPSHOT_NAME = rf"\A({'|'.join(s.name for s in SNAPSHOT_SOURCES)})\.csv\z"


def with_destination(files: DataFrame) -> DataFrame:
    """Parse ``table_name`` and ``partition_key`` from ``file_name``; both are null for an invalid name.

    A valid name is ``<source>_YYYY-MM<anything>.csv`` for a month, or ``<source>.csv`` for a full snapshot.
    """
    name = col("file_name")
    is_monthly = name.rlike(_MONTHLY_NAME)
    is_snapshot = name.rlike(_SNAPSHOT_NAME)
    table_name = when(is_monthly, regexp_extract(name, _MONTHLY_NAME, 1))
    return files.withColumns(
        {
            "table_name": table_name.when(
                is_snapshot, regexp_extract(name, _SNAPSHOT_NAME, 1)
            ),
            "partition_key": when(
                is_monthly, regexp_extract(name, _MONTHLY_NAME, 2)
            ).when(is_snapshot, SNAPSHOT_PARTITION),
        }
    )


def is_header(line: Column) -> Column:
    """Check whether a line exactly matches the header of the source in ``table_name``."""
    expected_headers = create_map(
        *[lit(text) for source in ALL_SOURCES for text in (source.name, source.header)]
    )
    return line == expected_headers[col("table_name")]


def _count_records_by_file(records: DataFrame) -> DataFrame:
    """Compute the record count, bad record count and total record bytes per ``file_name``."""
    return (
        validate_records(records)
        .groupBy("file_name")
        .agg(
            count("*").alias("record_count"),
            count_if(is_bad_record()).alias("bad_records"),
            F.sum(octet_length("record_text")).alias("record_bytes"),
        )
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Assign each file a ``status`` based on its ``file_name``, ``good_header`` and ``bad_records`` count.

    Any error rejects the whole file, because a partially loaded month would look complete. Among the valid
    files for a month, the last by name is loaded and the others are superseded.
    """
    rejection_reason = (
        when(col("table_name").isNull(), BAD_NAME)
        .when(~col("good_header").eqNullSafe(True), BAD_HEADER)
        .when(col("bad_records") > 0, BAD_RECORDS)
    )
    # A file without a destination gets its own window partition.
    destination_window = Window.partitionBy(
        "table_name", coalesce("partition_key", "file_name")
    )
    last_valid_file = F.max(when(col("status").isNull(), col("file_name"))).over(
        destination_window
    )
    status = coalesce(
        "status", when(col("file_name") == last_valid_file, LOAD).otherwise(SUPERSEDED)
    )
    return (
        with_destination(files)
        .withColumn("status", rejection_reason)
        .withColumn("status", status)
        .drop("good_header")
    )


def select_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Validate the names, headers and records of the listed files. Records of unlisted files are ignored."""
    file_stats = _count_records_by_file(records)
    files_with_stats = files.join(file_stats, "file_name", "left").withColumns(
        {n: zero_if_null(n) for n in file_stats.columns[1:]}
    )
    header = regexp_replace("header_line", r"\A\uFEFF", "")
    return validate_files(
        with_destination(files_with_stats).withColumn("good_header", is_header(header))
    )
