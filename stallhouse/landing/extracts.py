"""Extracts: landed files selected for loading.

An extract contains one full month of a source, or a full snapshot. On disk it is a single CSV file or, when large,
a folder of part files that each start with the header. Such a folder is named like the file, or ``file_name=<name>``
if Spark wrote it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    substring,
    substring_index,
    url_decode,
    when,
)

from stallhouse.landing.selection import LOAD
from stallhouse.landing.validation import to_typed_rows
from stallhouse.operators.rows import create_local_df
from stallhouse.sources.schemas import SOURCES_BY_NAME, Source
from stallhouse.sources.tables import MONTH_COLUMN

FOLDER_PREFIX = "file_name="

RecordReader = Callable[[Source, Sequence[str]], DataFrame]
"""Returns the ``file_name`` and ``record_text`` of the data records in the given valid files of a source."""


@dataclass(frozen=True)
class LoadedPartition:
    """A source's monthly partition or ``whole`` snapshot, and the file it came from, if any."""

    source: Source
    partition_key: str
    row_count: int
    file_name: str | None
    file_stamp: int | None


@dataclass(frozen=True)
class Extract(LoadedPartition):
    """A valid landed file and the source partition that it overwrites."""

    read: RecordReader


@dataclass(frozen=True)
class LandingBatch:
    """The status of every landed file, the extracts to load, and the bad records that caused files to be rejected."""

    verdicts: DataFrame
    extracts: Sequence[Extract]
    bad_records: DataFrame


def get_loadable_extracts(
    file_statuses: DataFrame, read_records: RecordReader
) -> list[Extract]:
    """Collect the files selected for loading as extracts. There is at most one per source and month."""
    metadata_columns = (
        "table_name",
        "partition_key",
        "record_count",
        "file_name",
        "file_stamp",
    )
    selected_files = (
        file_statuses.filter(col("status") == LOAD).select(*metadata_columns).collect()
    )
    return [
        Extract(SOURCES_BY_NAME[table_name], *fields, read_records)
        for table_name, *fields in sorted(selected_files)
    ]


def group_by_source(extracts: Iterable[Extract]) -> dict[Source, list[Extract]]:
    """Group extracts by their target table."""
    grouped: dict[Source, list[Extract]] = {}
    for extract in extracts:
        grouped.setdefault(extract.source, []).append(extract)
    return grouped


def landed_file_name(path: Column) -> Column:
    """Derive the landed file's name from its path, or from the path of one of its part files."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    marker = f"/{FOLDER_PREFIX}"
    name = (
        when(
            path.contains(marker),
            substring_index(substring_index(path, marker, -1), "/", 1),
        )
        .when(
            path.rlike(r"\.csv/[^/]++\z"),
            substring_index(substring_index(path, "/", -2), "/", 1),
        )
        .otherwise(substring_index(path, "/", -1))
    )
    # Partition folder names are decoded twice: Spark escapes the partition value, and the path is then URL-encoded.
    decoded_name = when(
        path.contains(marker), percent_decode(percent_decode(name))
    ).otherwise(percent_decode(name))
    return when(path.contains("%"), decoded_name).otherwise(name)


def scan_extracts(
    spark: SparkSession, source: Source, extracts: Iterable[Extract]
) -> DataFrame:
    """Read one batch's extracts for a source as typed rows, with ``file_name`` and, for monthly sources, the month."""
    if source_extracts := [extract for extract in extracts if extract.source == source]:
        records = source_extracts[0].read(
            source, [extract.file_name for extract in source_extracts]
        )
    else:
        records = create_local_df(spark, [], "file_name string, record_text string")
    typed_rows = to_typed_rows(records, source, "file_name")
    month = substring("file_name", len(source.name) + 2, len("YYYY-MM"))
    return typed_rows.withColumn(MONTH_COLUMN, month) if source.monthly else typed_rows
