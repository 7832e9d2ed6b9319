"""The landing archive: two tables that store every landed file's header and records, so that files can be replayed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import LongType

from stallhouse.landing.extracts import LandingBatch, get_loadable_extracts
from stallhouse.landing.selection import BAD_RECORDS, LOAD, MALFORMED, select_files
from stallhouse.landing.validation import bad_records
from stallhouse.landing.zone import LandingZone
from stallhouse.operators.joins import skew_join
from stallhouse.operators.rows import union_all
from stallhouse.scratch import materialize, create_temp_folder
from stallhouse.sources.csv_records import MAX_RECORD_BYTES
from stallhouse.sources.files import escape_glob_path
from stallhouse.sources.schemas import ALL_SOURCES, TEXT, TIME, Source, columns

PART_BYTES = MAX_RECORD_BYTES * 3 // 4
FILES_SCHEMA = columns(file_name=TEXT, header_line=TEXT, landed_at=TIME)
RECORDS_SCHEMA = columns(record_id=LongType(), file_name=TEXT, record_text=TEXT)


def archived_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archived records as their original CSV text."""
    return spark.read.schema(RECORDS_SCHEMA).parquet(
        escape_glob_path(f"{folder}/landing_records.parquet")
    )


@dataclass(frozen=True)
class LandingArchive:
    """Archived CSV files. Each consists of its header in ``files``, followed by its ``records`` ordered by ID."""

    files: DataFrame
    records: DataFrame

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, sources: Sequence[Source] = ALL_SOURCES
    ) -> LandingArchive:
        """Open the archive in ``folder``. For a subset of sources, filter files by source name prefix."""
        files = spark.read.schema(FILES_SCHEMA).parquet(
            escape_glob_path(f"{folder}/landing_files.parquet")
        )
        records = archived_records(spark, folder)
        if set(sources) == set(ALL_SOURCES):
            return cls(files, records)
        source_filter = " OR ".join(
            f"startswith(file_name, '{source.name}')" for source in sources
        )
        return cls(files.filter(source_filter), records.filter(source_filter))

    def without_malformed(self, file_statuses: DataFrame) -> LandingArchive:
        """Return the archive without the files rejected for a bad header or bad records."""
        malformed_files = file_statuses.filter(col("status").isin(*MALFORMED)).select(
            "file_name"
        )
        return LandingArchive(
            self.files.join(malformed_files, "file_name", "left_anti"), self.records
        )

    def restore(
        self, folder: str | None = None, part_bytes: int = PART_BYTES
    ) -> LandingBatch:
        """Validate the archived files and restore those selected for loading as CSV files.

        Output goes to a new ``restored`` subfolder of ``folder``, or of a temporary folder. A file larger than
        ``part_bytes`` is split into part files, so that no single task writes or reads all of it.
        """
        spark = self.files.sparkSession
        file_statuses = materialize(select_files(self.files, self.records))
        # At most one file per source and month is selected.
        selected_files = file_statuses.filter(col("status") == LOAD)
        with_part_counts = selected_files.withColumn(
            "parts", floor(col("record_bytes") / part_bytes) + 1
        )

        part_index = explode(sequence(lit(0), col("parts") - 1))
        headers = with_part_counts.select(
            "file_name", part_index.alias("part"), col("header_line").alias("value")
        )
        data_lines = self.records.join(
            broadcast(with_part_counts.select("file_name", "parts")), "file_name"
        ).withColumns(
            {"part": pmod(xxhash64("record_id"), "parts"), "value": col("record_text")}
        )
        output_dir = f"{folder or create_temp_folder(spark, 'landing')}/restored"
        partitioned_lines = union_all([headers, data_lines]).repartition(
            "file_name", "part"
        )
        sorted_lines = partitioned_lines.sortWithinPartitions(
            "file_name", "part", asc_nulls_first("record_id")
        )
        sorted_lines.select("value", "file_name", "part").write.partitionBy(
            "file_name", "part"
        ).text(output_dir)
        zone = LandingZone(spark, output_dir)
        files = zone.files()

        def read_records(_: Source, file_names: Sequence[str]) -> DataFrame:
            return zone.records(files[name] for name in file_names).filter(
                "NOT is_first"
            )

        rejected_files = file_statuses.filter(col("status") == BAD_RECORDS).select(
            "file_name"
        )
        invalid_records = skew_join(
            bad_records(self.records), rejected_files, "file_name", "left_semi"
        )
        return LandingBatch(
            file_statuses,
            get_loadable_extracts(
                file_statuses.withColumn("file_stamp", lit(None)), read_records
            ),
            invalid_records,
        )
