"""The landing zone: folders into which the source systems drop CSV files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count_if, every, when

from stallhouse.landing.extracts import (
    FOLDER_PREFIX,
    LandingBatch,
    get_loadable_extracts,
    landed_file_name,
    scan_extracts,
)
from stallhouse.landing.selection import (
    BAD_RECORDS,
    is_header,
    validate_files,
    with_destination,
)
from stallhouse.landing.validation import is_bad_record, validate_records
from stallhouse.operators.joins import skew_join
from stallhouse.operators.rows import create_local_df, union_all
from stallhouse.scratch import materialize, materialize_to_parquet
from stallhouse.sources.csv_records import (
    FILE_PATH_COLUMN,
    MAX_RECORD_BYTES,
    file_stamp,
    scan_records,
)
from stallhouse.sources.files import FileEntry, FileStore, escape_glob_path
from stallhouse.sources.schemas import ALL_SOURCES, TEXT, Source, columns
from stallhouse.sources.warehouse import MANIFEST_KEY


class LandingZone:
    """Landed files in one or more folders and their subfolders. Rows are routed by file name alone."""

    def __init__(
        self,
        spark: SparkSession,
        *folders: str,
        whole_file_bytes: int = MAX_RECORD_BYTES,
    ):
        self.spark = spark
        self.folders = folders
        self._whole_file_bytes = whole_file_bytes
        self._store = FileStore(spark)

    def files(self) -> dict[str, FileEntry]:
        """Return the landed files keyed by name. A folder of part files counts as a single entry."""
        files: dict[str, FileEntry] = {}
        for entry in (
            entry for folder in self.folders for entry in self._landed_in(folder)
        ):
            written_by_spark = entry.name.startswith(FOLDER_PREFIX)
            name = (
                unquote(entry.name.removeprefix(FOLDER_PREFIX))
                if written_by_spark
                else entry.name
            )
            if files.setdefault(name, entry) != entry:
                raise ValueError(
                    f"Two landed files have the same name: {files[name].path} and {entry.path}"
                )
        return files

    def records(self, files: Iterable[FileEntry]) -> DataFrame:
        """Read the files' records, tagged with ``file_name``. Each part file's first record represents its header."""
        records = scan_records(
            self.spark, [file.path for file in files], self._whole_file_bytes
        )
        return records.withColumn(
            "file_name", landed_file_name(col(FILE_PATH_COLUMN))
        ).drop(FILE_PATH_COLUMN)

    def inspect(
        self, sources: Sequence[Source] = ALL_SOURCES, manifest: DataFrame | None = None
    ) -> LandingBatch:
        """Validate the files of the given sources. Each file is read once, and later loads use the validated copy.

        Files whose name matches no source are reported but not opened. If a ``manifest`` is given, files that are
        already loaded and unchanged are skipped, along with the files they supersede.
        """
        files = self.files()
        listing = with_destination(
            create_local_df(
                self.spark, [(name,) for name in files], columns(file_name=TEXT)
            )
        )
        is_requested = col("table_name").isin([source.name for source in sources])
        listing = listing.filter(is_requested | col("table_name").isNull())
        if manifest is not None:
            listing = self._not_yet_loaded(listing, files, manifest)

        is_first = col("is_first")
        is_data = ~col("is_first")
        records = validate_records(
            self.records(
                files[row.file_name] for row in listing.filter(is_requested).collect()
            )
        )
        part_metadata = {
            "good_header": is_header(col("record_text")),
            "file_stamp": col("file_stamp"),
        }
        records = records.withColumns(
            {name: when(is_first, value) for name, value in part_metadata.items()}
        )
        records = materialize_to_parquet(records, "landed-records", "table_name")
        file_stats = (
            union_all([listing.select("file_name"), records])
            .groupBy("file_name")
            .agg(
                every("good_header").alias("good_header"),
                count_if(is_data).alias("record_count"),
                count_if(is_data & is_bad_record()).alias("bad_records"),
                bit_xor("file_stamp").alias("file_stamp"),
            )
        )
        file_statuses = materialize(validate_files(file_stats))

        def read_records(source: Source, file_names: Sequence[str]) -> DataFrame:
            return records.filter(
                (col("table_name") == source.name)
                & col("file_name").isin(file_names)
                & is_data
            )

        rejected_files = file_statuses.filter(col("status") == BAD_RECORDS).select(
            "file_name"
        )
        invalid_records = skew_join(
            records.filter(is_data & is_bad_record()),
            rejected_files,
            "file_name",
            "left_semi",
        )
        return LandingBatch(
            file_statuses,
            get_loadable_extracts(file_statuses, read_records),
            invalid_records,
        )

    def _not_yet_loaded(
        self, listing: DataFrame, files: Mapping[str, FileEntry], manifest: DataFrame
    ) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        parts = reader.load(
            [escape_glob_path(file.path) for file in files.values()]
        ).filter("length > 0")
        stamps = parts.select(
            landed_file_name(col("_metadata.file_path")).alias("file_name"),
            file_stamp().alias("stamp"),
        )
        stamps = stamps.groupBy("file_name").agg(bit_xor("stamp").alias("file_stamp"))
        unchanged = manifest.join(stamps, stamps.columns).select(
            *MANIFEST_KEY, col("file_name").alias("loaded")
        )
        joined = listing.join(unchanged, list(MANIFEST_KEY), "left")
        return materialize(joined.filter("loaded IS NULL OR file_name > loaded"))

    def _landed_in(self, folder: str) -> Iterator[FileEntry]:
        for entry in self._store.entries(folder):
            if entry.name.startswith(("_", ".")):
                continue
            if entry.is_folder and not (
                entry.name.startswith(FOLDER_PREFIX) or entry.name.endswith(".csv")
            ):
                yield from self._landed_in(entry.path)
            else:
                yield entry


def scan_landing_zone(
    spark: SparkSession, landing_dir: str, source: Source
) -> DataFrame:
    """Read a source's rows from the latest valid file for each month, without loading them into the warehouse."""
    return scan_extracts(
        spark, source, LandingZone(spark, landing_dir).inspect([source]).extracts
    )
