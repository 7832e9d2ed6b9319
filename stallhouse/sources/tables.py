"""Parquet tables supporting full overwrites, monthly partition overwrites and upserts by key."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import LongType, StructField, StructType

from stallhouse.operators.rows import create_local_df, union_all
from stallhouse.sources.files import FileEntry, FileStore, escape_glob_path

MONTH_COLUMN = "_partition_month"
NO_MONTH = "none"
# Most of the data is hexadecimal IDs, which Snappy cannot compress but Zstandard reduces by half.
COMPRESSION = "zstd"
_VERSION_COLUMN = "_version"


def collect_partition_months(*dfs: DataFrame) -> list[str]:
    """Collect the distinct partition months across the given DataFrames."""
    return [
        month
        for (month,) in union_all(df.select(MONTH_COLUMN) for df in dfs)
        .distinct()
        .collect()
    ]


def _create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that emits the ``_SUCCESS`` marker readers rely on, even if the cluster disables it."""
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


class Table:
    """A Parquet table, partitioned by month if it has a ``_partition_month`` column.

    Writes are idempotent: retrying one, even after a partial failure, produces the same rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._store = FileStore(spark)

    def exists(self) -> bool:
        """Return whether the table path exists, even if no write has completed."""
        return self._store.exists(self.path)

    def is_complete(self) -> bool:
        """Return whether a full-table write has completed."""
        return self._store.exists(f"{self.path}/_SUCCESS")

    def tag(self, name: str) -> None:
        """Tag the table with a marker file. A full overwrite clears all tags."""
        self._store.mark(f"{self.path}/_{name}")

    def has_tag(self, name: str) -> bool:
        return self._store.exists(f"{self.path}/_{name}")

    def months(self) -> list[str]:
        """List the partition months, including empty partitions."""
        names = [entry.name for entry in self._store.entries(self.path)]
        return [
            name.removeprefix(f"{MONTH_COLUMN}=")
            for name in names
            if name.startswith(f"{MONTH_COLUMN}=")
        ]

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``months``. A missing table with a declared schema reads as empty."""
        if months is not None:
            return self.read().filter(col(MONTH_COLUMN).isin(list(months)))
        if self._schema is None:
            return self.spark.read.parquet(escape_glob_path(self.path))
        if not self.exists():
            return create_local_df(self.spark, [], self._schema)
        return self.spark.read.schema(self._schema).parquet(escape_glob_path(self.path))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table and read it back."""
        self._schema = df.schema
        if MONTH_COLUMN not in df.columns:
            _create_overwrite_writer(df).parquet(self.path)
            return self.read()
        self._write_by_month(df, "static")
        if not self._store.any_entry(self.path, f"{MONTH_COLUMN}="):
            # Write an empty partition so that readers can still infer the schema.
            self._empty_month(NO_MONTH, df)
        return self.read()

    def replace_months(
        self, df: DataFrame, months: Collection[str], keep_others: bool = True
    ) -> None:
        """Overwrite the given month partitions with ``df``, preserving all others unless ``keep_others`` is False.

        Spark's dynamic partition overwrite only replaces partitions present in ``df``, so any requested month that
        received no new files is explicitly truncated.
        """
        old_files = (
            {month: self._any_file(month) for month in months}
            if keep_others and self.exists()
            else {}
        )
        self._write_by_month(df, "dynamic" if keep_others else "static")
        for month in months:
            old_file = old_files.get(month)
            was_written = (
                not self._store.exists(old_file) if old_file else self._any_file(month)
            )
            if not was_written:
                self._empty_month(month, df)

    def _any_file(self, month: str) -> str | None:
        return self._store.any_entry(self._folder(month), "part-")

    def _folder(self, month: str) -> str:
        return f"{self.path}/{MONTH_COLUMN}={month}"

    def _write_by_month(self, df: DataFrame, overwrite_mode: str) -> None:
        # Each task writes one file per month in its data. Repartitioning by month first would shuffle the whole table.
        writer = _create_overwrite_writer(df).partitionBy(MONTH_COLUMN)
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(self.path)

    def _empty_month(self, month: str, template_df: DataFrame) -> None:
        _create_overwrite_writer(template_df.drop(MONTH_COLUMN).limit(0)).parquet(
            self._folder(month)
        )


class KeyedTable:
    """A merge-on-read table with one row per key, updated through append-only upserts.

    Each upsert writes a new version folder, and readers take each key's row from the latest committed version that
    contains it. A failed write therefore leaves the previous version readable, and an upsert's cost scales with its
    changes rather than the table size. After ``max_deltas`` deltas, the next upsert compacts the table into a full
    snapshot; older versions are no longer read and can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_deltas: int = 16,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._key = key
        self._max_deltas = max_deltas
        self._store = FileStore(spark)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first upsert."""
        folders = self._live_folders()
        if not folders:
            return create_local_df(self.spark, [], self._schema)
        df = self._scan(folders)
        return (self._combine(df) if len(folders) > 1 else df).drop(_VERSION_COLUMN)

    def version(self) -> int | None:
        """Return the latest committed version, or None before the first upsert."""
        return max(map(_parse_version, self._live_folders()), default=None)

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes``, at most one row per key. Passing the latest ``version`` again overwrites that version."""
        prior_folders = self._live_folders(before=version)
        if version is None:
            version = _parse_version(prior_folders[-1]) + 1 if prior_folders else 0
        df = changes.select(
            *self._schema.names, lit(version).cast("long").alias(_VERSION_COLUMN)
        )
        is_snapshot = not prior_folders or len(prior_folders) > self._max_deltas
        if is_snapshot and prior_folders:
            df = self._combine(self._scan(prior_folders).unionByName(df))
        _create_overwrite_writer(df).parquet(
            f"{self.path}/{version:012d}.{'whole' if is_snapshot else 'delta'}"
        )

    def _live_folders(self, before: int | None = None) -> list[FileEntry]:
        """Return the latest committed snapshot and the committed deltas after it, oldest first."""
        live_folders: list[FileEntry] = []
        for folder in reversed(self._store.entries(self.path)):
            is_candidate = folder.name.endswith((".whole", ".delta")) and (
                before is None or _parse_version(folder) < before
            )
            if is_candidate and self._store.exists(f"{folder.path}/_SUCCESS"):
                live_folders.insert(0, folder)
                if folder.name.endswith(".whole"):
                    break
        return live_folders

    def _scan(self, folders: Sequence[FileEntry]) -> DataFrame:
        schema = StructType(
            [*self._schema.fields, StructField(_VERSION_COLUMN, LongType())]
        )
        return self.spark.read.schema(schema).parquet(
            *[escape_glob_path(folder.path) for folder in folders]
        )

    def _combine(self, versions: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self._key).orderBy(desc(_VERSION_COLUMN))
        return (
            versions.withColumn("_age", row_number().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )


class TotalsTable(KeyedTable):
    """A keyed table of running totals, where each upsert increments the stored values for its keys."""

    def _combine(self, versions: DataFrame) -> DataFrame:
        value_columns = [
            column for column in self._schema if column.name not in self._key
        ]
        totals = [
            F.sum(column.name).cast(column.dataType).alias(column.name)
            for column in value_columns
        ]
        combined = versions.groupBy(*self._key).agg(
            *totals, F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN)
        )
        return combined.select(*versions.columns)


def _parse_version(folder: FileEntry) -> int:
    return int(folder.name.partition(".")[0])
