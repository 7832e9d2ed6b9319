"""Reader for flat exports, which store each source as a single full table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stallhouse.sources.csv_files import scan_csv
from stallhouse.sources.csv_records import FILE_PATH_COLUMN
from stallhouse.sources.files import FileStore, escape_glob_path
from stallhouse.sources.schemas import Source

RawTables = Callable[[Source], DataFrame]
"""Returns the raw DataFrame for a source. Tables are loaded lazily, so only those a job reads need to exist."""


def open_flat_exports(
    spark: SparkSession, folder: str, file_names: Mapping[str, str] | None = None
) -> RawTables:
    """Return a reader for ``raw_<source>.parquet`` or ``<source>.csv`` exports. ``file_names`` overrides the names."""
    store = FileStore(spark)

    @cache
    def read_source(source: Source) -> DataFrame:
        override = (file_names or {}).get(source.name)
        names = (
            [override]
            if override
            else [f"raw_{source.name}.parquet", f"{source.name}.csv"]
        )
        file = next(
            filter(None, (store.entry(f"{folder}/{name}") for name in names)), None
        )
        if file is None:
            raise FileNotFoundError(
                f"No export of {source.name} in {folder}: looked for {' and '.join(names)}"
            )
        if file.name.endswith(".parquet"):
            return spark.read.schema(source.schema).parquet(escape_glob_path(file.path))
        return scan_csv(spark, [file.path], source.schema).drop(FILE_PATH_COLUMN)

    return read_source
