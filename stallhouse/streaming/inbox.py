"""File source for the streaming jobs: a folder monitored for new Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stallhouse.landing.archive import RECORDS_SCHEMA
from stallhouse.models.catalog import Models, open_models
from stallhouse.sources.files import FileStore, escape_glob_path
from stallhouse.sources.schemas import MONTHLY_SOURCES

LANDING_RECORDS = "landing_records"
STREAM_SCHEMAS = {
    LANDING_RECORDS: RECORDS_SCHEMA,
    **{source.name: source.schema for source in MONTHLY_SOURCES},
}
BATCH_BYTES = 16 * 2**30

# State never expires, so store it in RocksDB rather than on the heap, and checkpoint only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Inbox:
    """An input folder with a subfolder per stream: one for each monthly source, plus ``landing_records``.

    Each micro-batch reads at most ``batch_bytes`` of new files per stream. The streams run in a separate Spark session
    so that their configuration does not leak into the caller's.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        static_dir: str | None = None,
        batch_bytes: int = BATCH_BYTES,
        state_partitions: int | None = None,
    ):
        self.folder = folder
        self._fixed_dir = static_dir
        self._batch_bytes = batch_bytes
        self.session = spark.newSession()
        inherited_conf = {
            name: value
            for name, value in spark.conf.getAll.items()
            if spark.conf.isModifiable(name)
        }
        partition_conf = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        for name, value in {
            **_STATE_SETTINGS,
            **inherited_conf,
            **partition_conf,
        }.items():
            self.session.conf.set(name, value)

    @cached_property
    def fixed(self) -> Models:
        """The lookup tables for stream-static joins, read from the warehouse or flat exports in ``static_dir``."""
        if self._fixed_dir is None:
            raise ValueError(
                "This job needs a warehouse or flat exports to look its rows up in"
            )
        return open_models(self.session, self._fixed_dir)

    def stream(self, name: str) -> DataFrame:
        """Return a streaming DataFrame over the stream's existing and future files, using its declared schema."""
        path = f"{self.folder}/{name}"
        FileStore(self.session).make_folder(path)
        reader = self.session.readStream.schema(STREAM_SCHEMAS[name])
        reader = reader.options(
            maxBytesPerTrigger=self._batch_bytes, recursiveFileLookup=True
        )
        return reader.parquet(escape_glob_path(path))
