"""Streaming sinks.

Spark checkpoints a stream's offsets and state after each batch, and replays the last batch if it was not committed.
Every sink here writes by batch id and overwrites any earlier attempt, so no rows are lost or duplicated.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructType

from stallhouse.concurrency import run_concurrently
from stallhouse.landing.validation import parse_valid_records, validate_records
from stallhouse.operators.rows import create_local_df, union_all
from stallhouse.scratch import materialize
from stallhouse.sources.schemas import (
    ALL_SOURCES,
    SOURCES_BY_NAME,
    TEXT,
    Source,
    columns,
)
from stallhouse.sources.tables import KeyedTable, Table, TotalsTable

Transform = Callable[[DataFrame], DataFrame]


def _infer_output_schema(transform: Transform, stream: DataFrame) -> StructType:
    return transform(create_local_df(stream.sparkSession, [], stream.schema)).schema


class BatchLog:
    """An append-only table partitioned by batch id."""

    def __init__(self, path: str, schema: StructType):
        self._path = path
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self._schema.names).write.mode("overwrite").parquet(
            f"{self._path}/batch={batch_id}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            Table(
                spark,
                self._path,
                StructType([*self._schema, *columns(batch=LongType())]),
            )
            .read()
            .drop("batch")
        )


class Sink(ABC):
    """Base class that binds a stream to the directory holding its output and checkpoint."""

    def __init__(self, stream: DataFrame, folder: str):
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Return the output written so far."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering at an interval such as ``1 minute`` or, by default, with ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self._writer()
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()


class AppendSink(Sink):
    """Appends rows that never change once emitted, using Spark's built-in exactly-once file sink."""

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return Table(spark, f"{self.folder}/table", self.stream.schema).read()


class BatchSink(Sink):
    """Base class for ``foreachBatch`` sinks. For an aggregation, each batch contains only the updated rows."""

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(
            self.write_batch
        )

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch. Implementations must be idempotent."""


class UpsertSink(BatchSink):
    """Upserts each batch into a table by key."""

    def __init__(self, stream: DataFrame, folder: str, key: Sequence[str]):
        super().__init__(stream, folder)
        self._key = key

    def _table(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(spark, f"{self.folder}/table", self.stream.schema, self._key)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table(batch_df.sparkSession).upsert(batch_df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table(spark).read()


class TotalsSink(BatchSink):
    """Adds each batch's ``increments`` to the stored totals and applies ``on_read`` when they are read.

    Unlike a streaming aggregation, this allows aggregating a batch before a join and splitting skewed join keys.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        key: Sequence[str],
        increments: Transform,
        on_read: Transform = lambda df: df,
    ):
        super().__init__(stream, folder)
        self._key = key
        self._increments = increments
        self._present = on_read
        self._schema = _infer_output_schema(increments, stream)

    def _table(self, spark: SparkSession) -> TotalsTable:
        return TotalsTable(spark, f"{self.folder}/table", self._schema, self._key)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first so the streaming state is committed even if an empty join makes Spark skip this side.
        self._table(batch_df.sparkSession).upsert(
            self._increments(materialize(batch_df)), batch_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._present(self._table(spark).read())


class LogSink(BatchSink):
    """Appends the output of ``extract_events`` for each batch, without reading earlier batches."""

    def __init__(self, stream: DataFrame, folder: str, extract_events: Transform):
        super().__init__(stream, folder)
        self._events = extract_events
        self._log = BatchLog(
            f"{folder}/table", _infer_output_schema(extract_events, stream)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.append(self._events(batch_df), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._log.read(spark)


class RoutingSink(BatchSink):
    """Routes valid landed records to their source's typed table and quarantines invalid ones with a reason."""

    def accepted(self, source: Source) -> BatchLog:
        schema = StructType(
            [*source.schema, *columns(record_id=LongType(), file_name=TEXT)]
        )
        return BatchLog(f"{self.folder}/accepted/{source.name}", schema)

    @property
    def quarantine(self) -> BatchLog:
        schema = StructType(
            [
                *self.stream.schema,
                *columns(table_name=TEXT, reason=TEXT, column_name=TEXT),
            ]
        )
        return BatchLog(f"{self.folder}/quarantine", schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Cache rather than checkpoint: the batch's files stay in place, so a lost block is simply read again.
        validated_df = validate_records(batch_df).persist()

        def write_destination(table_name: str | None) -> None:
            if table_name is None:
                self.quarantine.append(validated_df.dropna(subset="reason"), batch_id)
            else:
                source = SOURCES_BY_NAME[table_name]
                self.accepted(source).append(
                    parse_valid_records(validated_df, source), batch_id
                )

        try:
            destinations = validated_df.select(
                when(col("reason").isNull(), col("table_name"))
            ).distinct()
            run_concurrently(
                batch_df.sparkSession,
                [name for (name,) in destinations.collect()],
                write_destination,
            )
        finally:
            validated_df.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """Count the accepted rows, quarantined rows and distinct accepted ids per landed file and source."""
        accepted_dfs = [
            self.accepted(source)
            .read(spark)
            .select(
                "file_name",
                lit(source.name).alias("table_name"),
                col(source.columns[0]).alias("id"),
            )
            for source in ALL_SOURCES
        ]
        quarantined_df = self.quarantine.read(spark).select(
            "file_name", "table_name", "reason"
        )
        return (
            union_all([*accepted_dfs, quarantined_df])
            .groupBy("file_name", "table_name")
            .agg(
                count_if(col("reason").isNull()).alias("accepted_rows"),
                count("reason").alias("quarantined_rows"),
                count_distinct("id").alias("distinct_ids"),
            )
        )
