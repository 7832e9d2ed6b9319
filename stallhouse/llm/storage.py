"""Materialize intermediate tables and clean up shuffle files for jobs with corpus-sized shuffles."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stallhouse.scratch import materialize_to_parquet

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_previous_settings: dict[SparkSession, list[str]] = defaultdict(list)
_lock = threading.Lock()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each enclosed query's shuffle files on completion instead of waiting for garbage collection.

    The config is session-wide. With concurrent threads, the last one to exit restores the original value.
    """
    with _lock:
        _previous_settings[spark].append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEANUP, _previous_settings[spark].pop())


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory and clean up its shuffle files.

    A chain of these calls needs only as much shuffle space as its largest step.
    """
    with releasing_shuffles(df.sparkSession):
        return materialize_to_parquet(df, label)
