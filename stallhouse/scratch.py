"""Storage for intermediate results that must survive executor loss.

All data is written to the shared folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from stallhouse.sources.files import FileStore, escape_glob_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = f"{tempfile.gettempdir()}/stallhouse-{uuid.uuid4().hex}"
        FileStore(spark).make_temporary_folder(folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and truncate its lineage so that multiple plans can reuse the result."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that lasts until the application ends."""
    folder = (
        f"{get_shared_folder(spark).rstrip('/')}/stallhouse-{label}-{uuid.uuid4().hex}"
    )
    FileStore(spark).make_temporary_folder(folder)
    return folder


def materialize_to_parquet(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Unlike a checkpoint, this computes the data only once, uses far less storage, and supports column pruning. It also
    gives accurate size statistics, whereas a checkpoint keeps an estimate that is squared by each iteration of a loop
    with joins.
    """
    path = f"{create_temp_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path, partitionBy=list(partition_by) or None, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob_path(path))
