"""Replay stored tables through a streaming job to backfill its output or test checkpoint recovery."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from stallhouse.concurrency import run_concurrently
from stallhouse.scratch import create_temp_folder
from stallhouse.sources.files import FileStore
from stallhouse.streaming.inbox import BATCH_BYTES, Inbox
from stallhouse.streaming.jobs import Job

NUM_DELIVERIES = 3
_BACKLOG_BATCH_COUNT = 12


def replay(
    spark: SparkSession,
    job: Job,
    streams: Mapping[str, DataFrame],
    static_dir: str,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay all rows of ``streams`` through a job and return its result. ``static_dir`` holds its lookup tables.

    Rows are distributed across several deliveries independently of their content, so related rows arrive separately
    and out of order. The job stops after each delivery and resumes from its checkpoint for the next.
    """
    store = FileStore(spark)
    folder = create_temp_folder(spark, "replay")
    delivery = pmod(xxhash64(monotonically_increasing_id()), lit(deliveries))

    def stage_deliveries(name: str) -> None:
        streams[name].withColumn("delivery", delivery).write.partitionBy(
            "delivery"
        ).parquet(f"{folder}/waiting/{name}")

    run_concurrently(spark, streams, stage_deliveries)
    total_bytes = store.size(f"{folder}/waiting")
    # Every micro-batch rereads the static tables, so scale the batch size with the backlog rather than the batch count.
    batch_bytes = max(BATCH_BYTES, total_bytes // _BACKLOG_BATCH_COUNT)
    # Every task sends the driver a metric for each state store, not just its own. Scaling the partition count with the
    # square root of the input size in MiB keeps that traffic linear in the input size rather than quadratic.
    state_partitions = min(
        2 + math.isqrt(total_bytes // 2**20),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    inbox = Inbox(spark, f"{folder}/inbox", static_dir, batch_bytes, state_partitions)
    sink = job(inbox, f"{folder}/output")

    for delivery_id in range(deliveries):
        for name in streams:
            staged_path = f"{folder}/waiting/{name}/delivery={delivery_id}"
            if store.exists(staged_path):
                store.move(staged_path, f"{inbox.folder}/{name}/{delivery_id}")
        sink.catch_up()
    return sink.read(spark)
