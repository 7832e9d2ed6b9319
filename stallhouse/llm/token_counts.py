"""Compute document lengths in flat, unindexed token files by scanning for the end-of-document token ID."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    size,
    zeroifnull,
)

from stallhouse.llm.batches import iter_batch_rows, list_column
from stallhouse.llm.storage import stored
from stallhouse.sources.files import escape_glob_path

_BLOCK = ["file", "block"]


def count_tokens(
    spark: SparkSession,
    input_dir: str,
    separator: int,
    dtype: str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document with its ``file``, its ``ordinal`` and ``start`` in that file, and ``n_tokens``.

    Each file in ``input_dir`` is a flat array of ``dtype`` token IDs. ``separator`` ends each document and counts
    toward its length, so an empty document has one token. Tokens after a file's last separator form a document with
    ``terminated`` set to false. Empty files and directories produce no rows; a file truncated mid-token is an error.

    Files are scanned in parallel in blocks of ``block_tokens``, so neither a file nor a document has to fit in one
    task. A prefix scan over the block summaries gives each block the number of preceding documents and the end offset
    of the last one. Executors read the files with ``pyarrow.fs``, which supports shared mounts, HDFS, S3 and GCS.
    """
    itemsize = np.dtype(dtype).itemsize
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(escape_glob_path(input_dir))
    )
    files = listing.filter("length > 0").select(
        col("_metadata.file_path").alias("file"), "length"
    )
    block_offsets = sequence(
        lit(0).cast("long"), expr(f"(length - 1) DIV {itemsize}"), lit(block_tokens)
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = files.withColumn("block", explode(block_offsets)).repartition(
        num_partitions, *_BLOCK
    )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file, file_size, offset in iter_batch_rows(batches):
            if file_size % itemsize:
                raise ValueError(
                    f"{file} has {file_size} bytes, which is no whole number of {itemsize}-byte ids"
                )
            fs, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
            with fs.open_input_file(path) as source:
                data = source.read_at(
                    min(block_tokens * itemsize, file_size - offset * itemsize),
                    offset * itemsize,
                )
            ids = np.frombuffer(data, dtype)
            ends = offset + 1 + np.flatnonzero(ids == separator)
            unterminated = (offset + len(ids)) * itemsize == file_size and bool(
                ids[-1] != separator
            )
            if unterminated:
                ends = np.append(ends, offset + len(ids))
            columns = [
                [file],
                [offset],
                list_column(ends, np.array([0, len(ends)])),
                [unterminated],
            ]
            yield pa.record_batch(columns, [*_BLOCK, "ends", "unterminated"])

    schema = "file string, block long, ends array<long>, unterminated boolean"
    document_ends = stored(blocks.mapInArrow(find_document_ends, schema), "separators")
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = document_ends.select(
        *_BLOCK,
        zeroifnull(F.sum(size("ends")).over(preceding_blocks)).alias(
            "documents_before"
        ),
        zeroifnull(F.max(array_max("ends")).over(preceding_blocks)).alias("last_end"),
    )
    documents = document_ends.join(prefix_stats, _BLOCK).select(
        "*", posexplode("ends").alias("index", "end")
    )
    start = coalesce(get("ends", col("index") - 1), "last_end")
    return documents.select(
        "file",
        (col("documents_before") + col("index")).alias("ordinal"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        (~col("unterminated") | (col("index") < size("ends") - 1)).alias("terminated"),
    )
