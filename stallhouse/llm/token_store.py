"""ORC-backed token store with stripe-level reads and predicate pushdown.

A store has two tables. ``tokens`` holds one row per document in ascending ``doc_id`` order, with one file per shard;
``shards`` holds each shard's global token offset. Token IDs use ORC's integer run-length encoding. Stripe and row group
statistics narrow a lookup to a range of documents, and Bloom filters rule out document IDs absent from that range.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from stallhouse.llm.batches import list_column
from stallhouse.llm.storage import releasing_shuffles
from stallhouse.llm.tokenization import encoder_factory
from stallhouse.operators.joins import broadcast_if_few
from stallhouse.sources.files import escape_glob_path

_TOKENS = "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
_SHARDS = "shard int, shard_start long"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    rows_per_index_entry: int = 1000,
) -> None:
    """Tokenize each document without truncation, append ``end_id``, and write a new store under ``path``.

    Null or empty text is stored as just ``end_id``. No rows are dropped: null document IDs sort first, and duplicate
    IDs are ordered by text hash. Other columns are ignored, and empty input produces an empty store. The ``shards``
    table is written last, so a partially written store cannot be read.
    """
    spark = docs.sparkSession
    create_encoder = encoder_factory(spark, tokenizer_path, end_id)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens_written = create_encoder(), 0
        for batch in batches:
            for sub_batch, ids, offsets in encoder.encode(batch):
                columns = [
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                    list_column(ids, offsets),
                ]
                names = ["doc_id", "shard", "shard_offset", "n_tokens", "ids"]
                yield pa.record_batch(
                    [sub_batch["doc_id"], sub_batch["shard"], *columns], names
                )
                tokens_written += len(ids)

    # The source partition ID is the final sort key so that even identical rows can be split across shards.
    keys = {
        "doc_id": col("doc_id").cast("long"),
        "text_hash": xxhash64("text"),
        "origin": spark_partition_id(),
    }
    keyed = docs.select(*[key.alias(name) for name, key in keys.items()], "text")
    ordered = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tokens = ordered.select(
        "doc_id", spark_partition_id().alias("shard"), "text"
    ).mapInArrow(encode_shard, _TOKENS)
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": rows_per_index_entry,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    with releasing_shuffles(spark):
        tokens.write.options(**orc_options).orc(f"{path}/tokens")

    shard_sizes = (
        _table(spark, path, "tokens", _TOKENS)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The ``doc_ids`` filter, like any downstream filter on ``doc_id``, is pushed down to the ORC reader for data
    skipping.
    """
    tokens = _table(spark, path, "tokens", _TOKENS)
    if doc_ids is not None:
        tokens = tokens.filter(col("doc_id").isin(list(doc_ids)))
    joined = tokens.join(
        broadcast_if_few(_table(spark, path, "shards", _SHARDS)), "shard"
    )
    return joined.select(
        "doc_id",
        (col("shard_start") + col("shard_offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def compute_checksums(documents: DataFrame) -> DataFrame:
    """Replace ``ids`` in ``read_token_store`` output with ``ids_crc32``, a CRC-32 of the IDs as little-endian int32."""

    def checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = (
                batch["ids"].values.to_numpy().astype("<i4", copy=False),
                batch["ids"].offsets.to_pylist(),
            )
            checksums = pa.array(
                [
                    zlib.crc32(ids[start:end])
                    for start, end in zip(offsets, offsets[1:])
                ],
                pa.int64(),
            )
            yield batch.drop_columns("ids").append_column("ids_crc32", checksums)

    projected = documents.select("doc_id", "start", "n_tokens", "ids")
    return projected.mapInArrow(
        checksum_batches, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _table(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).orc(escape_glob_path(f"{path}/{name}"))
