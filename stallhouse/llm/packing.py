"""Pack tokenized documents into fixed-length training sequences, splitting only documents that exceed that length."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from stallhouse.llm.batches import (
    binary_column,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from stallhouse.llm.bin_completion import complete_bins
from stallhouse.llm.storage import stored
from stallhouse.llm.tokenization import encoder_factory


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split the result into chunks of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start``, ``length`` and ``ids`` (little-endian 32-bit
    integers). A document's first chunk may be shorter than ``capacity``. A null or empty text yields one chunk holding
    only ``end_id``. Rows are chunked independently, including duplicates and rows with a null id. Other columns are
    ignored.
    """
    create_encoder = encoder_factory(docs.sparkSession, tokenizer_path, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = create_encoder()
        for batch in batches:
            for sub_batch, token_ids, offsets in encoder.encode(batch):
                chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
                doc_idx = offsets_to_parent_indices(chunk_offsets)
                chunk_idx = np.arange(len(doc_idx))
                bounds = np.append(
                    0,
                    offsets[doc_idx + 1]
                    - (chunk_offsets[doc_idx + 1] - 1 - chunk_idx) * capacity,
                )
                columns = {
                    "doc_id": sub_batch["doc_id"].take(doc_idx),
                    "piece": (chunk_idx - chunk_offsets[doc_idx]).astype(np.int32),
                    "start": bounds[:-1] - offsets[doc_idx],
                    "length": np.diff(bounds),
                    "ids": binary_column(token_ids, bounds),
                }
                yield pa.record_batch(columns)

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 1024,
    group_size: int = 10_000,
    effort: int = 2_000,
) -> DataFrame:
    """Assign each chunk to a sequence, adding or replacing ``sequence_id`` and ``offset``.

    A full-length chunk gets its own sequence. The rest are hash-partitioned evenly into groups of about ``group_size``,
    regardless of their values, and each group is packed by bin completion with the given search ``effort``. Only
    lengths are passed to the bin packer. Duplicate rows are packed separately, and empty input gives an empty result.
    Raises ``ValueError`` if any ``length`` is null or not between 1 and ``capacity``.
    """
    indexed = chunks.drop("sequence_id", "offset").select(
        struct("*").alias("row"), col("length").cast("long")
    )
    indexed = stored(
        indexed.withColumn("serial", monotonically_increasing_id()), "pieces"
    )
    is_valid = col("length").between(1, capacity).eqNullSafe(True)
    is_partial = col("length") < capacity
    n_invalid, n_partial = indexed.agg(
        count_if(~is_valid), count_if(is_partial)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    def pack_group(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_pylist()
        ids_by_length = defaultdict(list)
        for row_id, length in sorted(
            zip(group["serial"].to_pylist(), lengths), reverse=True
        ):
            ids_by_length[length].append(row_id)
        rows = []
        for sizes in complete_bins(lengths, capacity, effort):
            sequence_id = ids_by_length[sizes[0]][-1]
            offset = 0
            for size in sizes:
                rows.append((ids_by_length[size].pop(), sequence_id, offset))
                offset += size
        return pa.table(
            list(np.array(rows, np.int64).T.copy()), ["serial", "sequence_id", "offset"]
        )

    # Repartition explicitly: the length data is so small that AQE would coalesce all groups into a single task.
    n_groups = max(1, math.ceil(n_partial / group_size))
    group = pmod(xxhash64("serial"), lit(n_groups)).cast("int").alias("group")
    groups = (
        indexed.filter(is_partial)
        .select(group, "serial", "length")
        .repartitionById(n_groups, "group")
        .groupBy("group")
    )
    assignments = groups.applyInArrow(
        pack_group, "serial long, sequence_id long, offset long"
    )
    packed = (
        indexed.filter(is_partial)
        .join(assignments, "serial")
        .select("row.*", "sequence_id", "offset")
    )
    return packed.union(indexed.filter(~is_partial).select("row.*", "serial", lit(0)))


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
