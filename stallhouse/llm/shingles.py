"""Word shingle sets, and an exact filter for sets with too many exclusive shingles to be similar to any other."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh3_128_digest

from stallhouse.llm.batches import (
    binary_column,
    flatten_bytes,
    list_column,
    long_schema,
    lengths_to_offsets,
    run_starts,
    split_text_batches,
)
from stallhouse.llm.expressions import TEXT_KEY, with_text_key
from stallhouse.llm.words import split_words, compute_rolling_hashes

SET_KEY = ("set_high", "set_low")
_POSTINGS_PER_SHARD = 1_000_000
_MIN_SHARDS = 64
_OWNER = np.dtype([("key", "<i8", 2), ("postings", "<i4")])


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text with fewer than ``width`` words forms one shingle."""
    words = split_words(texts)
    window_hashes = compute_rolling_hashes(words.hashes, width)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
        else:
            sets.append(
                compute_rolling_hashes(words.hashes[start:end], max(end - start, 1))
            )
    return sets


def _sample_shingles(shingles: np.ndarray, fraction: float) -> np.ndarray:
    """Return the shingles in the lowest ``fraction`` of the hash range, so sampling is consistent across sets."""
    return (
        shingles
        if fraction >= 1
        else shingles[: shingles.searchsorted(np.uint64(int(fraction * 2**64)))]
    )


def set_signatures(docs: DataFrame, width: int, fraction: float) -> DataFrame:
    """Return each row's 128-bit shingle set hash, the set's ``size``, and its sampled shingle count (``probed``)."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = _shingle_sets(batch["text"], width)
            keys = np.frombuffer(
                b"".join(map(xxh3_128_digest, sets)), np.int64
            ).reshape(-1, 2)
            sizes = np.array(
                [
                    (len(shingles), len(_sample_shingles(shingles, fraction)))
                    for shingles in sets
                ],
                np.int64,
            )
            yield pa.record_batch(
                [*batch.columns[:-1], *keys.T.copy(), *sizes.T.copy()], output_cols
            )

    output_cols = ["doc_id", *TEXT_KEY, *SET_KEY, "size", "probed"]
    keyed_docs = with_text_key(docs).select(
        col("doc_id").cast("long"), *TEXT_KEY, "text"
    )
    return keyed_docs.mapInArrow(compute_signatures, long_schema(output_cols))


def shingle_arrays(texts: DataFrame, width: int) -> DataFrame:
    """Compute the ``shingles`` array of each ``node`` from its ``text``."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = _shingle_sets(batch["text"], width)
            arrays = list_column(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets(np.array(list(map(len, sets)))),
            )
            yield pa.record_batch([batch["node"], arrays], ["node", "shingles"])

    return texts.select("node", "text").mapInArrow(
        compute_shingles, "node long, shingles array<long>"
    )


def count_exclusive_shingles(
    docs: DataFrame, width: int, fraction: float, num_postings: int
) -> DataFrame:
    """Count each set's sampled shingles that occur in no other distinct set, as ``own``. Sets with none are omitted.

    This is the only step that shuffles shingles from all documents. They are packed into shards of bounded size.
    """
    num_shards = max(_MIN_SHARDS, math.ceil(num_postings / _POSTINGS_PER_SHARD))

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 1 << 22):
            sets = [
                shingles
                for chunk in split_text_batches([batch])
                for shingles in _shingle_sets(chunk["text"], width)
            ]
            yield _pack_postings_by_shard(
                {
                    xxh3_128_digest(shingles): _sample_shingles(shingles, fraction)
                    for shingles in sets
                },
                num_shards,
            )

    packed_postings = docs.select("text").mapInArrow(
        build_postings, "shard int, shingles binary, owners binary"
    )
    by_shard = packed_postings.repartitionById(num_shards, "shard").groupBy("shard")
    counts = by_shard.applyInArrow(
        _count_exclusive_in_shard, "set_high long, set_low long, own long"
    )
    return counts.groupBy(*SET_KEY).agg(F.sum("own").alias("own"))


def _pack_postings_by_shard(
    sets: dict[bytes, np.ndarray], num_shards: int
) -> pa.RecordBatch:
    """Pack postings into one row per shard. A shingle shared by several sets is emitted once, under a sentinel key."""
    keys = np.frombuffer(b"".join([*sets, bytes(16)]), np.int64).reshape(-1, 2)
    shingles = np.concatenate(list(sets.values()))
    set_idx = np.repeat(np.arange(len(sets)), list(map(len, sets.values())))
    order = np.argsort(shingles)
    first_idx = run_starts(shingles[order])
    set_idx = np.where(
        np.diff(first_idx, append=len(order)) > 1, len(sets), set_idx[order[first_idx]]
    )
    shingles = shingles[order[first_idx]]

    sort_keys = (shingles % np.uint64(num_shards)).view(np.int64) * len(keys) + set_idx
    order = np.argsort(sort_keys)
    run_offsets = run_starts(sort_keys[order])
    run_shards, run_set_idx = np.divmod(sort_keys[order[run_offsets]], len(keys))
    records = np.empty(len(run_offsets), _OWNER)
    records["key"], records["postings"] = keys[run_set_idx], np.diff(
        run_offsets, append=len(order)
    )
    shard_starts = run_starts(run_shards)
    columns = {
        "shard": run_shards[shard_starts].astype(np.int32),
        "shingles": binary_column(
            shingles[order], np.append(run_offsets[shard_starts], len(order))
        ),
        "owners": binary_column(
            records.view(np.uint8),
            np.append(shard_starts, len(run_offsets)) * _OWNER.itemsize,
        ),
    }
    return pa.record_batch(columns)


def _count_exclusive_in_shard(shard: pa.Table) -> pa.Table:
    shingles = flatten_bytes(shard["shingles"].combine_chunks())[0].view(np.uint64)
    records = flatten_bytes(shard["owners"].combine_chunks())[0].view(_OWNER)
    order = np.argsort(shingles)
    record_idx = np.repeat(np.arange(len(records)), records["postings"])[order]
    first_idx = run_starts(shingles[order])
    key_run_starts = run_starts(shingles[order], *records["key"][record_idx].T)
    is_exclusive = (
        np.diff(np.searchsorted(key_run_starts, first_idx), append=len(key_run_starts))
        == 1
    )
    counts = np.bincount(record_idx[first_idx[is_exclusive]], minlength=len(records))
    return pa.table(
        [*records["key"][counts > 0].T.copy(), counts[counts > 0]], [*SET_KEY, "own"]
    )
