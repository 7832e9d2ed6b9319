"""Detect repeated substrings that meet a minimum word count within a maximum byte length.

A *core* is a minimal substring with the required word count: it runs from the last byte of one word to the first byte
of a later one. Any repeated substring with that many words is covered by its cores, with the first extended left and
the last extended right. Each is counted as a unit, so adjacent repeats with fewer words never combine into a passage.
A core's *context* (hashed in the ``setting`` column) is the core plus the surrounding bytes that do not increase its
word count. Extensions are computed once per distinct context.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    substring,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from stallhouse.llm.batches import flatten_bytes, long_schema, split_text_batches
from stallhouse.llm.expressions import TEXT_KEY, with_text_key
from stallhouse.llm.storage import stored
from stallhouse.llm.suffix_array import collapse_duplicate_spans
from stallhouse.llm.words import split_words
from stallhouse.operators.joins import skew_join

_SPAN = [*TEXT_KEY, "start", "end", "string", "copies"]


def find_repeated_short_passages(
    docs: DataFrame, min_words: int, max_length: int
) -> DataFrame:
    """Return spans covering all repeated substrings of at least ``min_words`` words and at most ``max_length`` bytes.

    Spans are reported per text key, with ``start`` and ``end`` as UTF-8 byte offsets. Words are split on ASCII
    whitespace, and a partial word counts as a word.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    extract = partial(_extract_cores, min_words=min_words, max_length=max_length)
    cores = with_text_key(docs.select("text")).mapInArrow(
        extract, f"{long_schema(_SPAN)}, before binary, after binary"
    )
    cores = stored(cores, "cores").withColumn(
        "setting", xxhash64("string", "before", "after")
    )
    repeated = stored(
        _filter_repeated(cores, (F.min("setting") != F.max("setting")).alias("varied")),
        "shared-cores",
    )

    # If a core has only one context (e.g. inside a longer repeat), the whole context repeats and needs no comparison.
    extensions = _find_core_extensions(repeated.filter("varied"))
    start = col("start") + coalesce("left", -length("before"))
    end = col("end") + coalesce("right", length("after"))
    return skew_join(repeated, extensions, "setting", "left").select(
        *TEXT_KEY, start.alias("start"), end.alias("end")
    )


def _find_core_extensions(cores: DataFrame) -> DataFrame:
    """For each context, compute how far its core can extend ``left`` and ``right`` while remaining a repeat."""
    contexts = cores.groupBy("setting", "string", "before", "after").agg(
        F.sum("copies").alias("copies")
    )

    # A negative `reach` extends the core to the left; a positive one extends it to the right.
    extended = contexts.withColumn(
        "reach", explode(sequence(-length("before"), length("after")))
    )
    left = least("reach", lit(0))
    right = greatest("reach", lit(0))
    span_hash = xxhash64(
        "string",
        "reach",
        substring("before", left, -left),
        substring("after", lit(1), right),
    )
    hashed = stored(
        extended.select("setting", "copies", "reach", span_hash.alias("string")),
        "widened-cores",
    )
    return (
        _filter_repeated(hashed)
        .groupBy("setting")
        .agg(F.min("reach").alias("left"), F.max("reach").alias("right"))
    )


def _filter_repeated(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Keep rows whose ``string`` has more than one copy in total, adding ``extra_aggs`` computed per ``string``.

    ``df`` is read twice, so it should already be materialized.
    """
    counts = df.groupBy("string").agg(F.sum("copies").alias("copies"), *extra_aggs)
    return skew_join(df, counts.filter("copies > 1").drop("copies"), "string")


def _extract_cores(
    batches: Iterator[pa.RecordBatch], min_words: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield cores of at most ``max_length`` bytes, each with its hash and the context ``before`` and ``after`` it.

    Duplicate contexts are collapsed within each batch, and a core's ``end`` includes its tail (see
    ``collapse_duplicate_spans``).
    """
    for batch in split_text_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        words, raw = split_words(batch["text"]), data.tobytes()
        word_rows = words.owners()
        last = np.arange(min_words - 1, len(words.starts))
        first = last - min_words + 1
        starts, ends = words.ends[first] - 1, words.starts[last] + 1
        is_valid = (word_rows[first] == word_rows[last]) & (ends - starts <= max_length)
        first, last, starts, ends = (
            first[is_valid],
            last[is_valid],
            starts[is_valid],
            ends[is_valid],
        )
        rows = word_rows[first]
        prev_word_ends = np.append(0, words.ends)[first]
        next_word_starts = np.append(words.starts, len(raw))[last + 1]
        lower = np.maximum.reduce([prev_word_ends, offsets[rows], ends - max_length])
        upper = np.minimum.reduce(
            [next_word_starts, offsets[rows + 1], starts + max_length]
        )
        keep_idx, counts, tails = collapse_duplicate_spans(
            _hash_spans(raw, lower, upper), lower, upper, np.ones_like(lower)
        )
        rows, lower, starts, ends, upper = (
            values[keep_idx] for values in (rows, lower, starts, ends, upper)
        )
        context = [
            pa.array(_iter_byte_slices(raw, *bounds), pa.binary())
            for bounds in ((lower, starts), (ends, upper))
        ]
        keys = batch.select(list(TEXT_KEY)).take(rows).columns
        span_cols = [*keys, starts - offsets[rows], ends + tails - offsets[rows]]
        yield pa.record_batch(
            [*span_cols, _hash_spans(raw, starts, ends), counts, *context],
            [*_SPAN, "before", "after"],
        )


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, _iter_byte_slices(data, starts, ends)), np.uint64
    ).view(np.int64)


def _iter_byte_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    return (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
