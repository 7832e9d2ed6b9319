"""Exact substring deduplication across a corpus, using a partitioned suffix array.

Texts are split into overlapping tiles such that all occurrences of a window fall into tiles with the same anchor, which
form a bucket. Only hashes are shuffled at first, and most buckets contain a single tile. Identical tiles are collapsed
into one weighted variant. The text of the variants is then fetched, and each bucket's enhanced suffix array is scanned
for maximal repeats. A bucket with too many variants for one task is split by searching it recursively with longer
anchors. Once the anchor is the whole window, every bucket has a single variant, so results are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from stallhouse.llm.batches import (
    iter_batch_rows,
    flatten_bytes,
    long_schema,
    map_to_longs,
    run_starts,
    split_text_batches,
)
from stallhouse.llm.expressions import (
    TEXT_KEY,
    let,
    index_array,
    temp_column_name,
    text_or_empty,
    with_text_key,
    join_text_results,
)
from stallhouse.llm.short_passages import find_repeated_short_passages
from stallhouse.llm.storage import stored
from stallhouse.llm.suffix_array import (
    Tile,
    extend_matching_span,
    split_into_tiles,
    collapse_duplicate_spans,
    maximal_repeats,
)
from stallhouse.operators.joins import skew_join

_VARIANT = ("bucket", "variant")
# A row also represents the repeated tiles in the following ``tail`` bytes, which occur in periodic text.
_TILE = [*TEXT_KEY, "copies", *_VARIANT, "start", "length", "anchor", "tail"]
_PIECE_KEY = ("piece_high", "piece_low")
_PIECE = [*_VARIANT, "piece_start", "piece_end", *_PIECE_KEY]
_NARROWING = 16
# The suffix array finds passages with at least this many bytes per word; a word-level search finds the rare others.
_BYTES_PER_WORD = 5
_SEGMENT_WINDOWS = 1 << 19


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    max_variants: int = 1024,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs at another position, in the same text or another.

    Adds or replaces ``removed`` (the maximal removed spans, as ``start`` and ``end`` UTF-8 byte offsets) and ``kept``
    (the remaining bytes). All occurrences are removed, so a long enough duplicate text is emptied entirely. Ids and
    other columns are passed through unused. Null texts are treated as empty, long texts are never truncated, and empty
    input produces empty output. ``max_variants`` bounds the work per task and does not affect the result.

    Many words can fit into fewer than ``min_length`` bytes. If ``passage_words`` is set, a second search adds
    ``passages``: the repeated spans of at least that many words, whether removed or not. Adjacent repeats are merged.
    """
    if passage_words is None:
        spans = _find_repeated_spans(docs, min_length, max_variants, "removed")
    else:
        spans = _find_removed_spans_and_passages(
            docs, min_length, max_variants, passage_words
        )
    deduplicated = _with_spans(docs, spans).withColumn(
        "kept", _text_without_spans(col("removed")).cast("binary")
    )

    def is_passage(span: Column) -> Column:
        return regexp_count(_span_text(span), lit(r"\S+")) >= passage_words

    return (
        deduplicated
        if passage_words is None
        else deduplicated.withColumn("passages", F.filter("passages", is_passage))
    )


def without_repeats(
    docs: DataFrame,
    min_length: int = 400,
    max_variants: int = 1024,
    only_if: Callable[[Column], Column] = isnotnull,
    min_words: int | None = None,
) -> DataFrame:
    """Remove from ``text`` the spans that ``remove_repeats`` finds, if their text satisfies the ``only_if`` predicate.

    If ``min_words`` is set, the spans also cover every repeated sequence of that many words, regardless of byte length.
    Partially repeated characters are preserved, so the result is valid UTF-8. Null texts stay null.
    """
    text_bytes = text_or_empty().cast("binary")

    def find_char_boundary(position: Column, direction: int) -> Column:
        def boundary_or_null(candidate: Column) -> Column:
            is_continuation = substring(text_bytes, candidate + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )
            return when(~is_continuation, candidate)

        return coalesce(
            *[
                boundary_or_null(position + direction * distance)
                for distance in range(4)
            ],
            position,
        )

    def align_to_chars(span: Column) -> Column:
        start = find_char_boundary(span["start"], 1)
        end = find_char_boundary(span["end"], -1)
        return struct(start.alias("start"), greatest(start, end).alias("end"))

    def should_remove(span: Column) -> Column:
        return only_if(_span_text(span))

    spans_col = temp_column_name(docs, "spans")
    docs_with_spans = _with_spans(
        docs, _find_repeated_spans(docs, min_length, max_variants, spans_col, min_words)
    )
    remaining_text = let(
        F.filter(transform(spans_col, align_to_chars), should_remove),
        _text_without_spans,
    )
    return docs_with_spans.withColumn(
        "text", when(col("text").isNotNull(), remaining_text)
    ).drop(spans_col)


def find_repeat_groups(
    docs: DataFrame, min_length: int = 400, max_variants: int = 1024
) -> DataFrame:
    """Find maximal repeats of at least ``min_length`` bytes.

    Returns one row per occurrence, with ``doc_id``, ``start`` and ``length``. Each ``group_id`` lists all occurrences
    of its substring, and no longer substring occurs at all of those positions. Together the groups cover the spans
    that ``remove_repeats`` removes. A maximal repeat is omitted only if each of its tiles also occurs elsewhere, in
    which case more frequent groups cover it completely.
    """
    pieces = stored(
        _find_pieces(docs, min_length, max_variants, merged=False).distinct(),
        "repeat-pieces",
    )
    first_occurrences = pieces.groupBy(*_PIECE_KEY).agg(
        F.min(struct(*TEXT_KEY, "start", "end")).alias("first")
    )
    piece_offsets = skew_join(pieces, first_occurrences, _PIECE_KEY).select(
        *_PIECE_KEY,
        *TEXT_KEY,
        "first",
        (col("start") - col("first.start")).alias("shift"),
    )

    # Merge pieces from neighbouring buckets that occur at the same set of positions.
    positions_hash = F.sum(xxhash64(*TEXT_KEY, "shift").cast("decimal(38,0)")).alias(
        "places"
    )
    patterns = stored(
        piece_offsets.groupBy(*_PIECE_KEY, "first.start", "first.end").agg(
            positions_hash
        ),
        "repeat-patterns",
    )
    representatives = (
        patterns.groupBy("places")
        .agg(F.min(struct(*_PIECE_KEY)).alias("one"))
        .select("places", "one.*")
    )
    merged_spans = _merge_spans(patterns, ["places"]).join(representatives, "places")
    occurrences = stored(
        skew_join(piece_offsets, merged_spans, _PIECE_KEY), "repeat-occurrences"
    )

    extended = skew_join(
        piece_offsets, _find_maximal_extents(occurrences, docs), _PIECE_KEY
    )
    return skew_join(
        with_text_key(docs).select("doc_id", *TEXT_KEY), extended, TEXT_KEY
    ).select(
        xxhash64(*_PIECE_KEY, "low").alias("group_id"),
        "doc_id",
        (col("low") + col("shift")).alias("start"),
        (col("high") - col("low")).alias("length"),
    )


def _find_maximal_extents(occurrences: DataFrame, docs: DataFrame) -> DataFrame:
    """Find the widest range, ``low`` to ``high`` around a group's first occurrence, where all its occurrences match.

    This is needed because merging stops where a group meets a more frequent repeat, even if its own occurrences
    continue to match.
    """
    texts = (
        with_text_key(docs)
        .select(*TEXT_KEY, col("text").cast("binary"))
        .dropDuplicates(list(TEXT_KEY))
    )
    first_key = [f"first{name}" for name in TEXT_KEY]
    group_key = [*_PIECE_KEY, "start"]
    by_text_pair = occurrences.groupBy(
        *TEXT_KEY, *[col("first")[name].alias(f"first{name}") for name in TEXT_KEY]
    )
    pairs = skew_join(
        by_text_pair.agg(
            collect_list(array(*group_key, "end", "shift")).alias("spans")
        ),
        texts,
        TEXT_KEY,
    )
    pairs = skew_join(pairs, texts.toDF(*first_key, "first_text"), first_key).select(
        "first_text", "text", "spans"
    )

    def extend_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, ...]]:
        for first_text, text, spans in iter_batch_rows(batches):
            for *piece_key, start, end, shift in spans:
                yield *piece_key, start, *extend_matching_span(
                    first_text, text, int(start), int(end), int(shift)
                )

    extents = map_to_longs(pairs, extend_spans, [*group_key, "low", "high"]).groupBy(
        *group_key
    )
    return (
        extents.agg(F.max("low").alias("low"), F.min("high").alias("high"))
        .drop("start")
        .distinct()
    )


def _find_repeated_spans(
    docs: DataFrame,
    min_length: int,
    max_variants: int,
    output_col: str,
    min_words: int | None = None,
) -> DataFrame:
    pieces = _find_pieces(docs, min_length, max_variants, merged=True)
    if min_words is not None:
        pieces = pieces.unionByName(
            find_repeated_short_passages(docs, min_words, min_length - 1)
        )
    return _collect_spans(_merge_spans(pieces.distinct(), TEXT_KEY), output_col)


def _find_removed_spans_and_passages(
    docs: DataFrame, min_length: int, max_variants: int, passage_words: int
) -> DataFrame:
    passage_length = _BYTES_PER_WORD * passage_words
    passages = _find_repeated_spans(
        docs, passage_length, max_variants, "passages", passage_words
    )
    if passage_length <= min_length:
        removed = _collect_spans(
            _find_repeats_in_passages(docs, passages, min_length, max_variants),
            "removed",
        )
    else:
        removed = _find_repeated_spans(docs, min_length, max_variants, "removed")
    return removed.join(passages, list(TEXT_KEY), "full")


def _find_repeats_in_passages(
    docs: DataFrame, passages: DataFrame, min_length: int, max_variants: int
) -> DataFrame:
    """Find the spans covered by ``min_length``-byte repeats within the ``passages`` covered by shorter repeats.

    Every substring of a repeat is also repeated, so each occurrence is fully contained in one passage. Searching the
    passages as standalone texts is therefore equivalent to searching the whole corpus again.
    """
    long_passages = F.filter(
        "passages", lambda span: span["end"] - span["start"] >= min_length
    )
    texts = with_text_key(docs).select(*TEXT_KEY, col("text").cast("binary"))
    joined = skew_join(texts, passages, TEXT_KEY).select(
        *TEXT_KEY, "text", inline(long_passages)
    )
    text = substring("text", col("start") + 1, col("end") - col("start"))
    excerpts = joined.select(struct(*TEXT_KEY), "start", text).toDF(
        "source", "origin", "text"
    )
    excerpts = stored(excerpts, "excerpts").withColumn(
        "text", col("text").cast("string")
    )

    spans = _merge_spans(
        _find_pieces(excerpts, min_length, max_variants, merged=True).distinct(),
        TEXT_KEY,
    )
    excerpt_spans = skew_join(
        with_text_key(excerpts).drop("text").distinct(), spans, TEXT_KEY
    )
    return excerpt_spans.select(
        "source.*",
        *[(col("origin") + col(name)).alias(name) for name in ("start", "end")],
    )


def _collect_spans(spans: DataFrame, output_col: str) -> DataFrame:
    span = struct(
        col("start").cast("int").alias("start"), col("end").cast("int").alias("end")
    )
    return stored(
        spans.groupBy(*TEXT_KEY).agg(sort_array(collect_list(span)).alias(output_col)),
        "repeat-spans",
    )


def _with_spans(docs: DataFrame, spans_by_text: DataFrame) -> DataFrame:
    span_cols = {
        name: coalesce(name, array())
        for name in spans_by_text.columns
        if name not in TEXT_KEY
    }
    return join_text_results(docs, spans_by_text).withColumns(span_cols)


def _span_text(span: Column) -> Column:
    return substring(
        text_or_empty().cast("binary"), span["start"] + 1, span["end"] - span["start"]
    ).cast("string")


def _merge_spans(spans: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans per group. Each group must lie within a single text."""
    window_spec = Window.partitionBy(*group_key).orderBy("start", "end")
    max_prev_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_starts = spans.withColumn(
        "opens",
        when(max_prev_end.isNull() | (max_prev_end < col("start")), col("start")),
    )
    runs = with_starts.select(
        *group_key, F.max("opens").over(window_spec).alias("start"), "end"
    )
    return runs.groupBy(*group_key, "start").agg(F.max("end").alias("end"))


def _text_without_spans(spans: Column) -> Column:
    text_bytes = text_or_empty().cast("binary")

    def get_gap_before(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end"], lit(0))
        return substring(
            text_bytes,
            start + 1,
            coalesce(get(spans, index)["start"], length(text_bytes)) - start,
        )

    return array_join(
        transform(
            index_array(size(spans) + 1),
            lambda index: get_gap_before(index).cast("string"),
        ),
        "",
    )


def _find_pieces(
    docs: DataFrame, min_length: int, max_variants: int, merged: bool
) -> DataFrame:
    if min_length < 1 or max_variants < 1:
        raise ValueError("min_length and max_variants must be positive")
    text = text_or_empty().cast("binary").alias("text")
    copies = lit(1).cast("long").alias("copies")
    texts = with_text_key(docs).select(*TEXT_KEY, copies, text)
    return _search_repeats(
        texts, min_length, max(1, 2 * min_length // 3), max_variants, merged
    )


def _search_repeats(
    texts: DataFrame, window: int, choices: int, max_variants: int, merged: bool
) -> DataFrame:
    """Return the ``start`` and ``end`` text offsets of every occurrence of a repeat within a tile.

    If ``merged`` is true, only the covered ranges are returned, with at most one row per run of tiles.
    """
    tile_fn = partial(_generate_tiles, window=window, choices=choices, merged=merged)
    tiles = stored(
        _split_into_segments(texts, window).mapInArrow(tile_fn, long_schema(_TILE)),
        "tiles",
    )
    copies = F.sum("copies").alias("copies")
    buckets = tiles.groupBy("bucket").agg(
        copies, (F.min("variant") != F.max("variant")).alias("varied")
    )
    shared_tiles = stored(
        skew_join(tiles, buckets.filter("copies > 1").drop("copies"), "bucket"),
        "shared-tiles",
    )

    sample = F.min(struct(*TEXT_KEY, "start")).alias("sample")
    variants = (
        shared_tiles.filter("varied")
        .groupBy(*_VARIANT, "anchor", "length")
        .agg(copies, sample)
    )
    pieces = _scan_buckets(
        _with_tile_text(variants, texts), window, choices, max_variants, merged
    )

    # A single-variant bucket's interval tree has one node, the whole tile, so its text need not be fetched.
    whole_tile = {
        "piece_start": lit(0),
        "piece_end": "length",
        "piece_high": "bucket",
        "piece_low": "variant",
    }
    matches = skew_join(shared_tiles, pieces, _VARIANT, "left").filter(
        ~col("varied") | col("piece_end").isNotNull()
    )
    matches = matches.withColumns(
        {name: coalesce(name, default) for name, default in whole_tile.items()}
    )
    step = col("length") - window + 1
    last_start = col("start") + col("tail")
    if not merged:
        matches = matches.withColumn(
            "start", explode(sequence("start", last_start, step))
        ).withColumn("tail", lit(0))
    start = col("start") + col("piece_start")
    end = last_start + col("piece_end")
    return matches.select(
        *TEXT_KEY,
        start.alias("start"),
        end.alias("end"),
        *([] if merged else _PIECE_KEY),
    )


def _split_into_segments(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded-length segments starting at ``origin``, overlapping so each window is in exactly one."""
    offsets = sequence(
        lit(0), greatest(length("text") - window, lit(0)), lit(_SEGMENT_WINDOWS)
    )
    segment = substring("text", col("origin") + 1, _SEGMENT_WINDOWS + window - 1)
    return texts.withColumn("origin", explode(offsets)).withColumn("text", segment)


def _with_tile_text(variants: DataFrame, texts: DataFrame) -> DataFrame:
    tile = struct(*_VARIANT, "anchor", "copies", "sample.start", "length")
    tiles_by_text = variants.groupBy(*[f"sample.{name}" for name in TEXT_KEY]).agg(
        collect_list(tile).alias("wanted")
    )
    joined = skew_join(texts.drop("copies"), tiles_by_text, TEXT_KEY).select(
        "text", inline("wanted")
    )
    text = substring(
        "text", (col("start") + 1).cast("int"), col("length").cast("int")
    ).alias("text")
    return stored(
        joined.select(*_VARIANT, "anchor", "copies", text).distinct(), "tile-texts"
    )


def _scan_buckets(
    variants: DataFrame, window: int, choices: int, max_variants: int, merged: bool
) -> DataFrame:
    bucket_sizes = variants.groupBy("bucket").count()
    oversized = stored(
        bucket_sizes.filter(col("count") > max_variants).select("bucket"),
        "crowded-buckets",
    )

    def scan(tiles: DataFrame) -> DataFrame:
        partitioned = (
            tiles.select("bucket", *Tile._fields)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        return map_to_longs(
            partitioned,
            partial(_generate_pieces, min_length=window, merged=merged),
            _PIECE,
        )

    if oversized.isEmpty():
        return scan(variants)

    tile_texts = skew_join(variants, oversized, "bucket", "semi").withColumnsRenamed(
        dict(zip(_VARIANT, TEXT_KEY))
    )
    reduced_choices = max(1, choices // _NARROWING)
    matches = _search_repeats(
        tile_texts.select(*TEXT_KEY, "copies", "text"),
        window,
        reduced_choices,
        max_variants,
        merged,
    )
    if merged:
        matches = matches.groupBy(*TEXT_KEY).agg(F.min("start"), F.max("end"))
    matches = matches.toDF(*_PIECE[: len(matches.columns)])
    return scan(skew_join(variants, oversized, "bucket", "anti")).unionByName(
        matches, allowMissingColumns=True
    )


def _generate_tiles(
    batches: Iterator[pa.RecordBatch], window: int, choices: int, merged: bool
) -> Iterator[pa.RecordBatch]:
    """Split texts into tiles and yield their hashes and positions.

    Unless ``merged`` is true, a tail contains only tiles identical to the first, so each occurrence can be enumerated.
    """
    for batch in split_text_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        text_idx, starts, ends, anchors = split_into_tiles(
            data, offsets, window, choices
        )
        raw_bytes = data.tobytes()
        variants = _hash_spans(raw_bytes, starts, ends)
        copies = batch["copies"].to_numpy()[text_idx]
        if merged:
            first_idx, copies, tails = collapse_duplicate_spans(
                variants, starts, ends, copies
            )
        else:
            first_idx = run_starts(text_idx, variants)
            copies = np.add.reduceat(copies, first_idx)
            tails = np.maximum.reduceat(ends, first_idx) - ends[first_idx]
        text_idx = text_idx[first_idx]
        starts = starts[first_idx]
        ends = ends[first_idx]
        anchors = anchors[first_idx]
        buckets = _hash_spans(raw_bytes, anchors, anchors + window - choices + 1)
        positions = [
            starts - offsets[text_idx] + batch["origin"].to_numpy()[text_idx],
            ends - starts,
            anchors - starts,
            tails,
        ]
        keys = batch.select(list(TEXT_KEY)).take(text_idx).columns
        yield pa.record_batch(
            [*keys, copies, buckets, variants[first_idx], *positions], _TILE
        )


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(data[start:end]) >> 1
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.int64)


def _generate_pieces(
    batches: Iterator[pa.RecordBatch], min_length: int, merged: bool
) -> Iterator[tuple[int, ...]]:
    for bucket, rows in groupby(iter_batch_rows(batches), itemgetter(0)):
        merged_spans: dict[int, tuple[int, int]] = {}
        for repeat, occurrences in maximal_repeats(
            [Tile(*row[1:]) for row in rows], min_length
        ):
            for variant, start in occurrences:
                end = start + len(repeat)
                if merged:
                    # Every repeat in a tile overlaps its anchor, so their union is one contiguous span.
                    min_start, max_end = merged_spans.get(variant, (start, end))
                    merged_spans[variant] = min(min_start, start), max(max_end, end)
                else:
                    yield bucket, variant, start, end, bucket, xxh3_64_intdigest(
                        repeat
                    ) >> 1
        yield from (
            (bucket, variant, start, end, bucket, variant)
            for variant, (start, end) in merged_spans.items()
        )
