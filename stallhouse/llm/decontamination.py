"""Finding benchmark passages in training text, also where some words were replaced, from built-in functions alone.

A spaced seed is a mask over consecutive words, and its hash ignores the words under the zeros (Ma et al.,
"PatternHunter"). Seeds of both sides are joined, and each hit is verified by comparing the item with the text around
it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    greatest,
    isnull,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stallhouse.llm.expressions import (
    TEXT_KEY,
    let,
    index_array,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
    with_text_key,
    join_text_results,
)
from stallhouse.llm.storage import stored
from stallhouse.operators.joins import broadcast_if_few, skew_join

_ITEM_KEY = ("item_high", "item_low")


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap is ``window`` consecutive words of an item, of which at most ``substitutions`` differ in the text.

    The masks must be lossless: wherever the substitutions fall, one of them fits between them. An item shorter than
    the window must occur unchanged, and one shorter than ``min_words`` is ignored, since it would occur by chance.
    """

    masks: tuple[str, ...] = ("111111", "11001010011")
    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self):
        if not min(map(len, self.masks)) <= self.min_words <= self.window:
            raise ValueError(
                "min_words must lie between the length of the shortest mask and the window"
            )
        for changed in combinations(range(self.window), self.substitutions):
            placed = (
                mask.rjust(end, "0")
                for mask in self.masks
                for end in range(len(mask), self.window + 1)
            )
            if all(
                any(mask[word : word + 1] == "1" for word in changed) for mask in placed
            ):
                raise ValueError(
                    f"No mask finds a window whose words {changed} were replaced"
                )

    def hashes(self, texts: DataFrame, key: tuple[str, ...]) -> DataFrame:
        """The ``seed`` of every mask at every ``position`` of the texts; null where the mask runs past the end."""
        hashed = texts.select(
            *key, transform(_words(), lambda word: xxhash64(word)).alias("hashes")
        )
        hashes = col("hashes")
        position = col("position")

        def seed(number: int, mask: str) -> Column:
            cared_for = [
                get(hashes, position + shift)
                for shift, bit in enumerate(mask)
                if bit == "1"
            ]
            return when(
                position + len(mask) <= size(hashes), xxhash64(lit(number), *cared_for)
            )

        # Outer generators keep Catalyst from deriving filters that would split every text a second time.
        places = hashed.select(
            "*", posexplode_outer("hashes").alias("position", "hash")
        )
        seeds = explode_outer(
            array(*[seed(number, mask) for number, mask in enumerate(self.masks)])
        )
        return places.select(*key, "position", seeds.alias("seed"))


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add, or replace, ``overlaps``: each place where a text overlaps an item of ``benchmark`` (item_id, text).

    An overlap has the ``item_id``, the ``first_word`` and ``last_word`` in the text, counted from 0, and how many
    ``matched_words`` of all ``item_words`` are equal there. Words are runs of letters and digits, in lower case, so
    punctuation and spacing do not matter; a word beyond either end of the text counts as replaced.

    Every row is judged by its whole text alone and other columns are passed on, so ids may be null or repeated on both
    sides. Null and empty texts overlap nothing, and neither does any text if the benchmark is empty. The corpus is
    shuffled only if the benchmark's seeds, or the hits, are too many to broadcast.
    """
    marked = join_text_results(docs, _find_overlaps_by_text(docs, benchmark, seeds))
    return marked.withColumn("overlaps", coalesce("overlaps", array()))


def _find_overlaps_by_text(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    items = with_text_key(benchmark.select("item_id", "text")).withColumnsRenamed(
        dict(zip(TEXT_KEY, _ITEM_KEY))
    )
    items = items.withColumn("item", _words()).filter(size("item") >= seeds.min_words)
    items = stored(items.distinct(), "benchmark-items")
    item_seeds = (
        seeds.hashes(items, _ITEM_KEY)
        .dropna()
        .withColumnRenamed("position", "item_position")
        .distinct()
    )

    texts = with_text_key(docs.select("text"))
    hits = seeds.hashes(texts, TEXT_KEY).join(
        broadcast_if_few(stored(item_seeds, "benchmark-seeds")), "seed"
    )
    starts = collect_set(col("position") - col("item_position")).alias("starts")
    candidates = stored(hits.groupBy(*TEXT_KEY, *_ITEM_KEY).agg(starts), "seed-hits")

    suspects = skew_join(texts, broadcast_if_few(candidates, "starts"), TEXT_KEY)
    overlaps = _verify_candidates(
        skew_join(suspects, items.drop("text"), _ITEM_KEY), seeds
    )
    by_text = overlaps.groupBy(*TEXT_KEY).agg(
        sort_array(collect_set("overlap")).alias("overlaps")
    )
    return broadcast_if_few(stored(by_text, "benchmark-overlaps"), "overlaps")


def _verify_candidates(suspects: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Lay the ``item`` over the ``text`` at each of its ``starts``, and keep those with a close enough window."""
    aligned = suspects.withColumn("words", _words()).withColumn(
        "start", explode("starts")
    )
    start, length = col("start"), size("item")
    width = least(length, lit(seeds.window))
    allowed = when(length >= seeds.window, seeds.substitutions).otherwise(0)

    def compared(equal: Column) -> Column:
        def close_enough(first: Column) -> Column:
            return size(array_remove(F.slice(equal, first + 1, width), True)) <= allowed

        windows = F.filter(index_array(length - width + 1), close_enough)
        return struct(
            windows.alias("windows"),
            size(array_remove(equal, False)).alias("matched_words"),
        )

    equal = transform(
        "item", lambda word, index: word.eqNullSafe(get("words", start + index))
    )
    overlap = struct(
        "item_id",
        greatest(start + array_min("windows"), lit(0)).alias("first_word"),
        (least(start + array_max("windows") + width, size("words")) - 1).alias(
            "last_word"
        ),
        "matched_words",
        length.alias("item_words"),
    )
    found = with_struct_fields(aligned, let(equal, compared)).filter(
        size("windows") > 0
    )
    return found.select(*TEXT_KEY, overlap.alias("overlap"))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The rows, with all their columns, whose text overlaps no item."""
    leaks = temp_column_name(docs, "leaks")
    leaking = _find_overlaps_by_text(docs, benchmark, seeds).select(
        *TEXT_KEY, lit(True).alias(leaks)
    )
    return join_text_results(docs, leaking).filter(isnull(leaks)).drop(leaks)
