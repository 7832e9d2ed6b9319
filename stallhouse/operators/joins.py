"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    shiftrightunsigned,
    size,
    xxhash64,
    zeroifnull,
)

_ROUTE_COLUMN = "_route"
_BITMAP_WORD_BITS = 21


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``left.join(right, on, how)`` with a plan that lets adaptive query execution (AQE) split hot keys.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. Grouping an input by the join key breaks the first condition, and grouping the
    result by it breaks the second; either way a single task processes the entire hot key.
    Joining on the key *and its hash* gives the join its own partitioning, so both conditions always hold.

    Spark still broadcasts a side that is below its broadcast threshold. Outer, semi and anti joins can split only
    the left side, so pass the skewed input as ``left``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(col(join_keys[0]).cast("string"))
    joined = left.withColumn(_ROUTE_COLUMN, key_hash).join(
        right.withColumn(_ROUTE_COLUMN, key_hash), [*join_keys, _ROUTE_COLUMN], how
    )
    return joined.drop(_ROUTE_COLUMN)


def lookup_attributes(
    df: DataFrame, dimension: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Left join attributes from a dimension table, preserving the row count.

    Duplicate dimension keys resolve to the minimum non-null value of each attribute. Unmatched keys get nulls.
    """
    deduplicated = dimension.groupBy(key).agg(
        *[F.min(name).alias(name) for name in attributes]
    )
    return skew_join(df, deduplicated, key, "left")


def broadcast_if_few(
    df: DataFrame, array_column: str | None = None, limit: int = 1_000_000
) -> DataFrame:
    """Add a broadcast hint if the row count plus the number of ``array_column`` elements is at most ``limit``.

    ``df`` should be materialized. Above the limit it is returned unchanged and falls back to a shuffle join.
    """
    element_count = (
        df.agg(F.sum(size(array_column) + 1 if array_column else lit(1))).first()[0]
        or 0
    )
    return broadcast(df) if element_count <= limit else df


def bloom_filter_rows(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` without shuffling it, using a Bloom filter built from ``keys_df``. The key types must match.

    Apply this before a join to limit its shuffle to the matching rows and a few false positives. The keys are broadcast
    as a hash bitmap of bounded size; beyond tens of millions of keys, only the false positive rate grows.
    """
    return (
        _probe_bloom_filter(df, keys_df, key, "_likely", "inner")
        .filter("_likely")
        .drop("_likely")
    )


def flag_bloom_matches(
    df: DataFrame, keys_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether ``bloom_filter_rows`` would keep each row."""
    return _probe_bloom_filter(df, keys_df, key, flag_column, "left")


def _probe_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, flag_column: str, how: str
) -> DataFrame:
    word_index = shiftrightunsigned(xxhash64(key), 64 - _BITMAP_WORD_BITS)
    bit_mask = expr(f"1L << INT(xxhash64({key}) & 63)")
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed = df.withColumn("_word", word_index).join(broadcast(bitmap), "_word", how)
    return probed.withColumn(
        flag_column, zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    ).drop("_word", "_bits")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join ``df`` to ``keys_df``, a materialized single-column DataFrame.

    A Bloom filter drops most non-matching rows before the shuffle.
    """
    [key] = keys_df.columns
    return skew_join(bloom_filter_rows(df, keys_df, key), keys_df, key, "left_semi")
