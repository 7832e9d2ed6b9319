"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from stallhouse.operators.joins import skew_join

TEXT_KEY = ("_text_high", "_text_low")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def with_text_key(docs: DataFrame) -> DataFrame:
    """Add a 128-bit hash of the text to use as a join key, since ids may be null or duplicated."""
    return docs.withColumns(
        {
            name: xxhash64(lit(seed), text_or_empty())
            for seed, name in enumerate(TEXT_KEY)
        }
    )


def join_text_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``docs`` on the text key, replacing existing columns of the same name.

    ``results`` must have at most one row per key. Input rows are wrapped in a struct during the join to avoid name
    collisions with the join's internal columns.
    """
    result_cols = [name for name in results.columns if name not in TEXT_KEY]
    keyed_docs = with_text_key(
        docs.drop(*result_cols).select(struct("*").alias("row"), "text")
    ).drop("text")
    return skew_join(keyed_docs, results, TEXT_KEY, "left").select(
        "row.*", *result_cols
    )


def temp_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that avoids collisions by being longer than any column name in ``df``."""
    return prefix + "_" * max(map(len, df.columns))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined into a lambda, it would be evaluated per element."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once per row. Replaces columns of the same name."""
    fields = inline(array(struct_col))
    return df.drop(*df.select(fields).columns).select("*", fields)


def index_array(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )
