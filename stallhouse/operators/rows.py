"""Helpers for creating and unioning DataFrames and repeating rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, least, lit, nullif, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

_REPEAT_CHUNK_SIZE = 100_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation, so Spark knows its size and starts no Python task."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null, matching a CSV round trip."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: nullif(col(name), lit("")) for name in string_columns})


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters.

    Predicate pushdown through a projection inlines the expression at every reference. Exploding a single-element array
    prevents that.
    """
    return df.withColumn(name, explode(array(expr)))


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its value in ``count_column``, splitting very large counts across tasks."""
    chunk_starts = sequence(
        lit(0).cast("long"), col(count_column) - 1, lit(_REPEAT_CHUNK_SIZE)
    )
    chunks = (
        df.where(col(count_column) > 0)
        .withColumn("_start", explode(chunk_starts))
        .hint("rebalance")
    )
    chunk_size = least(col(count_column) - col("_start"), lit(_REPEAT_CHUNK_SIZE))
    return chunks.withColumn("_copy", explode(sequence(lit(1), chunk_size))).drop(
        count_column, "_start", "_copy"
    )
