"""Validate landed records against their source schema and parse the valid ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    expr,
    get,
    lit,
    size,
    struct,
    when,
    zip_with,
)

from stallhouse.functions.records import (
    field_value,
    passes_fast_validation,
    is_invalid,
    is_well_quoted,
    parse,
    split_fields,
)
from stallhouse.operators.rows import with_column_no_pushdown
from stallhouse.sources.schemas import ALL_SOURCES, AMOUNT, COUNT, TIME, Source


def _case_by_source(build_expr: Callable[[Source], Column]) -> Column:
    """Build an expression that evaluates to ``build_expr(source)`` for the source named in ``table_name``."""
    table_name = col("table_name")
    return coalesce(
        *[when(table_name == source.name, build_expr(source)) for source in ALL_SOURCES]
    )


def _column_metadata(source: Source) -> Column:
    struct_exprs = [
        f"struct('{c.name}' AS name, '{c.dataType.simpleString()}' AS kind)"
        for c in source.schema
    ]
    return expr(f"array({', '.join(struct_exprs)})")


def _error_struct(reason: str, column_name: Column | None = None) -> Column:
    return struct(
        lit(reason).alias("reason"),
        lit(column_name).cast("string").alias("column_name"),
    )


def _value_error_struct(field: Column, column: Column) -> Column:
    text = when(field != "", field)
    checks = [
        when(column["kind"] == dtype.simpleString(), is_invalid(text, dtype))
        for dtype in (COUNT, AMOUNT, TIME)
    ]
    return when(coalesce(*checks), _error_struct("bad_value", column["name"]))


def validate_records(records: DataFrame) -> DataFrame:
    """Validate each ``record_text`` against the source matching its ``file_name`` prefix, without a shuffle.

    Adds ``table_name`` (null if no source matches) and ``reason``, which is null for a valid record and otherwise
    the first failed check: unroutable, quoting, field_count or bad_value. For bad_value, ``column_name`` is the
    leftmost invalid column.
    """
    file_name = col("file_name")
    text = col("record_text")
    source_name = coalesce(
        *[
            when(file_name.startswith(source.name), source.name)
            for source in ALL_SOURCES
        ]
    )
    fields = split_fields(text)
    expected_columns = _case_by_source(_column_metadata)
    error = (
        when(col("table_name").isNull(), _error_struct("unroutable"))
        .when(
            _case_by_source(lambda source: passes_fast_validation(text, source.schema)),
            None,
        )
        .when(~is_well_quoted(text), _error_struct("quoting"))
        .when(size(fields) != size(expected_columns), _error_struct("field_count"))
        .otherwise(
            get(
                array_compact(zip_with(fields, expected_columns, _value_error_struct)),
                0,
            )
        )
    )
    validated = with_column_no_pushdown(
        records.withColumn("table_name", source_name), "fault", error
    )
    return validated.select("*", "fault.*").drop("fault")


def is_bad_record() -> Column:
    """Return a predicate for records that were routed to a source but failed validation."""
    return col("table_name").isNotNull() & col("reason").isNotNull()


def bad_records(records: DataFrame) -> DataFrame:
    """Return the records that violate their source schema, with their raw text and failure reason."""
    invalid_records = validate_records(records).filter(is_bad_record())
    return invalid_records.select(
        "record_id", "file_name", "reason", "column_name", "record_text"
    )


def parse_valid_records(validated: DataFrame, source: Source) -> DataFrame:
    """Parse one source's valid records into typed rows, keeping ``record_id`` and ``file_name``."""
    valid_records = validated.filter(
        (col("table_name") == source.name) & col("reason").isNull()
    )
    return to_typed_rows(valid_records, source, "record_id", "file_name")


def to_typed_rows(
    valid_records: DataFrame, source: Source, *passthrough_columns: str
) -> DataFrame:
    """Parse records that passed validation into typed columns, followed by ``passthrough_columns``."""
    split_records = with_column_no_pushdown(
        valid_records, "fields", split_fields(col("record_text"))
    )
    typed_columns = [
        parse(field_value("fields", i), c.dataType).alias(c.name)
        for i, c in enumerate(source.schema)
    ]
    return split_records.select(*typed_columns, *passthrough_columns)
