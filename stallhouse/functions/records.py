"""Column expressions for strict validation and parsing of raw CSV records.

Spark's CSV reader repairs stray quotes and parses numbers and dates leniently. Validating an incoming file requires
strict parsing, so records are checked against these patterns before anything is loaded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    StructType,
    TimestampNTZType,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"\r\n]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"

# Accepted format for each type. Numeric ranges and calendar validity are checked by the cast.
_TYPE_PATTERNS = {
    IntegerType: r"\A-?[0-9]++(?:\.0)?\z",
    DecimalType: r"\A-?[0-9]{1,8}(?:\.[0-9]{1,2})?\z",
    TimestampNTZType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z",
}

# Common formats, restricted so that every match is guaranteed valid: short numbers, and dates that exist every year.
_FAST_PATH_PATTERNS = {
    StringType: _FIELD,
    IntegerType: r"-?[0-9]{1,9}|",
    DecimalType: r"-?[0-9]{1,8}\.[0-9][0-9]|",
    TimestampNTZType: (
        r"[12][0-9]{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
        r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]|"
    ),
}


def passes_fast_validation(record: Column, schema: StructType) -> Column:
    """Accept nearly all valid records with one regex match. False only means that full validation is needed."""
    record_pattern = ",".join(
        f"(?:{_FAST_PATH_PATTERNS[type(field.dataType)]})" for field in schema
    )
    return record.rlike(rf"\A{record_pattern}\z")


def is_well_quoted(record: Column) -> Column:
    """Return true unless the record has an unclosed or misplaced quote, or an unquoted line break."""
    return record.rlike(_RECORD)


def split_fields(record: Column) -> Column:
    """Split a correctly quoted record into unquoted field values. Records without quotes use a plain split."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def field_value(fields_col: str, index: int) -> Column:
    """Return the field at ``index`` in an array column. Empty fields become null, whether quoted or not."""
    return expr(f"nullif(get({fields_col}, {index}), '')")


def parse(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``; null if the cast fails. Integers may be written as ``3.0``."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegerType):
        text = text.try_cast("decimal(18,0)")
    return text.try_cast(data_type)


def parse_or_fail(column: str, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, failing the job on any unparseable value."""
    text = col(column)
    if isinstance(data_type, StringType):
        return text
    parse_error = raise_error(concat(lit(f"Unreadable {column}: "), text))
    return when(text.isNotNull(), coalesce(parse(text, data_type), parse_error))


def is_invalid(text: Column, data_type: DataType) -> Column:
    """Return true if the text fails strict parsing as the given numeric or timestamp type. Null is valid."""
    return text.isNotNull() & (
        ~text.rlike(_TYPE_PATTERNS[type(data_type)]) | parse(text, data_type).isNull()
    )
