"""CSV reader and writer sharing one dialect: UTF-8, header row, doubled quotes, no trimming, empty field as null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, size, when
from pyspark.sql.types import StructType

from stallhouse.functions.records import field_value, is_well_quoted, split_fields
from stallhouse.operators.rows import with_column_no_pushdown
from stallhouse.sources.csv_records import (
    FILE_PATH_COLUMN,
    MAX_RECORD_BYTES,
    scan_records,
)
from stallhouse.sources.files import escape_glob_path
from stallhouse.sources.schemas import conform_to_schema

# Keeps typical part files small enough to read whole, avoiding the materialization and shuffles that large files need.
_RECORDS_PER_PART = 100_000
_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    whole_file_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read CSV files, or folders of part files, into a typed DataFrame with each row's source ``_file_path``.

    The job fails on a header that does not match the schema, malformed quoting, an incorrect field count or an
    unparseable value.
    """
    text = col("record_text")
    fields = col("_fields")
    records = with_column_no_pushdown(
        scan_records(spark, paths, whole_file_bytes), "_fields", split_fields(text)
    )
    header_pattern = ",".join(rf'(?:\Q{name}\E|"\Q{name}\E")' for name in schema.names)
    is_valid = when(col("is_first"), text.rlike(rf"\A{header_pattern}\z")).otherwise(
        is_well_quoted(text)
    )
    error = raise_error(
        concat(
            lit(f"No record of {', '.join(schema.names)} in "),
            FILE_PATH_COLUMN,
            lit(": "),
            text,
        )
    )
    df = records.filter(
        when(is_valid & (size(fields) == len(schema)), ~col("is_first")).otherwise(
            error
        )
    )
    values = [
        field_value("_fields", index).alias(name)
        for index, name in enumerate(schema.names)
    ]
    return conform_to_schema(df.select(*values, FILE_PATH_COLUMN), schema)


def read_csv_header(spark: SparkSession, path: str) -> str:
    """Return the first line of a CSV dataset."""
    return spark.read.text(escape_glob_path(path)).first().value


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites an entire CSV dataset. Timestamps are formatted as ``2018-10-03 14:05:09``."""
    timestamp_casts = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    writer = (
        df.withColumns(timestamp_casts)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", _RECORDS_PER_PART)
    )
    return writer.options(
        **_DIALECT, header=True, emptyValue="", partitionOverwriteMode="static"
    ).format("csv")
