"""CSV record boundary detection. The same rules apply regardless of file size.

A record ends at the first line feed after an even number of quotes, or at end of file. A single trailing carriage
return is treated as part of the line terminator, and a byte-order mark at the start of a file is stripped. Everything
else is preserved, so a blank line is a record and a lone carriage return is not a terminator. A record that has an
unclosed quote, or whose lines total more than ``MAX_RECORD_BYTES``, is truncated to its first line, which contains the
opening quote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    expr,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from stallhouse.operators.joins import broadcast_if_few, skew_join
from stallhouse.scratch import materialize_to_parquet
from stallhouse.sources.files import escape_glob_path

FILE_PATH_COLUMN = "_file_path"
MAX_RECORD_BYTES = 32 * 2**20

_FILE_COLUMNS = [FILE_PATH_COLUMN, "file_stamp"]
_RECORD_PATTERN = r'(?:\A\ufeff)?+(?!\z)((?:[^"\n]++|"[^"]*+"?+)*+)\n?'


def file_stamp() -> Column:
    """Return a hash of the source file's name, size and modification time."""
    return xxhash64(
        "_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time"
    )


def scan_records(
    spark: SparkSession, paths: Sequence[str], whole_file_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read files and folders as one ``record_text`` per record, with ``is_first`` flagging each file's first record.

    Files up to ``whole_file_bytes`` are read by a single task; larger files are split across tasks. The threshold
    affects performance only, not the result.
    """

    def read_text(**options) -> DataFrame:
        df = spark.read.text(
            [escape_glob_path(path) for path in paths],
            recursiveFileLookup=True,
            **options,
        )
        file_columns = [
            col("_metadata.file_path").alias(FILE_PATH_COLUMN),
            file_stamp().alias("file_stamp"),
        ]
        return df.select(
            *file_columns, make_valid_utf8("value").alias("text"), "_metadata"
        )

    is_large = col("_metadata.file_size") > min(whole_file_bytes, MAX_RECORD_BYTES)
    files = read_text(wholetext=True)
    records = _split_files_into_records(files.filter(~is_large))
    # The size filter is pushed down to the file listing, so this check reads no data.
    if files.filter(is_large).rdd.getNumPartitions():
        records = records.union(
            _assemble_records(read_text(lineSep="\n").filter(is_large))
        )
    text = col("text")
    without_line_end = when(
        text.endswith("\r"), left(text, length(text) - 1)
    ).otherwise(text)
    return records.select(
        *_FILE_COLUMNS, "is_first", without_line_end.alias("record_text")
    )


def _quote_parity() -> Column:
    return regexp_count("text", lit('"')) % 2


def _split_files_into_records(files: DataFrame) -> DataFrame:
    records = files.select(
        *_FILE_COLUMNS,
        posexplode(regexp_extract_all("text", lit(_RECORD_PATTERN))).alias(
            "place", "text"
        ),
    )
    has_unclosed_quote = col("text").contains("\n") & (_quote_parity() == 1)
    text = when(has_unclosed_quote, substring_index("text", "\n", 1)).otherwise(
        col("text")
    )
    return records.select(
        *_FILE_COLUMNS, (col("place") == 0).alias("is_first"), text.alias("text")
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble records from the lines of file blocks. Only blocks containing multiline records are shuffled.

    A prefix sum of quote counts determines whether each block starts ``inside`` a record, and in which block that
    record began. The lines are materialized first because Spark may split a file differently on each read.
    """
    position = {
        "block": col("_metadata.file_block_start"),
        "line": monotonically_increasing_id(),
    }
    lines = materialize_to_parquet(
        lines.withColumns({**position, "turns": _quote_parity()}).drop("_metadata"),
        "csv-lines",
    )
    blocks = lines.groupBy(FILE_PATH_COLUMN, "block").agg(
        F.sum("turns").alias("block_turns"),
        F.min("line").alias("first_line"),
        (F.min(when(col("turns") == 1, col("line"))) < F.max("line")).alias(
            "closes_early"
        ),
    )
    preceding = (
        Window.partitionBy(FILE_PATH_COLUMN)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.withColumn(
        "inside", zeroifnull(F.sum("block_turns").over(preceding)) % 2
    )
    blocks = blocks.withColumn(
        "began_in",
        F.max(expr("IF(inside = 0 OR closes_early, block, NULL)")).over(preceding),
    )

    lines = lines.join(
        broadcast_if_few(materialize_to_parquet(blocks, "csv-blocks")),
        [FILE_PATH_COLUMN, "block"],
    )
    lines = lines.withColumn("is_first", expr("block = 0 AND line = first_line"))
    is_single_line = expr("inside = 0 AND block_turns = 0")
    return (
        lines.filter(is_single_line)
        .select(*_FILE_COLUMNS, "is_first", "text")
        .union(_merge_multiline_records(lines.filter(~is_single_line)))
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    block_window = Window.partitionBy(FILE_PATH_COLUMN, "block").orderBy("line")
    cumulative = block_window.rowsBetween(Window.unboundedPreceding, 0)
    whole_block = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lines = lines.withColumn(
        "starts",
        (col("inside") + F.sum("turns").over(cumulative) - col("turns")) % 2 == 0,
    )
    starts_seen = count_if("starts").over(cumulative)
    starts_remaining = count_if("starts").over(whole_block) - starts_seen
    # Index records from the block's end: one that crosses the boundary is always 0, so later blocks need no lookup.
    start_block = {
        "home": when(starts_seen > 0, col("block")).otherwise(col("began_in"))
    }
    lines = lines.withColumns(
        {
            **start_block,
            "from_end": when(starts_seen > 0, starts_remaining).otherwise(0),
        }
    )

    record_key = [*_FILE_COLUMNS, "home", "from_end"]
    is_malformed = (F.sum("turns") % 2 == 1) | (
        F.sum(octet_length("text")) > MAX_RECORD_BYTES
    )
    malformed_records = (
        lines.groupBy(*record_key)
        .agg(is_malformed.alias("runs_away"))
        .filter("runs_away")
    )
    retained_lines = skew_join(lines, malformed_records, record_key, "left").filter(
        "starts OR runs_away IS NULL"
    )
    text = array_join(
        sort_array(collect_list(struct("block", "line", "text")))["text"], "\n"
    )
    return (
        retained_lines.groupBy(*record_key)
        .agg(F.max("is_first").alias("is_first"), text.alias("text"))
        .drop("home", "from_end")
    )
