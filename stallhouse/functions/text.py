"""String expressions for review comments and composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
)

# Space and non-breaking space. Tabs and line breaks count as content.
_PADDING = " \u00a0"


def trim_to_null(column: str) -> Column:
    """Trim padding from both ends; null if the result is empty."""
    return nullif(btrim(col(column), lit(_PADDING)), lit(""))


def composite_key(first_col: str, second_col: str) -> Column:
    """Concatenate two columns with a hyphen. The key is null if either is null, so quality checks can flag it."""
    return concat(col(first_col), lit("-"), col(second_col).cast("string"))


def tokenize_terms(*columns: str) -> Column:
    """Split the given columns into lowercase alphabetic tokens, preserving order and duplicates."""
    return regexp_extract_all(lower(concat_ws(" ", *columns)), lit(r"\p{L}++"), 0)
