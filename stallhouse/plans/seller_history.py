"""SCD Type 2 seller dimension that preserves the address history a full snapshot refresh would overwrite."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    desc,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType

from stallhouse.functions.dates import timestamp_ntz_literal
from stallhouse.functions.numbers import zero_if_null
from stallhouse.models.staging import stg_sellers
from stallhouse.operators.ranking import top_n_per_group
from stallhouse.operators.rows import empty_text_to_null
from stallhouse.sources.schemas import COUNT, TEXT, TIME, columns
from stallhouse.sources.tables import KeyedTable
from stallhouse.sources.warehouse import Warehouse

TRACKED_ATTRIBUTES = ("seller_zip_code_prefix", "seller_city", "seller_state")
_SCHEMA = columns(
    seller_id=TEXT,
    version=COUNT,
    **dict.fromkeys(TRACKED_ATTRIBUTES, TEXT),
    valid_from=TIME,
    valid_to=TIME,
    is_current=BooleanType(),
)


def get_history_table(warehouse: Warehouse) -> KeyedTable:
    """Return the history table: one row per seller and version, with the address and its validity period."""
    return KeyedTable(
        warehouse.spark,
        f"{warehouse.root}/marts/dim_seller_history",
        _SCHEMA,
        ("seller_id", "version"),
    )


def merge_snapshot(
    warehouse: Warehouse, raw_sellers: DataFrame, as_of: datetime | None
) -> None:
    """Merge a full seller snapshot received at ``as_of`` (None for the initial snapshot, whose start is unknown).

    Only opened or closed versions are upserted, so merging the same snapshot again is a no-op.
    """
    table = get_history_table(warehouse)
    if as_of is None and table.version() is not None:
        raise ValueError("Only the first snapshot may come without a time")
    table.upsert(compute_version_changes(table.read(), raw_sellers, as_of))


def compute_version_changes(
    history: DataFrame, raw_sellers: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Return the versions a snapshot closes (changed or deleted sellers) and opens (changed or new sellers)."""
    sellers = stg_sellers(empty_text_to_null(raw_sellers))
    deduplicated = top_n_per_group(
        sellers, ["seller_id"], [asc_nulls_last(name) for name in TRACKED_ATTRIBUTES]
    )
    latest = top_n_per_group(history, ["seller_id"], [desc("version")])
    joined = latest.select(
        "seller_id",
        "version",
        "valid_from",
        "is_current",
        struct(*TRACKED_ATTRIBUTES).alias("old"),
    ).join(
        deduplicated.select("seller_id", struct(*TRACKED_ATTRIBUTES).alias("new")),
        "seller_id",
        "full",
    )

    null_ts = lit(None).cast(TIME)
    as_of_ts = timestamp_ntz_literal(as_of) if as_of else null_ts
    fields = ("version", "address", "valid_from", "valid_to")

    def build_version(*values: Column) -> Column:
        return struct(*[value.alias(name) for name, value in zip(fields, values)])

    closed = when(
        col("is_current"),
        build_version(col("version"), col("old"), col("valid_from"), as_of_ts),
    )
    opened = when(
        col("new").isNotNull(),
        build_version(zero_if_null("version") + 1, col("new"), as_of_ts, null_ts),
    )
    return (
        joined.filter(~when(col("is_current"), col("old")).eqNullSafe(col("new")))
        .select("seller_id", inline(array_compact(array(closed, opened))))
        .selectExpr(
            "seller_id",
            "version",
            "address.*",
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )
