"""Preview the changes in re-sent monthly extracts before they overwrite stored partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, expr, lit, when

from stallhouse.functions.numbers import zero_if_null
from stallhouse.landing.extracts import Extract, group_by_source, scan_extracts
from stallhouse.operators.rows import create_local_df, union_all
from stallhouse.sources.exports import RawTables
from stallhouse.sources.schemas import Source
from stallhouse.sources.tables import MONTH_COLUMN

_CHANGE_TYPES = ("added", "removed", "changed", "unchanged")


def compare_keys(old_df: DataFrame, new_df: DataFrame, source: Source) -> DataFrame:
    """Return one row per month and key with its ``change`` type, which is null if any key column is null.

    A key is unchanged if each of its distinct rows occurs equally often on both sides. The comparison uses a union and
    counts instead of a join, so duplicate keys add no extra cost.
    """
    unioned = union_all(
        [
            old_df.withColumn("is_old", lit(True)),
            new_df.withColumn("is_old", lit(False)),
        ]
    )
    old_count = col("old_rows")
    new_count = col("new_rows")
    key_counts = (
        unioned.groupBy(MONTH_COLUMN, *source.columns)
        .agg(
            count_if("is_old").alias("old_rows"),
            count_if(~col("is_old")).alias("new_rows"),
        )
        .groupBy(MONTH_COLUMN, *source.key)
        .agg(
            F.sum(old_count).alias("old_rows"),
            F.sum(new_count).alias("new_rows"),
            every(old_count == new_count).alias("same"),
        )
    )
    change_type = (
        when(expr(" OR ".join(f"{name} IS NULL" for name in source.key)), None)
        .when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .when(col("same"), "unchanged")
        .otherwise("changed")
    )
    return key_counts.withColumn("change", change_type).drop("same")


def build_change_report(
    spark: SparkSession, read_stored: RawTables, extracts: Sequence[Extract]
) -> DataFrame:
    """Count old and new rows, and added, removed, changed and unchanged keys, for each monthly extract.

    ``read_stored`` returns the existing rows that the extracts would overwrite, with their ``_partition_month``.
    """
    monthly_extracts = [extract for extract in extracts if extract.source.monthly]

    def diff_source(source: Source, source_extracts: list[Extract]) -> DataFrame:
        old_df = read_stored(source).filter(
            col(MONTH_COLUMN).isin(
                [extract.partition_key for extract in source_extracts]
            )
        )
        return compare_keys(
            old_df, scan_extracts(spark, source, source_extracts), source
        ).select(
            lit(source.name).alias("table_name"),
            col(MONTH_COLUMN).alias("partition_key"),
            "old_rows",
            "new_rows",
            "change",
        )

    # Placeholder rows keep an extract in the report even if both it and its stored partition are empty.
    placeholders = create_local_df(
        spark,
        [
            (extract.source.name, extract.partition_key, 0, 0, None)
            for extract in monthly_extracts
        ],
        "table_name string, partition_key string, old_rows long, new_rows long, change string",
    )
    return (
        union_all(
            [
                placeholders,
                *[
                    diff_source(source, source_extracts)
                    for source, source_extracts in group_by_source(
                        monthly_extracts
                    ).items()
                ],
            ]
        )
        .groupBy("table_name", "partition_key")
        .agg(
            *[
                zero_if_null(F.sum(name)).alias(name)
                for name in ("old_rows", "new_rows")
            ],
            *[
                count_if(col("change") == change_type).alias(f"keys_{change_type}")
                for change_type in _CHANGE_TYPES
            ],
        )
    )
