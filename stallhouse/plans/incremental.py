"""Incremental refresh of the stored models after monthly extracts are redelivered.

Only orders whose rows differ between the old and new partitions are recomputed. Only the raw and model partitions that
contain those orders are read, and only partitions that lose or gain one are rewritten. The result is identical to a
full build.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stallhouse.concurrency import run_concurrently
from stallhouse.landing.extracts import (
    LandingBatch,
    Extract,
    group_by_source,
    scan_extracts,
)
from stallhouse.landing.load import load_delivery
from stallhouse.landing.zone import LandingZone
from stallhouse.models import partners
from stallhouse.models.catalog import STORED_MODELS, Models, get_model_table
from stallhouse.operators.joins import filter_by_keys, skew_join
from stallhouse.operators.rows import union_all
from stallhouse.plans.build import as_stored, materialize_models, stored_month
from stallhouse.plans.journal import Journal, JournalEntry, NewMonths
from stallhouse.plans.order_index import OrderIndex
from stallhouse.scratch import materialize
from stallhouse.sources.schemas import MONTHLY_SOURCES, ORDERS, Source
from stallhouse.sources.tables import MONTH_COLUMN, collect_partition_months
from stallhouse.sources.warehouse import Warehouse

_SELLER_ORDERS_MODEL = "partner_order_performance"
_SELLER_MONTHS_MODEL = "partner_monthly_performance"
# Each row in these models depends on a single order.
_ORDER_KEYED_MODELS = (
    "fact_order_items",
    "fact_payments",
    "fact_reviews",
    _SELLER_ORDERS_MODEL,
)
# Benchmarks and distinct counts depend on every order, so these models are rebuilt from the merged seller-orders.
_PORTFOLIO_MODELS = ("partner_scorecard", "partner_kpi_summary")


@dataclass(frozen=True)
class _RefreshScope:
    """Month partitions with changed orders in the raw tables and, before the merge, in the models. None means all."""

    raw_months: Collection[str] | None = None
    model_months: Collection[str] | None = None


def refresh_from_landing_zone(
    warehouse: Warehouse, zone: LandingZone
) -> dict[str, int]:
    """Refresh from the zone's new or changed monthly files, or from all of them if the last refresh was interrupted."""
    manifest = None if Journal(warehouse).pending() else warehouse.manifest.read()
    return refresh(warehouse, zone.inspect(MONTHLY_SOURCES, manifest))


def refresh(
    warehouse: Warehouse,
    batch: LandingBatch,
    sources: Sequence[Source] = MONTHLY_SOURCES,
) -> dict[str, int]:
    """Load redelivered months, merge them into the stored models, and return the load's rejection counts.

    Changed orders are journalled before their raw rows are overwritten, so a refresh interrupted at any point can be
    resumed by rerunning it; a resumed run scans all partitions. A new snapshot can change any row, so it requires a
    load and a full build instead.
    """
    if not all(source.monthly for source in sources):
        raise ValueError("Only monthly sources can be refreshed incrementally")
    extracts = [extract for extract in batch.extracts if extract.source in sources]
    journal = Journal(warehouse)
    index = OrderIndex(warehouse)
    scope = _RefreshScope()
    is_resuming = bool(journal.pending())
    replaced_months = {extract.partition_key for extract in extracts}
    tables = [
        get_model_table(warehouse, name)
        for name in STORED_MODELS
        if get_model_table(warehouse, name).exists()
    ]
    load_tag = warehouse.latest_load_tag()
    if not is_resuming and not all(table.has_tag(load_tag) for table in tables):
        raise RuntimeError(
            "The stored models have missed a load; build the warehouse before refreshing it"
        )

    if extracts:
        changed_ids = journal.add(changed_orders(warehouse, extracts))
        if not is_resuming:
            indexed_months = index.months_holding(changed_ids)
            old_orders = filter_by_keys(
                warehouse.raw_table(ORDERS).read(indexed_months), changed_ids
            )
            purchase_months = collect_partition_months(
                old_orders.select(stored_month("order_purchase_timestamp"))
            )
            scope = _RefreshScope({*indexed_months, *replaced_months}, purchase_months)
    rejection_counts = load_delivery(warehouse, batch, sources)
    if extracts and not is_resuming:
        index.follow_load(replaced_months)

    load_tag = warehouse.latest_load_tag()
    for entry in journal.pending():
        if not entry.changed_orders.read().isEmpty():
            _merge_into_models(warehouse, entry, scope)
        for table in tables:
            table.tag(load_tag)
        entry.close()
    return rejection_counts


def changed_orders(warehouse: Warehouse, extracts: Sequence[Extract]) -> DataFrame:
    """Return the IDs of orders that lose or gain a row when the extracts overwrite their month partitions."""

    def diff_source(source: Source, source_extracts: Sequence[Extract]) -> DataFrame:
        old = warehouse.raw_table(source).read(
            [extract.partition_key for extract in source_extracts]
        )
        new = scan_extracts(warehouse.spark, source, source_extracts)
        signed = old.select(*source.columns, lit(-1).alias("sign")).union(
            new.select(*source.columns, lit(1))
        )
        return (
            signed.groupBy(*source.columns)
            .agg(F.sum("sign").alias("gain"))
            .filter("gain != 0")
            .select("order_id")
        )

    return (
        union_all(diff_source(*group) for group in group_by_source(extracts).items())
        .dropna()
        .distinct()
    )


def merge_orders(
    target: DataFrame, changed_ids: DataFrame, recomputed: DataFrame, held_in: DataFrame
) -> NewMonths:
    """Replace the changed orders' rows with recomputed ones and return the affected partitions' rows and months.

    ``held_in`` is a subset of ``target`` known to contain all rows of the changed orders.
    """
    recomputed = materialize(recomputed)
    months = collect_partition_months(filter_by_keys(held_in, changed_ids), recomputed)
    unchanged = skew_join(
        target.filter(col(MONTH_COLUMN).isin(months)),
        changed_ids,
        "order_id",
        "left_anti",
    )
    return recomputed.unionByName(unchanged), months


def merge_seller_months(
    target: DataFrame, recomputed: DataFrame, months: Sequence[str]
) -> NewMonths:
    """Return the recomputed partitions of the monthly table, plus later ones whose revenue growth changes as a result.

    The gap to a seller's next active month is unbounded, so growth is recomputed across all stored months, but only
    for sellers with a changed seller-month.
    """
    recomputed = materialize(recomputed)
    is_replaced = col(MONTH_COLUMN).isin(list(months))
    unioned = target.filter(is_replaced).select(*recomputed.columns).union(recomputed)
    sellers = materialize(
        unioned.groupBy(*unioned.columns)
        .count()
        .filter("count = 1")
        .select("seller_id")
        .distinct()
    )

    retained = filter_by_keys(target.filter(~is_replaced), sellers).withColumnRenamed(
        "previous_month_revenue", "_previous"
    )
    updated = materialize(
        partners.with_revenue_growth(
            union_all([retained, filter_by_keys(recomputed, sellers)])
        )
    )
    growth_changes = updated.filter(
        ~col("previous_month_revenue").eqNullSafe(col("_previous"))
    )
    months = sorted({*months, *collect_partition_months(growth_changes)})
    unchanged = skew_join(
        target.filter(col(MONTH_COLUMN).isin(months)), sellers, "seller_id", "left_anti"
    )
    return (
        updated.filter(col(MONTH_COLUMN).isin(months))
        .select(*target.columns)
        .unionByName(unchanged),
        months,
    )


def _merge_into_models(
    warehouse: Warehouse, entry: JournalEntry, scope: _RefreshScope
) -> None:
    models = Models.of(warehouse)
    changed_ids = entry.changed_orders.read()

    def read_changed_orders(source: Source) -> DataFrame:
        raw_df = warehouse.raw_table(source).read(scope.raw_months)
        return materialize(filter_by_keys(raw_df, changed_ids).select(*source.columns))

    recomputed = Models(
        warehouse.spark,
        run_concurrently(warehouse.spark, MONTHLY_SOURCES, read_changed_orders).get,
    )

    def merge_table(name: str) -> Sequence[str]:
        table = get_model_table(warehouse, name)

        def build_partitions() -> NewMonths:
            new_rows = as_stored(name, recomputed[name])
            return merge_orders(
                table.read(),
                changed_ids,
                new_rows,
                held_in=table.read(scope.model_months),
            )

        return entry.swap_in(name, table, build_partitions)

    replaced_months = run_concurrently(
        warehouse.spark,
        [name for name in _ORDER_KEYED_MODELS if name in models.stored],
        merge_table,
    )

    if _SELLER_MONTHS_MODEL in models.stored:
        if _SELLER_ORDERS_MODEL not in replaced_months:
            raise FileNotFoundError(
                f"{_SELLER_MONTHS_MODEL} is refreshed from {_SELLER_ORDERS_MODEL}, which is not stored"
            )
        _refresh_seller_months(models, entry, replaced_months[_SELLER_ORDERS_MODEL])

    models.stored -= set(_PORTFOLIO_MODELS)
    for name in _PORTFOLIO_MODELS:
        if get_model_table(warehouse, name).exists():
            materialize_models(models, [name])


def _refresh_seller_months(
    models: Models, entry: JournalEntry, months: Sequence[str]
) -> None:
    table = get_model_table(models.warehouse, _SELLER_MONTHS_MODEL)

    def build_partitions() -> NewMonths:
        orders = get_model_table(models.warehouse, _SELLER_ORDERS_MODEL).read(months)
        recomputed = as_stored(
            _SELLER_MONTHS_MODEL,
            partners.compute_monthly_measures(orders, models.dim_sellers),
        )
        return merge_seller_months(table.read(), recomputed, months)

    entry.swap_in(_SELLER_MONTHS_MODEL, table, build_partitions)
