"""Tests for builds, quality-gated runs, exports and incremental refreshes of an on-disk warehouse."""

from datetime import datetime
from pathlib import Path

import pytest

from stallhouse.concurrency import run_concurrently
from stallhouse.landing.backfill import backfill_warehouse, write_landing_zone
from stallhouse.models.catalog import STORED_MODELS, Models
from stallhouse.plans import incremental, queries, seller_history
from stallhouse.sources.schemas import ORDER_ITEMS, ORDERS, SELLERS
from stallhouse.sources.tables import Table
from stallhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_raw_tables,
    seller,
    make_small_marketplace,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def list_data_files(folder):
    return sorted(Path(folder).rglob("part-*"))


def assert_up_to_date(warehouse, model_names=STORED_MODELS):
    """Assert that the stored models match a full recomputation from the raw tables."""
    stored = Models.of(Warehouse(warehouse.spark, warehouse.root))
    recomputed = Models(warehouse.spark, warehouse.raw)
    assert stored.stored == set(model_names)

    def assert_model_matches(name):
        assert stored[name].dtypes == recomputed[name].dtypes
        assert_same_rows(stored[name], recomputed[name])

    run_concurrently(warehouse.spark, model_names, assert_model_matches)


INCREMENTAL_MODELS = (
    "fact_order_items",
    "partner_order_performance",
    "partner_monthly_performance",
)


def test_seller_history_tracks_updates_deletes_and_reinserts(spark, warehouse):
    def merge(snapshot_time, *sellers):
        seller_history.merge_snapshot(
            warehouse, make_raw_tables(spark, sellers=sellers)(SELLERS), snapshot_time
        )
        return to_sorted_tuples(
            seller_history.get_history_table(warehouse)
            .read()
            .drop("seller_zip_code_prefix", "seller_state")
        )

    may = datetime(2018, 5, 1)
    june = datetime(2018, 6, 1)
    merge(None, seller("stays", None), seller("moves"), seller("returns"))
    may_history = merge(may, seller("stays", "", "XB"), seller("moves", "gorwex"))
    assert (
        merge(may, seller("stays", "", "XB"), seller("moves", "gorwex")) == may_history
    )
    assert merge(
        june, seller("stays", None), seller("moves", "gorwex"), seller("returns")
    ) == [
        ("moves", 1, "lumford", None, may, False),
        ("moves", 2, "gorwex", may, None, True),
        ("returns", 1, "lumford", None, may, False),
        ("returns", 2, "lumford", june, None, True),
        ("stays", 1, None, None, None, True),
    ]
    with pytest.raises(ValueError, match="first snapshot"):
        merge(None, seller("stays"))
