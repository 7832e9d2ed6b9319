"""Which model reads which, and which of them a warehouse stores."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from stallhouse.models import marts, partner_orders, partners, staging, wide
from stallhouse.scratch import materialize_to_parquet
from stallhouse.sources import schemas
from stallhouse.sources.exports import RawTables, open_flat_exports
from stallhouse.sources.tables import MONTH_COLUMN, Table
from stallhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYERS = {
    "staging": tuple(f"stg_{source.name}" for source in schemas.ALL_SOURCES),
    "marts": (
        "dim_customers",
        "dim_sellers",
        "dim_products",
        "dim_date",
        "fact_order_items",
        "fact_payments",
        "fact_reviews",
    ),
    "analytics": (
        "partner_order_performance",
        "partner_monthly_performance",
        "partner_scorecard",
        "partner_kpi_summary",
    ),
}
LAYER_BY_MODEL = {model: layer for layer, models in LAYERS.items() for model in models}
STORED_MODELS = LAYERS["marts"] + LAYERS["analytics"]


def get_model_table(warehouse: Warehouse, name: str) -> Table:
    """Where a mart or analytics model is stored."""
    return warehouse.table(LAYER_BY_MODEL[name], name)


def find_stale_models(
    warehouse: Warehouse, names: Collection[str] = STORED_MODELS
) -> list[str]:
    """The stored models that have missed a load. If there are any, a warning names them."""
    up_to_date = warehouse.latest_load_tag()
    tables = {name: get_model_table(warehouse, name) for name in names}
    outdated = [
        name
        for name, table in tables.items()
        if not table.has_tag(up_to_date) and table.is_complete()
    ]
    if outdated:
        log.warning(
            "Built before the latest load, and out of date: %s", ", ".join(outdated)
        )
    return outdated


def _storable(derive: Callable[[Models], DataFrame]) -> cached_property:
    """A model that is read from the warehouse if it is stored there, and derived otherwise."""

    @wraps(derive)
    def get(models: Models) -> DataFrame:
        if derive.__name__ in models.stored:
            return (
                get_model_table(models.warehouse, derive.__name__)
                .read()
                .drop(MONTH_COLUMN)
            )
        return derive(models)

    return cached_property(get)


class Models:
    """Every model as an attribute, derived from the raw tables when it is first asked for.

    The models named in ``stored`` are read from ``warehouse`` instead, so the same analysis runs on flat exports and on
    a built warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: RawTables,
        warehouse: Warehouse | None = None,
        stored: Collection[str] = (),
    ):
        self.spark = spark
        self.raw = raw
        self.warehouse = warehouse
        self.stored = set(stored)

    @classmethod
    def of(cls, warehouse: Warehouse) -> Models:
        """The models of a warehouse, using every table that a build has completed."""
        warehouse.required()
        stored = [
            name
            for name in STORED_MODELS
            if get_model_table(warehouse, name).is_complete()
        ]
        return cls(warehouse.spark, warehouse.raw, warehouse, stored)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def mark_stored(self, name: str, rows: DataFrame) -> None:
        """From now on, read a model as the ``rows`` that were just written to the warehouse."""
        self.stored.add(name)
        setattr(self, name, rows)

    def reusing(self, *names: str) -> Models:
        """Compute the named models once, in the given order, for a job that reads them several times."""
        for name in names:
            if name not in self.stored:
                setattr(self, name, materialize_to_parquet(self[name], name))
        return self

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw(schemas.ORDERS))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw(schemas.ORDER_ITEMS))

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw(schemas.PAYMENTS))

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw(schemas.REVIEWS))

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw(schemas.CUSTOMERS))

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw(schemas.SELLERS))

    @cached_property
    def stg_category_translation(self) -> DataFrame:
        return staging.stg_category_translation(self.raw(schemas.CATEGORY_TRANSLATION))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(
            self.raw(schemas.PRODUCTS), self.stg_category_translation
        )

    @_storable
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers)

    @_storable
    def dim_sellers(self) -> DataFrame:
        return marts.dim_sellers(self.stg_sellers)

    @_storable
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products)

    @_storable
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark)

    @_storable
    def fact_order_items(self) -> DataFrame:
        return marts.fact_order_items(self.stg_order_items, self.stg_orders)

    @_storable
    def fact_payments(self) -> DataFrame:
        return marts.fact_payments(self.stg_payments, self.stg_orders)

    @_storable
    def fact_reviews(self) -> DataFrame:
        return marts.fact_reviews(self.stg_reviews, self.stg_orders)

    @cached_property
    def seller_order_sales(self) -> DataFrame:
        """The seller-orders for readers that need no reviews."""
        if "partner_order_performance" in self.stored:
            return self.partner_order_performance
        return partner_orders.seller_order_sales(self.stg_order_items, self.stg_orders)

    @_storable
    def partner_order_performance(self) -> DataFrame:
        if self.stored >= {"fact_order_items", "fact_reviews"}:
            return partner_orders.partner_order_performance(
                self.fact_order_items, self.fact_reviews
            )
        return partner_orders.build_from_staging(
            self.stg_order_items, self.stg_orders, self.stg_reviews
        )

    @_storable
    def partner_monthly_performance(self) -> DataFrame:
        return partners.partner_monthly_performance(
            self.partner_order_performance, self.dim_sellers
        )

    @cached_property
    def seller_lifetimes(self) -> DataFrame:
        """The scorecard for readers that need no segments, and so no benchmarks."""
        if "partner_scorecard" in self.stored:
            return self.partner_scorecard
        return partners.compute_lifetime_measures(
            self.partner_order_performance, self.dim_sellers
        )

    @_storable
    def partner_scorecard(self) -> DataFrame:
        return partners.partner_scorecard(
            self.partner_order_performance, self.dim_sellers
        )

    @_storable
    def partner_kpi_summary(self) -> DataFrame:
        return partners.partner_kpi_summary(
            self.partner_order_performance, self.partner_scorecard
        )

    @cached_property
    def item_details(self) -> DataFrame:
        return wide.item_details(
            self.fact_order_items,
            self.dim_products,
            self.dim_sellers,
            self.dim_customers,
        )

    @cached_property
    def current_orders(self) -> DataFrame:
        return wide.current_orders(self.stg_orders)

    @cached_property
    def order_summary(self) -> DataFrame:
        return wide.order_summary(
            self.stg_orders,
            self.stg_order_items,
            self.stg_payments,
            self.stg_reviews,
            self.dim_customers,
        )


def open_models(spark: SparkSession, folder: str) -> Models:
    """The models over a folder, which is either a warehouse or a set of flat exports."""
    warehouse = Warehouse(spark, folder)
    if not warehouse.exists():
        return Models(spark, open_flat_exports(spark, folder))
    find_stale_models(warehouse)
    return Models.of(warehouse)
