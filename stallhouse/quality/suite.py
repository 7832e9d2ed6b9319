"""The 74 checks that a warehouse must pass before anything is published."""

from __future__ import annotations

from stallhouse.functions.delivery import ORDER_STATUSES
from stallhouse.models.catalog import LAYER_BY_MODEL
from stallhouse.models.segments import SEGMENTS
from stallhouse.quality import checks
from stallhouse.quality.checks import Check

# Maps each foreign key to the dimension table and key column it references.
_DIMENSION_BY_FOREIGN_KEY = {
    "customer_id": ("dim_customers", "customer_id"),
    "seller_id": ("dim_sellers", "seller_id"),
    "product_id": ("dim_products", "product_id"),
    "order_date": ("dim_date", "date_day"),
}


def _table(
    model: str,
    primary_key: str | None = None,
    required: str = "",
    foreign_keys: str = "",
) -> list[Check]:
    """Build a model's checks: unique primary key, referential integrity, and non-null keys and ``required`` columns."""
    key_columns = [primary_key] if primary_key else []
    not_null_columns = dict.fromkeys(
        [*key_columns, *foreign_keys.split(), *required.split()]
    )
    return [
        *[checks.unique(model, column) for column in key_columns],
        *[checks.not_null(model, column) for column in not_null_columns],
        *[
            checks.relationships(model, column, *_DIMENSION_BY_FOREIGN_KEY[column])
            for column in foreign_keys.split()
        ],
    ]


SUITE = (
    *_table("stg_orders", "order_id", required="customer_id"),
    *_table("stg_order_items", required="order_id product_id seller_id price"),
    *_table("stg_payments", required="order_id payment_value"),
    *_table("stg_reviews", "review_key", required="review_id order_id"),
    *_table("stg_customers", "customer_id"),
    *_table("stg_sellers", "seller_id"),
    *_table("stg_products", "product_id"),
    checks.unique("stg_category_translation", "product_category_name"),
    *_table("dim_customers", "customer_id"),
    *_table("dim_sellers", "seller_id"),
    *_table("dim_products", "product_id"),
    *_table("dim_date", "date_day"),
    *_table(
        "fact_order_items",
        "order_item_key",
        foreign_keys="product_id seller_id customer_id order_date",
    ),
    *_table(
        "fact_payments",
        "payment_key",
        required="payment_value",
        foreign_keys="customer_id",
    ),
    checks.no_negative_payments(),
    *_table(
        "fact_reviews",
        "review_key",
        required="review_id review_score",
        foreign_keys="customer_id",
    ),
    checks.review_before_order(),
    *_table(
        "partner_order_performance",
        "partner_order_key",
        required="order_id item_revenue",
        foreign_keys="seller_id",
    ),
    checks.revenue_reconciles(),
    *_table(
        "partner_monthly_performance",
        "partner_month_key",
        required="order_month item_revenue order_count",
        foreign_keys="seller_id",
    ),
    checks.rates_in_range(),
    *_table(
        "partner_scorecard",
        "seller_id",
        required="partner_segment",
        foreign_keys="seller_id",
    ),
    checks.accepted_values("partner_scorecard", "partner_segment", SEGMENTS),
    *_table(
        "partner_kpi_summary", required="partner_count partner_order_count item_revenue"
    ),
)

# Non-blocking, but reported because a misspelt status counts as neither delivered nor cancelled.
ADVISORY_CHECKS = (
    checks.accepted_values("stg_orders", "order_status", ORDER_STATUSES),
)


def get_checks_by_layer(layer: str) -> list[Check]:
    """Return the suite's checks for models in the given layer."""
    return [check for check in SUITE if LAYER_BY_MODEL[check.model] == layer]


def get_checks_by_type(check_type: str) -> list[Check]:
    """Return the suite's checks of the given type."""
    return [check for check in SUITE if check.check_type == check_type]
