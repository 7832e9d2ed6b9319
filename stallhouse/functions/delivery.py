"""Delivery outcome expressions over the columns of ``stg_orders``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, when

# Order statuses as spelled in the source. Matching is exact: "Delivered" and "cancelled" do not match.
DELIVERED = "delivered"
CANCELLED = ("canceled", "unavailable")
ORDER_STATUSES = (
    "created",
    "approved",
    "processing",
    "invoiced",
    "shipped",
    DELIVERED,
    *CANCELLED,
)


def delivery_outcome_columns() -> dict[str, Column]:
    """Return the status flags plus ``is_late`` and ``delivery_days``, which are null unless delivered at a known time.

    ``is_late`` compares timestamps. Estimates are set to midnight, so a delivery during the estimated day is late.
    """
    status = col("order_status")
    is_delivered = status == DELIVERED
    delivered_at = col("order_delivered_customer_at")
    return {
        "is_delivered": when(is_delivered, 1).otherwise(0),
        "is_cancelled": when(status.isin(*CANCELLED), 1).otherwise(0),
        "is_late": when(
            is_delivered,
            (delivered_at > col("order_estimated_delivery_at")).cast("int"),
        ),
        "delivery_days": when(
            is_delivered,
            datediff(delivered_at.cast("date"), "order_purchase_date").cast("long"),
        ),
    }
