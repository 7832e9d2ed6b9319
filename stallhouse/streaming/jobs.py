"""The six streaming jobs. Each takes an inbox and a folder for its output and checkpoints."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from stallhouse.models.partner_orders import get_distinct_order_sellers
from stallhouse.scratch import materialize_to_parquet
from stallhouse.streaming import transforms
from stallhouse.streaming.inbox import LANDING_RECORDS, Inbox
from stallhouse.streaming.sinks import (
    AppendSink,
    LogSink,
    RoutingSink,
    Sink,
    TotalsSink,
    UpsertSink,
)

Job = Callable[[Inbox, str], Sink]


def landing_ingest(inbox: Inbox, folder: str) -> RoutingSink:
    """Parse landed CSV records into a typed table per source, and quarantine invalid records."""
    return RoutingSink(inbox.stream(LANDING_RECORDS), folder)


def order_latest_state(inbox: Inbox, folder: str) -> Sink:
    """Upsert the latest state of each order."""
    return UpsertSink(
        transforms.latest_order_states(inbox.stream("orders")), folder, ["order_id"]
    )


def order_review_join(inbox: Inbox, folder: str) -> Sink:
    """Join the order and review streams to emit an alert for each low-scoring review of a late delivery."""
    return AppendSink(
        transforms.service_alerts(inbox.stream("orders"), inbox.stream("reviews")),
        folder,
    )


def partner_monthly_upsert(inbox: Inbox, folder: str) -> Sink:
    """Incrementally update each seller's monthly sales."""
    items = transforms.items_with_running_counts(inbox.stream("order_items"))
    months = materialize_to_parquet(
        transforms.count_order_rows_by_month(inbox.fixed.stg_orders), "order-months"
    )
    compute_increments = partial(transforms.seller_month_increments, months=months)
    return TotalsSink(items, folder, ["seller_id", "order_month"], compute_increments)


def payment_alerts(inbox: Inbox, folder: str) -> Sink:
    """Emit an alert for each negative, missing or duplicate payment."""
    return LogSink(
        transforms.payments_with_running_counts(inbox.stream("payments")),
        folder,
        transforms.new_payment_alerts,
    )


def review_score_windows(inbox: Inbox, folder: str) -> Sink:
    """Incrementally update each seller's review scores over sliding four-week windows."""
    reviews = transforms.reviews_with_running_counts(inbox.stream("reviews"))
    sellers = materialize_to_parquet(
        get_distinct_order_sellers(inbox.fixed.stg_order_items), "order-sellers"
    )
    compute_increments = partial(transforms.score_window_increments, sellers=sellers)
    return TotalsSink(
        reviews,
        folder,
        ["seller_id", "window_start"],
        compute_increments,
        transforms.score_windows,
    )


JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        landing_ingest,
        order_latest_state,
        order_review_join,
        partner_monthly_upsert,
        payment_alerts,
        review_score_windows,
    )
}
