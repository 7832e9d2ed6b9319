"""Queries that replay a folder of flat exports through a streaming job until all rows are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallhouse.landing.archive import archived_records
from stallhouse.models.catalog import open_models
from stallhouse.sources.schemas import ORDER_ITEMS, ORDERS, PAYMENTS, REVIEWS, Source
from stallhouse.streaming import jobs
from stallhouse.streaming.inbox import LANDING_RECORDS
from stallhouse.streaming.replay import replay


def _replay_sources(
    spark: SparkSession, folder: str, job: jobs.Job, *sources: Source
) -> DataFrame:
    read_raw = open_models(spark, folder).raw
    return replay(
        spark, job, {source.name: read_raw(source) for source in sources}, folder
    )


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every archived record to a typed table or quarantine, and return a per-file summary."""
    return replay(
        spark,
        jobs.landing_ingest,
        {LANDING_RECORDS: archived_records(spark, data_dir)},
        data_dir,
    )


def stream_order_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each order, even if updates arrive out of order."""
    return _replay_sources(spark, data_dir, jobs.order_latest_state, ORDERS)


def stream_order_review_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each low-scoring review of a late delivery, regardless of which record arrives first."""
    return _replay_sources(spark, data_dir, jobs.order_review_join, ORDERS, REVIEWS)


def stream_partner_monthly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's monthly sales, counting each order once even if its items span micro-batches."""
    return _replay_sources(spark, data_dir, jobs.partner_monthly_upsert, ORDER_ITEMS)


def stream_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per payment key and issue type: negative, missing or duplicate."""
    return _replay_sources(spark, data_dir, jobs.payment_alerts, PAYMENTS)


def stream_review_score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's review scores for every four-week window with at least five reviews."""
    return _replay_sources(spark, data_dir, jobs.review_score_windows, REVIEWS)
