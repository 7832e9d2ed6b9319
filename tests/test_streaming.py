"""Test streaming jobs across micro-batches, restarts and crashes. Final results are compared with SQL elsewhere."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from stallhouse.sources.schemas import ORDER_ITEMS, PAYMENTS, REVIEWS
from stallhouse.streaming import jobs, transforms
from stallhouse.streaming.inbox import Inbox
from tests.support import (
    make_arrow_table,
    make_item,
    make_models,
    order,
    payment,
    make_review,
    find_shuffles,
    to_sorted_tuples,
)


class StreamingJobHarness:
    """Rebuild a streaming job for every run so that only persisted state carries over."""

    def __init__(self, spark, folder, job, **static_tables):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.fixed_tables = static_tables
        self._file_numbers = count()

    def sink(self, **options):
        inbox = Inbox(
            self.spark, str(self.folder / "inbox"), state_partitions=2, **options
        )
        inbox.fixed = make_models(inbox.session, **self.fixed_tables)
        return self.job(inbox, str(self.folder / "output"))

    def deliver(self, **streams):
        for name, rows in streams.items():
            (self.folder / "inbox" / name).mkdir(parents=True, exist_ok=True)
            path = self.folder / "inbox" / name / f"{next(self._file_numbers)}.parquet"
            pq.write_table(make_arrow_table(name, rows), path)

    def run(self, **streams):
        self.deliver(**streams)
        sink = self.sink()
        sink.catch_up()
        return sink.read(self.spark)

    def crash(self, **streams):
        """Simulate a failure after the batch output is written but before the checkpoint is committed."""
        self.deliver(**streams)
        sink = self.sink()
        write_batch = sink.write_batch

        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("crashed")

        sink.write_batch = write_and_crash
        with pytest.raises(StreamingQueryException, match="crashed"):
            sink.catch_up()


def test_latest_state_ignores_stale_updates_and_does_not_double_count_after_crash(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, jobs.order_latest_state)
    harness.run(
        orders=[
            order("o1"),
            order("o2", delivered=None, order_status="shipped"),
            order(None),
        ]
    )
    harness.crash(
        orders=[order("o1", delivered=None, order_status="shipped"), order("o2")]
    )
    orders = to_sorted_tuples(harness.run(), "order_id", "order_status", "rows_seen")
    assert orders == [("o1", "delivered", 2), ("o2", "delivered", 2)]


def test_service_alert_is_emitted_once_when_both_join_sides_arrive(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.order_review_join)
    late_orders = [order(order_id, delivered="2018-01-18") for order_id in ("o1", "o2")]
    low_reviews = [make_review("r1", "o1", 1), make_review("r2", "o2", 2)]
    assert (
        to_sorted_tuples(
            harness.run(orders=late_orders[:1], reviews=low_reviews[1:]), "order_id"
        )
        == []
    )
    out_of_window_review = make_review("too_late", "o1", 1, "2018-02-17 00:00:01")
    assert to_sorted_tuples(
        harness.run(reviews=[low_reviews[0], out_of_window_review]), "order_id"
    ) == [("o1",)]
    assert to_sorted_tuples(
        harness.run(orders=late_orders, reviews=low_reviews), "order_id"
    ) == [("o1",), ("o2",)]


def test_order_is_counted_once_when_items_span_batches(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        jobs.partner_monthly_upsert,
        orders=[order("o1"), order("o2", "2018-02-01")],
    )
    harness.run(order_items=[make_item("o1", price=1), make_item("o2", price=10)])
    harness.crash(order_items=[make_item("o1", price=2)])
    assert to_sorted_tuples(harness.run(order_items=[make_item("o1", price=4)])) == [
        ("s1", date(2018, 1, 1), 1, 3, 7, 30),
        ("s1", date(2018, 2, 1), 1, 1, 10, 10),
    ]


def test_payment_alert_is_appended_in_triggering_batch(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.payment_alerts)
    harness.run(payments=[payment("o1", -1), payment("fine", 0)])
    harness.crash(payments=[payment("o1", -2)])
    harness.run(payments=[payment("o1", None)])
    alerts_df = spark.read.parquet(str(tmp_path / "output" / "table"))
    assert to_sorted_tuples(alerts_df, "batch", "alert") == [
        (0, "negative_value"),
        (1, "repeated_key"),
        (2, "missing_value"),
    ]


def test_score_windows_include_late_reviews_and_ignore_duplicates(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        jobs.review_score_windows,
        order_items=[make_item("o1"), make_item("o1")],
    )
    monday_reviews = [make_review(f"r{n}", "o1", 5, "2018-01-22") for n in range(5)]
    harness.run(
        reviews=[*monday_reviews, make_review("much_later", "o1", 5, "2018-09-03")]
    )
    windows_df = harness.run(
        reviews=[
            monday_reviews[0],
            make_review("sunday_before", "o1", 2, "2018-01-21 23:59:59"),
        ]
    )
    assert to_sorted_tuples(windows_df.drop("seller_id")) == [
        *[(date(2018, 1, day), 6, 1, 4.5) for day in (1, 8, 15)],
        (date(2018, 1, 22), 5, 0, 5.0),
    ]


def test_static_table_is_filtered_by_batch_keys_before_shuffle(spark):
    raw = make_models(
        spark, order_items=[make_item("1")], reviews=[make_review("r", "1")]
    ).raw
    static_df = spark.range(10**9).selectExpr(
        "STRING(id) AS order_id", "DATE '2018-01-01' AS order_month", "id AS copies"
    )
    months_df = transforms.seller_month_increments(
        transforms.items_with_running_counts(raw(ORDER_ITEMS)), static_df
    )
    sellers_df = static_df.selectExpr("order_id", "STRING(copies) AS seller_id")
    windows_df = transforms.score_window_increments(
        transforms.reviews_with_running_counts(raw(REVIEWS)), sellers_df
    )
    for increments_df in (months_df, windows_df):
        static_shuffles = [
            shuffle
            for shuffle in find_shuffles(increments_df)
            if "Range (0, 1000000000" in shuffle
        ]
        assert static_shuffles and all(
            "BroadcastHashJoin [_word" in shuffle for shuffle in static_shuffles
        )


def test_landing_records_are_parsed_or_quarantined_exactly_once(spark, tmp_path):
    # Synthetic records; two are intentionally invalid.
    raw_records = [
        ("payments_x", "o1,1,voucher,2.0,9.90"),
        ("payments_x", "o1,one,voucher,1,1"),
        ("notes", "a"),
    ]
    records = [
        {"record_id": n, "file_name": name, "record_text": text}
        for n, (name, text) in enumerate(raw_records)
    ]
    harness = StreamingJobHarness(spark, tmp_path, jobs.landing_ingest)
    harness.crash(landing_records=records)
    assert to_sorted_tuples(
        harness.run(landing_records=[{**records[0], "record_id": 9}])
    ) == [
        ("notes", None, 0, 1, 0),
        ("payments_x", "payments", 2, 1, 1),
    ]
    assert to_sorted_tuples(
        harness.sink().accepted(PAYMENTS).read(spark),
        "record_id",
        "payment_installments",
    ) == [(0, 2), (9, 2)]
    assert to_sorted_tuples(
        harness.sink().quarantine.read(spark), "record_id", "reason"
    ) == [(1, "bad_value"), (2, "unroutable")]


def test_backlog_is_split_into_size_limited_batches(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.order_latest_state)
    for _ in range(3):
        harness.deliver(orders=[order("o1")])
    query = harness.sink(batch_bytes=1).start()
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
