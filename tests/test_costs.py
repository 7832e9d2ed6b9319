"""Tests for output size, shuffle volume and per-task data volume. All data is synthetic."""

from contextlib import contextmanager
from uuid import uuid4

from stallhouse.insights import sales
from stallhouse.landing.backfill import write_landing_zone
from stallhouse.sources.csv_files import csv_writer
from stallhouse.sources.schemas import REVIEWS
from stallhouse.sources.tables import MONTH_COLUMN, Table
from stallhouse.streaming.replay import replay
from stallhouse.streaming.sinks import AppendSink
from tests import support


def total_part_file_bytes(directory):
    return sum(file.stat().st_size for file in directory.rglob("part-*"))


def test_hex_ids_compress_to_just_over_half_their_length(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(
        spark.range(20_000).selectExpr(
            "md5(STRING(id)) AS id", f"'none' AS {MONTH_COLUMN}"
        )
    )
    assert total_part_file_bytes(tmp_path) < 20_000 * 20


def make_long_review_marketplace(spark, review_count):
    """Build a marketplace with ``review_count`` valid reviews, each with a message of 1,024 pseudorandom hex digits."""
    read_raw = support.make_raw_tables(
        spark, **{**support.make_small_marketplace(), "reviews": []}
    )
    reviews_df = spark.range(review_count).selectExpr(
        "STRING(id) AS review_id",
        "concat('o', 1 + id % 2) AS order_id",
        "5 AS review_score",
        "array_join(transform(sequence(1, 32), n -> md5(concat(id, '/', n))), '') AS review_comment_message",
    )
    return lambda source: (
        read_raw(source).unionByName(reviews_df, True)
        if source == REVIEWS
        else read_raw(source)
    )


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages += [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def test_landing_shuffles_each_row_only_once(spark, tmp_path):
    no_broadcast = support.session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcast, recorded_stages(spark) as stages:
        zone = write_landing_zone(
            spark, make_long_review_marketplace(spark, 2_000), str(tmp_path)
        )
    assert 2_000 <= sum(stage.shuffleWriteRecords() for stage in stages) < 2_100
    assert [extract.row_count for extract in zone.inspect([REVIEWS]).extracts] == [
        2_000
    ]


def test_cube_scales_task_count_to_bound_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(sales, "_CUBE_ROWS_PER_TASK", 500)
    items_df = spark.range(6_000).selectExpr(
        "STRING(id DIV 2) AS order_id",
        "STRING(id % 7) AS seller_id",
        "DATE '2018-01-05' AS order_date",
        "STRING(id % 2) AS category",
        "'XB' AS customer_state",
        "1.00 AS price",
        "0.50 AS freight_value",
    )
    with recorded_stages(spark) as stages:
        cube = support.to_sorted_tuples(
            sales.revenue_cube(items_df),
            "level",
            "item_count",
            "order_count",
            "seller_count",
        )
    assert (cube[0], cube[-1]) == ((0, 3_000, 3_000, 7), (7, 6_000, 3_000, 7))
    sort_stage = max(
        (stage for stage in stages if stage.shuffleReadRecords() > 6_000),
        key=lambda stage: stage.stageId(),
    )
    assert sort_stage.shuffleReadRecords() / sort_stage.numTasks() <= 500


def test_quadrupling_backlog_at_most_doubles_state_store_partitions(spark):
    partition_counts = []

    def job(inbox, output_dir):
        partition_counts.append(
            int(inbox.session.conf.get("spark.sql.shuffle.partitions"))
        )
        return AppendSink(inbox.stream("reviews").select("review_id"), output_dir)

    with support.session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        for count in (5_000, 20_000):
            assert (
                replay(
                    spark,
                    job,
                    {"reviews": make_long_review_marketplace(spark, count)(REVIEWS)},
                    None,
                    1,
                ).count()
                == count
            )
    assert partition_counts[0] < partition_counts[1] <= 2 * partition_counts[0]


def test_month_partitions_are_written_and_overwritten_without_shuffle(spark, tmp_path):
    df = spark.range(90).selectExpr(
        "id", f"concat('2018-0', 1 + id % 3) AS {MONTH_COLUMN}"
    )
    table = Table(spark, str(tmp_path))
    with recorded_stages(spark) as stages:
        table.replace(df)
        table.replace_months(df.filter("id % 6 = 0"), ["2018-01"])
    assert stages and not any(stage.shuffleWriteRecords() for stage in stages)
    assert support.to_sorted_tuples(table.read().groupBy(MONTH_COLUMN).count()) == [
        ("2018-01", 15),
        ("2018-02", 30),
        ("2018-03", 30),
    ]


def test_csv_writer_splits_partition_into_part_files_with_headers(spark, tmp_path):
    csv_writer(spark.range(0, 250_000, numPartitions=1)).save(str(tmp_path))
    parts = [file.read_text().splitlines() for file in tmp_path.glob("part-*")]
    assert sorted((lines[0], len(lines) - 1) for lines in parts) == [
        ("id", 50_000),
        ("id", 100_000),
        ("id", 100_000),
    ]
