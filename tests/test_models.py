"""Tests for models and reports on small datasets with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from stallhouse.functions.numbers import round_two_decimals
from stallhouse.models import marts, partner_orders, reports, segments, staging
from stallhouse.models.catalog import open_models
from stallhouse.sources.schemas import PAYMENTS
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_item,
    make_models,
    order,
    make_review,
    seller,
    session_settings,
    find_shuffles,
    make_small_marketplace,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def small(spark):
    return make_models(spark, **make_small_marketplace())


def test_small_marketplace_fact_tables(small):
    flags = ("is_delivered", "is_cancelled", "is_late")
    actual = to_sorted_tuples(
        small.fact_order_items, "order_item_key", *flags, "delivery_days"
    )
    assert actual == [("o1-1", 1, 0, 0, 5), ("o2-1", 1, 0, 0, 5)]
    assert to_sorted_tuples(small.fact_payments, "payment_key", "payment_value") == [
        ("o1-1", 110),
        ("o2-1", 162),
    ]
    assert to_sorted_tuples(small.fact_reviews, "review_key", "order_date") == [
        ("r1-o1", date(2018, 1, 5)),
        ("r2-o2", date(2018, 1, 10)),
    ]


def test_small_marketplace_analytics_models(small):
    metrics = (2, 1, 2, 250, 22, 272, 125.0, 2, 0, 0, 4.5, 2, 0, 0.0, 0.0, 1.0, 0.0)
    january = date(2018, 1, 1)
    address = ("lumford", "XB")
    expected_monthly = ("s1-2018-01-01", "s1", january, *address, *metrics, None, None)
    assert to_sorted_tuples(small.partner_monthly_performance) == [expected_monthly]
    expected_scorecard = (
        "s1",
        *address,
        date(2018, 1, 5),
        date(2018, 1, 10),
        *metrics,
        "Strategic",
    )
    assert to_sorted_tuples(small.partner_scorecard) == [expected_scorecard]
    assert to_sorted_tuples(segments.portfolio_benchmarks(small.partner_scorecard)) == [
        (250.0, 2.0, 0.0, 0.0, 4.5)
    ]
    assert to_sorted_tuples(small.partner_kpi_summary) == [
        (1, 2, 1, 2, 250, 22, 125.0, 0.0, 0.0, 4.5, 1.0, 1, 0)
    ]


def test_small_marketplace_reports(small):
    assert to_sorted_tuples(reports.revenue_concentration(small.partner_scorecard)) == [
        (100.0,)
    ]
    assert to_sorted_tuples(
        reports.delivery_experience(small.partner_order_performance)
    ) == [("On time", 2, 4.5, 0.0)]
    assert to_sorted_tuples(reports.segment_distribution(small.partner_scorecard)) == [
        ("Strategic", 1, 250, 100.0, 0.0, 4.5)
    ]
    trend_df = reports.monthly_portfolio_trend(small.partner_monthly_performance)
    assert to_sorted_tuples(trend_df) == [(date(2018, 1, 1), 2, 250, 0.0, 0.0, 4.5)]


def test_dim_date_covers_three_years_and_numbers_weekdays_from_sunday(spark):
    days = to_sorted_tuples(marts.dim_date(spark))
    assert len(days) == 1096
    assert days[0] == (date(2016, 1, 1), 2016, 1, 1, 5, "January", "Friday", False)
    assert days[2] == (date(2016, 1, 3), 2016, 1, 3, 0, "January", "Sunday", True)


def test_staging_casts_string_columns_and_raises_on_unparseable_values(spark):
    def stage_payment(*values):
        return staging.stg_payments(
            spark.createDataFrame(
                [values], " string, ".join(PAYMENTS.columns) + " string"
            )
        )

    assert to_sorted_tuples(stage_payment("o1", "1", None, "3.0", "12.5")) == [
        ("o1", 1, "unknown", 3, Decimal("12.50"))
    ]
    with pytest.raises(PySparkException, match="Unreadable payment_value: twelve"):
        stage_payment("o1", "1", "voucher", "1", "twelve").collect()


def test_lateness_compares_timestamps_and_delivery_days_compare_dates(spark):
    orders = [
        order("exact", delivered="2018-01-15 00:00:00"),
        order("second_late", delivered="2018-01-15 00:00:01"),
        order("untimed", delivered=None),
        order("overnight", purchased="2018-01-05 23:00", delivered="2018-01-06 01:00"),
        order("misspelt", order_status="Delivered"),
    ]
    facts_df = make_models(
        spark, orders=orders, order_items=[make_item(row["order_id"]) for row in orders]
    ).fact_order_items
    assert to_sorted_tuples(facts_df, "order_id", "is_late", "delivery_days") == [
        ("exact", 0, 10),
        ("misspelt", None, None),
        ("overnight", 0, 1),
        ("second_late", 1, 10),
        ("untimed", None, None),
    ]


def test_multi_seller_order_shares_review_score_and_splits_revenue(spark):
    items = [
        make_item("o1", "x", 10, None),
        make_item("o1", "x", 20, 2),
        make_item("o1", "y", 5, 1),
        make_item("o2", "x", 7, 0),
    ]
    reviews = [make_review("r1", "o1", 1), make_review("r2", "o1", 4)]
    models = make_models(
        spark, orders=[order("o1"), order("o2")], order_items=items, reviews=reviews
    )
    columns = (
        "partner_order_key",
        "item_revenue",
        "customer_value",
        "review_score",
        "is_low_review",
    )
    assert to_sorted_tuples(models.partner_order_performance, *columns) == [
        ("x-o1", 30, 22, 2.5, 0),
        ("x-o2", 7, 7, None, 0),
        ("y-o1", 5, 6, 2.5, 0),
    ]


def test_partner_orders_built_from_facts_and_from_staging_match(spark, awkward_dir):
    models = open_models(spark, awkward_dir)
    from_facts_df = partner_orders.partner_order_performance(
        models.fact_order_items, models.fact_reviews
    )
    assert from_facts_df.dtypes == models.partner_order_performance.dtypes
    assert_same_rows(from_facts_df, models.partner_order_performance)


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            reports.delivery_experience(
                open_models(spark, sample_dir).partner_order_performance
            )
        )
    assert (
        "ReadSchema: struct<order_id:string,product_id:string,seller_id:string>" in plan
    )
    assert (
        "ReadSchema: struct<review_id:string,order_id:string,review_score:int>" in plan
    )
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id)]" in plan


def test_late_rate_is_null_when_lateness_is_unknown(spark):
    models = make_models(
        spark,
        orders=[order("o1", delivered=None)],
        order_items=[make_item("o1")],
        sellers=[seller("s1")],
    )
    assert to_sorted_tuples(
        models.seller_lifetimes, "delivered_orders", "late_orders", "late_delivery_rate"
    ) == [(1, None, None)]
    assert to_sorted_tuples(
        reports.delivery_experience(models.partner_order_performance)
    ) == [("Unknown", 1, None, 0.0)]


def test_growth_rate_skips_inactive_months_and_is_null_after_zero_revenue(spark):
    revenue_by_month = {1: 100, 3: 150, 4: 0, 5: 10}
    models = make_models(
        spark,
        orders=[
            order(f"o{month}", purchased=datetime(2018, month, 2))
            for month in revenue_by_month
        ],
        order_items=[
            make_item(f"o{month}", price=price)
            for month, price in revenue_by_month.items()
        ],
        sellers=[seller("s1")],
    )
    growth = to_sorted_tuples(
        models.partner_monthly_performance, "order_month", "revenue_growth_rate"
    )
    assert [rate for _, rate in growth] == [None, 0.5, -1.0, None]


def test_segment_rules_at_boundary_values(spark):
    rows = [
        (900, 10, 0.0, 0.5, 4.2, "At risk"),
        (800, 8, 0.0, 0.0, 4.5, "Strategic"),
        (300, 6, 0.0, 0.0, 4.0, "Growth opportunity"),
        (200, 4, 0.5, 1.0, 1.0, "Monitor"),
        (100, 5, 0.0, 0.0, 3.0, "Monitor"),
        (50, 6, 0.0, 0.0, None, "Monitor"),
    ]
    sellers_df = spark.createDataFrame(
        rows, [*[benchmark.column for benchmark in segments.BENCHMARKS], "expected"]
    )
    assert to_sorted_tuples(segments.portfolio_benchmarks(sellers_df)) == [
        (800.0, 6.0, 0.0, 0.375, 3.0)
    ]
    assert (
        segments.with_benchmarks(sellers_df)
        .filter(segments.partner_segment() != col("expected"))
        .collect()
        == []
    )


def test_average_review_score_has_no_floating_point_drift(spark):
    order_scores = [(3, 4, 4), (4, 4, 5), (3, 3, 4), (5, 5, 4)] * 25
    models = make_models(
        spark,
        orders=[order(f"o{n}") for n in range(len(order_scores))],
        order_items=[make_item(f"o{n}") for n in range(len(order_scores))],
        reviews=[
            make_review(f"r{i}", f"o{n}", score)
            for n, scores in enumerate(order_scores)
            for i, score in enumerate(scores)
        ],
        sellers=[seller("s1")],
    )
    assert to_sorted_tuples(models.seller_lifetimes, "average_review_score") == [(4.0,)]


@pytest.mark.parametrize(
    ("sellers", "fraction", "share"),
    [(11, 0.10, 18.18), (100, 0.07, 7.0), (8, 0.125, 12.5)],
)
def test_revenue_ties_do_not_increase_top_seller_count(spark, sellers, fraction, share):
    tied_sellers_df = spark.range(sellers).selectExpr(
        "STRING(id) AS seller_id", "10.00 AS item_revenue"
    )
    assert to_sorted_tuples(
        reports.revenue_concentration(tied_sellers_df, fraction)
    ) == [(share,)]


def test_report_values_round_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(-1.005,), (0.145 * 100 / 100,), (2.674999,), (4.35 * 100 / 1000,)],
        "value double",
    )
    assert to_sorted_tuples(df.select(round_two_decimals(col("value")))) == [
        (-1.01,),
        (0.15,),
        (0.44,),
        (2.67,),
    ]


def test_partner_orders_use_five_shuffles_and_split_skewed_partitions(
    spark, sample_dir, small
):
    assert (
        len(find_shuffles(open_models(spark, sample_dir).partner_order_performance))
        == 5
    )

    skew_join_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    items_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 'o1', STRING(id)) AS order_id",
        "STRING(id) AS seller_id",
        "1.00 AS price",
        "1.00 AS freight_value",
    )
    with session_settings(spark, skew_join_settings):
        assert "skew=true" in get_executed_plan(
            partner_orders.build_from_staging(
                items_df, small.stg_orders, small.stg_reviews
            )
        )
