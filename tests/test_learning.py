"""Tests for the statistical models: holdout accuracy, data leakage, and agreement with brute-force references."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel

from stallhouse.concurrency import run_concurrently
from stallhouse.insights import queue
from stallhouse.learning import clusters, intervention, lateness, queries, review_causes
from stallhouse.learning.regression import estimate_stratified_effect
from stallhouse.operators.rows import create_local_df
from tests import awkward_data
from tests.support import (
    make_item,
    make_models,
    order,
    make_review,
    to_sorted_tuples,
    write_tables,
)

MODELS = [
    queries.late_delivery_risk_model,
    queries.delivery_days_model,
    queries.partner_churn_model,
    queries.partner_revenue_forecast,
    queries.partner_clusters,
    queries.partner_score_intervals,
    queries.partner_adjusted_lateness,
    queries.review_complaint_topics,
]


def area_under_roc(labels, scores):
    positives = scores[labels == 1].to_numpy()[:, None]
    negatives = scores[labels == 0].to_numpy()
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def read_quality_metrics(model_dir):
    return pd.read_parquet(model_dir / "quality").iloc[0]


def run_models_concurrently(spark, models, data_dir):
    return run_concurrently(
        spark, models, lambda model: to_sorted_tuples(model(spark, data_dir))
    )


@pytest.fixture(scope="module")
def trained(spark, large_sample_dir, tmp_path_factory):
    """Return the predictions and output directory of each saved model."""
    model_dirs = {model: tmp_path_factory.mktemp("model") for model in MODELS[:3]}

    def train(model):
        return (
            model(
                spark, large_sample_dir, output_dir=str(model_dirs[model])
            ).toPandas(),
            model_dirs[model],
        )

    return run_concurrently(spark, model_dirs, train)


def test_models_handle_empty_input(spark, empty_dir):
    assert run_models_concurrently(spark, MODELS, empty_dir) == {
        model: [] for model in MODELS
    }
    assert set(
        to_sorted_tuples(
            queries.low_review_drivers(spark, empty_dir), "odds_ratio", "order_count"
        )
    ) == {(1.0, 0)}
    effects_df = queries.intervention_causal_effect(spark, empty_dir)
    assert set(to_sorted_tuples(effects_df, "contacted_sellers", "effect")) == {
        (0, None)
    }


def test_models_predict_with_only_two_training_orders(spark, tmp_path):
    orders = [order("on_time"), order("late", delivered="2018-01-20")]
    orders.append(order("new", "2018-07-05", "2018-07-09", "2018-07-20"))
    items = [
        make_item("on_time"),
        make_item("late", "s2"),
        make_item("new", "unseen", price=None, freight_value=9999),
    ]
    data_dir = write_tables(tmp_path, orders=orders, order_items=items)
    [risk], [delivery], [churn] = run_concurrently(
        spark, MODELS[:3], lambda model: model(spark, data_dir).collect()
    ).values()
    assert 0 <= risk.late_probability <= 1
    assert 0 <= delivery.predicted_days <= delivery.promise_days <= 365
    assert 0 <= churn.churn_probability <= 1


def test_late_delivery_model_meets_auc_and_calibration_thresholds(trained):
    predictions, model_dir = trained[queries.late_delivery_risk_model]
    auc = area_under_roc(predictions.is_late, predictions.late_probability)
    assert auc > 0.78
    assert abs(predictions.late_probability.mean() - predictions.is_late.mean()) < 0.02
    assert read_quality_metrics(model_dir).area_under_roc == pytest.approx(auc)
    assert len(PipelineModel.load(str(model_dir / "model")).stages) == 2


def test_delivery_days_model_beats_median_baseline_and_meets_coverage_target(trained):
    predictions, model_dir = trained[queries.delivery_days_model]
    mae = (predictions.predicted_days - predictions.delivery_days).abs().mean()
    metrics = read_quality_metrics(model_dir)
    assert mae == pytest.approx(metrics.mean_absolute_error)
    assert mae < 0.85 * metrics.error_of_training_median
    assert 0.87 < (predictions.delivery_days <= predictions.promise_days).mean() < 0.94


def test_churn_model_meets_auc_threshold(trained):
    predictions, model_dir = trained[queries.partner_churn_model]
    auc = area_under_roc(predictions.churned, predictions.churn_probability)
    assert auc > 0.78
    assert read_quality_metrics(model_dir).area_under_roc == pytest.approx(auc)


SCORED_ORDERS = "FROM order_summary WHERE order_purchase_at >= '2018-07-01'"
EXPECTED_LABEL_QUERIES = {
    queries.late_delivery_risk_model: f"SELECT order_id, is_late {SCORED_ORDERS} AND is_late IS NOT NULL",
    queries.delivery_days_model: f"SELECT order_id, delivery_days {SCORED_ORDERS} AND delivery_days BETWEEN 0 AND 365",
    queries.partner_churn_model: """
        SELECT seller_id, count(*) FILTER (age BETWEEN 1 AND 180) AS n,
               ifnull(sum(item_revenue) FILTER (age BETWEEN 1 AND 180), 0), 1 - max((age BETWEEN -89 AND 0)::INTEGER)
        FROM (SELECT *, DATE '2018-08-01' - order_date AS age FROM partner_order_performance)
        WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING n > 0""",
    queries.partner_revenue_forecast: """
        SELECT seller_id, month, ifnull(sum(price) FILTER (date_trunc('month', order_date) = month), 0)
        FROM (SELECT *, make_date(2018, unnest([8, 9, 10]), 1) AS month FROM fact_order_items)
        WHERE seller_id IS NOT NULL GROUP BY ALL HAVING min(order_date) < '2018-08-01'""",
}


@pytest.fixture(scope="module")
def awkward_predictions(spark, awkward_dir):
    return run_models_concurrently(spark, EXPECTED_LABEL_QUERIES, awkward_dir)


@pytest.mark.parametrize("model", EXPECTED_LABEL_QUERIES)
def test_predictions_have_no_future_data_leakage(spark, tmp_path, model):
    tables = awkward_data.tables(seed=11)
    tables["orders"] = list({row["order_id"]: row for row in tables["orders"]}.values())
    is_per_order = model in (
        queries.late_delivery_risk_model,
        queries.delivery_days_model,
    )

    def perturb_future_order(row):
        purchased_at = row["order_purchase_timestamp"]
        if purchased_at is None or purchased_at < datetime(
            2018, 7 if is_per_order else 8, 1
        ):
            return row
        shifted_columns = [
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
        ]
        shifted_columns += [] if is_per_order else ["order_purchase_timestamp"]
        shifted_timestamps = {
            name: purchased_at + timedelta(days=100 + n)
            for n, name in enumerate(shifted_columns)
        }
        return {**row, "order_status": "delivered", **shifted_timestamps}

    perturbed = {
        **tables,
        "orders": list(map(perturb_future_order, tables["orders"])),
        "reviews": [],
    }
    data_dirs = [
        write_tables(tmp_path / "as_it_was", **tables),
        write_tables(tmp_path / "changed", **perturbed),
    ]
    before, after = run_concurrently(
        spark, data_dirs, lambda data_dir: to_sorted_tuples(model(spark, data_dir))
    ).values()
    assert before != after
    predictions_by_id = {row[0]: row[-1] for row in after}
    assert [row[-1] for row in before] == pytest.approx(
        [predictions_by_id[row[0]] for row in before], rel=1e-7
    )


def brute_force_lateness_effects(rows, tolerance):
    """Compute reference seller lateness effects from (seller, month, state, is_late) rows by fixed-point iteration."""
    data = pd.DataFrame(rows, columns=["seller", "month", "state", "late"])
    sellers = data.groupby("seller").ngroup().to_numpy()
    strata = data.groupby(["month", "state"]).ngroup().to_numpy()
    stratum_effects = np.ones(strata.max() + 1)
    is_late = data.late.to_numpy()
    for _ in range(5000):
        seller_effects = (1 + np.bincount(sellers, is_late)) / (
            1 + is_late.mean() * np.bincount(sellers, stratum_effects[strata])
        )
        stratum_effects = (1 + np.bincount(strata, is_late)) / (
            1 + is_late.mean() * np.bincount(strata, seller_effects[sellers])
        )
    totals = data.groupby("seller").late.agg(["size", "sum"]).itertuples(name=None)
    return [
        (*seller_totals, pytest.approx(effect, rel=tolerance))
        for seller_totals, effect in zip(totals, seller_effects)
    ]


@pytest.mark.parametrize("late", [0, 1])
def test_adjusted_lateness_with_zero_or_one_late_delivery(spark, late):
    may = date(2018, 5, 1)
    rows = [
        ("a", may, "far", late),
        ("a", may, "near", 0),
        ("b", may, "near", 0),
        ("c", may, "far", 0),
    ]
    df = create_local_df(
        spark,
        rows,
        "seller_id string, order_month date, customer_state string, is_late int",
    )
    assert to_sorted_tuples(
        lateness.adjusted_lateness(df)
    ) == brute_force_lateness_effects(rows, 1e-8)


@pytest.mark.parametrize("order_counts", [[7], [7, 7, 7], [7, 7, 50]])
def test_cluster_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, order_counts
):
    metrics = {
        "item_revenue": 10.1,
        "cancellation_rate": 0.0,
        "late_delivery_rate": 0.1,
        "average_review_score": 4.1,
    }
    attributes = dict.fromkeys(
        ("seller_city", "seller_state", "partner_segment"), "same"
    )
    rows = [
        {"seller_id": f"s{n}", "order_count": count, **attributes, **metrics}
        for n, count in enumerate(order_counts)
    ]
    actual = to_sorted_tuples(
        clusters.cluster_sellers(spark.createDataFrame(rows), str(tmp_path)),
        "cluster",
        "distance",
    )
    assert actual == [
        (int(count > 7), pytest.approx(0, abs=1e-9)) for count in order_counts
    ]


@pytest.mark.parametrize("features", [3, 2**18])
def test_complaint_topics_recovers_known_topics_and_counts_all_low_reviews_with_words(
    spark, tmp_path, features
):
    # Synthetic comments: each seller's terms are sampled from one topic, plus filler words common to all comments.
    rng = random.Random(6)
    topic_terms = {
        "slow": ["late", "waiting", "delay", "weeks"],
        "careless": ["broken", "cracked", "dented", "torn"],
    }
    topic_terms["good"] = ["lovely", "perfect", "thanks", "great"]
    items = [make_item("o0", None)]
    reviews = [
        make_review("silent", "o0", 1),
        make_review("digits", "o0", 1, review_comment_title="123"),
    ]
    for seller_id in ("slow", "vague"):
        items.append(make_item(seller_id, seller_id))
        reviews.append(
            make_review(seller_id, seller_id, 2, review_comment_message="The parcel")
        )
    for index in range(300):
        seller_id = rng.choice(["slow", "careless", "good", "good"])
        comment = " ".join(["The", "parcel", *rng.choices(topic_terms[seller_id], k=4)])
        items.append(make_item(f"o{index}", seller_id))
        score = 5 if seller_id == "good" else 1
        reviews.append(
            make_review(f"r{index}", f"o{index}", score, review_comment_message=comment)
        )
    models = make_models(spark, order_items=items * 2, reviews=reviews * 2)

    topics_by_seller = defaultdict(list)
    topics_df = review_causes.complaint_topics(
        models.stg_reviews, models.stg_order_items, str(tmp_path), 2, features
    )
    for row in topics_df.collect():
        topics_by_seller[row.seller_id].append(row)
    assert set(topics_by_seller) == {"slow", "careless", "vague"}
    assert len(pd.read_parquet(tmp_path / "vocabulary")) == 8
    for seller_id, rows in topics_by_seller.items():
        dominant_topic = max(rows, key=lambda row: row.topic_share)
        low_review_count = sum(row["seller_id"] == seller_id for row in items)
        assert dominant_topic.low_reviews == low_review_count
        assert sum(row.topic_share for row in rows) == pytest.approx(1)
        assert [row.topic_share for row in rows if row.topic is None] == [
            (seller_id != "careless") / low_review_count
        ]
        if seller_id in topic_terms and features >= 8:
            assert set(dominant_topic.top_terms.split()[:4]) == set(
                topic_terms[seller_id]
            )
            assert dominant_topic.topic_share > 0.9


def test_stratified_regression_matches_dummy_variable_regression(spark):
    rng, size = np.random.default_rng(7), 300
    levels = {"stratum": 6, "unit": 40, "assigned": 2}
    data = pd.DataFrame(
        {name: rng.integers(0, count, size) for name, count in levels.items()}
    )
    data = data.assign(
        control=rng.normal(size=size), constant=1.0, weight=rng.integers(1, 9, size)
    )
    data["treated"] = np.maximum(data.assigned, rng.random(size) / 2)
    data["outcome"] = (
        data.stratum + 2 * data.control - 0.5 * data.treated + rng.normal(size=size)
    )

    covariates = [data.control, pd.get_dummies(data.stratum, dtype=float)]
    regressors, instruments = (
        np.column_stack([column, *covariates])
        for column in (data.treated, data.assigned)
    )
    weighted_instruments = instruments.T * data.weight.to_numpy()
    projection = np.linalg.solve(
        weighted_instruments @ regressors, weighted_instruments
    )
    influence = (
        (projection[0] * (data.outcome - regressors @ projection @ data.outcome))
        .groupby(data.unit)
        .sum()
    )

    df = spark.createDataFrame(data)
    estimate = estimate_stratified_effect(
        df, ["control", "constant"], ["stratum"], "unit"
    )
    assert estimate.value == pytest.approx(projection[0] @ data.outcome)
    assert estimate.standard_error == pytest.approx(
        math.sqrt((influence**2).sum() * 40 / 39)
    )
    assert estimate_stratified_effect(df, ["control"], ["assigned"], "unit") is None


def test_seller_calls_reduce_dispatch_days(spark, large_sample_dir):
    effects = queries.seller_call_effects(spark, large_sample_dir).collect()
    assert len(effects) == 6
    assert all(row.effect_high < 0 for row in effects if row.outcome == "dispatch_days")


@pytest.mark.parametrize("cure", [0.0, 0.5])
def test_contact_effect_is_recovered_when_pre_post_estimate_is_biased(spark, cure):
    # Each synthetic seller has a constant late rate, reduced by the fraction ``cure`` from its first week in the queue.
    rng = np.random.default_rng(8)
    num_sellers = 3000
    num_orders = 120_000
    seller_ids = rng.integers(0, num_sellers, num_orders)
    is_late = rng.random(num_orders) < rng.beta(4, 22, num_sellers)[seller_ids]
    is_low_review = rng.random(num_orders) < 0.15
    history = pd.DataFrame(
        {
            "seller_id": seller_ids.astype(str),
            "order_date": [
                date(2018, 1, 1) + timedelta(days=int(day))
                for day in rng.integers(0, 280, num_orders)
            ],
            "item_revenue": 10,
            "is_delivered": 1,
            "is_cancelled": 0,
            "is_late": is_late.astype(int),
            "is_low_review": is_low_review.astype(int),
            "review_score": np.where(is_low_review, 1.0, 5.0),
        }
    )
    queue_status_df = queue.weekly_queue_status(
        queue.aggregate_seller_days(
            spark.createDataFrame(pa.Table.from_pandas(history))
        )
    )
    contacts_df = intervention.simulate_contacts_on_queue_entry(queue_status_df)
    contact_dates = history.seller_id.map(dict(to_sorted_tuples(contacts_df))).fillna(
        date.max
    )
    history.loc[
        (history.order_date >= contact_dates) & (rng.random(num_orders) < cure),
        "is_late",
    ] = 0
    seller_days_df = queue.aggregate_seller_days(
        spark.createDataFrame(pa.Table.from_pandas(history))
    ).checkpoint()

    empty_states_df = create_local_df(
        spark, [], "seller_id string, seller_state string"
    )
    effects = intervention.estimate_contact_effects(
        contacts_df, queue_status_df, seller_days_df, empty_states_df
    ).collect()
    status_at_contact_df = queue_status_df.join(contacts_df, "seller_id").where(
        "queue_date = contact_date"
    )
    [(rate_before,)] = status_at_contact_df.selectExpr(
        "avg(late_delivery_rate)"
    ).collect()
    for row in effects:
        is_late_rate_outcome = row.outcome == "late_delivery_rate"
        true_effect = (
            row.rate_after_contact * -cure / (1 - cure) if is_late_rate_outcome else 0
        )
        assert abs(row.effect - true_effect) < 3 * row.standard_error < 0.03
        if is_late_rate_outcome:
            pre_post_estimate = row.rate_after_contact - rate_before
            assert pre_post_estimate < true_effect - 3 * row.standard_error
