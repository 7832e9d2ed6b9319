"""Predict an order's delivery time and late-delivery risk at purchase time.

Delivery time is seller handling time plus carrier transit time, and is determined by the order's slowest seller. The
strongest features are therefore each seller's handling time and each route's transit time in the training period.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    hour,
    lit,
    ln,
    log1p,
    month,
    rint,
    when,
)

from stallhouse.functions.dates import seconds_between
from stallhouse.functions.numbers import zero_if_null
from stallhouse.learning import training
from stallhouse.models import wide
from stallhouse.models.catalog import Models
from stallhouse.operators.joins import skew_join
from stallhouse.operators.quantiles import Quantile, exact_quantiles
from stallhouse.scratch import materialize

# Longer durations indicate a corrupt timestamp.
MAX_DAYS = 365
PEAK_MONTHS = (11, 12)
FEATURES = (
    "handling",
    "transit",
    "crosses_states",
    "sellers",
    "weight",
    "freight",
    "promised",
    "peak_season",
    "hour",
)


def _log_size(value: Column) -> Column:
    return when(value > 0, log1p(value))


def _log_days_in_training(start: str, end: str) -> Column:
    """Return log1p(days), the only outcome input to the features. Null outside the training set to prevent leakage."""
    days = seconds_between(start, end).cast("double") / 86_400
    return when(col("in_training") & days.between(0, MAX_DAYS), log1p(days))


def _with_target_encoding(
    df: DataFrame, shipments: DataFrame, target: str, keys: Sequence[str], prior: int
) -> DataFrame:
    """Replace ``target`` with its group's leave-one-out mean over training shipments, centred on the global mean.

    Smoothing with ``prior`` pseudo-observations shrinks small groups towards the global mean. Unseen groups get 0.
    """
    global_mean = shipments.agg(zero_if_null(avg(target))).scalar()
    group_stats = shipments.groupBy(*keys).agg(
        F.sum(target).alias("_total"), count(target).alias("_count")
    )
    other_count = zero_if_null("_count") - col(target).isNotNull().cast("int")
    centred_sum = (
        zero_if_null("_total") - zero_if_null(target) - other_count * global_mean
    )
    encoding = when(col("_count") > 0, centred_sum / (other_count + prior)).otherwise(
        0.0
    )
    return (
        skew_join(df, group_stats, keys, "left")
        .withColumn(target, encoding)
        .drop("_total", "_count")
    )


def _prepare_orders(models: Models, train_before: date) -> DataFrame:
    orders = wide.with_customer_state(
        models.current_orders.dropna(subset="order_purchase_at"), models.dim_customers
    )
    promised_days = datediff(
        col("order_estimated_delivery_at").cast("date"), "order_purchase_date"
    )
    return orders.withColumn(
        "in_training", col("order_purchase_date") < train_before
    ).select(
        "order_id",
        "in_training",
        "is_late",
        "delivery_days",
        "customer_state",
        when(promised_days.between(0, MAX_DAYS), log1p(promised_days)).alias(
            "promised"
        ),
        month("order_purchase_date")
        .isin(*PEAK_MONTHS)
        .cast("double")
        .alias("peak_season"),
        (hour("order_purchase_at") / 24).alias("hour"),
        _log_days_in_training("order_purchase_at", "order_delivered_carrier_at").alias(
            "handling"
        ),
        _log_days_in_training(
            "order_delivered_carrier_at", "order_delivered_customer_at"
        ).alias("transit"),
    )


def _prepare_shipments(models: Models, orders: DataFrame) -> DataFrame:
    """Return one row per seller and order, with the maximum item weight and freight value."""
    shipments = (
        wide.with_product(models.stg_order_items, models.dim_products)
        .groupBy("order_id", "seller_id")
        .agg(
            F.max("product_weight_g").alias("weight"),
            F.max("freight_value").alias("freight"),
        )
    )
    order_timings = orders.select("order_id", "customer_state", "handling", "transit")
    return skew_join(
        wide.with_seller_state(shipments, models.dim_sellers), order_timings, "order_id"
    )


def build_order_features(models: Models, train_before: date) -> DataFrame:
    """Return the non-null ``FEATURES``, labels and ``in_training`` flag for each order that has a purchase time."""
    orders = materialize(_prepare_orders(models, train_before))
    shipments = materialize(_prepare_shipments(models, orders))
    encoded = _with_target_encoding(
        shipments, shipments, "transit", ["seller_state", "customer_state"], prior=5
    )
    encoded = _with_target_encoding(
        encoded, shipments, "handling", ["seller_id"], prior=2
    )
    order_stats = encoded.groupBy("order_id").agg(
        F.max("handling").alias("handling"),
        F.max("transit").alias("transit"),
        F.max(col("seller_state") != col("customer_state"))
        .cast("double")
        .alias("crosses_states"),
        ln(count("*")).alias("sellers"),
        _log_size(F.max("weight")).alias("weight"),
        _log_size(F.max("freight")).alias("freight"),
    )
    features = materialize(
        orders.drop("customer_state", "handling", "transit").join(
            order_stats, "order_id", "left"
        )
    )
    [means] = (
        features.filter("in_training")
        .agg(*[zero_if_null(avg(name)).alias(name) for name in FEATURES])
        .collect()
    )
    return features.fillna(means.asDict())


def predict_late_delivery_risk(features: DataFrame, output_dir: str) -> DataFrame:
    """Fit on the training orders and return each holdout order's late-delivery probability and actual outcome.

    The model and its holdout metrics are saved to ``output_dir``.
    """
    labelled = features.dropna(subset="is_late")
    fitted = training.fit_linear_model(
        labelled.filter("in_training"), FEATURES, "is_late", "binomial"
    )
    model = training.save_and_reload_model(fitted, output_dir)
    scored = model.transform(labelled.filter("NOT in_training"))
    predictions = scored.select(
        "order_id", "is_late", col("prediction").alias("late_probability")
    )
    training.report_model_metrics(
        training.evaluate_classifier(predictions, "is_late", "late_probability"),
        output_dir,
    )
    return predictions


def delivery_days(
    features: DataFrame, output_dir: str, promise_quantile: float = 0.9
) -> DataFrame:
    """Fit on the training orders and predict each holdout order's median and ``promise_quantile`` delivery time.

    The spread of delivery times is proportional to their length, so the model is fitted on a log scale. Both outputs
    add a quantile of the training residuals to the prediction. The model and its holdout metrics are saved to
    ``output_dir``.
    """
    valid_orders = features.filter(col("delivery_days").between(0, MAX_DAYS))
    train_orders = valid_orders.filter("in_training").withColumn(
        "log_days", log1p("delivery_days")
    )
    regression = training.fit_linear_model(
        train_orders, FEATURES, "log_days", "gaussian"
    )
    # Rounding the residuals to steps of 0.01% lowers their cardinality, which keeps exact quantiles cheap.
    residual = rint((col("log_days") - col("prediction")) * 1e4) / 1e4
    residuals = regression.transform(train_orders).select(
        "delivery_days", residual.alias("error")
    )
    quantiles = [
        Quantile("typical", "error", 0.5),
        Quantile("safe", "error", promise_quantile),
        Quantile("median_days", "delivery_days", 0.5),
    ]
    [(median_offset, promise_offset, median_days)] = (
        exact_quantiles(residuals, quantiles).fillna(0).collect()
    )

    def days_sql(offset: float) -> str:
        return f"least(greatest(expm1(prediction + {offset}D), 0), {MAX_DAYS})"

    statement = f"SELECT *, {days_sql(median_offset)} AS predicted_days, {days_sql(promise_offset)} AS promise_days FROM __THIS__"
    model = PipelineModel([*regression.stages, SQLTransformer(statement=statement)])
    scored = training.save_and_reload_model(model, output_dir).transform(
        valid_orders.filter("NOT in_training")
    )

    actual = col("delivery_days")
    metrics = scored.agg(
        count("*").alias("scored"),
        avg(F.abs(actual - col("predicted_days"))).alias("mean_absolute_error"),
        avg(F.abs(actual - lit(median_days))).alias("error_of_training_median"),
        avg((actual <= col("promise_days")).cast("int")).alias("promises_kept"),
    )
    training.report_model_metrics(metrics, output_dir)
    return scored.select("order_id", "delivery_days", "predicted_days", "promise_days")
