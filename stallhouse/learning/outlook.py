"""Seller churn prediction and revenue forecasting. Predictions use only data from before ``as_of``."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    datediff,
    exp,
    explode,
    expm1,
    greatest,
    inline,
    least,
    lit,
    log1p,
    struct,
    when,
)

from stallhouse.functions.dates import month_start
from stallhouse.functions.numbers import money_sum, zero_if_null
from stallhouse.learning import training
from stallhouse.scratch import materialize

ACTIVE_DAYS = 180
CHURN_DAYS = 90
# Training cutoffs, in days before the prediction date. Every label window has closed by that date.
_TRAINING_LAGS = (90, 150, 210)
_LOOKBACKS = (30, 90, ACTIVE_DAYS, 365)

FORECAST_MONTHS = 3
_DECAY_DAYS = 90
_DAYS_PER_MONTH = 365.25 / 12


def _daily_sales(df: DataFrame, order_count: Column, revenue_column: str) -> DataFrame:
    grouped = df.dropna(subset=["seller_id", "order_date"]).groupBy(
        "seller_id", "order_date"
    )
    return grouped.agg(
        order_count.alias("orders"), F.sum(revenue_column).alias("revenue")
    )


def predict_churn_risk(
    seller_orders: DataFrame, as_of: date, output_dir: str
) -> DataFrame:
    """Return the churn probability and actual outcome for each seller active in the last 180 days.

    Churn means no orders in the next 90 days. The model and its metrics on the scored sellers are saved to
    ``output_dir``.
    """
    age = datediff("cutoff", "order_date")

    def count_orders(min_age: int, max_age: int) -> Column:
        return zero_if_null(F.sum(when(age.between(min_age, max_age), col("orders"))))

    recency = F.min(when(age > 0, age))
    tenure = F.max(when(age > 0, age))
    daily_order_rate = count_orders(1, 365) / greatest(
        least(tenure, lit(365)) - recency + 30, lit(30)
    )
    features = {
        "idle": recency,
        "tenure": tenure,
        "orders_missed": recency * daily_order_rate,
        **{f"orders_{days}d": count_orders(1, days) for days in _LOOKBACKS},
    }
    cutoffs = lit([as_of - timedelta(days=lag) for lag in (0, *_TRAINING_LAGS)])
    sellers = materialize(
        _daily_sales(seller_orders, count("*"), "item_revenue")
        .withColumn("cutoff", explode(cutoffs))
        .groupBy("seller_id", "cutoff")
        .agg(
            count_orders(1, ACTIVE_DAYS).alias("recent_orders"),
            zero_if_null(
                money_sum(when(age.between(1, ACTIVE_DAYS), col("revenue")))
            ).alias("recent_revenue"),
            (count_orders(1 - CHURN_DAYS, 0) == 0).cast("int").alias("churned"),
            *[log1p(value).alias(name) for name, value in features.items()],
        )
        .filter(col("recent_orders") > 0)
    )

    model = training.fit_linear_model(
        sellers.filter(col("cutoff") < as_of), list(features), "churned", "binomial"
    )
    scored = training.save_and_reload_model(model, output_dir).transform(
        sellers.filter(col("cutoff") == as_of)
    )
    predictions = scored.select(
        "seller_id",
        "recent_orders",
        "recent_revenue",
        "churned",
        col("prediction").alias("churn_probability"),
    )
    training.report_model_metrics(
        training.evaluate_classifier(predictions, "churned", "churn_probability"),
        output_dir,
    )
    return predictions


def forecast_revenue(items: DataFrame, as_of: date) -> DataFrame:
    """Return each seller's forecast and actual revenue for the three months from ``as_of`` (the first of a month).

    The forecast is exponentially weighted monthly revenue times the Poisson probability of at least one order in a
    month. This keeps it close to the most likely outcome for the many low-volume sellers.
    """
    age = datediff(lit(as_of), "order_date")
    weight = when(age > 0, exp(-age / _DECAY_DAYS))
    # Total weight of the days since the first order, covering at least a month so one sale cannot inflate the rate.
    months_observed = (
        _DECAY_DAYS
        * -expm1(-greatest(F.max(age), lit(30)) / _DECAY_DAYS)
        / _DAYS_PER_MONTH
    )
    monthly_orders, monthly_revenue = (
        F.sum(weight * col(name)) / months_observed for name in ("orders", "revenue")
    )
    forecast = greatest(monthly_revenue * -expm1(-monthly_orders), lit(0.0))

    def forecast_struct(months_ahead: int) -> Column:
        month = add_months(lit(as_of), months_ahead)
        actual = zero_if_null(
            money_sum(when(month_start("order_date") == month, col("revenue")))
        )
        return struct(
            month.alias("forecast_month"),
            actual.alias("actual_revenue"),
            forecast.alias("forecast_revenue"),
        )

    return (
        _daily_sales(items, count_distinct("order_id"), "price")
        .groupBy("seller_id")
        .agg(
            F.max(age).alias("tenure"),
            array(*map(forecast_struct, range(FORECAST_MONTHS))).alias("months"),
        )
        .filter(col("tenure") > 0)
        .select("seller_id", inline("months"))
    )
