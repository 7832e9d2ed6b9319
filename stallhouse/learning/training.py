"""Fitting, saving and evaluating the predictive models."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col

from stallhouse.functions.numbers import zero_if_null, safe_divide
from stallhouse.operators.ranking import with_running_totals
from stallhouse.sources.tables import Table

log = logging.getLogger(__name__)


def fit_linear_model(
    train_df: DataFrame, feature_cols: Sequence[str], label: str, family: str
) -> PipelineModel:
    """Fit a ``binomial`` or ``gaussian`` GLM in a few passes over the data. The model adds a ``prediction`` column.

    Constant features are dropped. If the label or all features are constant, the model predicts the label's mean.
    """
    variation_checks = [
        (F.min(name) < F.max(name)).alias(name) for name in (label, *feature_cols)
    ]
    [stats] = train_df.agg(
        zero_if_null(avg(label)).alias("_mean"), *variation_checks
    ).collect()
    varying_cols = [name for name in feature_cols if stats[name]]
    if not (stats[label] and varying_cols):
        statement = f"SELECT *, DOUBLE({stats['_mean']}) AS prediction FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])
    # Light regularisation keeps the coefficients finite when a feature perfectly separates the labels.
    regression = GeneralizedLinearRegression(
        family=family, labelCol=label, regParam=1e-4, tol=1e-8
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=varying_cols, outputCol="features"),
            regression,
        ]
    ).fit(train_df)


def save_and_reload_model(model: PipelineModel, output_dir: str) -> PipelineModel:
    """Save a model to ``<output_dir>/model`` and reload it, so that scoring uses the persisted model."""
    model.write().overwrite().save(f"{output_dir}/model")
    return PipelineModel.load(f"{output_dir}/model")


def evaluate_classifier(scored: DataFrame, label: str, prob_col: str) -> DataFrame:
    """Return a single row with the row count, positive rate, mean prediction and exact ROC AUC."""
    positives = col("positives")
    negatives = col("negatives")
    counts_df = scored.groupBy(prob_col).agg(
        F.sum(label).alias("positives"), F.sum(1 - col(label)).alias("negatives")
    )
    ranked = with_running_totals(
        counts_df, {"negatives_so_far": negatives}, [asc(prob_col)]
    )
    row_count = F.sum(positives + negatives)
    concordant_pairs = F.sum(positives * (col("negatives_so_far") - negatives / 2))
    return ranked.agg(
        zero_if_null(row_count).alias("scored"),
        safe_divide(F.sum(positives), row_count).alias("positive_share"),
        safe_divide(F.sum((positives + negatives) * col(prob_col)), row_count).alias(
            "mean_prediction"
        ),
        safe_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("area_under_roc"),
    )


def report_model_metrics(metrics_df: DataFrame, output_dir: str) -> None:
    """Write a single row of model metrics to ``<output_dir>/quality`` and log it."""
    [metrics] = (
        Table(metrics_df.sparkSession, f"{output_dir}/quality")
        .replace(metrics_df)
        .collect()
    )
    log.info("Quality of the model in %s: %s", output_dir, metrics.asDict())
