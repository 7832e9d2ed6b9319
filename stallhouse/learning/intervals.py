"""Bootstrap confidence intervals for each seller's mean review score."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    pandas_udf,
    sort_array,
    struct,
    xxhash64,
)

from stallhouse.functions.numbers import mean_score, score_to_fixed_point
from stallhouse.models.segments import MIN_ORDERS
from stallhouse.operators.joins import skew_join
from stallhouse.scratch import materialize


def bootstrap_score_intervals(
    partner_orders: DataFrame, confidence: float = 0.9, resamples: int = 1000
) -> DataFrame:
    """Compute a bootstrap confidence interval for the mean score of each seller with at least five reviewed orders.

    Scores have low cardinality, and sampling n of them with replacement is one multinomial draw over their counts,
    so the resampling cost does not depend on the number of reviews. The bootstrap is seeded by the score histogram
    and runs once per distinct histogram.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    # Defined locally, with no references to this package, so that executors need only numpy and pandas.
    @pandas_udf("array<double>")
    def bootstrap(seeds: pd.Series, scores: pd.Series, counts: pd.Series) -> pd.Series:
        def compute_interval(
            seed: int, values: np.ndarray, weights: np.ndarray
        ) -> np.ndarray:
            size = weights.sum()
            means = (
                np.random.default_rng(abs(seed)).multinomial(
                    size, weights / size, resamples
                )
                @ values
                / size
            )
            return np.quantile(means, quantiles, method="inverted_cdf").clip(
                values.min(), values.max()
            )

        return pd.Series(list(map(compute_interval, seeds, scores, counts)))

    fixed_point_sum = F.sum(score_to_fixed_point("review_score") * col("count"))
    histograms = materialize(
        partner_orders.dropna(subset=["seller_id", "review_score"])
        .groupBy("seller_id", "review_score")
        .count()
        .groupBy("seller_id")
        .agg(
            F.sum("count").alias("reviewed_orders"),
            mean_score(fixed_point_sum, F.sum("count")).alias("average_review_score"),
            sort_array(collect_list(struct("review_score", "count"))).alias("scores"),
        )
        .where(col("reviewed_orders") >= MIN_ORDERS)
    )
    bounds = bootstrap(xxhash64("scores"), "scores.review_score", "scores.count")
    joined = skew_join(
        histograms,
        histograms.select("scores").distinct().withColumn("ends", bounds),
        "scores",
    )
    return joined.withColumns(
        {"score_low": col("ends")[0], "score_high": col("ends")[1]}
    ).drop("scores", "ends")
