"""Drivers of low review scores: odds ratios for order attributes and topic modelling of complaints."""

from __future__ import annotations

import math

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    log1p,
    monotonically_increasing_id,
    nullif,
    posexplode,
    sqrt,
    try_divide,
    zeroifnull,
)

from stallhouse.concurrency import run_concurrently
from stallhouse.functions.numbers import clip
from stallhouse.insights.review_terms import low_review_terms, tokenize_reviews
from stallhouse.learning.regression import fit_ridge_logistic
from stallhouse.models.partner_orders import (
    LOW_SCORE_THRESHOLD,
    get_distinct_order_sellers,
)
from stallhouse.operators.joins import skew_join
from stallhouse.operators.ranking import with_rank
from stallhouse.operators.rows import create_local_df, union_all
from stallhouse.scratch import materialize


def low_review_odds(orders: DataFrame) -> DataFrame:
    """Estimate low-review odds ratios for late delivery, ten extra delivery days, multiple sellers and log revenue."""
    terms = {
        "intercept": lit(1),
        "is_late": col("is_late"),
        "delivery_tens": clip("delivery_days", 0, 60) / 10,
        "several_sellers": col("seller_count") > 1,
        "log_revenue": log1p(greatest("item_revenue", lit(0))),
    }
    train_df = orders.dropna(
        subset=["review_score", "is_late", "delivery_days"]
    ).select(
        *[value.cast("double").alias(name) for name, value in terms.items()],
        (col("review_score") <= LOW_SCORE_THRESHOLD).cast("double").alias("is_low"),
    )
    coefficients, order_count = fit_ridge_logistic(train_df, list(terms), "is_low")
    odds_ratios = [
        (term, math.exp(coefficient), order_count)
        for term, coefficient in zip(terms, coefficients)
    ]
    return create_local_df(
        orders.sparkSession,
        odds_ratios,
        "term string, odds_ratio double, order_count long",
    )


def complaint_vocabulary(reviews: DataFrame, max_features: int) -> DataFrame:
    """Return each ``term`` that at least doubles the odds of a low review and is statistically significant.

    This excludes neutral and positive terms, so it needs no stop word list and works in any language. Terms are
    assigned round-robin by ``rank`` to ``max_features`` buckets, so none is dropped and a frequent term can only
    collide with a rare one.
    """
    low_share = col("low_share")
    base_rate = try_divide(low_share, col("lift"))
    doubles_odds = low_share * (1 - base_rate) >= 2 * base_rate * (1 - low_share)
    is_significant = low_share - base_rate >= 2 * sqrt(
        base_rate * (1 - base_rate) / col("reviews")
    )
    complaint_terms = low_review_terms(reviews).filter(doubles_odds & is_significant)
    ranked = with_rank(complaint_terms, "rank", [desc("low_reviews"), asc("term")])
    return materialize(
        ranked.select(
            "term",
            "rank",
            ((col("rank") - 1) % max_features).cast("string").alias("feature"),
        )
    )


def _fit_best_topic_model(
    complaints: DataFrame, num_topics: int, restarts: int
) -> LDAModel:
    """Fit LDA with several seeds and return the highest-likelihood model, since a single run can merge two topics."""

    def fit(seed: int) -> tuple[float, LDAModel]:
        # Full-batch updates allow a high learning rate. The prior is sparse: short comments rarely span several topics.
        lda = LDA(
            k=num_topics,
            seed=seed,
            maxIter=15,
            subsamplingRate=1.0,
            learningOffset=0.01,
            learningDecay=0.1,
        )
        model = (
            lda.setDocConcentration([0.1])
            .setOptimizeDocConcentration(False)
            .fit(complaints)
        )
        return model.logLikelihood(complaints), model

    return max(
        run_concurrently(complaints.sparkSession, range(restarts), fit).values(),
        key=lambda result: result[0],
    )[1]


def complaint_topics(
    reviews: DataFrame,
    items: DataFrame,
    output_dir: str | None = None,
    num_topics: int = 4,
    max_features: int = 2**18,
    restarts: int = 4,
) -> DataFrame:
    """Fit a latent Dirichlet allocation (LDA) model to low-review comments and return each seller's topic distribution.

    Each seller with a low review containing text gets one row per topic, with its top terms, plus a null-topic row for
    reviews with no complaint terms. The shares sum to 1 per seller. A review is attributed to every seller on its
    order. The model and vocabulary are saved to ``output_dir``, if given.
    """
    low_df = tokenize_reviews(
        reviews.filter(col("review_score") <= LOW_SCORE_THRESHOLD)
    )
    low_df = materialize(
        low_df.select(
            "order_id", "terms", monotonically_increasing_id().alias("review")
        )
    )
    vocabulary = complaint_vocabulary(reviews, max_features)
    weight_dfs, top_terms = [
        low_df.select(
            "order_id", lit(1).alias("low_reviews"), lit(1.0).alias("no_topic")
        )
    ], []

    if num_features := min(vocabulary.count(), max_features):
        tokens = skew_join(
            low_df.withColumn("term", explode("terms")), vocabulary, "term"
        )
        complaints = tokens.groupBy("review", "order_id").agg(
            collect_list("feature").alias("terms")
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(map(str, range(num_features))), "terms", "features"
        )
        complaints = materialize(
            vectorizer.transform(complaints).select("order_id", "features")
        )
        model = _fit_best_topic_model(complaints, num_topics, restarts)
        if output_dir:
            model.write().overwrite().save(f"{output_dir}/model")
            vocabulary.write.mode("overwrite").parquet(f"{output_dir}/vocabulary")
        top_terms, distribution = _top_terms(model, vocabulary), vector_to_array(
            col("topicDistribution")
        )
        shares = [
            distribution[topic].alias(f"topic_{topic}") for topic in range(num_topics)
        ]
        weight_dfs.append(
            model.transform(complaints).select(
                "order_id", lit(-1.0).alias("no_topic"), *shares
            )
        )

    weights = ["no_topic", *[f"topic_{topic}" for topic in range(len(top_terms))]]
    sums = [zeroifnull(F.sum(name)).alias(name) for name in ("low_reviews", *weights)]
    per_order = union_all(weight_dfs).groupBy("order_id").agg(*sums)
    per_seller = (
        skew_join(get_distinct_order_sellers(items), per_order, "order_id")
        .groupBy("seller_id")
        .agg(*sums)
    )
    per_topic = per_seller.select(
        "seller_id", "low_reviews", posexplode(array(*weights)).alias("place", "weight")
    )
    return per_topic.select(
        "seller_id",
        nullif(col("place") - 1, lit(-1)).alias("topic"),
        lit([None, *top_terms])[col("place")].cast("string").alias("top_terms"),
        "low_reviews",
        (col("weight") / col("low_reviews")).alias("topic_share"),
    )


def _top_terms(model: LDAModel, vocabulary: DataFrame) -> list[str]:
    """Return the top eight features of each topic, representing each feature by its most frequent term."""
    ranks = [
        [index + 1 for index in topic.termIndices]
        for topic in sorted(model.describeTopics(8).collect())
    ]
    term_by_rank = dict(
        vocabulary.filter(col("rank").isin(sum(ranks, [])))
        .select("rank", "term")
        .collect()
    )
    return [
        " ".join(term_by_rank[rank] for rank in topic_ranks) for topic_ranks in ranks
    ]
