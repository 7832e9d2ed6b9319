"""Terms associated with low review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
)

from stallhouse.functions.numbers import safe_divide
from stallhouse.functions.text import tokenize_terms
from stallhouse.models.partner_orders import LOW_SCORE_THRESHOLD
from stallhouse.scratch import materialize

COMMENTS = ("review_comment_title", "review_comment_message")


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate scored reviews with at least one word and tokenize their full title and message into ``terms``."""
    has_words = concat_ws(" ", *COMMENTS).rlike(r"\p{L}")
    return (
        reviews.filter(col("review_score").isNotNull() & has_words)
        .distinct()
        .withColumn("terms", tokenize_terms(*COMMENTS))
    )


def low_review_terms(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Compute each term's review count, low-score share, and lift over the overall low-score share."""
    # Append a null term to every review so that the overall share is computed in the same pass.
    term = explode(array_append(array_distinct("terms"), lit(None).cast("string")))
    term_counts = materialize(
        tokenize_reviews(reviews)
        .select(term.alias("term"), "review_score")
        .groupBy("term")
        .agg(
            count("*").alias("reviews"),
            count_if(col("review_score") <= LOW_SCORE_THRESHOLD).alias("low_reviews"),
        )
        .filter(col("reviews") >= min_reviews)
        .withColumn("low_share", safe_divide("low_reviews", "reviews"))
    )
    overall_share = (
        term_counts.filter(col("term").isNull()).agg(F.max("low_share")).scalar()
    )
    return term_counts.dropna(subset="term").withColumn(
        "lift", safe_divide("low_share", overall_share)
    )
