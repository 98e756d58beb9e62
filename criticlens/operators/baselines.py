"""Critic and publisher score baselines, against which individual reviews are compared.

Means and standard deviations are derived from integer totals. Integer sums are exact, so the
statistics do not depend on partitioning, and a stream can update them incrementally by adding and
subtracting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from criticlens.functions.numeric import fill_null

CRITIC_STATS_COLUMNS = (
    "critic_name",
    "review_count",
    "positive_ratio",
    "critic_mean_score_10",
    "critic_std_score_10",
    "unique_movies",
    "days_active",
)


def review_contributions() -> dict[str, Column]:
    """Return expressions for one staged review's contribution to each total."""
    score = col("score_10")
    label = col("review_type_encoded")
    return {
        "review_count": lit(1),
        "labelled_reviews": label.isNotNull().cast("int"),
        "positive_reviews": fill_null(label, 0),
        "scored_reviews": score.isNotNull().cast("int"),
        "score_sum": fill_null(score, 0),
        "squared_score_sum": fill_null(score * score, 0),
    }


def _totals() -> list[Column]:
    return [F.sum(expr).alias(name) for name, expr in review_contributions().items()]


def _mean_score() -> Column:
    return try_divide("score_sum", "scored_reviews")


def _score_stddev() -> Column:
    count = col("scored_reviews").cast("double")
    total = col("score_sum").cast("double")
    variance_numerator = greatest(
        count * col("squared_score_sum") - total * total, lit(0.0)
    )
    return when(count > 1, sqrt(variance_numerator / (count * (count - 1))))


def with_critic_statistics(totals: DataFrame) -> DataFrame:
    """Add the positive ratio, score mean and stddev, and days active from per-critic totals."""
    return totals.withColumns(
        {
            "positive_ratio": try_divide("positive_reviews", "labelled_reviews"),
            "critic_mean_score_10": _mean_score(),
            "critic_std_score_10": _score_stddev(),
            "days_active": datediff("last_review", "first_review"),
        }
    )


def summarise_critics(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate totals, statistics, first and last review dates and `extra_aggs` per critic."""
    totals = reviews.groupBy("critic_name").agg(
        *_totals(),
        count_distinct("title_id").alias("unique_movies"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
        *extra_aggs,
    )
    return with_critic_statistics(totals)


def critic_stats(reviews: DataFrame) -> DataFrame:
    """Return each critic's review volume, positive ratio, score statistics and days active."""
    return summarise_critics(reviews).select(*CRITIC_STATS_COLUMNS)


def publisher_stats(reviews: DataFrame) -> DataFrame:
    """Return the score count, mean and standard deviation for each non-null publisher."""
    reviews_with_publisher = reviews.where(col("publisher_name").isNotNull())
    return (
        reviews_with_publisher.groupBy("publisher_name")
        .agg(*_totals())
        .select(
            "publisher_name",
            "scored_reviews",
            _mean_score().alias("publisher_mean_score_10"),
            _score_stddev().alias("publisher_std_score_10"),
        )
    )
