"""Burst and timing reports. Most use `daily_burst_metrics`, which is far smaller than the reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from criticlens.functions.numeric import fill_null
from criticlens.operators import bursts
from criticlens.operators.ranking import top_k, with_rank
from criticlens.settings import DEFAULTS, Settings

SWEEP_THRESHOLDS = (5, 8, 10, 15, 20, 30, 50)


def backfill_effect(daily_metrics: DataFrame) -> DataFrame:
    """Summarise each critic's backfill batches and peak 7-day count with and without them."""
    backfill_size = when(col("is_backfill_batch"), col("reviews_same_day"))
    largest_then_earliest = struct(-col("reviews_same_day"), "review_date")
    return (
        daily_metrics.withColumn(
            "naive_7d", bursts.trailing_week_sum(col("reviews_same_day"))
        )
        .groupBy("critic_name")
        .agg(
            count(backfill_size).alias("backfill_batches"),
            F.sum(backfill_size).alias("backfill_reviews"),
            F.max(backfill_size).alias("largest_batch"),
            min_by("review_date", largest_then_earliest).alias("largest_batch_date"),
            F.max("naive_7d").alias("naive_max_7d"),
            fill_null(F.max("reviewer_reviews_last_7d"), 0).alias("max_reviews_in_7d"),
        )
        .where(col("backfill_batches") > 0)
    )


def threshold_sweep(
    staged: DataFrame,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the reviews and critics flagged at each candidate burst threshold."""
    count_7d = col("reviewer_reviews_last_7d")
    daily_count = col("reviews_same_day")
    aliases = {threshold: f"above_{threshold}" for threshold in thresholds}
    critics = (
        bursts.daily_burst_metrics(staged, settings)
        .groupBy("critic_name")
        .agg(
            *(
                F.sum(when(count_7d > threshold, daily_count)).alias(name)
                for threshold, name in aliases.items()
            )
        )
    )
    threshold_metrics = (
        struct(
            lit(threshold).alias("threshold"),
            fill_null(F.sum(name), 0).alias("reviews_flagged"),
            count(name).alias("critics_flagged"),
        )
        for threshold, name in aliases.items()
    )
    # Counting a column rather than rows lets both branches reuse the staging shuffle.
    total_reviews = staged.agg(count("critic_name")).scalar()
    flagged_pct = try_divide(100 * col("reviews_flagged"), total_reviews)
    return (
        critics.agg(array(*threshold_metrics).alias("outcomes"))
        .select(inline("outcomes"))
        .select(
            "threshold",
            "reviews_flagged",
            flagged_pct.alias("pct_of_reviews"),
            "critics_flagged",
        )
    )


def daily_timeline(daily_metrics: DataFrame) -> DataFrame:
    """Return all active days for each critic with at least one burst."""
    has_burst = F.max("is_reviewer_burst_any").over(Window.partitionBy("critic_name"))
    return (
        daily_metrics.withColumn("has_burst", has_burst)
        .where(col("has_burst"))
        .select(
            *bursts.DAY_KEY,
            col("reviews_same_day").alias("reviews"),
            "is_backfill_batch",
            "reviewer_reviews_last_7d",
            "is_reviewer_burst_any",
        )
    )


def busiest_critics(critic_dimension: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k critics by peak 7-day review count."""
    return top_k(critic_dimension, k, desc("max_reviews_in_7d"), "critic_name").select(
        "rank",
        "critic_name",
        "review_count",
        "max_reviews_in_7d",
        "burst_share",
        "positive_ratio",
    )


def bursty_critics(daily_metrics: DataFrame) -> DataFrame:
    """Summarise burst reviews for each critic with a burst, ranked by peak 7-day count."""
    critics = (
        daily_metrics.where(col("is_reviewer_burst_any"))
        .groupBy("critic_name")
        .agg(
            F.sum("reviews_same_day").alias("burst_reviews"),
            F.max("reviewer_reviews_last_7d").alias("max_burst_7d"),
            F.max("reviewer_burst_ratio_7d").alias("max_burst_ratio"),
            F.min("review_date").alias("first_burst_review"),
            F.max("review_date").alias("last_burst_review"),
        )
    )
    return with_rank(critics, desc("max_burst_7d"), "critic_name")


def timing_extremes(enriched_reviews: DataFrame) -> DataFrame:
    """Return the five earliest reviews relative to release, and the newest title's first review."""
    columns = (
        "review_id",
        "title_id",
        "title",
        "release_date",
        "review_date",
        "days_since_release",
    )
    dated_reviews = enriched_reviews.where(
        col("days_since_release").isNotNull()
    ).select(*columns)
    earliest_reviews = top_k(dated_reviews, 5, "days_since_release", "review_id")
    newest_title_review = top_k(
        dated_reviews, 1, desc("release_date"), "review_date", "review_id"
    )
    return (
        earliest_reviews.withColumn("list_name", lit("earliest"))
        .unionByName(newest_title_review.withColumn("list_name", lit("newest_title")))
        .select("list_name", "rank", *columns)
    )
