"""Burst detection based on a critic's review count in the week up to each review.

Reviews are pre-aggregated by critic and date, and the window functions run over these daily counts.
This bounds each window partition by the number of days, however many reviews the critic has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date, when

from criticlens.operators.joins import join_dimension
from criticlens.settings import DEFAULTS, Settings

DAY_KEY = ("critic_name", "review_date")
BURST_COLUMNS = (
    "reviews_same_day",
    "is_backfill_batch",
    "reviewer_reviews_last_7d",
    "reviewer_burst_ratio_7d",
    "is_reviewer_burst_7d",
    "is_reviewer_burst_normalized",
    "is_reviewer_burst_any",
)


def daily_counts(reviews: DataFrame) -> DataFrame:
    """Count reviews per critic and date, in batch or streaming. Null dates get a null count."""
    review_count = when(col("review_date").isNotNull(), count("*"))
    return reviews.groupBy(*DAY_KEY).agg(review_count.alias("reviews_same_day"))


def trailing_week_sum(daily_value: Column) -> Column:
    """Return a rolling sum per critic, from seven days earlier through the row's date inclusive."""
    critic_window = Window.partitionBy("critic_name").orderBy(unix_date("review_date"))
    return F.sum(daily_value).over(critic_window.rangeBetween(-7, 0))


def _non_backfill_reviews() -> Column:
    return when(~col("is_backfill_batch"), col("reviews_same_day"))


def with_trailing_week_count(
    daily_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag backfill days, and add the trailing-week count and burst flag for all other days."""
    is_backfill = col("reviews_same_day") > settings.backfill_threshold
    trailing_count = when(
        ~col("is_backfill_batch"), trailing_week_sum(_non_backfill_reviews())
    )
    is_burst = col("reviewer_reviews_last_7d") > settings.burst_threshold
    return (
        daily_df.withColumn("is_backfill_batch", is_backfill)
        .withColumn("reviewer_reviews_last_7d", trailing_count)
        .withColumn("is_reviewer_burst_7d", is_burst)
    )


def with_burst_metrics(daily_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add burst metrics to each critic's full history of daily counts. Null dates yield nulls."""
    critic_total = F.sum(_non_backfill_reviews()).over(
        Window.partitionBy("critic_name")
    )
    is_ratio_burst = col("reviewer_burst_ratio_7d") > settings.burst_ratio_threshold
    is_any_burst = col("is_reviewer_burst_7d") | col("is_reviewer_burst_normalized")
    return (
        with_trailing_week_count(daily_df, settings)
        .withColumn(
            "reviewer_burst_ratio_7d", col("reviewer_reviews_last_7d") / critic_total
        )
        .withColumn("is_reviewer_burst_normalized", is_ratio_burst)
        .withColumn("is_reviewer_burst_any", ~col("is_backfill_batch") & is_any_burst)
    )


def daily_burst_metrics(reviews: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row of burst metrics per critic and date, excluding undated reviews."""
    daily_df = with_burst_metrics(daily_counts(reviews), settings)
    return daily_df.where(col("review_date").isNotNull())


def review_burst_metrics(
    reviews: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the burst metrics for each dated review."""
    joined = join_dimension(
        reviews, daily_burst_metrics(reviews, settings), *DAY_KEY, how="inner"
    )
    return joined.select("review_id", *BURST_COLUMNS)


def burst_summary(daily_df: DataFrame) -> DataFrame:
    """Aggregate `daily_burst_metrics` into peak values and flagged review counts per critic."""

    def count_flagged_reviews(flag_col: str) -> Column:
        return F.sum(when(col(flag_col), col("reviews_same_day")).otherwise(0))

    return daily_df.groupBy("critic_name").agg(
        F.max("reviewer_reviews_last_7d").alias("max_burst_7d"),
        F.max("reviewer_burst_ratio_7d").alias("max_burst_ratio"),
        count_flagged_reviews("is_reviewer_burst_7d").alias("burst_count"),
        count_flagged_reviews("is_reviewer_burst_any").alias("total_burst_reviews"),
    )
