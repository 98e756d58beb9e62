"""The two data marts: behavioural features per review, and a summary per critic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, month, year

from criticlens.functions.numeric import clip, fill_null
from criticlens.operators import baselines, bursts
from criticlens.operators.joins import join_dimension
from criticlens.operators.staging import parse_titles
from criticlens.settings import DEFAULTS, Settings

EARLY_REVIEW_DAYS = 7
# Keeps z-scores finite for a critic or publisher with a single score or zero variance.
MIN_STDDEV = 0.5

MART_COLUMNS = (
    "review_id",
    "title_id",
    "title",
    "critic_name",
    "publisher_name",
    "studio",
    "review_date",
    "split",
    "review_text",
    "word_count",
    "review_type_encoded",
    "score_100",
    "score_10",
    "consensus_rating",
    "days_since_release",
    "is_early_review",
    "reviews_same_day",
    "is_backfill_batch",
    "reviewer_reviews_last_7d",
    "reviewer_burst_ratio_7d",
    "is_reviewer_burst_any",
    "review_count",
    "positive_ratio",
    "critic_mean_score_10",
    "critic_std_score_10",
    "unique_movies",
    "days_active",
    "publisher_mean_score_10",
    "publisher_std_score_10",
    "z_score_critic",
    "consensus_score_10",
    "consensus_diff",
    "publisher_z_score",
)


def with_title_features(staged: DataFrame, raw_titles: DataFrame) -> DataFrame:
    """Add title attributes, release timing and the absolute difference from the consensus score."""
    days_since_release = datediff("review_date", "release_date")
    consensus = fill_null(clip(col("consensus_rating") / 10, 0.0, 10.0), 0.0)
    return join_dimension(staged, parse_titles(raw_titles), "title_id").withColumns(
        {
            "days_since_release": days_since_release,
            "is_early_review": days_since_release < EARLY_REVIEW_DAYS,
            "consensus_score_10": consensus,
            "consensus_diff": F.abs(col("score_10") - consensus),
        }
    )


def enriched_reviews(staged: DataFrame, raw_titles: DataFrame) -> DataFrame:
    """Return each review's title attributes, release timing, and review and release date parts."""
    return with_title_features(staged, raw_titles).select(
        "review_id",
        "title_id",
        "review_date",
        "title",
        "studio",
        "release_date",
        "consensus_rating",
        "consensus_status",
        "audience_rating",
        "audience_status",
        "days_since_release",
        "is_early_review",
        year("review_date").alias("review_year"),
        month("review_date").alias("review_month"),
        year("release_date").alias("release_year"),
    )


def with_features(
    reviews: DataFrame,
    raw_titles: DataFrame,
    history: DataFrame,
    settings: Settings = DEFAULTS,
    by_critic: DataFrame | None = None,
) -> DataFrame:
    """Add the mart's features to `reviews`.

    `history` must contain all reviews by their critics and publishers. Extra per-critic columns
    in `by_critic` are joined without another shuffle of the reviews.
    """
    enriched = with_critic_features(
        with_title_features(reviews, raw_titles), history, settings, by_critic
    )
    return with_publisher_features(enriched, history)


def with_critic_features(
    reviews: DataFrame,
    history: DataFrame,
    settings: Settings,
    by_critic: DataFrame | None = None,
) -> DataFrame:
    """Add or replace burst metrics and statistics computed from each critic's full history."""
    # Combine both feature sets first, so the wide review rows shuffle once, by critic and date.
    daily_metrics = bursts.with_burst_metrics(bursts.daily_counts(history), settings)
    critic_stats = baselines.critic_stats(history)
    if by_critic is not None:
        critic_stats = join_dimension(critic_stats, by_critic, "critic_name")
    features = join_dimension(daily_metrics, critic_stats, "critic_name")
    enriched = _refresh_features(
        reviews, features, "critic_std_score_10", *bursts.DAY_KEY
    )
    deviation = col("score_10") - col("critic_mean_score_10")
    return enriched.withColumn("z_score_critic", deviation / col("critic_std_score_10"))


def with_publisher_features(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Add or replace features computed from each publisher's full history."""
    features = baselines.publisher_stats(history).drop("scored_reviews")
    enriched = _refresh_features(
        reviews, features, "publisher_std_score_10", "publisher_name"
    )
    abs_deviation = F.abs(col("score_10") - col("publisher_mean_score_10"))
    return enriched.withColumn(
        "publisher_z_score", abs_deviation / col("publisher_std_score_10")
    )


def _refresh_features(
    reviews: DataFrame, features: DataFrame, stddev_col: str, *keys: str
) -> DataFrame:
    joined = join_dimension(
        reviews.drop(*features.drop(*keys).columns), features, *keys
    )
    return joined.withColumn(stddev_col, greatest(stddev_col, lit(MIN_STDDEV)))


def build_feature_mart(
    staged: DataFrame, raw_titles: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the review mart: timing, bursts and deviation from critic, publisher and consensus."""
    return with_features(staged, raw_titles, staged, settings).select(*MART_COLUMNS)


def build_critic_dimension(
    staged: DataFrame, settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Compute each critic's statistics, burst summary and any `extra_aggs`."""
    burst_summary = bursts.burst_summary(bursts.daily_burst_metrics(staged, settings))
    critics = baselines.summarise_critics(staged, *extra_aggs).join(
        burst_summary, "critic_name", "left"
    )
    return critics.fillna(0, ["burst_count", "total_burst_reviews"])


def critic_dimension(staged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each critic's activity, score statistics and bursts (excluding backfill batches)."""
    return build_critic_dimension(staged, settings).select(
        *baselines.CRITIC_STATS_COLUMNS,
        col("total_burst_reviews").alias("burst_review_count"),
        fill_null("max_burst_7d", 0).alias("max_reviews_in_7d"),
        (col("total_burst_reviews") / col("review_count")).alias("burst_share"),
    )
