"""Rule-based suspicion scoring of critics, rolled up to the films and studios they review.

The rankings prioritise cases for manual review. They are not evidence of wrongdoing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    length,
    lit,
    median,
    try_divide,
    when,
)

from criticlens.functions.numeric import clip, fill_null, weighted_sum
from criticlens.functions.text import clean_text
from criticlens.operators import baselines, marts
from criticlens.operators.joins import join_dimension
from criticlens.operators.ranking import top_k, with_rank
from criticlens.operators.shapes import union_all, fill_missing_groups
from criticlens.settings import DEFAULTS, Settings
from criticlens.sources.files import materialise

SUSPICIOUS_SCORE_THRESHOLD = 7
# Below this many reviews, a critic's or a title's ratios are mostly noise.
MIN_REVIEWS_FOR_RANKING = 10


def critic_profiles(staged_df: DataFrame) -> DataFrame:
    """Profile each critic, flagging low review counts, one-sided verdicts or few days active."""
    mean_length = avg(length(clean_text(col("review_text")))).alias("mean_text_length")
    critics_df = materialise(baselines.summarise_critics(staged_df, mean_length))
    global_mean = critics_df.agg(
        try_divide(F.sum("score_sum"), F.sum("scored_reviews"))
    ).scalar()
    is_one_sided = ~col("positive_ratio").between(0.05, 0.95)
    is_suspicious = (col("review_count") < 5) | is_one_sided | (col("days_active") < 30)
    return critics_df.select(
        "critic_name",
        "review_count",
        "positive_ratio",
        "unique_movies",
        "days_active",
        "mean_text_length",
        F.abs(col("critic_mean_score_10") - global_mean).alias("deviation_from_mean"),
        fill_null(is_suspicious, False).alias("is_suspicious"),
    )


def group_summary(profiles_df: DataFrame) -> DataFrame:
    """Compute summary statistics for suspicious, normal and all critics."""
    critic_group = when(col("is_suspicious"), "suspicious").otherwise("normal")
    # The median keeps one counter per distinct count: at most sqrt(2n) for n reviews.
    aggregates = {
        "avg_reviews": avg("review_count"),
        "median_reviews": median("review_count"),
        "avg_positive_ratio": avg("positive_ratio"),
        "avg_days_active": avg("days_active"),
        "avg_unique_movies": avg("unique_movies"),
        "avg_deviation": avg("deviation_from_mean"),
    }
    groups_df = (
        profiles_df.withColumn("critic_group", explode(array(critic_group, lit("all"))))
        .groupBy("critic_group")
        .agg(
            count("*").alias("critics"),
            *(agg.alias(name) for name, agg in aggregates.items())
        )
    )
    all_groups_df = fill_missing_groups(
        groups_df, "critic_group", ("suspicious", "normal", "all"), ["critics"]
    )
    share = try_divide("critics", profiles_df.agg(count("*")).scalar())
    return all_groups_df.select(
        "critic_group", "critics", share.alias("critic_share"), *aggregates
    )


def score_critics(
    staged_df: DataFrame, raw_titles_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the critic dimension with a 1-10 `suspicious_score`, null if any component is null."""
    avg_delay = avg("days_since_release").alias("avg_days_since_release")
    critics_df = marts.build_critic_dimension(
        marts.with_title_features(staged_df, raw_titles_df), settings, avg_delay
    )
    components = (
        (0.30, col("burst_count") / 5),
        (0.15, (col("review_count") - 10) / 100),
        (0.25, 2 * F.abs(col("positive_ratio") - 0.5)),
        (0.20, 1 - col("critic_std_score_10") / 2.5),
        (0.10, (7 - col("avg_days_since_release")) / 7),
    )
    weighted_score = weighted_sum(
        (weight, clip(value, 0.0, 1.0)) for weight, value in components
    )
    return critics_df.withColumn("suspicious_score", 1 + 9 * weighted_score)


def critic_pool(critics_df: DataFrame) -> DataFrame:
    """Select each critic's score, activity dates and burst statistics from `score_critics`."""
    return critics_df.select(
        "critic_name",
        "review_count",
        "suspicious_score",
        fill_null("critic_std_score_10", 0.0).alias("rating_std"),
        "first_review",
        "last_review",
        fill_null("days_active", 0).alias("days_active"),
        "max_burst_7d",
        "max_burst_ratio",
        "total_burst_reviews",
    )


def leaderboards(
    profiles_df: DataFrame, critics_df: DataFrame, k: int = 20
) -> DataFrame:
    """Return the k most active, positive, negative, deviant and suspicious critics."""
    eligible_df = profiles_df.where(col("review_count") >= MIN_REVIEWS_FOR_RANKING)

    def rank_critics(
        name: str, df: DataFrame, metric: str, ascending: bool = False
    ) -> DataFrame:
        candidates_df = df.withColumn("board_value", col(metric).cast("double"))
        value = F.round("board_value", 9)
        sort_key = value.asc() if ascending else value.desc()
        return top_k(
            candidates_df.dropna(subset="board_value"), k, sort_key, "critic_name"
        ).select(
            lit(name).alias("board"),
            "rank",
            "critic_name",
            "board_value",
            "review_count",
        )

    return union_all(
        [
            rank_critics("most_active", profiles_df, "review_count"),
            rank_critics("most_positive", eligible_df, "positive_ratio"),
            rank_critics(
                "most_negative", eligible_df, "positive_ratio", ascending=True
            ),
            rank_critics("most_deviant", eligible_df, "deviation_from_mean"),
            rank_critics("most_suspicious", critics_df, "suspicious_score"),
        ]
    )


def title_counts(
    staged_df: DataFrame, raw_titles_df: DataFrame, critics_df: DataFrame
) -> DataFrame:
    """Count reviews by suspicious critics for each `title` that meets the minimum review count."""
    suspicious_df = critics_df.where(
        F.round("suspicious_score", 9) >= SUSPICIOUS_SCORE_THRESHOLD
    ).select("critic_name", col("critic_name").alias("suspect"))
    title_names_df = raw_titles_df.select("title_id", "title").dropna()
    return (
        join_dimension(
            join_dimension(staged_df, title_names_df, "title_id", how="inner"),
            suspicious_df,
            "critic_name",
        )
        .groupBy("title")
        .agg(
            count("suspect").alias("suspicious_reviews"),
            count("*").alias("total_reviews"),
            (count("suspect") / count("*")).alias("suspicious_ratio"),
            count_distinct("suspect").alias("suspicious_reviewers"),
        )
        .where(col("total_reviews") >= MIN_REVIEWS_FOR_RANKING)
    )


def _title_sort_keys() -> list[Column]:
    descending_cols = ("suspicious_reviews", "suspicious_ratio", "total_reviews")
    return [*map(desc, descending_cols), asc("title")]


def rank_titles(title_counts_df: DataFrame) -> DataFrame:
    """Rank the output of `title_counts`, most suspicious first."""
    return with_rank(title_counts_df, *_title_sort_keys())


def _with_studios(title_counts_df: DataFrame, raw_titles_df: DataFrame) -> DataFrame:
    """Join title counts to studios, returning one row per distinct (title, studio) pair."""
    return join_dimension(
        raw_titles_df.select("title", "studio").distinct(),
        title_counts_df,
        "title",
        how="inner",
    )


def rank_studios(title_counts_df: DataFrame, raw_titles_df: DataFrame) -> DataFrame:
    """Rank studios by the total suspicious reviews of their films in `title_counts`."""
    studios_df = (
        _with_studios(title_counts_df, raw_titles_df)
        .groupBy("studio")
        .agg(
            F.sum("suspicious_reviews").alias("suspicious_reviews"),
            F.sum("total_reviews").alias("total_reviews"),
            avg("suspicious_ratio").alias("mean_suspicious_ratio"),
            count("*").alias("titles"),
        )
    )
    sort_keys = desc("suspicious_reviews"), desc("titles"), asc_nulls_last("studio")
    return with_rank(studios_df, *sort_keys).select("rank", *studios_df.columns)


def studios_in_top(
    title_counts_df: DataFrame, raw_titles_df: DataFrame, k: int = 200
) -> DataFrame:
    """Rank studios by title count within the k most suspicious (title, studio) pairs."""
    studio_asc = asc_nulls_last("studio")
    studios_df = (
        _with_studios(title_counts_df, raw_titles_df)
        .orderBy(*_title_sort_keys(), studio_asc)
        .limit(k)
        .groupBy("studio")
        .agg(
            count("*").alias("titles_in_top"),
            F.sum("suspicious_reviews").alias("suspicious_reviews_in_top"),
        )
    )
    sort_keys = desc("titles_in_top"), desc("suspicious_reviews_in_top"), studio_asc
    return top_k(studios_df, k, *sort_keys).select("rank", *studios_df.columns)
