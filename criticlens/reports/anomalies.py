"""Reports that summarise and explain detector output. Each takes reviews with anomaly scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    when,
)

from criticlens.operators.correlation import compute_correlations
from criticlens.operators.ranking import top_k
from criticlens.operators.shapes import unpivot_features, fill_missing_groups
from criticlens.sources.files import materialise

CONTEXT_COLUMNS = (
    "critic_name",
    "title",
    "score_10",
    "reviewer_reviews_last_7d",
    "predicted_score",
    "bias_score",
)
PROFILED_FEATURES = (
    "reviewer_reviews_last_7d",
    "positive_ratio",
    "days_since_release",
    "word_count",
    "z_score_critic",
    "consensus_diff",
    "bias_score",
)
# Maps each bin label to its inclusive upper bound, in days since release.
RELEASE_BINS = {"<7d": 7, "7-30d": 30, "30-90d": 90, ">90d": float("inf")}
FRAUD_PROBABILITY_THRESHOLD = 50.0
MIN_REVIEWS_FOR_FLAG_RATE = 5


def _is_flagged() -> Column:
    return col("is_fake_review") == 1


def top_anomalies(scored: DataFrame, key: str = "review_id", k: int = 100) -> DataFrame:
    """Return the top k rows by fraud probability, with a `rank` column."""
    return top_k(scored, k, desc("fraud_probability"), key)


def flagged_profile(
    scored: DataFrame, features: Sequence[str] = PROFILED_FEATURES
) -> DataFrame:
    """Compare the mean of each feature between flagged and unflagged reviews."""
    value = col("value")
    means = (
        unpivot_features(scored, features, "is_fake_review")
        .groupBy("feature")
        .agg(
            count("*").alias("value_count"),
            count_if(_is_flagged()).alias("flagged_count"),
            avg(when(_is_flagged(), value)).alias("flagged_mean"),
            avg(when(~_is_flagged(), value)).alias("unflagged_mean"),
        )
        .withColumn("difference", col("flagged_mean") - col("unflagged_mean"))
    )
    return fill_missing_groups(
        means, "feature", features, ["value_count", "flagged_count"]
    )


def critic_flag_rates(scored: DataFrame, k: int = 10) -> DataFrame:
    """Compute flag rates for critics with enough reviews, and set `top_rank` for the top k."""
    flagged_count = count_if(_is_flagged())
    critics = materialise(
        scored.groupBy("critic_name")
        .agg(
            count("*").alias("reviews"),
            flagged_count.alias("flagged"),
            (flagged_count / count("*")).alias("flag_rate"),
            avg("fraud_probability").alias("mean_fraud_probability"),
        )
        .where(col("reviews") >= MIN_REVIEWS_FOR_FLAG_RATE)
    )
    top_critics = top_k(critics, k, desc("flag_rate"), "critic_name")
    ranks = top_critics.select("critic_name", col("rank").alias("top_rank"))
    return critics.join(broadcast(ranks), "critic_name", "left")


def top_correlated_features(scored_features: DataFrame, k: int = 15) -> DataFrame:
    """Return the top k features by absolute correlation with the `anomaly_score` column."""
    pairs = [
        (name, "anomaly_score")
        for name in scored_features.columns
        if name != "anomaly_score"
    ]
    correlations = compute_correlations(scored_features, pairs).select(
        col("feature_a").alias("feature"),
        F.abs("correlation").alias("abs_correlation"),
        col("pair_count").alias("reviews"),
    )
    ranked = top_k(correlations.dropna(), k, desc("abs_correlation"), "feature")
    return ranked.select("rank", *correlations.columns)


def summarise_by_release_timing(
    scored: DataFrame, threshold: float = FRAUD_PROBABILITY_THRESHOLD
) -> DataFrame:
    """Report mean fraud probability and quantile and fixed-threshold flag counts per release bin."""
    days = col("days_since_release")
    release_bin = coalesce(
        *(when(days <= max_days, label) for label, max_days in RELEASE_BINS.items())
    )
    bin_stats = (
        scored.where(days.isNotNull())
        .groupBy(release_bin.alias("release_bin"))
        .agg(
            count("*").alias("reviews"),
            avg("fraud_probability").alias("mean_fraud_probability"),
            count_if(_is_flagged()).alias("flagged_by_quantile"),
            count_if(col("fraud_probability") > threshold).alias(
                "flagged_by_threshold"
            ),
        )
    )
    count_columns = ["reviews", "flagged_by_quantile", "flagged_by_threshold"]
    return fill_missing_groups(bin_stats, "release_bin", RELEASE_BINS, count_columns)
