"""Queries that profile the staged reviews and the feature mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from criticlens.operators import marts
from criticlens.plans.marts import enrich_reviews
from criticlens.plans.staging import stage_reviews
from criticlens.reports import activity, profiles, sketches
from criticlens.sources.files import materialise
from criticlens.sources.tables import read_table


def _build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    titles = read_table(spark, data_dir, "raw_titles")
    return marts.build_feature_mart(stage_reviews(spark, data_dir), titles)


def mart_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mart's size and its coverage of dates, burst features, scores and labels."""
    return profiles.coverage_summary(_build_mart(spark, data_dir))


def mart_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the mart's columns by null rate."""
    # Only null counts are needed, so replace the text with its byte length.
    staged = stage_reviews(spark, data_dir).withColumn(
        "review_text", octet_length("review_text")
    )
    mart = marts.build_feature_mart(
        materialise(staged), read_table(spark, data_dir, "raw_titles")
    )
    return profiles.null_profile(mart)


def mart_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and quantiles for the mart's numeric features."""
    return profiles.describe(_build_mart(spark, data_dir))


def mart_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of scores, release timing and trailing 7-day activity."""
    return profiles.mart_histograms(_build_mart(spark, data_dir))


def standardised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the behavioural features of scored reviews."""
    return profiles.standardised_features(_build_mart(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 1-10 score distribution and the baseline error of predicting the mean."""
    return profiles.score_distribution(stage_reviews(spark, data_dir))


def release_timing_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest reviews relative to release, and the newest title's first review."""
    return activity.timing_extremes(enrich_reviews(spark, data_dir))


def approx_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct critic, title and publisher counts per review year and overall."""
    return sketches.approx_distinct_counts(stage_reviews(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the mart's behavioural features for threshold tuning."""
    return sketches.feature_quantiles(_build_mart(spark, data_dir))
