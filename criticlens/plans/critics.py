"""Queries for critic bursts and suspicion scores, with rollups by film and studio."""

from pyspark.sql import DataFrame, SparkSession

from criticlens.operators import bursts, marts
from criticlens.plans.staging import stage_reviews
from criticlens.reports import activity, suspicion
from criticlens.sources.files import materialise
from criticlens.sources.tables import read_table


def _load_critic_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return bursts.daily_burst_metrics(stage_reviews(spark, data_dir))


def _read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_titles")


def _load_scored_critics(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspicion.score_critics(
        stage_reviews(spark, data_dir), _read_titles(spark, data_dir)
    )


def _load_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = stage_reviews(spark, data_dir)
    titles = _read_titles(spark, data_dir)
    return suspicion.title_counts(
        staged, titles, suspicion.score_critics(staged, titles)
    )


def top_burst_critics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 critics by peak 7-day review count, excluding backfills."""
    return activity.busiest_critics(
        marts.critic_dimension(stage_reviews(spark, data_dir))
    )


def bursty_critics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise burst reviews for each critic with at least one burst."""
    return activity.bursty_critics(_load_critic_days(spark, data_dir))


def critic_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity for each critic with at least one burst."""
    return activity.daily_timeline(_load_critic_days(spark, data_dir))


def backfill_burst_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each critic's backfill batches and how much they would inflate the burst count."""
    return activity.backfill_effect(_load_critic_days(spark, data_dir))


def burst_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews and critics flagged at each candidate burst threshold."""
    return activity.threshold_sweep(stage_reviews(spark, data_dir))


def critic_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each critic, flagging low volume, one-sided verdicts or a short active period."""
    return suspicion.critic_profiles(stage_reviews(spark, data_dir))


def critic_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule-flagged critics with unflagged critics and with all critics."""
    return suspicion.group_summary(critic_profiles(spark, data_dir))


def critic_suspicion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each critic 1-10 on bursts, volume, one-sidedness, uniformity and early reviews."""
    return _load_scored_critics(spark, data_dir).select(
        "critic_name",
        "review_count",
        "positive_ratio",
        "critic_std_score_10",
        "burst_count",
        "avg_days_since_release",
        "suspicious_score",
    )


def critic_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """List critics with their suspicion score, active date range and burst peaks."""
    return suspicion.critic_pool(_load_scored_critics(spark, data_dir))


def critic_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 critics by activity, positivity, negativity, deviation and suspicion."""
    staged = materialise(stage_reviews(spark, data_dir))
    critics = suspicion.score_critics(staged, _read_titles(spark, data_dir))
    return suspicion.leaderboards(suspicion.critic_profiles(staged), critics)


def title_suspicion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank films by how many of their reviews come from suspicious critics."""
    return suspicion.rank_titles(_load_title_counts(spark, data_dir))


def studio_suspicion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank studios by suspicious reviews of their films."""
    return suspicion.rank_studios(
        _load_title_counts(spark, data_dir), _read_titles(spark, data_dir)
    )


def studios_in_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the studios that recur among the 200 most suspicious films."""
    return suspicion.studios_in_top(
        _load_title_counts(spark, data_dir), _read_titles(spark, data_dir)
    )
