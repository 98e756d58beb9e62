"""Queries that build the intermediate models and the marts."""

from pyspark.sql import DataFrame, SparkSession

from criticlens.jobs import build
from criticlens.operators import baselines, bursts, marts, quality
from criticlens.plans.staging import stage_reviews
from criticlens.sources.files import materialised
from criticlens.sources.tables import read_table, read_tables
from criticlens.sources.warehouse import Warehouse


def enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each review with title metadata and its timing relative to the release date."""
    titles = read_table(spark, data_dir, "raw_titles")
    return marts.enriched_reviews(stage_reviews(spark, data_dir), titles)


def burst_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the critic's trailing 7-day activity for each dated review, excluding backfills."""
    return bursts.review_burst_metrics(stage_reviews(spark, data_dir))


def critic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each critic's review count, positive ratio, score distribution and active period."""
    return baselines.critic_stats(stage_reviews(spark, data_dir))


def publisher_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's score distribution."""
    return baselines.publisher_stats(stage_reviews(spark, data_dir))


def review_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart of per-review behavioural features and validate its primary key."""
    titles = read_table(spark, data_dir, "raw_titles")
    with materialised(stage_reviews(spark, data_dir)) as staged:
        mart = build.write_feature_mart(Warehouse.scratch(spark), staged, titles)
    return quality.require_key(mart, "review_feature_mart", "review_id")


def critic_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the critic dimension (activity, behaviour and bursts) and validate its primary key."""
    critics = build.write_critic_dimension(
        Warehouse.scratch(spark), stage_reviews(spark, data_dir)
    )
    return quality.require_key(critics, "critic_dimension", "critic_name")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, write the marts, and return the data test results."""
    raw_tables = read_tables(spark, data_dir, "raw_reviews", "raw_titles", "raw_corpus")
    return build.build_warehouse(Warehouse.scratch(spark), *raw_tables)
