"""Queries for Polish forum posts: author behaviour, word frequencies and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from criticlens.jobs import experiments, studies
from criticlens.models.detector import SCORE_COLUMNS
from criticlens.operators import corpus, forum, wording
from criticlens.reports import words
from criticlens.sources.files import create_scratch_folder
from criticlens.sources.tables import read_table, scan_table
from criticlens.sources.warehouse import Warehouse


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "polish_reviews")


def author_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's posting activity by hour of day."""
    return forum.hourly_activity(scan_table(spark, data_dir, "polish_reviews"))


def running_burst_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the author's trailing 7-day and cumulative counts at each post, with no lookahead."""
    return forum.with_running_counts(
        scan_table(spark, data_dir, "polish_reviews")
    ).select("post_id", "author", "reviews_last_7d", "reviews_so_far", "running_ratio")


def rule_suspicion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post from 0 to 1 using five weighted suspicion rules."""
    titles = read_table(spark, data_dir, "raw_titles")
    return forum.with_behaviour_features(
        scan_table(spark, data_dir, "polish_reviews"), titles
    ).select(
        "post_id",
        "reviews_last_7d",
        "author_posts",
        "days_since_release",
        "rating_residual",
        "rule_score",
    )


def clean_polish_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply language-agnostic text cleaning to the clearly positive and negative posts."""
    return corpus.labelled_posts(_read_posts(spark, data_dir)).select(
        "post_id", "label", "text_cleaned"
    )


def polish_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent content words per sentiment label."""
    stop_words = read_table(spark, data_dir, "stop_words")
    posts = wording.with_content_words(
        clean_polish_reviews(spark, data_dir), "post_id", stop_words
    )
    frequencies = words.token_frequencies(posts, col("label"))
    return words.top_tokens(frequencies).withColumnRenamed("token", "word")


def polish_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the Polish sentiment classifier, and classify every post."""
    warehouse = Warehouse.scratch(spark)
    predictions = experiments.train_polish_sentiment(
        warehouse, _read_posts(spark, data_dir)
    )
    return predictions.drop("text_cleaned")


def polish_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a 1-10 score for each post with a model trained only on sentiment labels."""
    return experiments.train_polish_score(
        Warehouse.scratch(spark), _read_posts(spark, data_dir)
    )


def polish_anomaly_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Rank posts by anomalies in behaviour, word statistics and text, and export the results."""
    study = studies.run_forum_study(
        _read_posts(spark, data_dir), read_table(spark, data_dir, "raw_titles")
    )
    studies.export_study(study, export_dir or create_scratch_folder(spark, "export"))
    return study.results.select("post_id", "author", "rule_score", *SCORE_COLUMNS)
