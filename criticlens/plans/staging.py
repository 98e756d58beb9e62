"""Queries that stage and audit the raw tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from criticlens.operators import corpus, quality, staging
from criticlens.reports import intake
from criticlens.sources.files import materialise
from criticlens.sources.tables import read_table, scan_table

_log = logging.getLogger(__name__)


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one typed row per attributed top-critic review, with stable ID, parsed score and split."""
    return staging.stage_reviews(read_table(spark, data_dir, "raw_reviews"))


def stage_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw titles to the staging schema and validate the primary key."""
    titles = staging.stage_titles(scan_table(spark, data_dir, "raw_titles"))
    return quality.require_key(titles, "stage_titles", "title_id")


def _build_sentiment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    audience_corpus = read_table(spark, data_dir, "raw_corpus")
    return corpus.sentiment_corpus(
        stage_reviews(spark, data_dir), audience_corpus
    ).drop("review_id")


def _count_by_source_and_split(documents: DataFrame) -> DataFrame:
    return documents.groupBy("source", "split").agg(count("*").alias("row_count"))


def stage_sentiment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the audience corpus with the labelled critic reviews and log the row counts."""
    documents = materialise(_build_sentiment_corpus(spark, data_dir))
    for source, split, row_count in sorted(
        _count_by_source_and_split(documents).collect()
    ):
        _log.info("Sentiment corpus: %d %s rows from %s.", row_count, split, source)
    return documents


def sentiment_corpus_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiment corpus rows by source and split."""
    return _count_by_source_and_split(_build_sentiment_corpus(spark, data_dir))


def parse_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw free-form score string and normalise it to the 0-100 and 1-10 scales."""
    return intake.score_spellings(scan_table(spark, data_dir, "raw_reviews"))


def staging_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each staging filter."""
    return intake.staging_funnel(scan_table(spark, data_dir, "raw_reviews"))


def source_defect_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with data quality violations, before staging fixes or masks them."""
    titles = read_table(spark, data_dir, "raw_titles")
    return intake.defect_audit(read_table(spark, data_dir, "raw_reviews"), titles)


def text_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile markup, links and text length in raw top-critic reviews."""
    return intake.text_quality(scan_table(spark, data_dir, "raw_reviews"))
