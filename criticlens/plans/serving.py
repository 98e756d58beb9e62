"""Inference queries for reviews that the models were not trained on."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from criticlens.functions.dates import date_literal
from criticlens.jobs import experiments, scoring, studies, training, updates
from criticlens.jobs.parallel import run_concurrently
from criticlens.models.detector import SCORE_COLUMNS, Detector
from criticlens.models.store import load_model
from criticlens.plans.scores import review_model_features
from criticlens.reports.anomalies import FRAUD_PROBABILITY_THRESHOLD
from criticlens.sources.tables import read_table, read_tables
from criticlens.sources.warehouse import Warehouse


def score_review_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ad hoc reviews with the three saved models and neutral defaults for missing features."""
    warehouse = Warehouse.scratch(spark)
    raw_tables = read_tables(spark, data_dir, "raw_reviews", "raw_titles", "raw_corpus")
    training.train_models(warehouse, *raw_tables)
    requests = read_table(spark, data_dir, "score_requests")
    return scoring.RequestScorer.load(warehouse).answer(requests).drop("submitted_date")


def score_polish_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment and score for ad hoc Polish reviews with the saved Polish models."""
    warehouse = Warehouse.scratch(spark)
    experiments.train_polish_models(
        warehouse, read_table(spark, data_dir, "polish_reviews")
    )
    return scoring.answer_polish_requests(
        warehouse, read_table(spark, data_dir, "score_requests")
    )


def bilingual_request_verdicts(
    spark: SparkSession, data_dir: str, threshold: float = FRAUD_PROBABILITY_THRESHOLD
) -> DataFrame:
    """Classify each ad hoc review from its text alone, using the detector for its language."""
    posts, titles = read_tables(spark, data_dir, "polish_reviews", "raw_titles")
    requests = read_table(spark, data_dir, "score_requests")

    def fit_english_detector() -> Detector:
        reviews = training.filter_nonempty_text(review_model_features(spark, data_dir))
        detector, _ = Detector().fit(reviews, "review_id")
        return detector

    detectors = run_concurrently(
        spark,
        fit_english_detector,
        lambda: studies.run_forum_study(posts, titles).detector,
    )
    return scoring.text_verdicts(requests, *detectors, threshold)


def score_unseen_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score newly ingested reviews with saved models that were not trained on them."""
    warehouse = Warehouse.scratch(spark)
    reviews, titles = read_tables(spark, data_dir, "raw_reviews", "raw_titles")
    deliveries = read_table(spark, data_dir, "review_deliveries")
    training.train_models(warehouse, reviews, titles, with_sentiment=False)
    scoring.require_repeatable_scores(warehouse)
    new_rows = _find_new_mart_rows(
        warehouse, updates.merge_deliveries(warehouse, deliveries, titles)
    )
    return scoring.score_mart_rows(warehouse, new_rows).select(
        "review_id",
        "score_10",
        "reviewer_reviews_last_7d",
        "z_score_critic",
        "predicted_score",
        *SCORE_COLUMNS,
    )


def score_unseen_with_vectors(
    spark: SparkSession, data_dir: str, unseen_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Score unseen reviews with a saved sentence-embedding detector, even if they lack a vector."""
    warehouse = Warehouse.scratch(spark)
    reviews, titles, corpus, vectors = read_tables(
        spark, data_dir, "raw_reviews", "raw_titles", "raw_corpus", "text_vectors"
    )
    is_unseen = col("loaded_at") >= date_literal(unseen_from)
    historical_reviews = reviews.where(~is_unseen)
    training.train_models(
        warehouse, historical_reviews, titles, corpus, text_vectors=vectors
    )
    scoring.require_repeatable_scores(warehouse, vectors)
    changes = updates.merge_reviews(
        warehouse, reviews.where(is_unseen), titles, vectors
    )
    scored = scoring.score_mart_rows(
        warehouse, _find_new_mart_rows(warehouse, changes), vectors
    )
    classified = load_model(warehouse, training.SENTIMENT).classify(scored)
    return classified.select(
        "review_id",
        "text_md5",
        "has_vector",
        "score_10",
        "z_score_critic",
        "predicted_sentiment",
        "predicted_score",
        *SCORE_COLUMNS,
    )


def _find_new_mart_rows(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    return warehouse.table("review_feature_mart").find(changes.where("is_new"))
