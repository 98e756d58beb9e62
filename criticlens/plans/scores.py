"""Queries that predict scores from review text and measure how far the actual scores deviate."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from criticlens.functions.labels import in_training
from criticlens.jobs import experiments, training
from criticlens.models.linear import ScoreModel
from criticlens.models.scaling import BIAS_WEIGHTS
from criticlens.operators.correlation import compute_correlations
from criticlens.plans.staging import stage_reviews
from criticlens.reports import evaluation, profiles
from criticlens.sources.files import materialise
from criticlens.sources.tables import read_table
from criticlens.sources.warehouse import Warehouse


def review_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sparse TF-IDF weights for each scored review with the score model's vectoriser."""
    scored = training.select_scored_reviews(stage_reviews(spark, data_dir))
    documents = materialise(scored.select("review_id", "split", "text_cleaned"))
    vectoriser = ScoreModel().vectoriser.fit(documents.where(in_training()))
    return documents.select("review_id", inline(vectoriser.weights()))


def train_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the score model, and return a prediction for each scored review."""
    return training.train_score(
        Warehouse.scratch(spark), stage_reviews(spark, data_dir)
    )


def score_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the score model's training and holdout errors with a mean-prediction baseline."""
    model, documents = training.fit_score(stage_reviews(spark, data_dir))
    return evaluation.score_report(model.with_residuals(documents))


def score_ngram_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank n-grams of up to three words by how much they raise or lower the predicted score."""
    return experiments.phrase_weights(stage_reviews(spark, data_dir))


def digit_leak_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether keeping digits causes target leakage from scores stated in the text."""
    return experiments.run_digit_ablation(stage_reviews(spark, data_dir))


def review_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored reviews with cleaned text and the detector's 12 behavioural features."""
    titles = read_table(spark, data_dir, "raw_titles")
    return training.fit_model_features(stage_reviews(spark, data_dir), titles)


def review_bias_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reviews 1-10 on deviation from their critic, text, consensus and publisher baselines."""
    return review_model_features(spark, data_dir).select(
        "review_id",
        "score_10",
        "z_score_critic",
        "consensus_diff",
        "publisher_z_score",
        "predicted_score",
        "score_residual",
        "sentiment_diff",
        "bias_score",
    )


def bias_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics and quantiles for the bias score and its four components."""
    return profiles.describe(
        review_model_features(spark, data_dir), [*BIAS_WEIGHTS, "bias_score"]
    )


def bias_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the bias score and its four components."""
    pairs = product([*BIAS_WEIGHTS, "bias_score"], repeat=2)
    return compute_correlations(review_model_features(spark, data_dir), pairs)
