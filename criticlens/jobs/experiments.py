"""Experimental text models: alternative corpora, Polish models and ablation studies."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, when

from criticlens.functions import text
from criticlens.functions.labels import (
    HOLDOUT,
    POSITIVE,
    TRAIN,
    in_holdout,
    in_training,
)
from criticlens.jobs.parallel import run_concurrently
from criticlens.jobs.training import select_scored_reviews, filter_nonempty_text
from criticlens.models.linear import ScoreModel, SentimentModel
from criticlens.models.store import load_model, save_model
from criticlens.models.vectoriser import Vectoriser
from criticlens.operators import corpus
from criticlens.operators.ranking import top_k
from criticlens.operators.shapes import union_all
from criticlens.reports import evaluation
from criticlens.sources.files import materialise
from criticlens.sources.metrics import record_metrics
from criticlens.sources.warehouse import Warehouse

POLISH_SENTIMENT = "sentiment_pl"
POLISH_SCORE = "score_pl"
# Proxy regression targets for negative and positive Polish posts.
NEGATIVE_TARGET, POSITIVE_TARGET = 3.0, 8.5
# Minimum sample size for a meaningful MAE on reviews that mention a score.
MIN_AFFECTED_REVIEWS = 10

_log = logging.getLogger(__name__)


def _train_classifier(
    warehouse: Warehouse, name: str, estimator: SentimentModel, documents: DataFrame
) -> DataFrame:
    """Fit and save a model, record accuracy and confusion matrix per split, return predictions."""
    model = estimator.fit(documents.where(in_training()))
    predictions, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(f"{name}_predictions").replace(
            model.classify(documents)
        ),
        lambda: save_model(warehouse, name, model),
    )
    report_rows = evaluation.class_report(predictions, "split").collect()
    metrics = {
        split: evaluation.class_metrics(
            [row for row in report_rows if row.split == split]
        )
        for split in (TRAIN, HOLDOUT)
    }
    _log.info("Trained %s: %s", name, metrics)
    record_metrics(warehouse, name, metrics)
    return predictions


def train_merged_sentiment(
    warehouse: Warehouse, raw_corpus: DataFrame, mirror_reviews: DataFrame
) -> DataFrame:
    """Train a classifier on the deduplicated union of the audience corpus and mirror reviews."""
    merged_df = corpus.merge_corpora(raw_corpus, mirror_reviews).drop("copies")
    documents = corpus.stratified_split(merged_df, "text_cleaned")
    estimator = SentimentModel(balanced=False)
    return _train_classifier(warehouse, "sentiment_merged", estimator, documents)


def _split_posts(posts: DataFrame) -> DataFrame:
    labelled_df = corpus.labelled_posts(posts).select(
        "post_id", "label", "text_cleaned"
    )
    return corpus.stratified_split(labelled_df, "post_id")


def train_polish_sentiment(warehouse: Warehouse, posts: DataFrame) -> DataFrame:
    """Train and save a classifier on unambiguously positive and negative forum posts."""
    return _train_polish_sentiment(warehouse, _split_posts(posts))


def train_polish_score(warehouse: Warehouse, posts: DataFrame) -> DataFrame:
    """Train and save a 1-10 score model using only sentiment labels, then score each post."""
    return _train_polish_score(warehouse, _split_posts(posts))


def train_polish_models(warehouse: Warehouse, posts: DataFrame) -> None:
    """Train and save both Polish models, cleaning and splitting the posts once."""
    documents = _split_posts(posts)
    run_concurrently(
        warehouse.spark,
        lambda: _train_polish_sentiment(warehouse, documents),
        lambda: _train_polish_score(warehouse, documents),
    )


def _train_polish_sentiment(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    estimator = SentimentModel(Vectoriser(max_terms=10_000), balanced=False)
    return _train_classifier(warehouse, POLISH_SENTIMENT, estimator, documents)


def _train_polish_score(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    target = when(col("label") == POSITIVE, POSITIVE_TARGET).otherwise(NEGATIVE_TARGET)
    scored_df = documents.withColumn("target_score", target)
    model = ScoreModel().fit(scored_df.where(in_training()), "target_score")
    save_model(warehouse, POLISH_SCORE, model)
    prediction = load_model(warehouse, POLISH_SCORE).implied_score()
    return scored_df.select(
        "post_id", "target_score", "split", prediction.alias("predicted_score")
    )


def phrase_weights(staged_df: DataFrame) -> DataFrame:
    """Rank n-grams of up to three words by their score model coefficient, highest first."""
    vectoriser = Vectoriser(
        max_terms=20_000, longest=3, min_documents=10, sublinear=True
    )
    documents = filter_nonempty_text(
        materialise(select_scored_reviews(staged_df).select("score_10", "text_cleaned"))
    )
    terms = ScoreModel(vectoriser).fit(documents).term_table(staged_df.sparkSession)
    return top_k(terms, vectoriser.max_terms, desc("coefficient"), "term")


def with_score_mentions(staged_df: DataFrame) -> DataFrame:
    """Return scored reviews with a score-mention flag and cleaned text that retains digits."""
    return select_scored_reviews(staged_df).withColumns(
        {
            "states_score_in_text": text.mentions_score(col("review_text")),
            "text_with_digits": text.clean_text_keep_digits(col("review_text")),
        }
    )


def run_digit_ablation(staged_df: DataFrame) -> DataFrame:
    """Compare holdout errors with and without digits, overall and on reviews mentioning a score."""
    columns = (
        "split",
        "score_10",
        "states_score_in_text",
        "text_cleaned",
        "text_with_digits",
    )
    reviews = filter_nonempty_text(
        materialise(with_score_mentions(staged_df).select(*columns))
    )
    affected_count = count_if("states_score_in_text")
    affected_mae = avg(when(col("states_score_in_text"), F.abs("score_residual")))

    def evaluate_variant(variant: str, text_col: str) -> DataFrame:
        documents = reviews.withColumn("text_cleaned", col(text_col))
        model = ScoreModel().fit(documents.where(in_training()))
        metrics_df = model.with_residuals(documents.where(in_holdout())).agg(
            count("*").alias("n_holdout"),
            affected_count.alias("n_affected"),
            when(affected_count >= MIN_AFFECTED_REVIEWS, affected_mae).alias(
                "mae_affected"
            ),
            *evaluation.residual_measures(),
        )
        return metrics_df.select(
            lit(variant).alias("variant"),
            lit(model.vectoriser.documents).cast("long").alias("n_train"),
            "n_holdout",
            "n_affected",
            col("mae").alias("mae_all"),
            col("r2").alias("r2_all"),
            "mae_affected",
        )

    return union_all(
        run_concurrently(
            staged_df.sparkSession,
            lambda: evaluate_variant("digits_removed", "text_cleaned"),
            lambda: evaluate_variant("digits_kept", "text_with_digits"),
        )
    )
