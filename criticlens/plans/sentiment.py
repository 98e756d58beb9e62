"""Queries for the sentiment corpora and classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from criticlens.functions.labels import POSITIVE, in_holdout, in_training
from criticlens.jobs import experiments, training
from criticlens.models.linear import SentimentModel
from criticlens.operators import corpus
from criticlens.plans.staging import stage_reviews
from criticlens.reports import evaluation, words
from criticlens.sources.tables import read_table
from criticlens.sources.warehouse import Warehouse


def _load_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return stage_reviews(spark, data_dir), read_table(spark, data_dir, "raw_corpus")


def _load_merge_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_corpus"), read_table(
        spark, data_dir, "mirror_reviews"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training weights that balance the sentiment classes and score bands."""
    staged, audience_corpus = _load_sources(spark, data_dir)
    return corpus.class_weights(
        corpus.sentiment_corpus(staged, audience_corpus), staged
    )


def ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentiment model's unigram and bigram vocabulary from the training split."""
    documents = training.sentiment_documents(*_load_sources(spark, data_dir))
    return SentimentModel().vectoriser.choose_terms(documents.where(in_training()))


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the sentiment classifier, and classify the holdout reviews."""
    return training.train_sentiment(
        Warehouse.scratch(spark), *_load_sources(spark, data_dir)
    )


def sentiment_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the confusion matrix, precision, recall, F1 and accuracy on the holdout split."""
    model, documents = training.fit_sentiment(*_load_sources(spark, data_dir))
    return evaluation.class_report(model.classify(documents.where(in_holdout())))


def sentiment_top_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unigrams and bigrams with the most positive and most negative coefficients."""
    model, _ = training.fit_sentiment(*_load_sources(spark, data_dir))
    return words.top_terms_by_coefficient(model.term_table(spark))


def sentiment_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate predicted sentiment against the critic's verdict for all critic reviews."""
    model, documents = training.fit_sentiment(*_load_sources(spark, data_dir))
    reviews = documents.where(col("review_id").isNotNull()).withColumn(
        "review_type_encoded", (col("label") == POSITIVE).cast("int")
    )
    return evaluation.verdict_crosstab(model.classify(reviews))


def merged_sentiment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the audience corpus and mirror reviews, deduplicate on cleaned text, and shuffle."""
    return corpus.with_shuffle_position(
        corpus.merge_corpora(*_load_merge_sources(spark, data_dir)), "text_cleaned"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the merged corpus 80/20, stratified by label."""
    documents = corpus.merge_corpora(*_load_merge_sources(spark, data_dir))
    return corpus.stratified_split(
        documents.select("text_cleaned", "label"), "text_cleaned"
    )


def merged_corpus_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a classifier on the merged corpus, and classify every document."""
    warehouse = Warehouse.scratch(spark)
    return experiments.train_merged_sentiment(
        warehouse, *_load_merge_sources(spark, data_dir)
    )
