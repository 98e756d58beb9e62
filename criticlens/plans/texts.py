"""Queries that clean review text and compute word statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, concat_ws, length, size

from criticlens.functions.labels import verdict_label
from criticlens.jobs import experiments, scoring
from criticlens.operators import lemmas, lexicon, wording
from criticlens.plans.staging import stage_reviews
from criticlens.reports import profiles, sketches, words
from criticlens.sources.tables import read_table, read_tables


def _load_tokenised_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    stop_words = read_table(spark, data_dir, "stop_words")
    return wording.with_review_tokens(stage_reviews(spark, data_dir), stop_words)


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each review's text for model input and add basic word statistics."""
    cleaned = wording.with_cleaned_text(stage_reviews(spark, data_dir))
    return wording.with_word_statistics(cleaned.select("review_id", "text_cleaned"))


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the contractions in each review."""
    expansions = read_table(spark, data_dir, "word_expansions")
    return wording.expand_contractions(stage_reviews(spark, data_dir), expansions)


def clean_chat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup, links and emoji from reviews, and expand chat abbreviations."""
    expansions = read_table(spark, data_dir, "word_expansions")
    return wording.clean_chat_text(stage_reviews(spark, data_dir), expansions)


def scores_stated_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag scored reviews that state a score, and return the text with digits that would leak it."""
    return experiments.with_score_mentions(stage_reviews(spark, data_dir)).select(
        "review_id", "split", "states_score_in_text", "text_with_digits"
    )


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each review, removing stop words and generic film terms."""
    return _load_tokenised_reviews(spark, data_dir).select(
        "review_id",
        "tokens",
        size("tokens").alias("token_count"),
        size(array_distinct("tokens")).alias("unique_tokens"),
        concat_ws(" ", "tokens").alias("tokens_text"),
    )


def text_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for raw length, cleaned length and content token count."""
    length_columns = {
        "raw_length": length("review_text"),
        "cleaned_length": length("text_cleaned"),
        "token_count": size("tokens"),
    }
    stop_words = wording.english_stop_words(read_table(spark, data_dir, "stop_words"))
    cleaned = wording.with_cleaned_text(stage_reviews(spark, data_dir))
    reviews = wording.with_content_words(cleaned, "review_id", stop_words)
    return profiles.describe(reviews.withColumns(length_columns), list(length_columns))


def lemmatised_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's content tokens and their lemmas."""
    lookup_tables = read_tables(spark, data_dir, "stop_words", "word_forms")
    return lemmas.lemmatise(stage_reviews(spark, data_dir), *lookup_tables).withColumns(
        {
            "token_count": size("lemmas"),
            "unique_lemmas": size(array_distinct("lemmas")),
            "lemmas_text": concat_ws(" ", "lemmas"),
        }
    )


def token_frequency_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute content token frequencies for positive and negative reviews."""
    label = verdict_label(col("review_type_encoded"))
    return words.token_frequencies(_load_tokenised_reviews(spark, data_dir), label)


def distinctive_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tokens that occur only in positive or only in negative reviews."""
    return words.distinctive_tokens(token_frequency_by_label(spark, data_dir))


def approx_frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent n-grams of up to three words, with approximate counts."""
    return sketches.frequent_terms(
        wording.with_cleaned_text(stage_reviews(spark, data_dir))
    )


def lexicon_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word statistics, sentiment word shares and risk indicators per ad hoc review."""
    requests = scoring.distinct_requests(read_table(spark, data_dir, "score_requests"))
    features = lexicon.with_lexicon_features(
        requests, col("review_text"), scoring.is_polish()
    )
    return features.select(
        "request_id",
        "word_count",
        "lexical_diversity",
        "avg_word_length",
        "positive_share",
        "negative_share",
        "share_diff",
        "sentence_marks",
        lexicon.risk_indicators().alias("risks"),
    )
