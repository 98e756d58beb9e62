"""Staging: parse the raw dumps into typed rows and deduplicate reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, md5, min_by, struct

from criticlens.functions import labels, scores
from criticlens.functions.dates import parse_iso_date, parse_review_date
from criticlens.functions.numeric import finite_or_null, fill_null
from criticlens.functions.text import has_content, approx_word_count
from criticlens.settings import DEFAULTS, Settings

STAGED_COLUMNS = (
    "review_id",
    "title_id",
    "critic_name",
    "publisher_name",
    "review_date",
    "review_text",
    "word_count",
    "review_type_encoded",
    "score_100",
    "split",
    "score_10",
)


def is_top_critic_text() -> Column:
    """Check whether a raw row is a top-critic review with non-empty text."""
    return col("top_critic") & has_content(col("review_content"))


def is_eligible() -> Column:
    """Check whether a raw row can be staged: a top-critic review with text and a critic name."""
    return is_top_critic_text() & has_content(col("critic_name"))


def review_id() -> Column:
    """Hash a raw row's natural key. Score, verdict and publisher may differ between duplicates."""
    return md5(
        concat_ws("|", "title_id", "critic_name", "review_date", "review_content")
    )


def dedup_sort_keys() -> list[Column]:
    """Return sort keys that put the preferred duplicate first.

    The order is score descending, publisher name ascending, then verdict descending, with nulls
    last. Scores and verdicts are never negative, so after negation 1 is a safe null sentinel.
    """
    return [
        fill_null(-col("score_100"), 1.0).alias("score_order"),
        col("publisher_name").isNull().alias("lacks_publisher"),
        col("publisher_name"),
        fill_null(-col("review_type_encoded"), 1).alias("verdict_order"),
    ]


def parse_reviews(raw_reviews: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse eligible raw rows and assign their `review_id`, without deduplicating."""
    return raw_reviews.where(is_eligible()).select(
        review_id().alias("review_id"),
        "title_id",
        "critic_name",
        "publisher_name",
        parse_review_date(col("review_date"), settings).alias("review_date"),
        col("review_content").alias("review_text"),
        approx_word_count(col("review_content")).alias("word_count"),
        labels.encode_verdict(col("review_type")).alias("review_type_encoded"),
        scores.score_100(col("review_score")).alias("score_100"),
    )


def deduplicate_reviews(parsed: DataFrame) -> DataFrame:
    """Keep the preferred record per `review_id` and count its `copies`, in batch or streaming.

    Partial aggregation leaves one row per review and map task before the shuffle, regardless of
    the number of duplicates. The text is aggregated separately, so column pruning drops it from
    the shuffle whenever the caller does not read it.
    """
    passthrough_cols = ("title_id", "critic_name", "review_date", "word_count")
    candidate = struct(
        *dedup_sort_keys(), *passthrough_cols, "review_type_encoded", "score_100"
    )
    return (
        parsed.select("review_id", "review_text", candidate.alias("copy"))
        .groupBy("review_id")
        .agg(
            F.min("copy").alias("best"),
            min_by("review_text", "copy").alias("review_text"),
            count("*").alias("copies"),
        )
        .select("review_id", "review_text", "copies", "best.*")
        .withColumns(
            {
                "split": labels.assign_split(col("review_id")),
                "score_10": scores.score_10(col("score_100")),
            }
        )
        .select(*STAGED_COLUMNS, "copies")
    )


def stage_reviews(raw_reviews: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one typed row per attributed top-critic review, with a stable id, score and split."""
    return deduplicate_reviews(parse_reviews(raw_reviews, settings)).drop("copies")


def select_reviews_to_upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming staged reviews that are new (`is_new`) or outrank the existing record."""
    sort_key = struct(*dedup_sort_keys())
    existing_sort_keys = existing.select("review_id", sort_key.alias("rival"))
    return (
        incoming.join(existing_sort_keys, "review_id", "left")
        .withColumn("is_new", col("rival").isNull())
        .where(col("is_new") | (sort_key < col("rival")))
        .withColumn("former_publisher", col("rival.publisher_name"))
        .drop("rival")
    )


def parse_titles(raw_titles: DataFrame) -> DataFrame:
    """Parse release dates and consensus ratings (null if invalid), keeping all other columns."""
    return raw_titles.withColumns(
        {
            "release_date": parse_iso_date(col("release_date")),
            "consensus_rating": finite_or_null(col("consensus_rating")),
        }
    )


def stage_titles(raw_titles: DataFrame) -> DataFrame:
    """Return the typed title columns used by the feature mart."""
    return parse_titles(raw_titles).select(
        "title_id", "title", "release_date", "consensus_rating", "studio"
    )
