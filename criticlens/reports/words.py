"""Token frequencies and top terms for positive and negative reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count_if, desc, explode_outer, lit, when

from criticlens.functions.labels import NEGATIVE, POSITIVE
from criticlens.operators.ranking import top_k
from criticlens.sources.files import materialise


def token_frequencies(texts_df: DataFrame, label: Column) -> DataFrame:
    """Count each token in `tokens` per sentiment label and flag those that occur under both."""
    positive_count, negative_count = (
        count_if(col("label") == value) for value in (POSITIVE, NEGATIVE)
    )
    # explode_outer keeps Spark from inferring a size filter, which would tokenise twice.
    tokens_df = texts_df.where(label.isNotNull()).select(
        label.alias("label"), explode_outer("tokens").alias("token")
    )
    return (
        tokens_df.where(col("token").isNotNull())
        .groupBy("token")
        .agg(
            positive_count.alias("positive_count"),
            negative_count.alias("negative_count"),
            ((positive_count > 0) & (negative_count > 0)).alias("is_shared"),
        )
    )


def top_tokens(frequencies_df: DataFrame, k: int = 100) -> DataFrame:
    """Return the k most frequent tokens per `label` from the output of `token_frequencies`."""
    materialised_df = materialise(frequencies_df)

    def rank_tokens(label: int, count_col: str) -> DataFrame:
        counts_df = materialised_df.select("token", col(count_col).alias("occurrences"))
        nonzero_df = counts_df.where(col("occurrences") > 0)
        return top_k(nonzero_df, k, desc("occurrences"), "token").select(
            lit(label).alias("label"), "rank", "token", "occurrences"
        )

    return rank_tokens(POSITIVE, "positive_count").unionByName(
        rank_tokens(NEGATIVE, "negative_count")
    )


def distinctive_tokens(frequencies_df: DataFrame, k: int = 100) -> DataFrame:
    """Return the k most frequent tokens exclusive to each sentiment."""
    sentiment = when(col("label") == POSITIVE, "positive").otherwise("negative")
    return top_tokens(frequencies_df.where(~col("is_shared")), k).select(
        sentiment.alias("sentiment"), "rank", "token", "occurrences"
    )


def top_terms_by_coefficient(terms_df: DataFrame, k: int = 15) -> DataFrame:
    """Return the terms of a linear model with the k highest and k lowest coefficients."""

    def rank_terms(direction: str, sort_key: Column) -> DataFrame:
        return top_k(terms_df, k, sort_key, "term").select(
            lit(direction).alias("direction"),
            "rank",
            "term",
            "coefficient",
            "doc_count",
        )

    positive_df = rank_terms("positive", desc("coefficient"))
    return positive_df.unionByName(rank_terms("negative", asc("coefficient")))
