"""Exact profiles of the feature mart: coverage, null counts and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from criticlens.functions.numeric import fill_null
from criticlens.models.scaling import Scaler
from criticlens.operators.quantiles import exact_quantiles
from criticlens.operators.ranking import top_k
from criticlens.operators.shapes import unpivot_features
from criticlens.sources.files import materialise
from criticlens.sources.tables import create_local_dataframe

DESCRIBED_FEATURES = (
    "score_100",
    "score_10",
    "word_count",
    "days_since_release",
    "reviewer_reviews_last_7d",
    "z_score_critic",
    "consensus_diff",
    "publisher_z_score",
)
STANDARDISED_FEATURES = (
    "reviewer_reviews_last_7d",
    "reviewer_burst_ratio_7d",
    "positive_ratio",
    "critic_std_score_10",
    "days_since_release",
    "word_count",
    "z_score_critic",
    "consensus_diff",
    "publisher_z_score",
    "is_reviewer_burst_any",
    "days_active",
)
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
HISTOGRAM_BINS = {
    "score_100": 40,
    "reviewer_reviews_last_7d": 40,
    "days_since_release": 60,
}
# Range of the days-since-release histogram; retrospective reviews would otherwise flatten it.
HISTOGRAM_DAYS = (-60, 180)


def coverage_summary(mart_df: DataFrame) -> DataFrame:
    """Summarise the mart's size and its date, burst, score and label coverage in one row."""
    review_count = count("*")
    parsed_count = count("score_100")
    return mart_df.agg(
        review_count.alias("reviews"),
        count_distinct("critic_name").alias("critics"),
        count_distinct("title_id").alias("titles"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
        count("review_date").alias("with_usable_date"),
        count_if("is_backfill_batch").alias("in_archive_backfill"),
        count("reviewer_reviews_last_7d").alias("with_burst_features"),
        parsed_count.alias("parsed_scores"),
        (review_count - parsed_count).alias("unparsed"),
        try_divide(100 * parsed_count, review_count).alias("parsed_pct"),
        count("review_type_encoded").alias("labelled"),
        avg(col("is_early_review").cast("int")).alias("early_share"),
        avg(col("is_reviewer_burst_any").cast("int")).alias("burst_share"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return the columns that contain nulls, ranked by null count."""
    null_counts_df = (
        df.agg(
            count("*").alias("_rows"), *(count(name).alias(name) for name in df.columns)
        )
        .unpivot("_rows", None, "column_name", "filled")
        .withColumn("null_count", col("_rows") - col("filled"))
        .where(col("null_count") > 0)
        .withColumn("null_pct", 100 * col("null_count") / col("_rows"))
        .select("column_name", "null_count", "null_pct")
    )
    return top_k(null_counts_df, len(df.columns), desc("null_count"), "column_name")


def describe(df: DataFrame, features: Sequence[str] = DESCRIBED_FEATURES) -> DataFrame:
    """Compute each feature's count, mean, stddev, min, max and exact quantiles, to 9 decimals."""
    features_df = materialise(df.select(*features))
    quantiles_by_feature = exact_quantiles(
        features_df, features, list(QUANTILES.values())
    )
    quantiles_df = create_local_dataframe(
        df.sparkSession,
        [
            (name, *quantiles_by_feature.get(name, [None] * len(QUANTILES)))
            for name in features
        ],
        ", ".join(["feature string", *(f"{name} double" for name in QUANTILES)]),
    )
    stats_df = (
        unpivot_features(features_df, features)
        .groupBy("feature")
        .agg(
            count("*").alias("value_count"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    stat_cols = ("mean_value", "std_value", "min_value", *QUANTILES, "max_value")
    return (
        quantiles_df.join(stats_df, "feature", "left")
        .fillna(0, ["value_count"])
        .select(
            "feature",
            "value_count",
            *(F.round(name, 9).alias(name) for name in stat_cols),
        )
    )


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute an equal-width histogram over the range of each feature, including empty bins."""
    values_df = unpivot_features(materialise(df.select(*bins)), list(bins))
    ranges_df = values_df.groupBy("feature").agg(
        F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
    )
    # One row per requested feature, so it is small enough to broadcast.
    bin_specs_df = ranges_df.join(
        create_local_dataframe(
            df.sparkSession, bins.items(), "feature string, bins int"
        ),
        "feature",
    )
    low = col("low")
    span = col("span")
    num_bins = col("bins")
    bin_index = col("bin_index")
    value_bin = least(floor((col("value") - low) * num_bins / span), num_bins - 1)
    bin_counts_df = (
        values_df.join(broadcast(bin_specs_df), "feature")
        .groupBy(
            "feature",
            when(span > 0, value_bin).otherwise(0).cast("int").alias("bin_index"),
        )
        .agg(count("*").alias("reviews"))
    )
    return (
        bin_specs_df.withColumn("bin_index", explode(sequence(lit(0), num_bins - 1)))
        .select(
            "feature",
            bin_index,
            (low + bin_index * span / num_bins).alias("lower_edge"),
            (low + (bin_index + 1) * span / num_bins).alias("upper_edge"),
        )
        .join(bin_counts_df, ["feature", "bin_index"], "left")
        .fillna(0, ["reviews"])
    )


def mart_histograms(mart_df: DataFrame) -> DataFrame:
    """Compute histograms of scores, trailing 7-day review counts and days since release."""
    days = col("days_since_release")
    days_in_range = when(days.between(*HISTOGRAM_DAYS), days)
    return histograms(
        mart_df.withColumn("days_since_release", days_in_range), HISTOGRAM_BINS
    )


def score_distribution(staged_df: DataFrame) -> DataFrame:
    """Count reviews per 1-10 score and compute the MAE of a mean-score baseline."""
    score = col("score_10")
    review_count = col("reviews")
    counts_df = (
        staged_df.where(score.isNotNull())
        .groupBy(score)
        .agg(count("*").alias("reviews"))
    )
    total, mean = col("total"), col("mean_score")
    summary_df = counts_df.agg(
        collect_list(struct(score, review_count)).alias("ten_scores"),
        F.sum(review_count).alias("total"),
        try_divide(F.sum(score * review_count), F.sum(review_count)).alias(
            "mean_score"
        ),
    )
    total_abs_error = aggregate(
        "ten_scores",
        lit(0.0),
        lambda acc, row: acc + row.reviews * F.abs(row.score_10 - mean),
    )
    return summary_df.select("*", inline("ten_scores")).select(
        score,
        review_count,
        (review_count / total).alias("share"),
        mean,
        (total_abs_error / total).alias("baseline_mae"),
    )


def standardised_features(mart_df: DataFrame) -> DataFrame:
    """Standardise the features of scored reviews to z-scores, rounded to 9 decimals.

    Nulls are imputed with the median for `days_active` and with 0 for all other features.
    """
    scored_df = mart_df.where(col("score_10").isNotNull())
    features_df = materialise(scored_df.select("review_id", *STANDARDISED_FEATURES))
    (median,) = exact_quantiles(features_df, ["days_active"], [0.5]).get(
        "days_active", [0.0]
    )
    imputed_df = features_df.withColumn("days_active", fill_null("days_active", median))
    z_scores = Scaler.fit(imputed_df, STANDARDISED_FEATURES).standardised()
    return imputed_df.select(
        "review_id", *(F.round(z, 9).alias(name) for name, z in z_scores.items())
    )
