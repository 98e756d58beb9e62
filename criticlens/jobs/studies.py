"""Anomaly studies that extend the production detector, with exports for analysts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from criticlens.functions.text import count_sentence_terminators
from criticlens.jobs import training
from criticlens.jobs.parallel import run_concurrently
from criticlens.models.detector import BEHAVIOURAL_FEATURES, SCORE_COLUMNS, Detector
from criticlens.operators import forum
from criticlens.operators.corpus import labelled_posts
from criticlens.operators.lexicon import with_lexicon_features
from criticlens.operators.wording import with_word_statistics
from criticlens.reports import anomalies
from criticlens.reports.suspicion import score_critics
from criticlens.sources.csv_files import write_csv
from criticlens.sources.files import materialise, materialised
from criticlens.sources.tables import create_local_dataframe

# A film's first-run window, in days relative to its release date.
FIRST_RUN_DAYS = (-30, 365)
CAREER_FEATURES = (
    "is_reviewer_burst_any",
    "days_active",
    "unique_movies",
    "review_count",
)
EXTENDED_FEATURES = (
    *BEHAVIOURAL_FEATURES,
    "lexical_diversity",
    "avg_word_length",
    "suspicious_score",
    *CAREER_FEATURES,
    "sentence_marks",
)
FORUM_FEATURES = (
    "reviews_last_7d",
    "running_ratio",
    "is_burst",
    "days_since_release",
    "rating_residual",
    "author_posts",
    "rule_score",
    "author_rating_std",
    "author_days_active",
    "word_count",
    "lexical_diversity",
    "avg_word_length",
    "sentence_marks",
    "positive_share",
    "share_diff",
    "share_gap",
)


class Study(NamedTuple):
    """A fitted detector and its results, with key, context, feature and score columns."""

    detector: Detector
    key: str
    results: DataFrame


def _run_study(
    estimator: Detector, df: DataFrame, key_col: str, *context_cols: str
) -> Study:
    keep_cols = (*context_cols, *estimator.features)
    with materialised(df.select(key_col, *keep_cols)) as features_df:
        detector, results_df = estimator.fit(features_df, key_col, keep_cols)
    return Study(detector, key_col, results_df)


def first_run_scores(reviews: DataFrame) -> DataFrame:
    """Refit and score on first-run reviews, as retrospectives would be flagged on age alone."""
    first_run_df = reviews.where(col("days_since_release").between(*FIRST_RUN_DAYS))
    _, scores_df = Detector().fit(first_run_df, "review_id", ["days_since_release"])
    return scores_df


def run_extended_study(
    staged: DataFrame, raw_titles: DataFrame, text_vectors: DataFrame
) -> Study:
    """Run a study that adds word statistics and critic suspicion, skipping incomplete reviews."""

    def compute_suspicion_scores(history: DataFrame) -> DataFrame:
        return score_critics(history, raw_titles).select(
            "critic_name", "suspicious_score"
        )

    keep_cols = ("review_text", "suspicious_score", *CAREER_FEATURES)
    reviews_df = training.filter_nonempty_text(
        training.fit_model_features(
            staged, raw_titles, keep_cols, compute_suspicion_scores
        )
    )
    complete_df = reviews_df.dropna(subset=(*BEHAVIOURAL_FEATURES, "suspicious_score"))
    axes, embedded_df = training.fit_vector_channel(complete_df, text_vectors)
    features_df = with_word_statistics(
        embedded_df, "lexical_diversity", "avg_word_length"
    ).withColumn("sentence_marks", count_sentence_terminators(col("review_text")))
    context_cols = (
        "critic_name",
        "title",
        "review_date",
        "review_text",
        "text_cleaned",
        "embedding",
    )
    return _run_study(
        Detector(EXTENDED_FEATURES, axes), features_df, "review_id", *context_cols
    )


def run_forum_study(posts: DataFrame, raw_titles: DataFrame) -> Study:
    """Score forum posts on behavioural and text features, flagging by a fixed probability cutoff."""
    behaviour_df = labelled_posts(forum.with_behaviour_features(posts, raw_titles))
    features_df = with_lexicon_features(
        behaviour_df, col("text_cleaned"), lit(True)
    ).withColumn("share_gap", F.abs("share_diff"))
    study = _run_study(
        Detector(FORUM_FEATURES),
        features_df,
        "post_id",
        "author",
        "review",
        "text_cleaned",
    )
    flag = (col("fraud_probability") > anomalies.FRAUD_PROBABILITY_THRESHOLD).cast(
        "int"
    )
    return study._replace(results=study.results.withColumn("is_fake_review", flag))


def export_study(study: Study, output_dir: str) -> None:
    """Write `all_results` and `top_100` as CSV and `summary` as text to a new directory."""
    spark = study.results.sparkSession
    leading_cols = (study.key, *SCORE_COLUMNS)
    other_cols = [
        name
        for name in study.results.columns
        if name not in (*leading_cols, "embedding")
    ]
    results_df = study.results.select(*leading_cols, *other_cols)
    top_df = anomalies.top_anomalies(results_df, study.key).select(
        "rank", *results_df.columns
    )

    def write_summary() -> None:
        summary_df = create_local_dataframe(
            spark, [(_format_summary(study),)], "value string"
        )
        summary_df.write.text(f"{output_dir}/summary")

    run_concurrently(
        spark,
        lambda: write_csv(results_df, f"{output_dir}/all_results"),
        lambda: write_csv(top_df, f"{output_dir}/top_100"),
        write_summary,
    )


def _format_summary(study: Study) -> str:
    detector = study.detector
    total_count = study.detector.scaler.rows
    flagged_count = study.results.where(col("is_fake_review") == 1).count()
    top_features_df = anomalies.top_correlated_features(
        detector.inputs(study.results, "anomaly_score"), 10
    )
    lines = [
        f"Reviews: {total_count}",
        f"Flagged: {flagged_count} ({flagged_count / max(total_count, 1):.2%})",
        f"Contamination: {detector.contamination:.0%}",
        f"Behavioural features: {len(detector.features)}",
        f"Text features: {detector.text_channel.dimensions} ({detector.text_channel.name})",
        f"All features: {len(detector.input_names)}",
        "",
        "Features most correlated with the anomaly score:",
        *(
            f"{rank:>3}. {name}: {value:.3f}"
            for rank, name, value, _ in top_features_df.collect()
        ),
    ]
    return "\n".join(lines)
