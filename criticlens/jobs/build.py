"""Build the staging table and marts from the raw tables, and run the data tests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from criticlens.jobs.ingest import union_incremental_reviews
from criticlens.jobs.parallel import run_concurrently
from criticlens.operators import baselines, bursts, corpus, marts, quality, staging
from criticlens.settings import DEFAULTS, Settings
from criticlens.sources.warehouse import Warehouse

RULES = (
    *quality.key_rules("stage_reviews", "review_id"),
    quality.not_null("stage_reviews", "review_text"),
    quality.not_null("stage_reviews", "split"),
    quality.accepted_values("stage_reviews", "split", "train", "holdout"),
    quality.accepted_values("stage_reviews", "review_type_encoded", 0, 1),
    quality.in_range("stage_reviews", "score_10", ">= 1", "<= 10"),
    *quality.key_rules("stage_titles", "title_id"),
    quality.not_null("stage_sentiment_corpus", "label"),
    quality.accepted_values("stage_sentiment_corpus", "label", -1, 1),
    quality.in_range("burst_activity", "reviewer_burst_ratio_7d", "> 0", "<= 1"),
    *quality.key_rules("review_feature_mart", "review_id"),
    quality.not_null("review_feature_mart", "critic_std_score_10"),
    *quality.key_rules("critic_dimension", "critic_name"),
)
# Training skips unlabelled corpus rows, so these failures are reported but do not block the build.
NON_BLOCKING_MODELS = ("stage_sentiment_corpus",)


def write_staged_reviews(
    warehouse: Warehouse, raw_reviews: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the staged reviews once so that downstream steps can reuse them."""
    return warehouse.table("stage_reviews").replace(
        staging.stage_reviews(raw_reviews, settings)
    )


def write_feature_mart(
    warehouse: Warehouse,
    staged_df: DataFrame,
    raw_titles: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the feature mart and return the stored table."""
    feature_mart = marts.build_feature_mart(staged_df, raw_titles, settings)
    return warehouse.table("review_feature_mart").replace(feature_mart)


def write_critic_dimension(
    warehouse: Warehouse, staged_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the critic dimension and return the stored table."""
    return warehouse.table("critic_dimension").replace(
        marts.critic_dimension(staged_df, settings)
    )


def write_marts(
    warehouse: Warehouse,
    staged_df: DataFrame,
    raw_titles: DataFrame,
    settings: Settings = DEFAULTS,
) -> list[DataFrame]:
    """Overwrite the feature mart and critic dimension and return both stored tables."""
    return run_concurrently(
        warehouse.spark,
        lambda: write_feature_mart(warehouse, staged_df, raw_titles, settings),
        lambda: write_critic_dimension(warehouse, staged_df, settings),
    )


def build_warehouse(
    warehouse: Warehouse,
    raw_reviews: DataFrame,
    raw_titles: DataFrame,
    raw_corpus: DataFrame | None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build all data models, register each as a temp view, and return the data test report.

    The build includes any increments and deliveries already in the warehouse. The report is
    written to `data_tests`. Rows that fail a test are written to
    `violations/<model>.<column>.<test>`, which is truncated once the test passes again.
    """
    staged_df = write_staged_reviews(
        warehouse, union_incremental_reviews(warehouse, raw_reviews), settings
    )
    feature_mart, critic_dimension = write_marts(
        warehouse, staged_df, raw_titles, settings
    )
    models = {
        "stage_reviews": staged_df,
        "stage_titles": staging.stage_titles(raw_titles),
        "stage_sentiment_corpus": corpus.sentiment_corpus(staged_df, raw_corpus).drop(
            "review_id"
        ),
        "enrich_reviews": marts.enriched_reviews(staged_df, raw_titles),
        "burst_activity": bursts.review_burst_metrics(staged_df, settings),
        "critic_stats": baselines.critic_stats(staged_df),
        "publisher_stats": baselines.publisher_stats(staged_df),
        "review_feature_mart": feature_mart,
        "critic_dimension": critic_dimension,
    }
    for name, df in models.items():
        df.createOrReplaceTempView(name)

    report = warehouse.table("data_tests").replace(quality.rule_report(models, RULES))
    failed_tests = {row[:3] for row in report.collect() if not row.passed}
    for rule in RULES:
        test_key = (rule.model, rule.column, rule.name)
        violations_table = warehouse.table(f"violations/{'.'.join(test_key)}")
        if test_key in failed_tests:
            violations_table.replace(rule.violations(models[rule.model]))
        elif violations_table.exists():
            violations_table.replace(models[rule.model].limit(0))
    return report


def require_valid_marts(warehouse: Warehouse) -> None:
    """Raise an error unless the last build passed all data tests that training relies on."""
    report = warehouse.read("data_tests")
    quality.require_passed(report.where(~col("model_name").isin(*NON_BLOCKING_MODELS)))
