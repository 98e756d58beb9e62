"""Tests for staging and burst detection on handwritten reviews."""

from datetime import date

from criticlens.operators import bursts, marts, staging
from criticlens.settings import Settings
from tests.support import make_dataframe, review


def stage_rows(spark, rows):
    return staging.stage_reviews(make_dataframe(spark, "raw_reviews", rows))


def make_daily_reviews(counts_by_day: dict[int, int]) -> list[dict]:
    return [
        review(review_date=f"2020-03-{day:02d}", title_id=f"m/{index}")
        for day, count in counts_by_day.items()
        for index in range(count)
    ]


def test_stages_only_top_critic_reviews_with_name_and_text(spark):
    rows = [
        review(top_critic=False),
        review(critic_name=" "),
        review(critic_name=None),
        review(review_content=""),
        review(review_content="\t", review_score="unrated", review_date="1800-01-01"),
    ]
    (staged,) = stage_rows(spark, rows).collect()
    assert (staged.review_text, staged.score_10, staged.review_date) == (
        "\t",
        None,
        None,
    )


def test_deduplication_keeps_all_fields_of_preferred_record(spark):
    duplicates = [
        review(review_score=None, publisher_name="A"),
        review(review_score="0%", publisher_name=None),
        review(review_score="0%", publisher_name="C"),
        review(review_score="0%", publisher_name="B", review_type=None),
        review(review_score="0%", publisher_name="B", review_type="Rotten"),
    ]
    (staged,) = stage_rows(spark, duplicates).collect()
    assert (staged.score_100, staged.publisher_name, staged.review_type_encoded) == (
        0,
        "B",
        0,
    )


def test_7d_window_spans_eight_dates_and_excludes_backfills(spark):
    days = bursts.daily_burst_metrics(
        stage_rows(spark, make_daily_reviews({1: 8, 4: 9, 8: 3, 9: 1}))
    )
    actual = {
        row.review_date.day: (row.reviewer_reviews_last_7d, row.is_reviewer_burst_7d)
        for row in days.collect()
    }
    assert actual == {1: (8, False), 4: (None, None), 8: (11, True), 9: (4, False)}


def test_thresholds_are_configurable(spark):
    settings = Settings(
        backfill_threshold=2, burst_threshold=2, burst_ratio_threshold=0.7
    )
    days = bursts.daily_burst_metrics(
        stage_rows(spark, make_daily_reviews({1: 2, 2: 3, 3: 1})), settings
    ).collect()
    assert [day.review_date for day in days if day.is_backfill_batch] == [
        date(2020, 3, 2)
    ]
    assert [day.review_date for day in days if day.is_reviewer_burst_any] == [
        date(2020, 3, 3)
    ]


def test_backfill_alone_is_not_a_burst(spark):
    (critic,) = marts.critic_dimension(
        stage_rows(spark, make_daily_reviews({1: 40}) * 2)
    ).collect()
    assert (critic.review_count, critic.max_reviews_in_7d, critic.burst_share) == (
        40,
        0,
        0,
    )
