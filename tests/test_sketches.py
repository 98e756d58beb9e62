"""Tests that sketch estimates stay within their stated error bounds."""

from collections import Counter

import numpy as np
import pytest

from criticlens.plans import profiles, texts
from criticlens.session import session_settings
from tests import brute_force
from tests.support import run_reference_sql


@pytest.mark.parametrize("tables", ["awkward_dir", "data_dir"])
def test_distinct_counts(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    staged = run_reference_sql("stage_reviews", input_dir).to_pandas()
    periods = staged.review_date.map(lambda day: str(day.year) if day else "undated")
    report = profiles.approx_reach_counts(spark, input_dir).collect()
    assert {row.period for row in report} == {*periods, "all"}
    for period, review_count, *estimates in report:
        period_reviews = staged if period == "all" else staged[periods == period]
        exact = (
            period_reviews[["critic_name", "title_id", "publisher_name"]]
            .nunique()
            .tolist()
        )
        assert review_count == len(period_reviews) and estimates == pytest.approx(
            exact, rel=0.03
        )


def test_frequent_ngrams_across_batches(spark, data_dir):
    cleaned = run_reference_sql("clean_review_text", data_dir)[
        "text_cleaned"
    ].to_pylist()
    exact = Counter(term for text in cleaned for term in brute_force.terms(text, 3))
    total = exact.total()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}
    ):
        report = texts.approx_frequent_ngrams(spark, data_dir).collect()
    assert {row.term for row in report} >= {
        t for t, n in exact.items() if n >= total / 5000
    }
    for term, word_count, estimate, total_terms in report:
        assert (word_count, total_terms) == (len(term.split()), total)
        assert (
            exact[term] >= total / 10_000
            and 0 <= exact[term] - estimate <= total / 20_000
        )
