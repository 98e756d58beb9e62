"""Tests for production model training and the derived reports, using the test tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from criticlens.jobs import training
from criticlens.models.scaling import BIAS_WEIGHTS
from criticlens.models.store import load_model
from criticlens.plans import scores as score_queries
from criticlens.plans import texts as text_queries
from criticlens.reports import profiles, words
from tests import brute_force
from tests.support import assert_same_rows, run_reference_sql, make_dataframe


def test_holdout_rows_do_not_leak_into_score_model(trained):
    staged = trained.read("stage_reviews")
    masked_text = when(col("split") == "holdout", "spoilt text").otherwise(
        col("review_text")
    )
    model, _ = training.fit_score(staged.withColumn("review_text", masked_text))
    saved_model = load_model(trained, training.SCORE)
    np.testing.assert_allclose(model.coefficients, saved_model.coefficients, atol=1e-8)


def test_bias_score_is_scaled_weighted_sum_of_components(trained):
    mart = trained.read("review_feature_mart")
    model = load_model(trained, training.SCORE)
    pdf = training.fit_bias(training.select_scored_reviews(mart), model)[1].toPandas()
    components = pdf[
        ["z_score_critic", "sentiment_diff", "consensus_diff", "publisher_z_score"]
    ]
    raw_bias = brute_force.standardise(components.to_numpy()) @ [0.4, 0.2, 0.3, 0.1]
    np.testing.assert_allclose(
        pdf.bias_score, 1 + 9 * (raw_bias - raw_bias.min()) / np.ptp(raw_bias)
    )


def assert_summary_matches(summary, features: pd.DataFrame) -> None:
    rows = summary.collect()
    assert sorted(row.feature for row in rows) == sorted(features)
    for feature, *actual in rows:
        values = features[feature].dropna()
        quantiles = values.quantile([0, *profiles.QUANTILES.values(), 1])
        expected = [len(values), values.mean(), values.std(), *quantiles]
        assert actual == pytest.approx(expected, abs=1e-7)


def test_text_lengths_cover_every_staged_review(spark, data_dir):
    staged, cleaned, tokens = (
        run_reference_sql(name, data_dir).to_pandas().set_index("review_id")
        for name in ("stage_reviews", "clean_review_text", "review_tokens")
    )
    lengths = {
        "raw_length": staged.review_text.str.len(),
        "cleaned_length": cleaned.text_cleaned.str.len(),
        "token_count": tokens.token_count,
    }
    assert len(tokens) < len(staged)
    summary = text_queries.text_length_summary(spark, data_dir)
    assert_summary_matches(summary, pd.DataFrame(lengths).fillna(0))


def test_bias_reports_match_pandas(spark, small_dir):
    pdf = score_queries.review_bias_scores(spark, small_dir).toPandas()
    features = pdf[[*BIAS_WEIGHTS, "bias_score"]]
    assert_summary_matches(score_queries.bias_summary(spark, small_dir), features)
    pairs = score_queries.bias_correlations(spark, small_dir).toPandas()
    pairs = pairs.set_index(["feature_a", "feature_b"], verify_integrity=True)
    assert pairs.correlation.to_dict() == pytest.approx(
        features.corr().stack().to_dict()
    )
    non_null = features.notna().astype(int)
    assert pairs.pair_count.to_dict() == (non_null.T @ non_null).stack().to_dict()


def test_score_model_reads_cleaned_text_without_copying(spark, warehouse):
    exprs = (
        "id AS review_id",
        "'train' AS split",
        "7 AS score_10",
        "'fine' AS text_cleaned",
    )
    cleaned = warehouse.table("cleaned").replace(
        spark.range(0, 20, 1, 2).selectExpr(*exprs)
    )
    _, documents = training.fit_score(cleaned)
    assert set(documents.inputFiles()) == set(cleaned.inputFiles())
    assert documents.count() == 20


def test_sentiment_model_reads_cleaned_text_without_copying(spark, warehouse):
    # The reviews and the audience text are synthetic.
    labels = ("'train' AS split", "int(id % 2) AS review_type_encoded")
    reviews = spark.range(0, 20, 1, 2).selectExpr("hex(id) AS review_id", *labels)
    cleaned = warehouse.table("cleaned").replace(
        reviews.withColumn("text_cleaned", lit("fine"))
    )
    corpus = make_dataframe(
        spark, "raw_corpus", [{"review": "So <b>DULL</b>!", "sentiment": "negative"}]
    )
    model, documents = training.fit_sentiment(cleaned, corpus)
    assert set(cleaned.inputFiles()) < set(documents.inputFiles())
    assert_same_rows(documents, training.sentiment_documents(cleaned, corpus))
    assert model.vectoriser.documents == 21
