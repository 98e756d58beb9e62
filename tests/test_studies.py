"""Tests for experiments and anomaly studies: holdout performance and export round trips."""

import numpy as np
import pandas as pd
import pytest

from criticlens.jobs import experiments, studies
from criticlens.plans import forum, scores, sentiment
from criticlens.sources.tables import read_table


def holdout_accuracy(predictions) -> float:
    holdout = predictions.where("split = 'holdout'").toPandas()
    return (holdout.label == holdout.predicted_sentiment).mean()


def read_export(export_dir) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(part, keep_default_na=False) for part in export_dir.glob("*.csv")
    )


def test_merged_corpus_classifier_meets_accuracy_threshold(spark, data_dir):
    assert holdout_accuracy(sentiment.merged_corpus_sentiment(spark, data_dir)) >= 0.72


def test_polish_score_model_outperforms_mean_baseline(spark, data_dir):
    pdf = forum.polish_score_model(spark, data_dir).toPandas()
    holdout = pdf[pdf.split == "holdout"]
    train_mean = pdf.target_score[pdf.split == "train"].mean()
    mae = (holdout.target_score - holdout.predicted_score).abs().mean()
    assert mae <= 0.7 * (holdout.target_score - train_mean).abs().mean()


def test_positive_ngrams_rank_above_negative_ngrams(spark, data_dir):
    ngrams = scores.score_ngram_weights(spark, data_dir).toPandas().set_index("term")
    assert ngrams.sort_values("rank").coefficient.is_monotonic_decreasing
    assert ngrams.doc_count.min() == 10 and ngrams.index.str.count(" ").max() == 2
    assert ngrams.coefficient["excellent"] > 0 > ngrams.coefficient["awful"]


def test_keeping_digits_causes_target_leakage(spark):
    # The only signal in these synthetic reviews is the score repeated in the text.
    staged = spark.range(400).selectExpr(
        "int(id % 10 + 1) AS score_10",
        "if(id < 300, 'train', 'holdout') AS split",
        "concat('Some film, ', (id % 10 + 1) * 10, '%') AS review_text",
    )
    results = {
        row.variant: row for row in experiments.run_digit_ablation(staged).collect()
    }
    assert results["digits_removed"][1:] == pytest.approx(
        (300, 100, 100, 2.5, 0, 2.5), abs=1e-6
    )
    assert results["digits_kept"].mae_affected < 0.2
