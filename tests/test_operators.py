"""Tests for general-purpose operators against NumPy and plain Python reference results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, desc, when

from criticlens.operators import corpus
from criticlens.operators.correlation import compute_correlations
from criticlens.operators.dictionary import with_dictionary_entries
from criticlens.operators.quantiles import exact_quantiles
from criticlens.operators.ranking import with_rank
from criticlens.plans import sentiment
from criticlens.session import session_settings
from criticlens.sources.tables import create_local_dataframe, read_table
from tests import brute_force


def test_ranks_are_consecutive_across_range_partitions(spark):
    df = spark.range(3000).withColumn("tied", when(col("id") % 3 > 0, col("id") % 50))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked = with_rank(df, desc("tied"), "id")
    assert len(ranked.inputFiles()) > 1
    sorted_rows = sorted(
        ranked.collect(), key=lambda r: (r.tied is None, -(r.tied or 0), r.id)
    )
    assert [row["rank"] for row in sorted_rows] == list(range(1, 3001))


def test_quantiles_are_exact_for_ties_outliers_and_clustered_values(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "tied": rng.choice([-2.0, 0.0, 0.0, 7.0, np.nan], 20_000),
            "heavy": rng.standard_cauchy(20_000) ** 5,
            "crowded": np.r_[1 + rng.random(19_999) * 1e-11, 1.001],
            "single": np.r_[3.0, np.full(19_999, np.nan)],
            "absent": np.nan,
        }
    )
    probabilities = [0.0, 0.05, 1 / 3, 0.5, 0.95, 1.0]
    actual = exact_quantiles(spark.createDataFrame(pdf), list(pdf), probabilities)
    assert set(actual) == set(pdf) - {"absent"}
    for name, quantiles in actual.items():
        np.testing.assert_allclose(
            quantiles, np.nanquantile(pdf[name], probabilities), rtol=1e-15
        )


def test_correlations_are_pairwise_and_null_for_constants(spark):
    rows = [
        (a, b, 0.1, None) for a, b in [(1.0, 2.0), (2.0, None), (4.0, 1.0), (9.0, 0.0)]
    ]
    df = create_local_dataframe(
        spark, rows, "a double, b double, flat double, void double"
    )
    actual = {
        r[1]: r[2:]
        for r in compute_correlations(df, [("a", n) for n in df.columns]).collect()
    }
    assert actual["b"] == pytest.approx((3, np.corrcoef([1, 4, 9], [2, 1, 0])[0, 1]))
    assert actual["a"] == pytest.approx((4, 1.0))
    assert (actual["flat"], actual["void"]) == ((4, None), (0, None))


@pytest.mark.parametrize("inline_entries", [1000, 1], ids=["inlined", "joined"])
def test_inlined_and_joined_lookups_return_same_entries(spark, inline_entries):
    rows = [(1, ["b", "x", "a", "b"]), (2, [])]
    texts = create_local_dataframe(spark, rows, "id int, words array<string>")
    dictionary = create_local_dataframe(
        spark, [("a", "1"), ("b", "2"), ("b", "2")], "k string, v string"
    )
    actual = with_dictionary_entries(
        texts, "id", col("words"), dictionary, inline_entries
    )
    assert dict(actual.select("id", "entries").collect()) == {
        1: ["2", None, "1", "2"],
        2: [],
    }


def test_stratified_split_is_exact_and_ignores_row_order(spark):
    df = spark.range(1003).withColumn("label", when(col("id") < 336, 1).otherwise(-1))
    split_df = corpus.stratified_split(df, "id")
    reordered_split_df = corpus.stratified_split(
        df.orderBy(desc("id")).repartition(5), "id"
    )
    assert sorted(split_df.collect()) == sorted(reordered_split_df.collect())
    holdout_df = split_df.where("split = 'holdout'")
    assert dict(holdout_df.groupBy("label").count().collect()) == {1: 67, -1: 133}
    assert holdout_df.where("label = -1").agg(avg("id")).first()[0] == pytest.approx(
        669, abs=50
    )


def test_merged_corpus_matches_brute_force(spark, data_dir):
    label_map = dict.fromkeys(["fresh", "positive", "pos", "1"], 1)
    label_map |= dict.fromkeys(["rotten", "negative", "neg", "0"], -1)
    candidates = [
        (row.review, "corpus", {"positive": 1, "negative": -1}.get(row.sentiment))
        for row in read_table(spark, data_dir, "raw_corpus").collect()
    ] + [
        (
            row.review_text,
            "mirror",
            label_map.get((row.review_state or "").strip().lower()),
        )
        for row in read_table(spark, data_dir, "mirror_reviews").collect()
        if row.is_top_critic in ("True", "true", "1")
    ]
    records_by_text = {}
    for text, source, label in candidates:
        if label and brute_force.clean(text):
            records_by_text.setdefault(brute_force.clean(text), []).append(
                (source, -label)
            )

    merged = sorted(sentiment.merged_sentiment_corpus(spark, data_dir).collect())
    actual = {
        row.text_cleaned: ((row.source, -row.label), row.copies) for row in merged
    }
    assert actual == {
        text: (min(group), len(group)) for text, group in records_by_text.items()
    }
    positions = [row.shuffle_position for row in merged]
    assert sorted(positions) == list(range(1, len(merged) + 1))
    assert abs(np.corrcoef(positions, range(len(merged)))[0, 1]) < 0.1
