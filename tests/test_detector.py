"""Tests for the isolation forest and detector on synthetic features with injected outliers."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_distinct, lit, when

from criticlens.errors import MissingInputError, NotFittedError
from criticlens.kernels.trees import Tree, expected_path_length, grow_tree, path_lengths
from criticlens.models.detector import Detector
from criticlens.models.forest import IsolationForest
from criticlens.models.store import load_model, save_model
from tests import brute_force
from tests.support import assert_same_rows

FEATURES = ("a", "b", "c", "d", "flat")


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.standard_normal((1000, 4)), columns=FEATURES[:4])
    pdf.iloc[:3] += 8
    words = rng.choice(["aa", "bb", "cc", "dd"], (len(pdf), 5))
    pdf["text_cleaned"] = [" ".join(tokens) for tokens in words]
    df = spark.createDataFrame(pdf.assign(flat=0.1, id=pdf.index))
    return df.withColumn("d", when(col("id") % 10 != 9, col("d")))


@pytest.fixture(scope="module")
def fitted(rows):
    return Detector(FEATURES).fit(rows, "id")


def test_path_length_is_depth_plus_leaf_size_adjustment():
    rng = np.random.default_rng(1)
    sample = np.vstack([rng.random((40, 3)), np.zeros((24, 3))])
    tree = grow_tree(sample, 6, rng)

    def traverse(point, node=1, depth=0, node_samples=sample):
        if depth == 6 or np.isinf(tree.cuts[node]):
            assert depth == 6 or len(np.unique(node_samples, axis=0)) == 1
            return depth + expected_path_length(len(node_samples))
        right_mask = node_samples[:, tree.features[node]] > tree.cuts[node]
        is_right = point[tree.features[node]] > tree.cuts[node]
        assert right_mask.any() and not right_mask.all()
        return traverse(
            point, 2 * node + is_right, depth + 1, node_samples[right_mask == is_right]
        )

    points = np.vstack([sample, rng.standard_normal((50, 3))])
    np.testing.assert_allclose(
        path_lengths(tree, points), [traverse(point) for point in points]
    )


@pytest.mark.parametrize("height, count", [(1, 1), (8, 65), (9, 11_000)])
def test_stacked_path_lengths_exactly_match_per_tree_sum(height, count):
    rng = np.random.default_rng(2)
    trees = [grow_tree(rng.random((size, 3)), height, rng) for size in (1, 2, 300, 600)]
    edge_cases = [np.nan, np.inf, -np.inf, *trees[-1].cuts[:16]]
    points = rng.choice(np.r_[edge_cases, rng.random(100)], (count, 3))

    def traverse(tree):
        nodes = np.ones(count, int)
        for _ in range(height):
            nodes = 2 * nodes + (
                points[np.arange(count), tree.features[nodes]] > tree.cuts[nodes]
            )
        return tree.path_lengths[nodes - 2**height]

    stacked = Tree(*map(np.array, zip(*trees * 2)))
    np.testing.assert_array_equal(
        path_lengths(stacked, points), sum(map(traverse, trees * 2))
    )


@pytest.mark.parametrize("count", [900, 200_000])
def test_each_tree_gets_full_sample_with_bounded_oversampling(spark, count):
    df = IsolationForest()._candidates(spark.range(count), "id", array("id"), count)
    stats = (
        df.groupBy("tree").agg(count_distinct("point"), avg(col("point")[0])).collect()
    )
    assert sorted(row[0] for row in stats) == list(range(200))
    assert all(
        256 <= size <= 1000 and 0.4 < mean / count < 0.6 for _, size, mean in stats
    )


def test_injected_outliers_rank_first_and_five_percent_are_flagged(fitted):
    scores = fitted[1].toPandas().sort_values("anomaly_score")
    assert set(scores.id[:3]) == {0, 1, 2}
    assert scores.is_fake_review.tolist() == [1] * 50 + [0] * 950
    assert np.quantile(scores.anomaly_score, 0.05) == pytest.approx(0, abs=1e-12)
    scaled = (scores.anomaly_score - scores.anomaly_score.min()) / np.ptp(
        scores.anomaly_score
    )
    np.testing.assert_allclose(scores.fraud_probability, 100 * (1 - scaled), atol=1e-9)


def test_features_are_imputed_and_standardised(rows, fitted):
    actual = fitted[0].inputs(rows).toPandas()
    assert len(actual.columns) == 15
    expected = brute_force.standardise(rows.select(*FEATURES).toPandas().to_numpy())
    np.testing.assert_allclose(actual[list(FEATURES)], expected, atol=1e-9)


def test_scores_ignore_row_order_and_partitioning(rows, fitted):
    _, refit_scores = Detector(FEATURES).fit(
        rows.orderBy("a").repartition(3, "b"), "id"
    )
    assert_same_rows(refit_scores, fitted[1])


def test_loaded_detector_reproduces_scores_and_clips_extremes(warehouse, rows, fitted):
    detector, scores = fitted
    save_model(warehouse, "detector", detector)
    loaded = load_model(warehouse, "detector")
    assert sorted(loaded.score(rows).select(scores.columns).collect()) == sorted(
        scores.collect()
    )
    extreme_df = rows.withColumns({name: lit(1e6) for name in FEATURES})
    assert loaded.score(extreme_df).agg(F.max("fraud_probability")).first()[0] == 100


@pytest.mark.parametrize("count", [0, 1, 2])
def test_flags_no_anomalies_with_too_few_rows(rows, count):
    _, scores = Detector(FEATURES).fit(rows.where(col("id") < count), "id")
    assert [tuple(row[1:]) for row in scores.collect()] == [(0.0, 0, 100.0)] * count


def test_raises_on_missing_features_or_unfitted_detector(rows, fitted):
    with pytest.raises(MissingInputError, match="bias_score"):
        Detector().fit(rows, "id")
    with pytest.raises(MissingInputError, match="flat"):
        fitted[0].score(rows.drop("flat"))
    with pytest.raises(NotFittedError):
        Detector(FEATURES).score(rows)
