"""Tests for text statistics, robust covariance and quality filtering on synthetic texts."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from criticlens.llm import queries
from criticlens.llm.covariance import RobustCovariance
from criticlens.llm.quality import QualityFilter
from criticlens.sources.tables import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import final_plan


def test_per_group_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    outliers = rng.normal([12, 0], size=(1000, 2))
    groups = {
        "large": np.r_[rng.multivariate_normal([5, 5], covariance, 2000), outliers],
        "small": np.r_[rng.normal(size=(6, 2)), rng.normal(0, 200, size=(4, 2))],
        "copies": np.ones((5, 2)),
    }
    rows = [(name, point) for name, points in groups.items() for point in points]
    points_df = create_local_dataframe(spark, rows, "group string, point array<double>")
    model = RobustCovariance(2, ridge=1e-6)
    estimates_df = model.fit(points_df)
    estimates = dict(estimates_df.collect())

    whitening = np.array(
        [[*estimates["large"].whitening[0], 0], estimates["large"].whitening[1]]
    )
    np.testing.assert_allclose(estimates["large"].centre, [5, 5], atol=0.1)
    np.testing.assert_allclose(
        whitening @ covariance @ whitening.T, np.eye(2), atol=0.15
    )
    subsets = combinations(groups["small"], 6)
    min_determinant_subset = min(
        subsets, key=lambda x: np.linalg.det(np.cov(x, rowvar=False))
    )
    np.testing.assert_allclose(
        estimates["small"].centre, np.mean(min_determinant_subset, axis=0)
    )
    assert estimates["copies"].centre == [1, 1]

    large_group_df = points_df.join(estimates_df, "group").where("group = 'large'")
    point, squared_distance = large_group_df.select(
        "point", model.squared_distance()
    ).first()
    offset = np.subtract(point, estimates["large"].centre)
    assert squared_distance == pytest.approx(((whitening @ offset) ** 2).sum())


def test_assesses_quality_per_source_and_handles_edge_cases(spark):
    uppercase_text = generate_prose(99, 90).upper()
    docs_df = (
        documents(
            spark,
            [
                *EDGE_CASE_TEXTS,
                *(generate_prose(n, 90) for n in range(60)),
                (100, uppercase_text),
            ],
        )
        .union(
            documents(
                spark,
                [(200 + n, generate_prose(n, 90).upper()) for n in range(60)],
                source=None,
            )
        )
        .union(
            documents(
                spark,
                [(300, generate_prose(1, 90)), (None, generate_prose(2, 90))] * 2,
                lang=None,
            )
        )
    )
    assessed_df = QualityFilter().assess(with_conflicting_columns(docs_df))
    rows_by_id = {row.doc_id: row for row in assessed_df.collect()}
    assert assessed_df.count() == docs_df.count() and "Python" not in final_plan(
        assessed_df
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert rows_by_id[doc_id][3:8] == brute_force.compute_text_statistics(text)
        assert rows_by_id[doc_id].base_failed and rows_by_id[doc_id].distance is None
    assert {key for key, row in rows_by_id.items() if not row.kept} == {
        *range(len(EDGE_CASE_TEXTS)),
        100,
    }


def test_rejects_repetitive_text_that_passes_base_rule(spark):
    # Synthetic cases: consecutively repeated words, and a text where most lines are the same short line.
    repetitive_texts = [
        " ".join(word for word in generate_prose(70, 18).split() for _ in range(5)),
        " ".join(word for word in generate_prose(71, 900).split() for _ in range(3)),
        "".join(f"{generate_prose(72 + n, 45)}\n" + "karito\n" * 4 for n in range(4)),
    ]
    footer = f"\n{generate_prose(80, 9)}"
    valid_texts = [
        *(generate_prose(n, 90) for n in range(60)),
        generate_prose(81, 20_000),
        generate_prose(82, 72) + footer * 2,
    ]
    actual = sorted(
        QualityFilter()
        .assess(documents(spark, repetitive_texts + valid_texts))
        .collect()
    )
    assert not any(row.base_failed for row in actual)
    assert [row.kept for row in actual] == [False] * len(repetitive_texts) + [
        True
    ] * len(valid_texts)


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_input_without_eligible_documents(spark, texts):
    actual = QualityFilter().assess(documents(spark, texts)).collect()
    assert [row.kept for row in actual] == [False] * len(texts)


def test_document_quality_matches_reference_statistics_and_labels(spark, data_dir):
    result_pdf = (
        queries.document_quality(spark, data_dir).toPandas().set_index("doc_id")
    )
    texts = pd.read_parquet(f"{data_dir}/documents.parquet").set_index("doc_id").text
    assert {doc_id: row[:5] for doc_id, *row in result_pdf.itertuples()} == {
        doc_id: list(brute_force.compute_text_statistics(text))
        for doc_id, text in texts.items()
    }
    labels_pdf = pd.read_parquet(f"{data_dir}/labels.parquet").set_index("doc_id")
    retention_rates = (
        result_pdf[~result_pdf.base_failed]
        .join(labels_pdf)
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.99
