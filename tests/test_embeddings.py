"""Tests for latent spaces, principal components and sentence encoders."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, transform

from criticlens.errors import JobError
from criticlens.kernels.arrays import to_matrix
from criticlens.models.encoders import SentenceEncoder
from criticlens.models.text_channels import LatentSpace, PrincipalAxes
from criticlens.plans import texts
from criticlens.sources.files import materialise
from criticlens.sources.tables import create_local_dataframe, read_table, read_tables
from tests import brute_force


def collect_matrix(df, column) -> np.ndarray:
    return to_matrix(df.select(column).toArrow()[0]).astype(float)


def test_latent_space_matches_exact_svd(spark, small_dir):
    df = materialise(texts.clean_review_text(spark, small_dir))
    space = LatentSpace().fit(df)
    inputs = brute_force.dense_matrix(
        [r.text_cleaned for r in df.collect()], space.vectoriser
    )
    projected = collect_matrix(df, space.project())
    np.testing.assert_allclose(space.axes @ space.axes.T, np.eye(10), atol=1e-9)
    np.testing.assert_allclose(projected, inputs @ space.axes.T, atol=1e-9)
    energies = (projected**2).sum(axis=0)
    assert (np.diff(energies) <= 0).all()
    assert (
        energies.sum()
        >= 0.995 * (np.linalg.svd(inputs, compute_uv=False)[:10] ** 2).sum()
    )


@pytest.mark.parametrize(
    "corpus, rank", [(["aa bb", "cc dd"] * 2 + ["ee"], 2), (["aa"], 0)]
)
def test_latent_components_beyond_corpus_rank_are_zero(spark, corpus, rank):
    df = create_local_dataframe(spark, zip(corpus), "text_cleaned string")
    projected = collect_matrix(df, LatentSpace().fit(df).project())
    assert projected.any(axis=0).tolist() == [True] * rank + [False] * (10 - rank)
    assert not projected[-1].any()


@pytest.mark.parametrize("count", [1, 3])
def test_principal_components_beyond_data_rank_are_zero(spark, count):
    df = create_local_dataframe(
        spark, zip(np.eye(32)[:count] + 0.1), "embedding array<double>"
    )
    components = collect_matrix(df, PrincipalAxes().fit(df).project())
    assert components.any(axis=0).sum() == count - 1


def test_rejects_invalid_sentence_model(spark, small_dir):
    pieces, matrices = read_tables(
        spark, small_dir, "encoder_pieces", "encoder_matrices"
    )
    nan_vector = transform("vector", lambda value: value * float("nan"))
    for expected_error, tables in {
        "UNK": (pieces.where("piece != '[UNK]'"), matrices),
        "lacks the matrix K": (pieces, matrices.where("matrix != 'K'")),
        "wrong shape": (pieces, matrices.withColumn("width", lit(32))),
        "not finite": (pieces.withColumn("vector", nan_vector), matrices),
    }.items():
        with pytest.raises(JobError, match=expected_error):
            SentenceEncoder.load(*tables)
