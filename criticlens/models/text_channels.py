"""Low-dimensional text features for the detector: LSA on TF-IDF, or PCA on sentence embeddings.

A channel is fitted once and saved with its detector, so that new texts are projected into the
feature space that the forest was trained on.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from criticlens.errors import NotFittedError
from criticlens.kernels.arrays import to_list_array, to_matrix
from criticlens.models.term_matrix import TermMatrix, term_matrix
from criticlens.models.vectoriser import Vectoriser
from criticlens.settings import SEED

# Eigenvalues below this fraction of the largest one are treated as rounding noise.
_NOISE_FLOOR = 1e-12
# The SVD has converged when a pass raises the top eigenvalues' sum by less than this fraction.
_ENERGY_TOLERANCE = 2e-3
_MAX_PASSES = 20

Projection = Callable[[pa.Array], np.ndarray]

_log = logging.getLogger(__name__)


class TextChannel(Protocol):
    """Interface for the text representations used by the detector."""

    name: ClassVar[str]
    column: ClassVar[str]
    dimensions: int
    axes: np.ndarray | None

    def fit(self, df: DataFrame) -> "TextChannel":
        """Fit the projection on `df`."""

    def projection(self) -> Projection:
        """Return a function that executors use to project a batch of `column` values."""

    def project(self) -> Column:
        """Project each row into the fitted feature space."""


def _project_channel(channel: TextChannel) -> Column:
    projection = channel.projection()

    @arrow_udf("array<double>")
    def project_text(values: pa.Array) -> pa.Array:
        return to_list_array(projection(values))

    return project_text(channel.column)


def _top_axes(eigvals: np.ndarray, axes: np.ndarray, n_components: int) -> np.ndarray:
    """Return the top axes by eigenvalue, with deterministic signs, zero-padded beyond the rank."""
    components = np.zeros((n_components, axes.shape[1]))
    for position, index in enumerate(np.argsort(-eigvals)[:n_components]):
        if eigvals[index] > _NOISE_FLOOR * eigvals.max():
            axis = axes[index]
            components[position] = axis * np.sign(axis[np.abs(axis).round(9).argmax()])
    return components


@dataclass(frozen=True, eq=False)
class LatentSpace:
    """Latent semantic analysis: truncated SVD of the TF-IDF matrix of `text_cleaned`."""

    name: ClassVar[str] = "tfidf"
    column: ClassVar[str] = "text_cleaned"
    dimensions: int = 10
    vectoriser: Vectoriser = Vectoriser(max_terms=20_000, longest=1)
    axes: np.ndarray | None = None

    def fit(self, df: DataFrame) -> "LatentSpace":
        """Fit the vocabulary and singular vectors on all input texts."""
        vectoriser = self.vectoriser.fit(df)
        with term_matrix(df, vectoriser) as matrix:
            axes = _top_singular_vectors(matrix, self.dimensions)
        return replace(self, vectoriser=vectoriser, axes=axes)

    def project(self) -> Column:
        """Project `text_cleaned` onto the fitted singular vectors."""
        return _project_channel(self)

    def projection(self) -> Projection:
        """Return a function that projects a batch of texts."""
        if self.axes is None:
            raise NotFittedError("The text space has not been fitted.")
        encoder = self.vectoriser.encoder()
        axes = self.axes

        def project_batch(texts: pa.Array) -> np.ndarray:
            rows = encoder.encode(texts)
            return np.column_stack([rows.dot(axis) for axis in axes])

        return project_batch


def _top_singular_vectors(matrix: TermMatrix, n_components: int) -> np.ndarray:
    """Compute the top right singular vectors by block Krylov iteration (Musco and Musco, 2015).

    Each pass multiplies a whole block of vectors by the Gram matrix, so this takes only a few
    passes. Spark's SVD processes one vector at a time and takes about a hundred.
    """
    basis = gram_products = np.zeros((0, matrix.width))
    eigvals, eigvecs = np.zeros(0), np.zeros((0, 0))
    candidates = np.random.default_rng(SEED).standard_normal(
        (2 * n_components, matrix.width)
    )
    for _ in range(_MAX_PASSES):
        block = _orthonormalize_against(candidates, basis)
        if not len(block):
            break
        candidates = matrix.gram_times(block)
        basis = np.vstack([basis, block])
        gram_products = np.vstack([gram_products, candidates])
        previous_energy = eigvals[-n_components:].sum()
        eigvals, eigvecs = np.linalg.eigh(basis @ gram_products.T)
        if previous_energy >= (1 - _ENERGY_TOLERANCE) * eigvals[-n_components:].sum():
            break
    else:
        _log.warning("The text space was still changing after %d passes.", _MAX_PASSES)
    return _top_axes(
        eigvals[-n_components:], eigvecs[:, -n_components:].T @ basis, n_components
    )


def _orthonormalize_against(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise candidate rows against an orthonormal basis, dropping dependent directions."""
    for _ in range(2):
        noise_threshold = _NOISE_FLOOR * (candidates**2).sum()
        candidates = candidates - candidates @ basis.T @ basis
        eigvals, eigvecs = np.linalg.eigh(candidates @ candidates.T)
        above_noise = eigvals > noise_threshold
        candidates = (
            eigvecs[:, above_noise] / np.sqrt(eigvals[above_noise])
        ).T @ candidates
    return candidates


@dataclass(frozen=True, eq=False)
class PrincipalAxes:
    """Principal component analysis of precomputed sentence vectors in an `embedding` column."""

    name: ClassVar[str] = "vectors"
    column: ClassVar[str] = "embedding"
    dimensions: int = 10
    mean: np.ndarray | None = None
    axes: np.ndarray | None = None

    def fit(self, df: DataFrame) -> "PrincipalAxes":
        """Compute the mean and principal components of all embeddings in one scan.

        Each vector is prefixed with a 1, so the Gram matrix contains the count, the sums and the
        second moments.
        """

        def compute_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = np.c_[np.ones(len(batch)), to_matrix(batch["embedding"])]
                gram = np.einsum("ni,nj->ij", vectors, vectors).ravel()
                yield pa.record_batch({"cell": np.arange(len(gram)), "total": gram})

        partial_sums = df.select("embedding").mapInArrow(
            compute_gram, "cell bigint, total double"
        )
        gram = (
            partial_sums.groupBy("cell")
            .sum("total")
            .toArrow()
            .sort_by("cell")[1]
            .to_numpy()
        )
        if not len(gram):
            return replace(self, mean=np.zeros(1), axes=np.zeros((self.dimensions, 1)))
        moments = gram.reshape(math.isqrt(len(gram)), -1) / gram[0]
        mean = moments[0, 1:]
        second_moments = moments[1:, 1:]
        variances, axes = np.linalg.eigh(second_moments - np.outer(mean, mean))
        variances[variances < _NOISE_FLOOR * second_moments.trace()] = 0
        return replace(
            self, mean=mean, axes=_top_axes(variances, axes.T, self.dimensions)
        )

    def project(self) -> Column:
        """Project the centred `embedding` onto the principal components."""
        return _project_channel(self)

    def projection(self) -> Projection:
        """Return a function that projects a batch of embeddings."""
        if self.axes is None:
            raise NotFittedError("The principal axes have not been fitted.")
        mean, axes = self.mean, self.axes
        # Unlike a BLAS product, einsum rounds a row identically at any position in the batch.
        return lambda embeddings: np.einsum(
            "ij,kj->ik", to_matrix(embeddings) - mean, axes
        )
