"""Sparse document-term matrices for a batch of documents."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from criticlens.kernels.terms import TermIndex

# Maximum number of dense rows and of entry pairs held in memory at a time.
_DENSE_ROWS, _PAIRS = 2048, 200_000
# Dense multiplication is faster for rows above this density.
_SPARSE_DENSITY_THRESHOLD = 1 / 14


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix: per-row entry counts and entries in row-major order."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row. Each sum is independent of the other rows."""
        is_nonempty = self.lengths > 0
        sums = np.zeros(len(self.lengths))
        sums[is_nonempty] = np.add.reduceat(
            entries, (np.cumsum(self.lengths) - self.lengths)[is_nonempty]
        )
        return sums

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one element per column."""
        products = vector.take(self.columns, mode="wrap")
        products *= self.values
        return self.row_sums(products)

    def transposed_dot(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one element per row."""
        products = vector.repeat(self.lengths)
        products *= self.values
        return np.bincount(self.columns, products, self.width)

    def squared(self) -> "SparseRows":
        """Return the element-wise square of the matrix."""
        return self._replace(values=self.values**2)

    def scaled(self, factors: np.ndarray) -> "SparseRows":
        """Return the matrix with each row multiplied by its factor."""
        return self._replace(values=self.values * factors.repeat(self.lengths))

    def leading(self, width: int) -> "SparseRows":
        """Return the first `width` columns."""
        mask = self.columns < width
        lengths = self.row_sums(mask.astype(float)).astype(np.intp)
        return SparseRows(lengths, self.columns[mask], self.values[mask], width)

    def upper_products(self) -> np.ndarray:
        """Return the upper triangle of the Gram matrix `X.T @ X` in row-major order.

        For sparse rows, only pairs of stored entries are multiplied, not all pairs of columns.
        """
        starts = np.cumsum(self.lengths) - self.lengths
        is_dense = self.lengths > _SPARSE_DENSITY_THRESHOLD * self.width
        flat_gram = np.zeros(self.width**2)
        for length in np.unique(self.lengths[~is_dense & (self.lengths > 0)]):
            bucket_starts, (left, right) = starts[
                self.lengths == length
            ], np.triu_indices(length)
            for batch_starts in np.array_split(
                bucket_starts, 1 + len(bucket_starts) * len(left) // _PAIRS
            ):
                entry_indices = np.arange(length)[:, None] + batch_starts
                columns = self.columns[entry_indices]
                values = self.values[entry_indices]
                pair_indices = (columns * self.width)[left] + columns[right]
                np.add.at(
                    flat_gram,
                    pair_indices.ravel(),
                    (values[left] * values[right]).ravel(),
                )
        gram = flat_gram.reshape(self.width, self.width)
        dense_rows = np.flatnonzero(is_dense)
        for offset in range(0, len(dense_rows), _DENSE_ROWS):
            dense = self._dense(dense_rows[offset : offset + _DENSE_ROWS])
            gram += dense.T @ dense
        return gram[np.triu_indices(self.width)]

    def _dense(self, rows: np.ndarray) -> np.ndarray:
        entry_mask = np.isin(np.arange(len(self.lengths)), rows).repeat(self.lengths)
        dense = np.zeros((len(rows), self.width))
        output_rows = np.arange(len(rows)).repeat(self.lengths[rows])
        dense[output_rows, self.columns[entry_mask]] = self.values[entry_mask]
        return dense

    def with_unit_rows(self) -> "SparseRows":
        """Return the matrix with each non-empty row scaled to unit L2 norm."""
        norms = np.sqrt(self.row_sums(self.values**2))
        return self._replace(values=self.values / norms.repeat(self.lengths))


class TermEncoder(NamedTuple):
    """Encodes texts as term counts or, if `idf` is set, as L2-normalised TF-IDF vectors."""

    vocabulary: TermIndex
    width: int
    idf: np.ndarray | None
    sublinear: bool

    def counts(self, texts: pa.Array) -> SparseRows:
        """Count the occurrences of each vocabulary term in each text."""
        # Pack (row, column) keys into the narrowest integer type that fits, as it sorts fastest.
        shift = self.width.bit_length()
        dtype = np.int32 if len(texts) << shift < 2**31 else np.int64
        matches = self.vocabulary.find(texts)
        keys = np.concatenate(
            [rows.astype(dtype) << shift | columns for rows, columns in matches]
        )
        keys, counts = np.unique(keys, return_counts=True)
        lengths = np.diff(
            keys.searchsorted(np.arange(len(texts) + 1, dtype=dtype) << shift)
        )
        columns = (keys & ((1 << shift) - 1)).astype(np.intp)
        return SparseRows(lengths, columns, counts.astype(float), self.width)

    def weigh(self, counts: SparseRows) -> SparseRows:
        """Convert counts to L2-normalised TF-IDF, or return them unchanged if `idf` is unset."""
        if self.idf is None:
            return counts
        tf = 1 + np.log(counts.values) if self.sublinear else counts.values
        return counts._replace(values=tf * self.idf[counts.columns]).with_unit_rows()

    def encode(self, texts: pa.Array) -> SparseRows:
        """Encode texts as the model's feature matrix."""
        return self.weigh(self.counts(texts))
