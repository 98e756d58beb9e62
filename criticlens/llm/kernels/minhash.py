"""Shingle sets, MinHash signatures, and exact Jaccard comparison within a bounded block of sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from criticlens.llm.kernels.ragged import Ragged
from criticlens.llm.kernels.words import ngram_hashes, word_hashes

_COLUMNS_PER_BATCH = 2048


def shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct word shingle hashes of each text after ASCII lowercasing."""
    shingles = ngram_hashes(
        word_hashes(pc.ascii_lower(texts)), shingle_size, keep_short=True
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = np.diff(shingles.values, prepend=0) != 0
    is_first[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first)


def signatures(sets: Ragged, num_hashes: int) -> np.ndarray:
    """Compute a MinHash signature of `num_hashes` 16-bit values per set. Empty sets get zeros."""
    non_empty_rows = np.flatnonzero(sets.lengths)
    values = sets.values.astype(np.uint32)
    starts = sets.offsets[non_empty_rows]
    min_hashes = np.zeros((num_hashes, len(sets)), np.uint32)
    hashed = np.empty_like(values)
    for seed in range(num_hashes):
        np.multiply(
            values, np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1), out=hashed
        )
        min_hashes[seed, non_empty_rows] = np.minimum.reduceat(hashed, starts)
    return min_hashes.T.astype(np.uint16, order="C")


def similar_pairs(sets: Ragged, min_percent: int) -> np.ndarray:
    """Return a boolean matrix of set pairs whose Jaccard similarity is at least `min_percent`."""
    _, codes, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    rows = sets.rows[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
    batch_ids, columns = np.divmod(columns, _COLUMNS_PER_BATCH)
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        incidence = np.zeros((len(sets), _COLUMNS_PER_BATCH), np.float32)
        in_batch = batch_ids == batch_id
        incidence[rows[in_batch], columns[in_batch]] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return 100 * overlap >= min_percent * (
        np.add.outer(sets.lengths, sets.lengths) - overlap
    )


def component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1).clip(max=labels)
        )
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
