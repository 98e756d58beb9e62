"""Batched Smith-Waterman local alignment of word sequences."""

import numpy as np

from criticlens.llm.kernels.ragged import Ragged

MATCH, MISMATCH, GAP = 2, -1, -1


def align(items: Ragged, passages: Ragged) -> np.ndarray:
    """Return each pair's best alignment score and its start and end word offsets in the passage."""
    results = np.zeros((3, len(items)), np.int32)
    # Bucket pairs by length to reduce padding overhead.
    buckets = np.log2(items.lengths + 1).astype(int)
    for bucket in np.unique(buckets):
        rows = np.flatnonzero(buckets == bucket)
        results[:, rows] = _align(
            _pad_sequences(items.take(rows), 0), _pad_sequences(passages.take(rows), -1)
        )
    return results


def _pad_sequences(sequences: Ragged, pad_value: int) -> np.ndarray:
    matrix = np.full((len(sequences), sequences.lengths.max()), pad_value, np.int64)
    matrix[sequences.rows, sequences.positions] = sequences.values
    return matrix


def _align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Fill all scoring matrices row by row. Each cell encodes `score * scale + start offset`."""
    n_pairs = len(passages)
    scale = passages.shape[1] + 1
    starts = np.arange(scale)
    gap_penalties = starts * (GAP * scale)
    row = np.tile(starts, (n_pairs, 1))
    best = row.copy()
    for words in items.T:
        match_scores = np.where(
            passages == words[:, None], MATCH * scale, MISMATCH * scale
        )
        row[:, 1:] = np.maximum(row[:, :-1] + match_scores, row[:, 1:] + GAP * scale)
        # Skipping passage words reduces to a running maximum after subtracting the gap penalties.
        row = (
            np.maximum.accumulate(np.maximum(row, starts) - gap_penalties, axis=1)
            + gap_penalties
        )
        np.maximum(best, row, out=best)
    ends = (best // scale).argmax(axis=1)
    return np.array([*np.divmod(best[np.arange(n_pairs), ends], scale), ends])
