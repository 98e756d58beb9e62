"""Vectorised byte-pair encoding (BPE) merges, applied iteratively to a flat symbol array."""

from dataclasses import dataclass

import numpy as np

from criticlens.llm.kernels.ragged import Ragged

_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: sorted pair `keys`, their `ranks`, and each rank's output symbol (`made`).

    `longest` is the maximum number of base symbols in any merged symbol.
    """

    keys: np.ndarray
    ranks: np.ndarray
    made: np.ndarray
    longest: int

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> "MergeTable":
        """Build a table from (left, right, merged) symbol ids in rank order."""
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        ranks = np.arange(len(merged), dtype=np.int32)
        rank_by_symbol = np.full(np.max(merges, initial=0) + 1, -1)
        np.maximum.at(rank_by_symbol, merged, ranks)
        # Required for merging a word's best pairs all at once to match merging them sequentially.
        if (np.maximum(rank_by_symbol[left], rank_by_symbol[right]) >= ranks).any():
            raise ValueError(
                "Every merge must come after the merges that make its parts."
            )
        sizes = [1] * len(rank_by_symbol)
        for left_id, right_id, merged_id in merges:
            sizes[merged_id] = sizes[left_id] + sizes[right_id]
        keys = np.append(_pair_keys(left, right), np.iinfo(np.int64).max)
        order = np.argsort(keys)
        return cls(
            keys[order],
            np.append(ranks, np.int32(_NO_MERGE_RANK))[order],
            merged,
            max(sizes),
        )

    def merge(self, words: Ragged) -> Ragged:
        """Apply merges to non-empty words until no mergeable pairs remain.

        Each iteration merges every word's lowest-ranked pair and removes finished words from the
        working array. Long words merge within local windows, which keeps the iteration count low
        regardless of word length. Ranks are recomputed only for pairs adjacent to a merge.
        """
        symbols = words.values
        word_ids = words.rows.astype(np.int32)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        finished_symbols = [symbols[:0]]
        finished_word_ids = [word_ids[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            lengths = np.diff(starts, append=len(word_ids))
            is_active = np.repeat(
                np.minimum.reduceat(ranks, starts) != _NO_MERGE_RANK, lengths
            )
            finished_symbols.append(symbols[~is_active])
            finished_word_ids.append(word_ids[~is_active])

            min_ranks = _lowest_nearby(ranks, starts, lengths, self.longest + 1)
            left_idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & (ranks != _NO_MERGE_RANK)), ranks
            )
            merged_symbols = self.made[ranks[left_idx]]
            is_active[left_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            word_ids = word_ids[active_idx]
            ranks = ranks[active_idx]
            merged_idx = np.searchsorted(active_idx, left_idx)
            symbols[merged_idx] = merged_symbols
            changed_idx = np.concatenate([merged_idx[merged_idx > 0] - 1, merged_idx])
            ranks[changed_idx] = self._ranks_at(changed_idx, symbols, word_ids)

        word_ids = np.concatenate(finished_word_ids)
        ordered_symbols = np.concatenate(finished_symbols)[
            np.argsort(word_ids, kind="stable")
        ]
        return Ragged.of_lengths(
            ordered_symbols, np.bincount(word_ids, minlength=len(words))
        )

    def _ranks_at(
        self, left_idx: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the ranks of the pairs starting at `left_idx` using binary search."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        keys = _pair_keys(symbols[left_idx], symbols[right_idx])
        key_idx = np.searchsorted(self.keys, keys)
        can_merge = (
            (self.keys[key_idx] == keys)
            & (word_ids[left_idx] == word_ids[right_idx])
            & (left_idx < right_idx)
        )
        return np.where(can_merge, self.ranks[key_idx], _NO_MERGE_RANK)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _lowest_nearby(
    ranks: np.ndarray, starts: np.ndarray, lengths: np.ndarray, reach: int
) -> np.ndarray:
    """Return the minimum rank across each position's block and its two neighbours in the word.

    Blocks span `reach` positions. A more distant merge could only affect a position by producing a
    symbol that spans the whole distance. If no symbol is that long, a pair with this rank is merged
    regardless of merges elsewhere.
    """
    block_counts = -(-lengths // reach)
    blocks = Ragged.of_lengths(np.repeat(starts, block_counts), block_counts)
    block_idx = blocks.positions
    block_starts = blocks.values + block_idx * reach
    block_min = np.minimum.reduceat(ranks, block_starts)
    prev_min = np.where(block_idx > 0, np.roll(block_min, 1), _NO_MERGE_RANK)
    next_min = np.roll(np.where(block_idx > 0, block_min, _NO_MERGE_RANK), -1)
    return np.repeat(
        np.minimum.reduce([prev_min, block_min, next_min]),
        np.diff(block_starts, append=len(ranks)),
    )


def _drop_overlapping_pairs(left_idx: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the first, in runs of identical pairs such as "aaa".

    If a run's first pair is not in `left_idx`, another merge may still consume it, so the rest of
    the run is deferred.
    """
    run_starts = np.maximum.accumulate(
        np.where(np.diff(left_idx, prepend=-2) > 1, left_idx, 0)
    )
    return left_idx[
        ((left_idx - run_starts) % 2 == 0) & (ranks[run_starts - 1] != ranks[left_idx])
    ]
