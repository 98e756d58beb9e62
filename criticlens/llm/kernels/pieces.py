"""Content-defined chunking of lines into short word sequences.

Uses winnowing (Schleimer, Wilkerson and Aiken, 2003): score the boundary before each word and split
at the minimum of every sliding window. A passage is therefore chunked identically wherever it
appears, except within one window of either end.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from criticlens.llm.kernels.ragged import Ragged
from criticlens.llm.kernels.words import HASH_MULTIPLIER

PIECES_TYPE = "array<struct<start:int, end:int, n_words:int, digest:long, check:int, is_line:boolean>>"
FULLWIDTH_TERMINATORS = "。！？"


def hashed_pieces(
    texts: pa.Array, most_words: int, with_lines: bool = False
) -> pa.Array:
    """Split each text into chunks and hash their lowercased words. Null texts yield no chunks.

    A chunk contains at most `most_words` words from a single line and extends to the start of the
    next chunk. `with_lines` also emits every full line that contains a word, including its line
    breaks, flagged with `is_line`.
    """
    strings = texts.fill_null("").to_pylist()
    code_points = _code_points("\n".join(["", *strings, ""]))
    text_starts = np.cumsum([1, *(len(text) + 1 for text in strings)])
    words, word_starts = _tokenize(code_points)
    scores, split_offsets = _score_boundaries(code_points, words, word_starts)
    splits = np.flatnonzero(_is_window_minimum(scores, most_words))

    line_breaks = np.flatnonzero(scores == 0) if with_lines else splits[:0]
    start_idx = np.append(splits[:-1], line_breaks[:-1])
    end_idx = np.append(splits[1:], line_breaks[1:])
    order = np.argsort(start_idx, kind="stable")
    start_idx = start_idx[order]
    end_idx = end_idx[order]
    is_line = order >= len(splits) - 1

    bounds = zip(words.offsets[start_idx].tolist(), words.offsets[end_idx].tolist())
    digests = b"".join(
        xxhash.xxh3_128_digest(words.values[start:end]) for start, end in bounds
    )
    starts = Ragged(
        split_offsets[start_idx], np.searchsorted(split_offsets[start_idx], text_starts)
    )
    ends = np.where(
        is_line, _next_line_starts(code_points, starts.values), split_offsets[end_idx]
    )
    base_offsets = text_starts[starts.rows]
    text_ends = text_starts[starts.rows + 1] - 1
    fields = {
        "start": (starts.values - base_offsets).astype(np.int32),
        "end": (np.minimum(ends, text_ends) - base_offsets).astype(np.int32),
        "n_words": (end_idx - start_idx).astype(np.int32),
        # Flip one bit so a line and a chunk with the same words get different digests.
        "digest": np.frombuffer(digests, "<i8")[::2] ^ is_line,
        "check": np.frombuffer(digests, "<i4")[2::4],
        "is_line": is_line,
    }
    chunks = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(starts.offsets.astype(np.int32), chunks)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _next_line_starts(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the start of the next non-empty line after each position, or the end of the input."""
    is_newline = code_points == ord("\n")
    starts = np.append(
        np.flatnonzero(is_newline[:-1] & ~is_newline[1:]) + 1, len(code_points)
    )
    return starts[np.searchsorted(starts, positions, side="right")]


def _tokenize(code_points: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the lowercased, zero-terminated alphanumeric words and their start offsets."""
    counts = np.bincount(code_points)
    lowercase_table = np.zeros(len(counts), "<u4")
    for code_point in np.flatnonzero(counts):
        if unicodedata.category(chr(code_point))[0] in "LMN":
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
    lowercased = lowercase_table[code_points]
    in_word = lowercased > 0
    is_boundary = np.diff(in_word, prepend=False)
    starts, ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
    return (
        Ragged.of_lengths(lowercased[in_word | is_boundary], ends - starts + 1),
        starts,
    )


def _score_boundaries(
    code_points: np.ndarray, words: Ragged, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and split offset of the boundary before each word and after the last.

    Line breaks score 0 and always split. Sentence endings rank next, then other spaces, then
    boundaries without a space. Ties within a priority are broken by hashing the two adjacent words.
    """
    is_space = (code_points == ord(" ")) | (code_points == ord("\t"))
    after_terminator = np.roll(np.isin(code_points, _code_points(".!?")), 1)
    is_sentence_end = (is_space & after_terminator) | np.isin(
        code_points, _code_points(FULLWIDTH_TERMINATORS)
    )
    priorities = np.full(len(starts) + 1, 3, np.uint64)
    split_offsets = np.append(starts, len(code_points))
    for priority, mask in (
        (2, is_space),
        (1, is_sentence_end),
        (0, code_points == ord("\n")),
    ):
        positions = np.flatnonzero(mask)
        boundaries = np.searchsorted(starts, positions)
        is_last = np.diff(boundaries, append=-1) != 0
        priorities[boundaries[is_last]], split_offsets[boundaries[is_last]] = (
            priority,
            positions[is_last] + 1,
        )

    checksums = np.add.reduceat(
        (words.values * HASH_MULTIPLIER) >> 32, words.offsets[:-1]
    )
    checksums = np.pad(checksums, 1)
    pair_hashes = (
        (checksums[:-1] * HASH_MULTIPLIER + checksums[1:]) * HASH_MULTIPLIER
    ) >> 32
    return np.where(priorities > 0, (priorities << 32) | pair_hashes, 0), split_offsets


def _is_window_minimum(scores: np.ndarray, window_size: int) -> np.ndarray:
    """Return whether each score is the minimum of at least one sliding window."""
    window_minima = sliding_window_view(
        np.pad(scores, window_size - 1), window_size
    ).min(axis=1)
    return scores == sliding_window_view(window_minima, window_size).max(axis=1)
