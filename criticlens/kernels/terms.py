"""Extract, index and count terms (token n-grams) in a batch of texts.

A token is a maximal run of two or more letters, numbers or underscores. Strings are dictionary
encoded, so each distinct value is processed once per batch and occurrences are integer ids. This
is several times faster than building every n-gram of every text with Spark's array functions.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Occurrences(NamedTuple):
    """Term occurrences, each stored as its text's row index and an index into distinct `terms`."""

    rows: np.ndarray
    ids: np.ndarray
    terms: pa.Array


def _tokenize(texts: pa.Array) -> Occurrences:
    segments = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), " ")
    encoded_segments = segments.flatten().dictionary_encode()
    segment_words = pc.split_pattern_regex(encoded_segments.dictionary, r"[^\pL\pN_]+")
    words = segment_words.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy().astype(np.int64)
    is_token = (pc.utf8_length(words.dictionary).to_numpy() >= 2)[word_ids]
    # Each distinct segment maps to a range of tokens, repeated for every occurrence of the segment.
    starts = np.r_[0, is_token.cumsum()][segment_words.offsets.to_numpy()]
    segment_ids = encoded_segments.indices.to_numpy().astype(np.intp)
    token_counts = np.diff(starts).take(segment_ids)
    offsets = np.r_[0, token_counts.cumsum()]
    token_indices = (starts.take(segment_ids) - offsets[:-1]).repeat(token_counts)
    token_indices += np.arange(len(token_indices))
    rows = np.arange(len(texts)).repeat(np.diff(offsets[segments.offsets.to_numpy()]))
    return Occurrences(
        rows, word_ids[is_token].take(token_indices), words.dictionary.cast(pa.string())
    )


class TermIndex(NamedTuple):
    """A prefix index that matches vocabulary terms by word id, without building n-gram strings.

    Attributes:
        words: The distinct words of all terms. A word's index is also its one-word prefix id.
        phrases: For each length from two, the term prefixes, encoded as
            `parent_prefix_id * len(words) + last_word_id`.
        columns: For each length from one, each prefix's vocabulary index, or -1 if not a term.
    """

    words: pa.Array
    phrases: list[pa.Array]
    columns: list[np.ndarray]

    def find(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row and vocabulary indices of all matches for each n-gram length."""
        rows, ids, words = _tokenize(texts)
        ids = _lookup_indices(words, self.words).take(ids)
        has_known_next = np.r_[(rows[1:] == rows[:-1]) & (ids[1:] >= 0), False]
        ends = np.flatnonzero(ids >= 0)
        prefix_ids = ids.take(ends)
        for level, prefix_to_column in enumerate(self.columns):
            if level:
                can_extend = has_known_next.take(ends)
                ends = ends[can_extend] + 1
                keys = prefix_ids[can_extend] * len(self.words) + ids.take(ends)
                prefix_ids = _lookup_indices(pa.array(keys), self.phrases[level - 1])
                ends = ends[prefix_ids >= 0]
                prefix_ids = prefix_ids[prefix_ids >= 0]
            columns = prefix_to_column.take(prefix_ids)
            is_term = columns >= 0
            yield rows.take(ends[is_term]), columns[is_term]


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def index_terms(terms: pa.Array, max_n: int) -> TermIndex:
    """Index the distinct terms of a vocabulary, up to `max_n` tokens long."""
    term_words = pc.split_pattern(terms, " ")
    words = term_words.flatten().dictionary_encode()
    ids = words.indices.to_numpy().astype(np.int64)
    offsets = term_words.offsets.to_numpy()
    term_indices = np.arange(len(terms))
    lengths = np.diff(offsets)
    index = TermIndex(words.dictionary, [], [])
    prefix_ids = ids[offsets[:-1]]
    prefixes = words
    for length in range(1, max_n + 1):
        if length > 1:
            keys = (
                prefix_ids * len(index.words) + ids[offsets[term_indices] + length - 1]
            )
            prefixes = pa.array(keys).dictionary_encode()
            prefix_ids = prefixes.indices.to_numpy().astype(np.int64)
            index.phrases.append(prefixes.dictionary)
        is_complete = lengths[term_indices] == length
        index.columns.append(np.full(len(prefixes.dictionary), -1, np.int32))
        index.columns[-1][prefix_ids[is_complete]] = term_indices[is_complete]
        term_indices = term_indices[~is_complete]
        prefix_ids = prefix_ids[~is_complete]
    return index


def extract_ngrams(texts: pa.Array, max_n: int) -> Iterator[Occurrences]:
    """Yield the n-gram occurrences for each n from 1 to `max_n`."""
    tokens = ngrams = _tokenize(texts)
    ends = np.arange(len(tokens.ids))
    base = max(len(tokens.terms), 1)
    next_rows = np.r_[tokens.rows[1:], -1]
    yield tokens
    for _ in range(1, max_n):
        can_extend = next_rows[ends] == ngrams.rows
        ends = ends[can_extend] + 1
        encoded = pa.array(
            ngrams.ids[can_extend] * base + tokens.ids[ends]
        ).dictionary_encode()
        prefix_ids, last_token_ids = np.divmod(encoded.dictionary.to_numpy(), base)
        parts = ngrams.terms.take(prefix_ids), tokens.terms.take(last_token_ids)
        terms = pc.binary_join_element_wise(*parts, " ")
        ngrams = Occurrences(
            tokens.rows[ends], encoded.indices.to_numpy().astype(np.int64), terms
        )
        yield ngrams


def term_counts(texts: pa.Array, max_n: int) -> pa.Table:
    """Return the total count and document frequency of each `term` in the batch."""
    tables = []
    for rows, ids, terms in extract_ngrams(texts, max_n):
        keys = np.sort(ids * len(texts) + rows)
        doc_term_ids = keys[np.diff(keys, prepend=-1) > 0] // len(texts)
        counts = (
            np.bincount(term_ids, minlength=len(terms))
            for term_ids in (ids, doc_term_ids)
        )
        tables.append(pa.table([terms, *counts], ["term", "term_count", "doc_count"]))
    counts_table = pa.concat_tables(tables)
    return counts_table.filter(pc.greater(counts_table["term_count"], 0))
