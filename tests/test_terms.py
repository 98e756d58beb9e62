"""Tests for vocabulary term matching on synthetic, partly corrupted text."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from criticlens.models.vectoriser import Vectoriser
from tests import brute_force
from tests.awkward import SEPARATORS, TEXT_FRAGMENTS

text_strategy = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, *SEPARATORS, *[" aa ", " bb "] * 10])
).map("".join)


@settings(database=None, deadline=None)
@given(st.lists(text_strategy), st.integers(1, 3), st.randoms())
def test_counts_vocabulary_terms_without_building_ngram_strings(
    texts, max_ngram_size, rng
):
    terms_by_doc = [brute_force.terms(text, max_ngram_size) for text in texts] + [[]]
    candidates = sorted({"unseen", "aa unseen", "aa bb aa bb"}.union(*terms_by_doc))
    terms = tuple(rng.sample(candidates, rng.randint(0, len(candidates))))
    encoder = Vectoriser(
        len(terms), max_ngram_size, use_idf=False, terms=terms
    ).encoder()
    with mock.patch.object(pc, "binary_join_element_wise", side_effect=AssertionError):
        actual = encoder.counts(pa.array(["sliced off", *texts, None])[1:])
    expected = np.array(
        [[doc_terms.count(term) for term in terms] for doc_terms in terms_by_doc]
    )
    assert actual.lengths.tolist() == (expected > 0).sum(axis=1).tolist()
    assert actual.columns.tolist() == expected.nonzero()[1].tolist()
    assert actual.values.tolist() == expected[expected > 0].tolist()
