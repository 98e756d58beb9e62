"""Tests that compare the BPE implementation with the `tokenizers` library."""

import hashlib
import os
import random
import struct
import unicodedata
from unittest import mock

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from criticlens.llm import bpe, queries
from criticlens.llm.kernels import merges
from criticlens.llm.kernels.merges import MergeTable
from criticlens.llm.kernels.ragged import Ragged
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "\n",
    "aaa",
    "Σ",
]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(
    scope="module", params=[queries.CORPUS_TOKENIZER, queries.CHAT_TOKENIZER]
)
def both(request):
    return bpe.load_vocabulary(request.param), load_reference_tokenizer(request.param)


def assert_tokenizers_agree(tokenizer_pair, texts: list[str]) -> None:
    tokenizer, reference = tokenizer_pair
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    id_lists = ids.to_arrow().to_pylist()
    for text, actual_ids, decoded in zip(
        texts, id_lists, tokenizer.decode(ids), strict=True
    ):
        assert (
            actual_ids == reference.encode(text, add_special_tokens=False).ids
        ), ascii(text)
        assert decoded == reference.decode(actual_ids, skip_special_tokens=False)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text()).map("".join))
)
def test_matches_reference_on_arbitrary_text(both, texts):
    assert_tokenizers_agree(both, texts)


def test_matches_reference_on_all_unicode_3_2_characters(both):
    category = unicodedata.ucd_3_2_0.category
    chars = [c for c in map(chr, range(0xF0000)) if category(c) not in ("Cn", "Cs")]
    assert_tokenizers_agree(
        both, [f"a{'a'.join(chars[i : i + 64])}̣" for i in range(0, len(chars), 64)]
    )


def test_merge_rounds_are_bounded_for_long_word(both):
    tokens = sorted(
        token for token in both[1].get_vocab() if token.isascii() and token.isalpha()
    )
    runs = [letter * size for letter in "aoz" for size in range(2, 400, 7)]
    word = "".join(random.Random(0).choices(tokens + runs, k=20_000))
    with mock.patch.object(
        merges, "_lowest_nearby", wraps=merges._lowest_nearby
    ) as round_spy:
        assert_tokenizers_agree(both, [word, "a short text"])
    assert round_spy.call_count < 1000


@pytest.mark.parametrize("seed", range(40))
def test_long_word_merges_match_sequential_bpe(seed):
    rng, pair_to_symbol = random.Random(seed), {}
    while len(pair_to_symbol) < 3 + seed % 8:
        pair = tuple(rng.choices(range(2 + len(pair_to_symbol)), k=2))
        pair_to_symbol.setdefault(pair, 2 + len(pair_to_symbol))
    merge_rules = [(*pair, symbol) for pair, symbol in pair_to_symbol.items()]
    words = [
        rng.choices([0, 1], [1, bias], k=rng.randint(1, 600))
        for bias in (0.05, 1, 1, 20)
    ]
    actual = MergeTable.of(merge_rules).merge(Ragged.from_arrow(pa.array(words)))
    assert actual.to_arrow().to_pylist() == [
        brute_force.apply_bpe_merges(word, merge_rules) for word in words
    ]


def test_column_encode_and_decode_match_reference_on_edge_cases(spark, both):
    tokenizer, reference = both
    df = documents(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "ids", bpe.encode(col("text"), tokenizer)
    )
    for text, ids, decoded in df.select(
        "text", "ids", bpe.decode(col("ids"), tokenizer)
    ).collect():
        assert ids == reference.encode(text or "", add_special_tokens=False).ids
        assert decoded == reference.decode(ids, skip_special_tokens=False)
    invalid_df = spark.sql(
        "SELECT explode(array(NULL, array(NULL, -1, 999999, 64))) AS ids"
    )
    assert [
        row[0] for row in invalid_df.select(bpe.decode(col("ids"), tokenizer)).collect()
    ] == ["", "a"]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="after the merges"):
        MergeTable.of([(2, 0, 3), (0, 1, 2)])


def test_token_digests_hashes_ids_and_decoded_text(spark, small_dir):
    reference = load_reference_tokenizer(queries.CORPUS_TOKENIZER)
    expected = set()
    for doc_id, text, *_ in pd.read_parquet(f"{small_dir}/documents.parquet").values:
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected.add(
            (doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in payloads))
        )
    assert set(queries.token_digests(spark, small_dir).collect()) == expected
    assert queries.tokenize_documents(
        with_conflicting_columns(documents(spark, []))
    ).isEmpty()
