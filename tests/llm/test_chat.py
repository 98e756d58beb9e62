"""Tests for chat formatting on synthetic conversations, including turn injection attempts."""

from dataclasses import astuple, replace
from itertools import product

import duckdb
import pytest

from criticlens.llm import bpe, queries
from criticlens.llm.chat import ChatFormatter, Template
from criticlens.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import assert_same_rows

TOKEN_FRAGMENTS = [
    "<",
    "s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "\\",
    "<\\/s>",
    "<|endoftext|>",
]
INJECTION_TEXTS = [
    "".join(fragments) for fragments in product(TOKEN_FRAGMENTS, repeat=3)
]


@pytest.fixture(scope="module")
def formatter():
    return ChatFormatter(bpe.load_vocabulary(queries.CHAT_TOKENIZER))


def test_text_cannot_inject_special_tokens(spark, formatter):
    turns_df = table(
        spark,
        "conversations",
        [(n, 0, text, text) for n, text in enumerate(INJECTION_TEXTS)],
    )
    sequences_df = formatter.format(with_conflicting_columns(turns_df))
    first_reserved_id = len(formatter.vocabulary)
    for row in sequences_df.collect():
        assert [
            x - first_reserved_id for x in row.ids if x >= first_reserved_id - 1
        ] == [0, 1, 2, 3]
    for row in formatter.read_back(sequences_df).collect():
        assert row.turns == [(INJECTION_TEXTS[row.conv_id],) * 2]
        assert [row.formatted.count(marker) for marker in astuple(Template())] == [
            1
        ] * 4


@pytest.mark.parametrize("train_on_end, trained", [(False, "Hi"), (True, "Hi</s></s>")])
def test_loss_mask_covers_only_assistant_turns(spark, formatter, train_on_end, trained):
    rows = [
        (1, 1, "assistant", "Hi"),
        (1, 0, "user", "Hello"),
        (1, 2, "assistant", None),
    ]
    custom_formatter = replace(formatter, train_on_end=train_on_end)
    (actual,) = custom_formatter.read_back(
        custom_formatter.format(table(spark, "conversations", rows))
    ).collect()
    assert actual.formatted.startswith(
        "<s>[INST]user[/INST]Hello</s><s>[INST]assistant[/INST]Hi<"
    )
    assert actual.loss_text == trained


def test_splits_long_conversation_into_parts(spark, formatter):
    turn_numbers = [*range(600), *[0] * 300]
    turns_df = table(
        spark, "conversations", [(1, number, "user", "x") for number in turn_numbers]
    )
    actual = formatter.read_back(formatter.format(turns_df)).collect()
    turns_per_part = {row.part: len(row.turns) for row in actual}
    assert turns_per_part == {
        (0, 0): 256,
        (0, 1): 256,
        (0, 2): 44,
        (1, 0): 256,
        (2, 0): 88,
    }


def test_chat_digests_match_reference_sql(spark, small_dir):
    edge_case_rows = [
        (-1, n, "assistant", text)
        for n, text in enumerate(EDGE_CASE_TEXTS + INJECTION_TEXTS)
    ]
    null_key_rows = [
        (None, None, None, "last"),
        (None, 3, "user", "b"),
        (None, 3, "user", "a"),
    ] * 2
    turns_df = table(spark, "conversations", edge_case_rows + null_key_rows)
    turns_df = turns_df.union(read_table(spark, small_dir, "conversations"))
    with duckdb.connect() as conn:
        conn.register("conversations", turns_df.toArrow())
        expected = conn.sql(queries.reference_sql("chat_digests")).to_arrow_table()
    assert_same_rows(queries.chat_digests(turns_df), expected)
    assert queries.chat_digests(table(spark, "conversations", [])).isEmpty()


def test_rejects_lossy_vocabulary():
    with pytest.raises(ValueError, match="exactly"):
        ChatFormatter(bpe.load_vocabulary(queries.CORPUS_TOKENIZER))
