"""Tests for line, paragraph and passage deduplication on synthetic texts."""

import re

import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from criticlens.llm import queries
from criticlens.llm.kernels.pieces import hashed_pieces
from criticlens.llm.repeats import PassageDeduplicator
from criticlens.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def collect_texts(df) -> dict:
    return dict(df.select("doc_id", "text").collect())


def test_line_dedup_matches_sequential_reference(spark, small_dir):
    docs_df = read_table(spark, small_dir, "documents")
    expected = brute_force.deduplicate_lines(collect_texts(docs_df))
    assert (
        collect_texts(PassageDeduplicator().remove(docs_df))
        == expected
        != collect_texts(docs_df)
    )


def test_paragraph_dedup_normalises_text_and_keeps_top_ranked_copy(spark):
    docs_df = documents(
        spark, [(1, "😴 intro\n\nSame  words,\nhere!\n \nend")], source=None
    ).union(documents(spark, [(2, "same words here\n\nhere")], source="books"))
    actual = (
        PassageDeduplicator("paragraph", rank_by=("source",))
        .remove(docs_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.n_chars, row.removed) for row in actual] == [
        ("😴 intro\n\nend", 12, [(9, 30)]),
        ("same words here\n\nhere", 21, []),
    ]


def test_sentence_dedup_removes_inline_passage_but_keeps_short_phrase(spark):
    passage = generate_prose(0, 63)
    texts = [
        f"{generate_prose(n, 30)[:-1]} {passage} {generate_prose(100 + n, 30)} Thank you."
        for n in range(1, 40)
    ]
    actual = collect_texts(
        PassageDeduplicator("sentence", min_words=20).remove(documents(spark, texts))
    )
    whole_sentences = passage.partition(". ")[2] + " "
    assert actual == {
        n: t.replace(whole_sentences, "") if n else t for n, t in enumerate(texts)
    }


def test_sentence_dedup_splits_on_cjk_full_stops_and_keeps_decimals_intact(spark):
    cjk_sentence = "静かで長い映画" * 5 + "。"
    price_text = "The ticket for this film cost 12.50 "
    texts = [
        f"{cjk_sentence}一",
        f"{cjk_sentence}二",
        f"{price_text}then",
        f"{price_text}now",
    ]
    actual = collect_texts(
        PassageDeduplicator("sentence").remove(documents(spark, texts))
    )
    assert actual == {0: texts[0], 1: "二", 2: texts[2], 3: "now"}


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abÉ7映😴 \t\n.。-", max_size=80), max_size=4),
    st.integers(1, 5),
)
def test_chunks_cover_each_word_once_regardless_of_batching(texts, max_words):
    batch_chunks = hashed_pieces(pa.array(texts, pa.string()), max_words).to_pylist()
    for text, chunks in zip(texts, batch_chunks, strict=True):
        assert [chunks] == hashed_pieces(
            pa.array([text], pa.string()), max_words
        ).to_pylist()
        assert all(
            left["end"] == right["start"] for left, right in zip(chunks, chunks[1:])
        )
        words_per_chunk = [
            re.findall(r"\w+", text[chunk["start"] : chunk["end"]]) for chunk in chunks
        ]
        assert sum(words_per_chunk, []) == re.findall(r"\w+", text or "")
        assert all(
            0 < len(words) == chunk["n_words"] <= max_words
            for words, chunk in zip(words_per_chunk, chunks)
        )


def test_chunk_digest_depends_only_on_normalised_word_sequence():
    texts = pa.array(
        ["Même  mots, ici!", "- MÊME mots ici", "mots même ici", "mêmem ots ici"]
    )
    digests = [chunks[0]["digest"] for chunks in hashed_pieces(texts, 15).to_pylist()]
    assert digests[0] == digests[1] and len(set(digests)) == 3


def test_chunk_dedup_detects_fifty_word_passages_at_any_offset(spark):
    source_texts = [
        generate_prose(0, 150),
        generate_prose(1, 150).replace(".", ""),
        generate_prose(2, 150).replace(". ", ".\n"),
    ]
    words_per_source = [re.findall(r"\S+\s*", f"{source} ") for source in source_texts]
    passages = [
        words[offset : offset + 50]
        for words in words_per_source
        for offset in range(0, 100, 3)
    ]
    contexts = [
        (f"{generate_prose(10 + n, n + 1)[:-1]} a{n} ", f"b{n} {generate_prose(-n, 3)}")
        for n in range(102)
    ]
    target_texts = [
        prefix + "".join(passage) + suffix
        for (prefix, suffix), passage in zip(contexts, passages, strict=True)
    ]
    docs_df = documents(spark, source_texts + target_texts)
    actual = collect_texts(PassageDeduplicator("piece", min_words=20).remove(docs_df))
    assert [actual[n] for n in range(3)] == source_texts
    for n, ((prefix, suffix), passage) in enumerate(zip(contexts, passages), start=3):
        allowed_remainders = {
            "".join(passage[:start] + passage[end:])
            for start in range(16)
            for end in range(35, 51)
        }
        assert actual[n] in {
            prefix + remainder + suffix for remainder in allowed_remainders
        }


def test_repeated_passages_removes_short_duplicate_lines_but_keeps_short_phrases(
    spark, tmp_path
):
    line = "Share this page with a friend.\n"
    passage = f"{generate_prose(0, 60)}\n"
    long_line = f"{generate_prose(1, 19)}\n"
    inline_phrase_text = f"{generate_prose(2, 18)} {line}"
    texts = [
        inline_phrase_text,
        f"{line}{long_line}{passage}",
        f"one\n{line.upper()}\n--\ntwo\n{long_line}three",
        f"{generate_prose(3, 18)} {line}",
        f"four\n{passage}{line}five",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(queries.repeated_passages(spark, str(tmp_path)).collect())
    expected = [*texts[:2], "one\n--\ntwo\nthree", texts[3], "four\nfive"]
    assert [row.text for row in actual] == expected
    assert [len(row.removed) for row in actual] == [0, 0, 2, 0, 1]
    assert [row.has_repeats for row in actual] == [False] * 4 + [True]


def test_chunk_dedup_removes_duplicate_lines_regardless_of_min_words(spark, small_dir):
    docs_df = read_table(spark, small_dir, "documents")
    expected = brute_force.deduplicate_lines(collect_texts(docs_df))
    assert (
        collect_texts(PassageDeduplicator("piece", min_words=10**6).remove(docs_df))
        == expected
    )


def test_chunk_dedup_handles_edge_case_rows(spark):
    *other_texts, repetitive_text = EDGE_CASE_TEXTS
    extra_rows = [
        (20, "twice\ntwice\n"),
        (20, "twice\ntwice\n"),
        (20, "own"),
        (None, "own\nnew"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*other_texts, *extra_rows, (21, repetitive_text)])
    )
    deduplicated_df = PassageDeduplicator("piece").remove(docs_df)
    texts = [row.text for row in deduplicated_df.collect() if row.doc_id != 21]
    assert sorted(texts, key=repr) == sorted(
        [*other_texts, "twice\n", "twice\n", "own", "new"], key=repr
    )
    assert 2 <= len(collect_texts(deduplicated_df)[21].split()) <= 4
    assert deduplicated_df.columns == [*docs_df.columns, "removed"]
    assert PassageDeduplicator("piece").remove(documents(spark, [])).isEmpty()


def test_line_and_sentence_dedup_retain_edge_case_rows(spark):
    extra_rows = [
        (20, "twice\ntwice\n"),
        (20, "twice\ntwice\n"),
        (20, "own"),
        (None, "own\n--\n--"),
    ]
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS + extra_rows))
    for unit in ("line", "sentence"):
        deduplicated_df = PassageDeduplicator(unit).remove(docs_df)
        expected = [*EDGE_CASE_TEXTS, "twice\n", "twice\n", "own", "--\n--"]
        assert sorted(
            (row.text for row in deduplicated_df.collect()), key=repr
        ) == sorted(expected, key=repr)
        assert deduplicated_df.columns == [*docs_df.columns, "removed"]
    assert PassageDeduplicator().remove(documents(spark, [])).isEmpty()


def test_repeated_passages_returns_offsets_into_original_text(spark, small_dir):
    original_texts = (
        pd.read_parquet(f"{small_dir}/documents.parquet").set_index("doc_id").text
    )
    rows = queries.repeated_passages(spark, small_dir).collect()
    assert (
        len(rows) == len(original_texts)
        and 0 < sum(row.has_repeats for row in rows) < len(rows) / 4
    )
    for row in rows:
        text = original_texts[row.doc_id]
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert (row.text, row.removed_chars) == (
            text,
            len(original_texts[row.doc_id]) - len(text),
        )
