"""Tests for contamination detection on synthetic documents and benchmark items."""

import pandas as pd
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from criticlens.llm import queries, selection
from criticlens.llm.decontamination import Decontaminator
from criticlens.llm.kernels.alignment import align
from criticlens.llm.kernels.ragged import Ragged
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_prose,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_prose(1000, 40)
sequences = st.lists(st.integers(1, 4), max_size=20)


@given(st.lists(st.tuples(sequences, sequences), min_size=1))
def test_alignment_matches_reference_implementation(pairs):
    ragged_arrays = (
        Ragged.from_arrow(pa.array(column, pa.list_(pa.int64())))
        for column in zip(*pairs)
    )
    for (item, passage), score, start, end in zip(pairs, *align(*ragged_arrays)):
        assert score == brute_force.local_alignment_score(item, passage)
        assert score == brute_force.local_alignment_score(item, passage[start:end])


def test_flags_edited_copies_but_not_shared_phrases(spark):
    words = BENCHMARK_ITEM.split()
    contaminated = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.upper().replace(" ", ",\n"),
        replace_words(BENCHMARK_ITEM, range(0, 40, 4)),
        " ".join(word for i, word in enumerate(words) if i % 6),
        " ".join(
            f"{word} indeed" if i % 5 == 0 else word for i, word in enumerate(words)
        ),
        " ".join(words[20:] + words[:20]),
        " ".join(words[10:24]),
    ]
    clean = [" ".join(words[5:11]), " ".join(reversed(words)), ""]
    texts = [
        f"{generate_prose(n, 3000)} {x} {generate_prose(50 + n, 30)}"
        for n, x in enumerate(contaminated + clean)
    ]
    benchmark_df = table(
        spark, "benchmark", [(7, BENCHMARK_ITEM), (8, generate_prose(1001, 25))]
    )
    actual = sorted(
        Decontaminator().assess(documents(spark, texts), benchmark_df).collect()
    )
    assert [row.item_id for row in actual] == [7] * len(contaminated) + [None] * len(
        clean
    )
    assert actual[0] == (0, True, 1, 7, 1.0, 3000, 3040) and 0.5 < actual[2].score < 0.7


def test_detects_item_present_in_most_documents(spark, monkeypatch):
    monkeypatch.setattr(selection, "MOST_BROADCAST_KEYS", 10)
    texts = [
        f"{generate_prose(n, 20)} {replace_words(BENCHMARK_ITEM, range(0, 40, 5)) if n % 3 else ''}"
        for n in range(300)
    ]
    benchmark_df = table(spark, "benchmark", [(1, BENCHMARK_ITEM)])
    clean_df = Decontaminator().keep_clean(documents(spark, texts), benchmark_df)
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(0, 300, 3))


def test_detects_edited_and_partial_copies_at_high_document_frequency(spark):
    long_item = generate_prose(1001, 59)
    other_item = generate_prose(1002, 40)
    # Synthetic cases: three edited or partial copies, and a phrase too short to count as contamination.
    cases = [
        (1, replace_words(BENCHMARK_ITEM, range(0, 40, 4))),
        (2, " ".join(long_item.split()[20:33])),
        (3, replace_words(other_item, range(4, 40, 3))),
        (None, " ".join(long_item.split()[20:26])),
    ] * 300
    texts = [
        f"{generate_prose(n, 20)} and {text} end"
        for n, (_, text) in enumerate(cases, start=2000)
    ]
    benchmark_df = table(
        spark, "benchmark", [(1, BENCHMARK_ITEM), (2, long_item), (3, other_item)]
    )
    actual = sorted(
        Decontaminator().assess(documents(spark, texts), benchmark_df).collect()
    )
    assert [row.item_id for row in actual] == [item_id for item_id, _ in cases]


def test_detects_repetitive_items_in_long_repetitive_texts(spark):
    phrase = generate_prose(5, 9)
    texts = [
        "la " * 50_000,
        f"{phrase} " * 2000,
        f"{generate_prose(1, 50)} la la la la la",
    ]
    benchmark_df = table(spark, "benchmark", [(1, "la " * 60), (2, f"{phrase} " * 8)])
    actual = sorted(
        Decontaminator().assess(documents(spark, texts), benchmark_df).collect()
    )
    assert [row[3:] for row in actual] == [
        (1, 1, 0, 60),
        (2, 1, 0, 72),
        (None, 0, None, None),
    ]


def test_handles_edge_case_documents_and_items(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_TEXTS,
                (None, BENCHMARK_ITEM),
                *[(9, BENCHMARK_ITEM)] * 2,
                (9, "x"),
            ],
        )
    )
    items = [
        (None, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (1, None),
        (2, ""),
        (3, "one"),
        (4, "again and again"),
    ]
    benchmark_df = with_conflicting_columns(table(spark, "benchmark", items))
    actual = Decontaminator().assess(docs_df, benchmark_df).collect()
    assert sorted(row.n_items for row in actual) == [0] * 9 + [1] * 3
    clean_df = Decontaminator().keep_clean(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and clean_df.count() == 9


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [BENCHMARK_ITEM])
    benchmark_df = table(spark, "benchmark", [(1, BENCHMARK_ITEM)])
    assert (
        not Decontaminator()
        .assess(docs_df, table(spark, "benchmark", []))
        .first()
        .contaminated
    )
    assert Decontaminator().assess(documents(spark, []), benchmark_df).isEmpty()


def test_benchmark_overlap_matches_exact_ngram_overlap(spark, data_dir):
    def extract_ngrams(text: str) -> set:
        words = text.lower().split()
        return set(zip(*(words[i:] for i in range(10))))

    benchmark_ngrams = set().union(
        *map(extract_ngrams, pd.read_parquet(f"{data_dir}/benchmark.parquet").text)
    )
    texts = pd.read_parquet(f"{data_dir}/documents.parquet").set_index("doc_id").text
    actual = dict(
        row[:2] for row in queries.benchmark_overlap(spark, data_dir).collect()
    )
    assert actual == {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in texts.items()
    }
    assert any(actual.values())
