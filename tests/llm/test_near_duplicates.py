"""Tests for near-duplicate grouping on synthetic texts, using an all-pairs reference."""

import random

import pandas as pd
import pytest

from criticlens.llm import crowds, queries
from criticlens.llm.components import connected_components
from criticlens.llm.near_duplicates import NearDuplicateFinder
from criticlens.sources.tables import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_prose,
    with_conflicting_columns,
)


def collect_groups(df) -> dict:
    assert df.where("kept != (doc_id = component_id)").isEmpty()
    return {row.doc_id: (row.n_shingles, row.component_id) for row in df.collect()}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((900, n) for n in range(500, 1000))]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(250)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    assert sorted(components_df.collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("with_original", [True, False])
def test_large_clusters_match_brute_force(spark, monkeypatch, with_original):
    monkeypatch.setattr(crowds, "BLOCK_SETS", 16)
    rng = random.Random(2)
    original = generate_prose(0, 150)
    edit_positions = (rng.sample(range(150), rng.randint(2, 4)) for _ in range(700))
    texts = [
        replace_words(original, positions, n % 40)
        for n, positions in enumerate(edit_positions)
    ]
    texts += [
        replace_words(generate_prose(1, 400), range(0, 10 * n, 10)) for n in range(30)
    ]
    texts += [
        f"{generate_prose(n, 30)} {generate_prose(2, 100)}" for n in range(10, 110)
    ]
    texts += [original] * with_original
    expected = brute_force.near_duplicate_groups(dict(enumerate(texts)), 85)
    assert (
        collect_groups(NearDuplicateFinder(85).group(documents(spark, texts)))
        == expected
    )


def test_threshold_is_inclusive_and_edge_cases_match_brute_force(spark):
    words = [f"w{n}" for n in range(104)]
    boundary_texts = [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    short_texts = [
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        "a b",
        "a b",
        "a b c d e",
        "a b c d",
    ]
    texts = [*EDGE_CASE_TEXTS * 2, *boundary_texts, *short_texts]
    actual = collect_groups(
        NearDuplicateFinder(85).group(with_conflicting_columns(documents(spark, texts)))
    )
    assert actual == brute_force.near_duplicate_groups(dict(enumerate(texts)), 85)
    assert [actual[doc_id][1] for doc_id in (16, 17, 18)] == [16, 16, 18]


def test_deduplicates_to_one_row_per_group(spark):
    text = generate_prose(0, 200)
    rows = [
        (3, text),
        (3, text),
        (5, replace_words(text, [9])),
        (None, text),
        (None, "own"),
        (6, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = NearDuplicateFinder().keep_one(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == [
        rows[0],
        rows[5],
        rows[4],
    ]
    assert NearDuplicateFinder().keep_one(documents(spark, [])).isEmpty()


def test_near_duplicate_groups_match_brute_force(spark, data_dir):
    texts = (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )
    actual = collect_groups(queries.near_duplicate_groups(spark, data_dir))
    assert actual == brute_force.near_duplicate_groups(texts, 85)
