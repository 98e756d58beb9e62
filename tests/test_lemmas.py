"""Tests for lemmatisation on synthetic sentences."""

import pytest

from criticlens.operators.lemmas import lemmatise
from criticlens.plans.texts import lemmatised_tokens
from criticlens.sources.tables import SCHEMAS, create_local_dataframe, read_table
from tests.labelled_forms import LABELLED_FORMS
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    final_plan,
    make_dataframe,
)

SENTENCES = {
    "They are ending stories, and the ending ends.": "end story ending end",
    "It leaves the leaves.": "leave leaf",
    "It dazzled and dazzles; a dazzling movie.": "dazzle dazzle dazzling",
    "The children saw men running, and run.": "child see man run run",
    "Boxes, classes, focus, analysis, ties and a tie.": "box class focus analysis tie tie",
    "The teacher teaches the darker, darkest forest.": "teacher teach dark dark forest",
    "The funniest and the best, funny and the worst.": "funny good funny bad",
    "They handed it a thing x Żółć.": "hand thing żółć",
    "The film": "",
}
FORMS = [
    (pos, *pair.split(":"))
    for pos, pairs in LABELLED_FORMS.items()
    for pair in pairs.split()
]


@pytest.fixture(scope="module")
def supplied(spark, small_dir):
    return read_table(spark, small_dir, "word_forms")


@pytest.fixture(scope="module")
def widened(spark, supplied):
    """Extend the small supplied dictionary with headwords, but not their inflected forms."""
    headwords = {
        (lemma, lemma, pos, 100) for pos, _, lemma in [*FORMS, ("verb", "", "teach")]
    }
    return supplied.union(
        create_local_dataframe(spark, headwords, SCHEMAS["word_forms"])
    )


def collect_lemmas(texts, word_forms) -> dict[str, str]:
    spark = word_forms.sparkSession
    reviews = create_local_dataframe(
        spark, zip(texts, texts), "review_id string, review_text string"
    )
    stop_words = [
        {"word": word, "lang": "en"} for word in "a and are it the they".split()
    ]
    rows = lemmatise(
        reviews, make_dataframe(spark, "stop_words", stop_words), word_forms
    ).collect()
    assert all(len(row.tokens) == len(row.lemmas) for row in rows)
    return {row.review_id: " ".join(row.lemmas) for row in rows}


def test_lemmatises_by_part_of_speech(widened):
    assert collect_lemmas([*SENTENCES, "!!!"], widened) == SENTENCES


def test_small_dictionary_avoids_shuffle_and_matches_join_result(spark):
    texts = [*SENTENCES, "so they", "leaves", "—", "!!!"]
    reviews = create_local_dataframe(
        spark, zip(texts, texts), "review_id string, review_text string"
    )
    stop_words = make_dataframe(spark, "stop_words", [{"word": "the", "lang": "en"}])
    headwords = [("leaf", "leaf", "noun", 9), ("leave", "leave", "verb", 5)]
    word_forms = create_local_dataframe(spark, headwords, SCHEMAS["word_forms"])
    join_result = lemmatise(reviews, stop_words, word_forms, sent_words=0).toArrow()
    map_side_df = lemmatise(reviews.coalesce(1), stop_words, word_forms)
    assert "Exchange" not in final_plan(map_side_df)
    assert_same_rows(map_side_df, join_result)
    no_tokens_df = lemmatise(reviews.where("review_id = '—'"), stop_words, word_forms)
    assert no_tokens_df.collect() == [("—", [], [])]


def test_ambiguous_forms_are_lemmatised_independently_of_other_reviews(supplied):
    expected = {
        "lens canvas bias species circuses wretched": "lens canvas bias species circus wretched",
        "bought ate slept mice": "buy eat sleep mouse",
        "hated stared": "hate stare",
    }
    assert collect_lemmas(expected, supplied) == expected
    expected["a hat and a star"] = "hat star"
    assert collect_lemmas(expected, supplied) == expected


def test_accuracy_on_labelled_forms_is_at_least_95_percent(widened):
    expected = {
        f"{'they' if pos == 'verb' else 'the'} {form}": lemma
        for pos, form, lemma in FORMS
    }
    actual = collect_lemmas(expected, widened)
    mismatches = {
        text: lemma for text, lemma in actual.items() if lemma != expected[text]
    }
    assert len(actual) >= 200 and len(mismatches) <= 0.05 * len(actual), mismatches
    assert all(
        text.endswith(f" {lemma}") for text, lemma in mismatches.items()
    ), mismatches


def test_every_lemma_is_its_token_or_in_the_dictionary(spark, small_dir, supplied):
    rows = lemmatised_tokens(spark, small_dir).collect()
    tokens = run_reference_sql("review_tokens", small_dir).to_pydict()
    assert {r.review_id: r.tokens for r in rows} == dict(
        zip(tokens["review_id"], tokens["tokens"])
    )
    changed = {
        lemma
        for r in rows
        for token, lemma in zip(r.tokens, r.lemmas)
        if token != lemma
    }
    assert len(changed) > 50 and changed <= {row.lemma for row in supplied.collect()}
