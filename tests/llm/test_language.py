"""Tests for language identification on two synthetic languages and on held-out documents."""

import zlib

import pandas as pd
import pytest

from criticlens.errors import JobError, NotFittedError
from criticlens.llm import queries
from criticlens.llm.language import LanguageIdentifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    aa_df, bb_df = (
        documents(spark, [generate_prose(n, 200, lang) for n in range(60)], lang)
        for lang in ("aa", "bb")
    )
    return aa_df.union(bb_df).union(documents(spark, EDGE_CASE_TEXTS, lang=None))


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageIdentifier(sample_documents=20, min_margin=0.05).fit(
        with_conflicting_columns(labelled)
    )


def predict_languages(model, spark, texts) -> list:
    return [
        row.language
        for row in sorted(model.predict(documents(spark, texts, None)).collect())
    ]


def test_predicts_from_full_text_and_rejects_low_margin(spark, model):
    mostly_bb_text = f"{generate_prose(100, 2000)} {generate_prose(101, 20_000, 'bb')}"
    mixed_text = f"{generate_prose(102, 1300)} {generate_prose(103, 1000, 'bb')}"
    predictions = predict_languages(
        model, spark, [generate_prose(104, 12).upper(), mostly_bb_text, mixed_text]
    )
    assert [(x.label, x.accepted) for x in predictions[:2]] == [
        ("aa", True),
        ("bb", True),
    ]
    assert predictions[2].label in ("aa", "bb") and not predictions[2].accepted


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, prediction in zip(
        EDGE_CASE_TEXTS, predict_languages(model, spark, EDGE_CASE_TEXTS)
    ):
        assert (prediction == ("und", 0, False)) != any(map(str.isalpha, text or ""))
        assert 0 <= prediction.margin <= 1


def test_keep_identified_sets_lang_to_predicted_language(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, generate_prose(200, 50, "bb"))] * 2 + [None, "42"])
    )
    identified_df = model.keep_identified(docs_df)
    assert identified_df.columns == docs_df.columns and [
        row.lang for row in identified_df.collect()
    ] == ["bb", "bb"]


def test_model_is_size_bounded_and_independent_of_partitioning(labelled, model):
    refitted_model = LanguageIdentifier(sample_documents=20).fit(
        labelled.repartition(7)
    )
    assert refitted_model.dictionaries == model.dictionaries
    assert all(
        len(content.split()) <= 20 * 200 + 1 for content in model.dictionaries.values()
    )
    with pytest.raises(JobError, match="more than 1 languages"):
        LanguageIdentifier(max_languages=1).fit(labelled)


def test_single_language_empty_and_unfitted_models(spark, labelled):
    single_language_model = LanguageIdentifier().fit(labelled.where("lang = 'aa'"))
    assert predict_languages(single_language_model, spark, [generate_prose(300, 50)])[
        0
    ].accepted
    empty_model = LanguageIdentifier().fit(documents(spark, []))
    assert predict_languages(empty_model, spark, ["text"])[0].label == "und"
    with pytest.raises(NotFittedError):
        LanguageIdentifier().predict(labelled)


def test_held_out_accuracy(spark, data_dir):
    result_pdf = queries.language_predictions(spark, data_dir).toPandas()
    result_pdf = result_pdf.merge(
        pd.read_parquet(f"{data_dir}/documents.parquet"), validate="1:1"
    )
    assert (
        result_pdf.held_out
        == [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result_pdf.doc_id]
    ).all()
    assert (result_pdf.lang == result_pdf.lang_pred)[
        result_pdf.held_out
    ].mean() >= 0.98 and result_pdf.kept.mean() >= 0.99
