"""End-to-end pipeline tests with one synthetic case per stage. The password is fake."""

import pyarrow as pa

import corpus_pipeline
from criticlens.llm import bpe, queries
from criticlens.sources.files import materialise
from tests.llm.support import (
    documents,
    replace_words,
    generate_prose,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_prose(1000, 30)


def test_pipeline_drops_or_redacts_dirty_documents_and_preserves_clean_ones(
    spark, tmp_path
):
    clean_texts = [generate_prose(n, 150, "bb" if n % 2 else "aa") for n in range(40)]
    dirty_rows = [
        (100, None),
        (101, "12 34 !!"),
        (102, clean_texts[0]),
        (103, replace_words(clean_texts[2], [70])),
        (104, f"{generate_prose(104, 100)} {replace_words(BENCHMARK_ITEM, [7, 20])}"),
        (105, f"{generate_prose(105, 100)} password=hunter22 here"),
    ]
    docs_df = documents(spark, [*list(enumerate(clean_texts))[::2], *dirty_rows])
    docs_df = docs_df.union(
        documents(spark, list(enumerate(clean_texts))[1::2] * 2, "bb", source=None)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, "benchmark", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    actual = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    expected_texts = pa.array(
        [*clean_texts, f"{generate_prose(105, 100)} [REDACTED] here"]
    )
    expected_token_ids = (
        bpe.load_vocabulary(queries.CORPUS_TOKENIZER)
        .encode(expected_texts)
        .to_arrow()
        .to_pylist()
    )
    assert [(row.doc_id, row.ids) for row in actual] == list(
        zip([*range(40), 105], expected_token_ids)
    )


def test_schema_is_preserved_between_stages_on_empty_input(spark, small_dir):
    input_df = with_conflicting_columns(documents(spark, [])).drop("dotted.name")
    df = input_df
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialise(stage(spark, df, small_dir))
    assert df.isEmpty()
