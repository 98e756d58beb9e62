"""Tests for the prefix scan, regex match span and span replacement expressions."""

import re
from itertools import accumulate

from pyspark.sql.functions import col

from criticlens.llm.expressions import find_match_spans, replace_spans, prefix_scan
from criticlens.sources.tables import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    df = create_local_dataframe(
        spark, [([*range(1, n + 1)],) for n in range(70)], "xs array<int>"
    )
    for values, sums in df.select(
        "xs", prefix_scan(col("xs"), lambda a, b: a + b)
    ).collect():
        assert sums == list(accumulate(values))


def test_match_offsets_count_code_points(spark):
    spans_col = find_match_spans(col("text"), "[a-z]+")
    for text, actual in (
        documents(spark, EDGE_CASE_TEXTS[1:]).select("text", spans_col).collect()
    ):
        assert actual == [
            (*match.span(), match[0]) for match in re.finditer("[a-z]+", text)
        ]


def test_replace_spans_merges_overlaps_and_preserves_other_text(spark):
    cases = [
        ("😴abc﻿defg", [(1, 4), (2, 3), (5, 7), (6, 8)], "😴_﻿_g"),
        ("﻿abc", [(1, 2), (2, 4)], "﻿__"),
        ("abc", [], "abc"),
        (None, [], None),
    ]
    schema = "text string, spans array<struct<start: int, end: int>>, wanted string"
    replaced_col = replace_spans(col("text"), col("spans"), "_")
    for actual, expected in (
        create_local_dataframe(spark, cases, schema)
        .select(replaced_col, "wanted")
        .collect()
    ):
        assert actual == expected
