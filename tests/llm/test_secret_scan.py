"""Tests for secret scanning. All keys and passwords in this file are fake."""

import hashlib
import random

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from criticlens.llm import queries
from criticlens.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from criticlens.llm.secret_scan import RANDOM, SecretScanner
from criticlens.sources.tables import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import final_plan

SECRET_LIKE_TEXTS = [
    "😴 PassWord = 'hunter22' api_key:short apikey=\"a/b+c.d\"",
    "token:token:abcdefg ſecret=abcdefg toKen=abcdefg secret\t=abcdefg",
    f"AKIA{'X' * 15} xAKIAAKIA{'7' * 12} {'0f' * 11}a {'0F' * 12} z{'ab' * 12}",
    f'token = "{"0123456789abcdef" * 2}"',
    "\n".join(hashlib.sha1(bytes(n)).hexdigest() for n in range(3000)),
]
BENIGN_TEXTS = [
    "internationalization counterrevolutionaries Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean MAXIMUM_NUMBER_OF_CONNECTIONS number_of_retries_allowed",
    "/usr/share/documentation/examples state-of-the-art-language-models",
    "12345678901234567890123 ------------------------ abcdefghijklmnopqrstuvwxyz",
]


def keys(alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(f"{alphabet}{length}")
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_pattern_findings_match_python_reference_and_are_redacted(spark):
    docs_df = with_conflicting_columns(
        documents(spark, (EDGE_CASE_TEXTS + SECRET_LIKE_TEXTS) * 2)
    )
    scanned_df = SecretScanner().scan(docs_df)
    for row in scanned_df.collect():
        pattern_spans = [span for span in row.secrets if span.kind != RANDOM]
        assert pattern_spans == brute_force.pattern_findings(row.text)
    assert "Python" not in final_plan(scanned_df)

    redacted_df = SecretScanner().redact(docs_df)
    texts = [row.text for row in redacted_df.orderBy("doc_id").collect()]
    assert (
        redacted_df.columns == docs_df.columns
        and redacted_df.where("n_chars != length(text)").isEmpty()
    )
    assert texts[: len(EDGE_CASE_TEXTS)] == EDGE_CASE_TEXTS
    assert not any(map(brute_force.pattern_findings, texts))
    assert texts[len(EDGE_CASE_TEXTS)] == "😴 [REDACTED]' api_key:short [REDACTED]\""
    assert SecretScanner().redact(documents(spark, [])).isEmpty()


def test_p_values_of_random_keys_are_approximately_uniform(spark):
    rows = [
        (name, key)
        for name, alphabet in ENCODINGS.items()
        for key in keys(alphabet, 40, 400)
    ]
    tokens_df = create_local_dataframe(spark, rows, "encoding string, token string")
    result_pdf = tokens_df.withColumn(
        "p", randomness_p_value(col("token"), col("encoding"))
    ).toPandas()
    for _, p_values in result_pdf.groupby("encoding").p:
        np.testing.assert_allclose(
            p_values.quantile([0.05, 0.5, 0.9]), [0.05, 0.5, 0.9], atol=0.08
        )


def test_infers_encoding_with_smallest_matching_alphabet(spark):
    expected = {
        "9af": "hex",
        "Z27": "base32",
        "QZ": "upper_base36",
        "aZ": "base62",
        "a+Z": "base64",
    }
    tokens_df = create_local_dataframe(spark, zip(expected), "token string")
    assert (
        dict(tokens_df.select("token", infer_encoding(col("token"))).collect())
        == expected
    )


def test_detects_random_keys_without_flagging_words(spark):
    random_keys = [
        key
        for name in ("base32", "base36", "base62", "base64", "base64url", "upper_hex")
        for length in (20, 32, 64)
        for key in keys(ENCODINGS[name], length, 10)
    ]
    words = [
        generate_prose(n, 9).replace(" ", "")[: 20 + n % 10].lower() for n in range(500)
    ]
    docs_df = documents(
        spark, [f"see {token}, please" for token in random_keys + words + BENIGN_TEXTS]
    )
    detected_secrets = {
        row.text[span.start : span.end]
        for row in SecretScanner().scan(docs_df).collect()
        for span in row.secrets
    }
    assert sorted(detected_secrets - set(random_keys)) == []
    assert len(detected_secrets) >= 0.95 * len(random_keys)


def test_secret_findings_returns_counts_digest_and_spans(spark, data_dir):
    texts = pd.read_parquet(f"{data_dir}/documents.parquet").set_index("doc_id").text
    rows = queries.secret_findings(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for doc_id, *counts, digest, spans in rows:
        expected = ",".join(
            "%s:%d:%d" % span for span in brute_force.pattern_findings(texts[doc_id])
        )
        assert counts == [expected.count(kind) for kind in ("assign", "access", "hex")]
        assert (digest, spans) == (
            hashlib.sha256(expected.encode()).hexdigest(),
            expected,
        )
