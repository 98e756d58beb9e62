"""Pipeline that converts raw documents into training tokens.

Each stage takes the SparkSession, the previous stage's output, and the data directory. Every stage
except the last preserves the document schema. See each stage's operator in `criticlens.llm` for
how it handles nulls, empty text and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from criticlens.llm.decontamination import Decontaminator
from criticlens.llm.language import LanguageIdentifier
from criticlens.llm.near_duplicates import NearDuplicateFinder
from criticlens.llm.queries import tokenize_documents
from criticlens.llm.secret_scan import SecretScanner
from criticlens.llm.tables import read_table
from criticlens.session import build_session
from criticlens.sources.files import materialise


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the documents, label them, and drop unidentified ones."""
    return LanguageIdentifier().fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at an 80% similarity threshold and keep the lowest ID in each cluster."""
    return NearDuplicateFinder().keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return Decontaminator().keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a redaction marker. No documents are dropped."""
    return SecretScanner().redact(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and the decoded text."""
    return tokenize_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
