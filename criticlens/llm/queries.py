"""Named queries that apply each corpus operator to a full table in a data directory."""

import hashlib
from collections.abc import Iterator
from importlib.resources import files
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from criticlens.llm import bpe, sharding
from criticlens.llm.chat import ChatFormatter
from criticlens.llm.decontamination import Decontaminator
from criticlens.llm.expressions import null_to_empty, total
from criticlens.llm.extraction import extract_main_text
from criticlens.llm.language import LanguageIdentifier
from criticlens.llm.near_duplicates import NearDuplicateFinder
from criticlens.llm.quality import QualityFilter
from criticlens.llm.repeats import PassageDeduplicator
from criticlens.llm.secret_scan import PATTERNS, SecretScanner
from criticlens.llm.tables import read_table

CORPUS_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"
SHARDS = 24


def reference_sql(name: str) -> str:
    """Load reference DuckDB SQL from `sql/`, used to test the columns expressible in SQL."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = QualityFilter().assess(read_table(spark, data_dir, "documents"))
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text decoded from the token ids.

    SHA-256 is sequential, so each conversation's parts stream through a single task in batches.
    """
    formatter = ChatFormatter(bpe.load_vocabulary(CHAT_TOKENIZER))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts = formatter.read_back(formatter.format(conversations)).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        concat_ws("", lines).alias("transcript"),
        "loss_text",
        length("formatted").alias("formatted_chars"),
    )
    schema = StructType.fromDDL(
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
    arrow_type = pa.struct(to_arrow_schema(schema))

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            (key, *_digest(group))
            for key, group in groupby(rows, lambda r: r["conv_id"])
        )
        while chunk := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(hash_conversations, schema)


def _digest(parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text."""
    tokens = bpe.encode_and_decode(col("text"), bpe.load_vocabulary(CORPUS_TOKENIZER))
    return documents.select("doc_id", tokens.alias("tokens")).select(
        "doc_id",
        size("tokens.ids").cast("bigint").alias("n_tokens"),
        "tokens.ids_sha256",
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
        "tokens.ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, data_dir, "documents")).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and duplicate passages of 20+ words, keeping the first occurrence.

    A duplicate passage of 50 words is always detected, even mid-sentence. `has_repeats` flags only
    passages of 20+ words; a short duplicate line is removed without setting it.
    """
    deduplicator = PassageDeduplicator(unit="piece", min_words=20)
    lengths = transform("removed", lambda span: span["end"] - span["start"])
    return deduplicator.remove(
        read_table(spark, data_dir, "documents"), flag="has_repeats"
    ).select(
        "doc_id",
        "has_repeats",
        total(lengths).alias("removed_chars"),
        "removed",
        "text",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and return its best match."""
    documents, benchmark = (
        read_table(spark, data_dir, x) for x in ("documents", "benchmark")
    )
    return Decontaminator().assess(documents, benchmark)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", entries)

    scanned = SecretScanner().scan(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking texts at 85% similarity or more."""
    return NearDuplicateFinder(min_percent=85).group(
        read_table(spark, data_dir, "documents")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = LanguageIdentifier().fit(documents.where(~held_out))
    return model.predict(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.label").alias("lang_pred"),
        col("language.margin").alias("score"),
        col("language.accepted").alias("kept"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    text = null_to_empty("text")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.jump_hash(sharding.stable_key("doc_id"), SHARDS + 1)
    return sharding.assign_shards(records, SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )
