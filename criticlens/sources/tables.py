"""Input table readers and their explicit schemas. Schema inference is never used."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from criticlens.sources.files import row_group_sizes

# Schema of a raw review as sent by its publisher, shared by dumps and deliveries.
REVIEW_RECORD_SCHEMA = (
    "title_id string, critic_name string, top_critic boolean, publisher_name string, "
    "review_type string, review_score string, review_date string, review_content string"
)

SCHEMAS = {
    "raw_reviews": f"{REVIEW_RECORD_SCHEMA}, loaded_at timestamp_ntz",
    "raw_titles": (
        "title_id string, title string, release_date string, consensus_rating double, "
        "consensus_status string, audience_rating double, audience_status string, studio string"
    ),
    "raw_corpus": "review string, sentiment string",
    "mirror_reviews": (
        "mirror_id bigint, title_slug string, critic_name string, creation_date string, "
        "is_top_critic string, review_state string, score_sentiment string, review_text string"
    ),
    "review_deliveries": "file_name string, delivered_at timestamp_ntz, csv_text string",
    "polish_reviews": (
        "post_id bigint, review string, sentiment int, author string, title_id string, "
        "posted_at timestamp_ntz, rating int, helpful_count int"
    ),
    "score_requests": (
        "request_id bigint, submitted_at timestamp_ntz, lang string, review_text string, "
        "declared_score double, reviews_last_7d int, days_since_release int, positive_ratio double"
    ),
    "text_vectors": "text_md5 string, embedding array<float>",
    "training_runs": (
        "run_id bigint, model_name string, finished_at timestamp_ntz, metrics_json string"
    ),
    "word_expansions": "short_form string, kind string, expansion string",
    "stop_words": "word string, lang string",
    "word_forms": "form string, lemma string, pos string, frequency bigint",
    "encoder_pieces": "piece string, vector array<float>",
    "encoder_matrices": "matrix string, width int, weights array<float>",
}
# Below this row group size, repartitioning is not worth the shuffle.
_REPARTITION_THRESHOLD_BYTES = 2_000_000


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like `scan_table`, repartitioning if needed for per-row parsing or cleaning."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder for expensive per-row processing.

    Each row group is read by one task, so a single file with too few row groups to use the cores
    is repartitioned after reading. A table of many files or row groups is never shuffled here.
    """
    df = spark.read.schema(schema).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    group_sizes = row_group_sizes(spark, path)
    if (
        0 < len(group_sizes) <= parallelism / 4
        and max(group_sizes) >= _REPARTITION_THRESHOLD_BYTES
    ):
        return df.repartition(parallelism, "_metadata.row_index")
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables from `data_dir`."""
    return [read_table(spark, data_dir, name) for name in names]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, with a size known to the optimiser."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
