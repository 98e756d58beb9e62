"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from criticlens.sources.tables import read_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])
