"""Ingest CSV dumps and deliveries into raw tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from criticlens.errors import MissingInputError
from criticlens.jobs.parallel import run_concurrently
from criticlens.operators.shapes import union_all
from criticlens.sources import files
from criticlens.sources.csv_files import parse_deliveries, read_csv
from criticlens.sources.tables import REVIEW_RECORD_SCHEMA, SCHEMAS
from criticlens.sources.warehouse import Warehouse

DUMP_SCHEMAS = {
    "raw_reviews": REVIEW_RECORD_SCHEMA,
    "raw_titles": SCHEMAS["raw_titles"],
    "raw_corpus": SCHEMAS["raw_corpus"],
}
REQUIRED_DUMPS = ("raw_reviews", "raw_titles")
QUARANTINE_COLUMNS = ("file_name", "record_number", "problem", "record")
_REVIEW_FIELDS = [field.split()[0] for field in REVIEW_RECORD_SCHEMA.split(", ")]


def ingest_dumps(warehouse: Warehouse, source_dir: str) -> dict[str, DataFrame]:
    """Overwrite each raw table from `<source_dir>/<table>.csv` and return the raw tables.

    The audience corpus is optional because it only supplements the sentiment training data.
    """
    spark = warehouse.spark
    paths = {name: f"{source_dir}/{name}.csv" for name in DUMP_SCHEMAS}
    available_dumps = [
        name for name, path in paths.items() if files.exists(spark, path)
    ]
    missing_paths = [
        paths[name] for name in REQUIRED_DUMPS if name not in available_dumps
    ]
    if missing_paths:
        raise MissingInputError(
            f"Required dumps are missing: {', '.join(missing_paths)}."
        )

    def load_dump(name: str) -> None:
        warehouse.table(name).replace(read_csv(spark, paths[name], DUMP_SCHEMAS[name]))

    run_concurrently(spark, *(partial(load_dump, name) for name in available_dumps))
    return {name: warehouse.read(name) for name in warehouse.register(*DUMP_SCHEMAS)}


def ingest_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Ingest unprocessed files and return all valid records loaded so far."""
    with new_records(warehouse, deliveries, "loaded_files"):
        return warehouse.read("delivered_reviews").drop("record_number")


@contextmanager
def new_records(
    warehouse: Warehouse, deliveries: DataFrame, ledger: str
) -> Iterator[DataFrame]:
    """Ingest files not yet listed in the `ledger` table and yield their valid records.

    Valid records are upserted into `delivered_reviews` and malformed ones into
    `quarantined_records`. Files are added to the ledger when the block exits successfully.
    Records are keyed by file name and record number, so reruns are idempotent.
    """
    ledger_table = warehouse.table(ledger)
    new_deliveries = (
        deliveries.join(ledger_table.read(), "file_name", "left_anti")
        if ledger_table.exists()
        else deliveries
    )
    with files.materialised(parse_deliveries(new_deliveries)) as records:
        valid_df = records.where("problem IS NULL").drop("problem", "record")
        malformed_df = records.dropna(subset="problem").select(*QUARANTINE_COLUMNS)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table("delivered_reviews").upsert(valid_df),
            lambda: warehouse.table("quarantined_records").upsert(malformed_df),
        )
        yield valid_df
    ledger_table.append(new_deliveries.select("file_name"))


def write_increment(warehouse: Warehouse, raw_reviews: DataFrame) -> None:
    """Append raw reviews that arrived after the dump. Writing them twice only adds duplicates."""
    warehouse.table("review_increments").append(raw_reviews.select(_REVIEW_FIELDS))


def union_incremental_reviews(
    warehouse: Warehouse, raw_reviews: DataFrame
) -> DataFrame:
    """Union a review dump with all stored increments and deliveries."""
    incremental_dfs = map(
        warehouse.read_if_present, ("review_increments", "delivered_reviews")
    )
    source_dfs = (df for df in (raw_reviews, *incremental_dfs) if df is not None)
    return union_all(df.select(_REVIEW_FIELDS) for df in source_dfs)
