"""Filter documents by a table of keys, avoiding unnecessary shuffles of their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

# Tens of megabytes, assuming a few numeric fields per key.
MOST_BROADCAST_KEYS = 500_000


def document_key() -> Column:
    """Build the `document` key, which distinguishes documents even with null or duplicate ids."""
    return struct("doc_id", F.hash("text").alias("version")).alias("document")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough; larger tables are shuffled.

    Triggers a count, and expects a materialised table of fixed-width keys.
    """
    return broadcast(keys) if keys.count() <= MOST_BROADCAST_KEYS else keys


def filter_by_keys(
    key: Column, documents: DataFrame, keys: DataFrame, how: str
) -> DataFrame:
    """Semi-join or anti-join documents with a materialised, single-column table of keys."""
    lookup = broadcast_if_small(keys.toDF("key")).alias("wanted")
    return documents.join(lookup, key == col("wanted.key"), how)
