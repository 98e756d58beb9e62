"""A Parquet file streaming source, and helpers for running queries over it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from criticlens.session import session_settings
from criticlens.sources.tables import SCHEMAS
from criticlens.sources.warehouse import Warehouse

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A streaming source of Parquet files arriving in a directory.

    Attributes:
        folder: The input directory.
        files_per_batch: Maximum number of files per micro-batch.
        interval: Trigger interval, such as '1 minute'. If unset, the query processes all
            available files and stops; the next run resumes from its checkpoint.
        state_partitions: Number of state store partitions, fixed permanently when the query
            first starts. Defaults to the session's number of shuffle partitions.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the files as a stream, using the declared schema of an input table."""
        reader = spark.readStream.schema(SCHEMAS[table_name])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def start(
        self, writer: DataStreamWriter, warehouse: Warehouse, name: str
    ) -> StreamingQuery:
        """Start a streaming query, or resume it from its checkpoint in the warehouse."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = f"{warehouse.root}/_checkpoints/{name}"
        spark = warehouse.spark
        config = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_CONFIG.items()
        }
        if self.state_partitions:
            config["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A streaming query copies the session config when it starts.
        with session_settings(spark, config):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)


def await_with_compaction(
    query: StreamingQuery, warehouse: Warehouse, interval_seconds: int = 300
) -> None:
    """Wait for a streaming query to terminate, periodically compacting tables while it runs."""
    while not query.awaitTermination(interval_seconds):
        warehouse.maintain()
    warehouse.maintain()
