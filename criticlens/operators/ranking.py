"""Global ranking without moving all rows to a single partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from criticlens.sources.files import materialise
from criticlens.sources.tables import create_local_dataframe


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top k rows with their `rank`. Each task keeps a local top k; only k are ranked."""
    top_rows = (
        df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.withColumn("rank", (monotonically_increasing_id() + 1).cast("int"))


def with_rank(df: DataFrame, *order_by: Column | str, name: str = "rank") -> DataFrame:
    """Add a global 1-based row number. The ordering must have no ties.

    Rows are range-partitioned, then sorted and numbered within each partition. The result is
    materialised because the sampled range boundaries would change on recomputation. Each
    partition's numbers are then offset by the row count of the preceding partitions. Only one
    row per partition is collected and broadcast.
    """
    partitioned = materialise(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min(name), count("*")).collect()
    )
    offsets, next_rank = [], 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_rank - first_id))
        next_rank += row_count
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    return (
        partitioned.join(broadcast(offsets_df), "_range")
        .withColumn(name, col(name) + col("_shift"))
        .drop("_range", "_shift")
    )
