"""Assign rows to shards using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
needed. Adding a shard moves only the rows assigned to it, an equal fraction of each existing shard.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from criticlens.llm.selection import MOST_BROADCAST_KEYS

# Multiplier of the 64-bit linear congruential generator specified by the algorithm.
MULTIPLIER = 2862933555777941757
# A key needs about ln(shards) jumps. The probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128
_LOW_32_MASK = 2**32 - 1


def jump_hash(key: Column, shards: int) -> Column:
    """Return the zero-based shard index for a 64-bit key."""
    if not 0 < shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")

    def make_acc(state: Column, shard: Column, target: Column) -> Column:
        fields = {"state": state, "shard": shard, "target": target}
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def jump(acc: Column, _: Column) -> Column:
        state = _next_state(acc["state"])
        jump_factor = lit(2.0**31) / (shiftrightunsigned(state, 33) + 1)
        next_acc = make_acc(state, acc["target"], (acc["target"] + 1) * jump_factor)
        return when(acc["target"] < shards, next_acc).otherwise(acc)

    jumps = sequence(lit(1), lit(min(shards, _MAX_JUMPS)))
    return aggregate(jumps, make_acc(key, lit(0), lit(0)), jump)["shard"].cast("int")


def _next_state(state: Column) -> Column:
    """Compute `state * MULTIPLIER + 1` mod 2**64 in 32-bit halves to avoid ANSI overflow errors."""
    mul_high, mul_low = divmod(MULTIPLIER + 2**31, 2**32)
    mul_low -= 2**31
    high = shiftrightunsigned(state, 32)
    low = state.bitwiseAND(_LOW_32_MASK)
    lower = low * mul_low + 1
    upper = (
        (high * mul_low).bitwiseAND(_LOW_32_MASK)
        + low * mul_high
        + shiftright(lower, 32)
    )
    return shiftleft(upper, 32).bitwiseOR(lower.bitwiseAND(_LOW_32_MASK))


def stable_key(key: Column | str) -> Column:
    """Hash the key's string form to 64 bits, so widening its type preserves shard assignments."""
    return xxhash64((col(key) if isinstance(key, str) else key).cast("string"))


def assign_shards(
    df: DataFrame,
    shards: int,
    row_id: str = "doc_id",
    key: str | None = None,
    buckets: int = 256,
) -> DataFrame:
    """Add `shard` and `slot`, the row's contiguous zero-based index within its shard.

    Rows are sharded by `key` (e.g. a source or duplicate group to co-locate), or by `row_id` if no
    key is given. Slots are ordered by hashed row id, giving a reproducible pseudo-random order. So
    that no task processes a whole shard or key, each shard's hash range is split into roughly
    `buckets` ranges. Rows are numbered per bucket, then offset by the counts of earlier buckets.

    All rows are kept. Rows with the same key, including null, share a shard, and get adjacent slots
    if they also share an id. Existing `shard` and `slot` columns are replaced. Empty input produces
    empty output.
    """
    bucket_bits = max(buckets, 2).bit_length() - 1
    id_hash = stable_key(row_id)
    bucketed = df.select(
        struct("*").alias("row"),
        id_hash.alias("hashed"),
        jump_hash(stable_key(key or row_id), shards).alias("shard"),
        shiftright(id_hash, 64 - bucket_bits).alias("cell"),
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("cell"))
    offsets = (
        bucketed.groupBy("shard", "cell")
        .count()
        .select("shard", "cell", (running_count - col("count")).alias("first"))
    )
    if shards << bucket_bits <= MOST_BROADCAST_KEYS:
        offsets = broadcast(offsets)
    row_number = F.row_number().over(
        Window.partitionBy("shard", "cell").orderBy("hashed")
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return (
        bucketed.join(offsets, ["shard", "cell"])
        .withColumn("slot", col("first") + row_number - 1)
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with slots ascending in file name order."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
