"""Skew-tolerant joins and Bloom filter helpers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Bloom filter size in bits, fixed regardless of the number of keys.
_BLOOM_FILTER_BITS = 1 << 26


def join_dimension(
    facts: DataFrame, dimension: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a fact table to a dimension table that has one row per join key.

    Critics, titles and publishers all grow with the data, so no broadcast hint is used. Spark
    broadcasts the dimension if it turns out to be small. Otherwise it shuffles both sides, and
    adaptive query execution (AQE) splits a hot key's fact rows across tasks.

    AQE only splits a skewed join if both sides have a dedicated shuffle and no downstream step
    reuses its partitioning. A plain join with an aggregate on the same key meets neither
    condition. A null-safe join on copies of the keys guarantees both, and also makes null keys
    match each other. Unlike a struct key, it lets the sort compare most rows by key prefix
    without reading the full row.
    """
    fact_keys = {f"_key_{i}": col(key) for i, key in enumerate(keys)}
    dimension_keys = {f"_match_{i}": col(key) for i, key in enumerate(keys)}
    conditions = [
        col(left).eqNullSafe(col(right))
        for left, right in zip(fact_keys, dimension_keys)
    ]
    keyed_dimension = dimension.withColumns(dimension_keys).drop(*keys)
    return (
        facts.withColumns(fact_keys)
        .join(keyed_dimension, conditions, how)
        .drop(*fact_keys, *dimension_keys)
    )


def semi_join(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose key is in `keys_df`. If `keys_df` is small, `df` is not shuffled."""
    return join_dimension(df, keys_df.select(*keys).distinct(), *keys, how="left_semi")


def with_bloom_filter_flag(
    df: DataFrame, keys_df: DataFrame, flag_col: str, *keys: str
) -> DataFrame:
    """Flag every row whose key is in `keys_df`, with possible false positives.

    Each key sets one bit of a bounded-size, broadcast Bloom filter, so `df` is never shuffled.
    """
    bit_index = pmod(xxhash64(*keys), lit(_BLOOM_FILTER_BITS))
    word_index = shiftright(bit_index, 6).alias("_word")
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    cast_keys_df = keys_df.select(
        [col(k).try_cast(df.schema[k].dataType).alias(k) for k in keys]
    )
    bloom_filter = cast_keys_df.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    is_set = coalesce(col("_bits").bitwiseAND(mask) != 0, lit(False))
    joined = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    return joined.select(*df.columns, is_set.alias(flag_col))


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus any false positives, without shuffling `df`."""
    flagged = with_bloom_filter_flag(df, keys_df, "_possible", *keys)
    return flagged.where("_possible").drop("_possible")


def bloom_anti_join(df: DataFrame, exclude_df: DataFrame, *keys: str) -> DataFrame:
    """Anti join using a Bloom filter. Scans `df` twice, but shuffles only candidate matches."""
    flagged = with_bloom_filter_flag(df, exclude_df, "_possible", *keys)
    false_positives = flagged.where("_possible").join(
        exclude_df, list(keys), "left_anti"
    )
    return flagged.where("NOT _possible").unionByName(false_positives).drop("_possible")
