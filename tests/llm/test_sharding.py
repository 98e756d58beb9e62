"""Tests for jump consistent hashing and slot assignment within shards."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from criticlens.llm import queries, sharding
from criticlens.session import session_settings
from criticlens.sources.tables import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import final_plan


@pytest.mark.parametrize("shards", [1, 2, 24, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(shards)
    keys = [0, -1, 2**63 - 1, -(2**63), 2**32 - 1]
    keys += [rng.getrandbits(64) - 2**63 for _ in range(999)]
    keys_df = create_local_dataframe(spark, zip(keys), "key long")
    actual = dict(
        keys_df.select("key", sharding.jump_hash(col("key"), shards)).collect()
    )
    assert actual == {key: brute_force.jump_hash(key, shards) for key in keys}


def test_edge_case_rows_get_contiguous_slots_and_are_written_in_order(spark, tmp_path):
    docs_df = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, *["x"] * 300, *[(None, "y"), (5, "z")] * 90]
        )
    )
    sharded_df = sharding.assign_shards(docs_df.withColumn("slot", lit("old")), 3)
    assert sorted(sharded_df.columns) == sorted([*docs_df.columns, "shard", "slot"])
    assert Counter(sharded_df.drop("shard", "slot").collect()) == Counter(
        docs_df.collect()
    )
    assert "Python" not in final_plan(sharded_df)
    sharding.write_shards(sharded_df, str(tmp_path / "out"))
    for shard in range(3):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = pd.concat(map(pd.read_parquet, files)).slot.tolist()
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(documents(spark, []), 3).isEmpty()


@pytest.mark.parametrize("shards, broadcast", [(24, True), (100_000, False)])
def test_hot_key_maps_to_one_shard_but_spans_multiple_partitions(
    spark, shards, broadcast
):
    source_col = when(col("id") % 3 > 0, col("id") % 200).alias("source")
    docs_df = spark.range(9000).select(col("id").alias("doc_id"), source_col)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        sharded_df = sharding.assign_shards(docs_df, shards, key="source")
        assert ("BroadcastExchange" in final_plan(sharded_df)) == broadcast
        result_pdf = sharded_df.withColumn("task", spark_partition_id()).toPandas()
    assert (result_pdf.groupby("source", dropna=False).shard.nunique() == 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result_pdf.groupby("shard").slot
    )
    hot_key_pdf = result_pdf[result_pdf.source.isna()]
    assert len(hot_key_pdf) == 3000 and hot_key_pdf.task.value_counts().max() < 750


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark, data_dir):
    result_pdf = queries.shard_assignments(spark, data_dir).toPandas()
    moved_pdf = result_pdf[result_pdf.shard != result_pdf.grown_shard]
    assert set(result_pdf.shard) == set(range(24)) and set(moved_pdf.grown_shard) == {
        24
    }
    assert len(moved_pdf) / len(result_pdf) == pytest.approx(1 / 25, abs=0.02)
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result_pdf.groupby("shard").slot
    )
    joined_pdf = result_pdf.merge(
        pd.read_parquet(f"{data_dir}/documents.parquet"), validate="1:1"
    )
    assert (
        joined_pdf["size"] == joined_pdf.text.str.encode("utf-8").str.len() + 8
    ).all()
