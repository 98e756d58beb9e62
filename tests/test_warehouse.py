"""Tests for warehouse tables, the metrics store and data quality checks."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from criticlens.errors import DataTestError, MissingInputError
from criticlens.jobs import build
from criticlens.sources.tables import create_local_dataframe, read_tables
from criticlens.sources.warehouse import Table
from tests.support import stopping_at


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), ["key"])


@pytest.fixture
def pairs(spark):
    return lambda **rows: create_local_dataframe(
        spark, rows.items(), "key string, value int"
    )


def test_upsert_inserts_updates_and_deletes(table, pairs):
    snapshot_df = table.replace(pairs(a=1, b=1, c=1))
    table.upsert(pairs(b=2, c=0, d=2), delete=col("value") == 0)
    table.upsert(pairs(d=None, e=3))
    reopened = Table(table.spark, table.path, ["key"])
    assert dict(reopened.read().collect()) == {"a": 1, "b": 2, "d": None, "e": 3}
    assert dict(reopened.find(pairs(a=0, c=0, d=0, z=0)).collect()) == {
        "a": 1,
        "d": None,
    }
    assert snapshot_df.count() == 3


def test_uncommitted_version_is_ignored(table, pairs):
    with stopping_at(table):
        table.replace(pairs(a=1))
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(pairs(a=2))
    with stopping_at(table):
        table.upsert(pairs(a=3))
    table.upsert(pairs(b=4))
    assert dict(table.read().collect()) == {"a": 2, "b": 4}


def test_compaction_preserves_rows_and_tag(table, pairs):
    for batch_id, key in enumerate("abc"):
        table.upsert(pairs(**{key: batch_id, "last": batch_id}), tag=f"batch{batch_id}")
    assert table.superseded() == []
    with stopping_at(table):
        table.compact()
    assert table.superseded() == []
    table.compact()
    table.upsert(pairs(last=99), tag="batch2")
    assert dict(table.read().collect()) == {"a": 0, "b": 1, "c": 2, "last": 2}
    assert len(table.superseded()) >= 3


def test_compaction_merges_small_deltas_without_full_rewrite(spark, table, pairs):
    table.replace(
        spark.range(20_000).selectExpr("string(id) AS key", "int(id) AS value")
    )
    for changes in ({"1": -1}, {"2": 0}, {"1": -2}):
        table.upsert(pairs(**changes), delete=col("value") == 0)
    table.compact()
    assert len(table.superseded()) == 3 and not any(
        "-full-" in path for path in table.superseded()
    )
    table.upsert(pairs(new=7))
    keys_df = pairs(**dict.fromkeys(["1", "2", "3", "new"]))
    assert dict(table.find(keys_df).collect()) == {"1": -2, "3": 3, "new": 7}
    assert table.read().count() == 20_000


def test_run_deletes_only_its_own_versions_after_grace_period(table, pairs):
    Table(table.spark, table.path).replace(pairs(a=0))
    for value in (1, 2):
        table.replace(pairs(a=value))
    table.retire()
    assert len(table.superseded()) == 2
    table.retire(grace_seconds=0)
    assert [Path(path).name[:9] for path in table.superseded()] == ["000000001"]
    assert dict(table.read().collect()) == {"a": 2}


def test_partitioned_table_preserves_partition_count_and_can_be_empty(
    spark, tmp_path, pairs
):
    def open_table(num_partitions: int) -> Table:
        return Table(
            spark, str(tmp_path / "spread"), ["key"], "ascii(key)", num_partitions
        )

    assert open_table(4).replace(pairs()).columns == ["key", "value"]
    open_table(3).upsert(pairs(a=1, b=2, c=3))
    assert dict(open_table(5).find(pairs(b=0, z=0)).collect()) == {"b": 2}
    assert open_table(5).find(pairs()).isEmpty()


def run(run_id: int, model: str, day: int, metrics_json: str | None) -> dict:
    finished_at = datetime(2024, 1, day)
    return dict(
        run_id=run_id,
        model_name=model,
        finished_at=finished_at,
        metrics_json=metrics_json,
    )


def test_duplicate_titles_block_training(spark, warehouse, awkward_dir):
    reviews, titles = read_tables(spark, awkward_dir, "raw_reviews", "raw_titles")
    build.build_warehouse(warehouse, reviews, titles.union(titles), None)
    with pytest.raises(DataTestError, match="stage_titles.title_id unique"):
        build.require_valid_marts(warehouse)
