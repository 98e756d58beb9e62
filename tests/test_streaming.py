"""Tests that streaming output matches batch output regardless of micro-batching or restarts."""

import re

import pyarrow.parquet as pq
import pytest

from criticlens.sources.warehouse import Table
from criticlens.streaming import reviews
from criticlens.streaming.feed import Feed
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    review,
    stopping_at,
    write_table,
)


@pytest.mark.parametrize(
    "start, result, sql, stopped_in",
    [
        (reviews.keep_reviews_staged, "live_reviews", "reviews_with_copies", None),
        (reviews.watch_load_quality, "live_load_quality", "weekly_load_quality", None),
    ],
)
def test_stream_matches_batch_query_after_mid_batch_restart(
    warehouse, awkward_dir, tmp_path, start, result, sql, stopped_in
):
    rows = pq.read_table(f"{awkward_dir}/raw_reviews.parquet").to_pylist()
    feed = Feed(str(tmp_path / "arrivals"), files_per_batch=1, state_partitions=2)
    for part in (0, 1):
        write_table(tmp_path / "arrivals", "raw_reviews", rows[part::3], f"part{part}")
    with stopping_at(warehouse.table(stopped_in or result), earlier_writes=1):
        start(warehouse, feed).awaitTermination()
    write_table(tmp_path / "arrivals", "raw_reviews", rows[2::3], "part2")
    start(warehouse, feed).awaitTermination()

    expected = run_reference_sql(sql, awkward_dir)
    assert len(expected) > 0
    assert_same_rows(warehouse.read(result).select(expected.column_names), expected)
