"""Shared test helpers for building input data and comparing results."""

import itertools
import math
import random
import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from criticlens.plans.reference import reference_sql
from criticlens.session import session_settings
from criticlens.sources.tables import SCHEMAS
from criticlens.sources.warehouse import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def review(**overrides) -> dict:
    """Build a synthetic raw review that passes staging, with optional field overrides."""
    return {
        "title_id": "m/one",
        "critic_name": "Ada",
        "top_critic": True,
        "publisher_name": "Daily",
        "review_type": "Fresh",
        "review_score": "4/5",
        "review_date": "2020-03-01",
        "review_content": "A fine film.",
        "loaded_at": datetime(2020, 3, 2),
        **overrides,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    )


def make_dataframe(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_table(
    data_dir: Path, name: str, rows: list[dict], file_name: str | None = None
) -> None:
    data_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), data_dir / f"{file_name or name}.parquet"
    )


def run_reference_sql(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the named reference query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                parquet_path = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(parquet_path)).create_view(path.stem)
        return conn.sql(reference_sql(query_name)).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to about 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark, job: Callable[[], object]) -> int:
    """Run a job with automatic broadcast joins disabled and return the shuffle bytes written."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job()
    return get_total_shuffle_bytes() - bytes_before


def make_long_reviews(count: int, content_length: int) -> list[dict]:
    """Build synthetic reviews by up to 50 critics, using random letters to resist shuffle compression."""
    rng = random.Random(0)
    return [
        review(
            critic_name=f"Critic {i % 50}",
            publisher_name=f"Paper {i % 50}",
            review_score=f"{rng.randint(1, 5)}/5",
            review_content="".join(
                rng.choices(string.ascii_lowercase, k=content_length)
            ),
        )
        for i in range(count)
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(table: Table, earlier_writes: int = 0) -> Iterator[None]:
    """Inject and expect a crash during a table write, leaving data files but no _SUCCESS marker."""
    original_write = table._write
    write_counter = itertools.count()

    def write_with_crash(*args) -> None:
        original_write(*args)
        if next(write_counter) == earlier_writes:
            (max(Path(table.path).iterdir()) / "_SUCCESS").unlink()
            raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(table, "_write", write_with_crash):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
