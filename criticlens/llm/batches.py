"""Apply a Python function to a column in size-bounded slices."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20


def iter_slices(values: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of up to `most_bytes`. An oversized value gets its own slice."""
    if values.nbytes <= most_bytes or len(values) == 1:
        yield values
    else:
        yield from iter_slices(values[: len(values) // 2], most_bytes)
        yield from iter_slices(values[len(values) // 2 :], most_bytes)


def map_slices(
    column: Column,
    func: Callable[[pa.Array], pa.Array | list],
    return_type: str,
    most_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF with one result per value. Pass multiple inputs as a struct.

    These functions need many times their input size in working memory, so they receive slices
    rather than whole Spark batches.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch, most_bytes):
                yield pa.array(func(values), arrow_type)

    # Mark the UDF nondeterministic so the optimiser cannot duplicate it in a filter on its result.
    return arrow_udf(apply, spark_type).asNondeterministic()(column)
