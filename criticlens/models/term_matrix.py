"""Distributed document-term matrix, cached on the executors for repeated passes."""

import gc
import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from criticlens.kernels.sparse import SparseRows
from criticlens.models.vectoriser import Vectoriser

# Below this many entries, task launch overhead exceeds the compute time.
_ENTRIES_PER_TASK = 600_000
_MIN_TASKS = 4
# Maximum number of partial sums that one task merges in the tree reduction.
_FAN_IN = 32


class TermMatrix:
    """Blocks of sparse rows with their targets, one block per Arrow batch of documents."""

    def __init__(self, blocks: RDD, width: int):
        self._blocks, self.width = blocks, width
        totals = self.sum(lambda rows, y: np.array([len(y), len(rows.values), y.sum()]))
        self.height = int(totals[0])
        self.target_sum = totals[2]
        n_tasks = max(_MIN_TASKS, math.ceil(totals[1] / _ENTRIES_PER_TASK))
        self._merged = (
            blocks.coalesce(n_tasks) if n_tasks < blocks.getNumPartitions() else blocks
        )

    def sum(
        self,
        block_fn: Callable[[SparseRows, np.ndarray], np.ndarray],
        light: bool = False,
    ) -> np.ndarray:
        """Sum `block_fn(rows, targets)` over all blocks in one pass, using a tree reduction.

        Executors reduce to a few partial sums, so the amount collected does not grow with the data.
        Set `light` to coalesce small partitions when `block_fn` does few operations per entry.
        """
        rdd = self._merged if light else self._blocks
        width = self.width

        def sum_partition(blocks: Iterator[bytes]) -> Iterator[np.ndarray]:
            # Workers run garbage collection after every task. Freezing once excludes the loaded
            # modules, which saves about as much time as a pass takes.
            if not gc.get_freeze_count():
                gc.freeze()
            total = 0.0
            for lengths, columns, values, targets in map(pickle.loads, blocks):
                rows = SparseRows(
                    lengths, columns.astype(np.intp), values.astype(float), width
                )
                total = total + block_fn(rows, targets)
            yield total

        partial_sums = rdd.mapPartitions(sum_partition)
        # Unless `light`, partial sums take megabytes each, so the tree reduces them to just one.
        max_partitions = (
            _MIN_TASKS if light or rdd.getNumPartitions() <= _MIN_TASKS else 1
        )
        while partial_sums.getNumPartitions() > max_partitions:
            partial_sums = _reduce_tree_level(partial_sums)
        # Start from an empty block so the result has the right shape when there are no blocks.
        empty_block = SparseRows(
            np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0), width
        )
        return sum(partial_sums.collect(), block_fn(empty_block, np.zeros(0)))

    def gram_times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply each row of `vectors` by the Gram matrix (X^T X) in one pass."""
        return self.sum(
            lambda rows, _: np.array(
                [rows.transposed_dot(rows.dot(vector)) for vector in vectors]
            )
        )


def _reduce_tree_level(sums: RDD) -> RDD:
    """Run one tree reduction level, summing in partition order to keep rounding deterministic."""
    indexed = sums.mapPartitionsWithIndex(
        lambda index, part: ((index, x) for x in part)
    )
    grouped = indexed.partitionBy(math.ceil(sums.getNumPartitions() / _FAN_IN), int)
    return grouped.mapPartitions(
        lambda part: [sum(x for _, x in sorted(part, key=itemgetter(0)))]
    )


@contextmanager
def term_matrix(
    documents: DataFrame, vectoriser: Vectoriser, target: Column | None = None
) -> Iterator[TermMatrix]:
    """Encode documents once and cache them. Blocks are recomputed if an executor is lost.

    Passes run on an RDD, as in Spark ML, because a DataFrame would repeat query planning and
    Arrow conversion of every row on each pass.
    """
    encoder = vectoriser.encoder()
    index_dtype = np.min_scalar_type(encoder.width)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = encoder.encode(batch["text_cleaned"])
            # Downcast, since fetching blocks dominates each pass and most counts fit in a byte.
            count_dtype = np.min_scalar_type(int(rows.values.max(initial=0)))
            values = rows.values.astype(
                count_dtype if encoder.idf is None else np.float32
            )
            columns = rows.columns.astype(index_dtype)
            block = (
                rows.lengths,
                columns,
                values,
                batch["target"].to_numpy().astype(float),
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    targets = (lit(0) if target is None else target).alias("target")
    encoded = documents.select("text_cleaned", targets).mapInArrow(
        encode_batches, "block binary"
    )
    blocks = encoded.rdd.map(lambda row: bytes(row.block)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield TermMatrix(blocks, encoder.width)
    finally:
        blocks.unpersist()
