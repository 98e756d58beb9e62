"""Versioned Parquet tables with atomic writes, so an interrupted job cannot corrupt them.

A table is a directory of numbered versions. Every write creates a new version, which is committed
only once Spark has written its `_SUCCESS` marker. Readers therefore never see a partial write, and
a job can read a table while overwriting it. Upserts are merge-on-read: they store only the changed
rows, which `compact` later merges without blocking writes.

Only one application may write to a table at a time.
"""

import json
import threading
import time
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, max_by
from pyspark.sql.types import StructType

from criticlens.errors import MissingInputError
from criticlens.operators.joins import semi_join, apply_bloom_filter
from criticlens.operators.shapes import union_all
from criticlens.sources import files

_FULL = "full"
_APPEND = "append"
_UPSERT = "upsert"
NUM_PARTITIONS = 16
# How long a superseded version is retained for queries that are still reading it.
GRACE_SECONDS = 3600


class _Version(NamedTuple):
    """A version covering `span` writes up to `number`. Both are zero-padded to sort by age."""

    number: str
    span: str
    kind: str
    partitions: str
    attempt: str
    tag: str

    @property
    def first(self) -> int:
        return int(self.number) - int(self.span) + 1


class Table:
    """A versioned table that supports upserts if it has a key, and appends otherwise.

    `spread_by` is an integer SQL expression derived from the key. Its value modulo `partitions` is
    a row's Parquet partition. The partition count is fixed until the table is overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        spread_by: str | None = None,
        partitions: int = NUM_PARTITIONS,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.spread_by = spread_by
        self.partitions = partitions
        self._written: dict[str, files.NewFolder] = {}
        self._replaced_at: dict[str, float] = {}
        self._writing = threading.RLock()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current())

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the DataFrame."""
        return self._resolved(self._required())

    def last_written(self) -> DataFrame:
        """Return the rows of the latest write, plus any since merged with them by compaction."""
        return _drop_tombstones(self._layer(self._required()[-1]))

    def find(self, keys_df: DataFrame, *join_keys: str) -> DataFrame:
        """Look up the current rows matching a set of stored keys, on the full or a partial key.

        Only the partitions for these keys are read, and only the matching rows are shuffled.
        """
        versions = self._required()
        df = union_all(map(self._layer, versions))
        if self.spread_by:
            partition_ids = keys_df.select(
                collect_set(self._partition(versions[0]))
            ).first()[0]
            df = df.where(col("_part").isin(partition_ids))
        else:
            df = apply_bloom_filter(df, keys_df, *(join_keys or self.key))
        matched_df = semi_join(df, keys_df, *(join_keys or self.key))
        return _drop_tombstones(
            self._latest(matched_df) if versions[1:] else matched_df
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage."""
        self._add(df, _FULL)
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append rows to a table without a key."""
        if self.key:
            raise ValueError(f"{self.path} has a key; upsert into it instead.")
        with self._writing:
            self._add(df, _APPEND if self.exists() else _FULL)

    def upsert(
        self, df: DataFrame, delete: Column | None = None, tag: str = ""
    ) -> None:
        """Atomically insert or replace rows by key.

        Args:
            df: At most one row per key.
            delete: Condition marking the rows whose key should be deleted instead.
            tag: Idempotency token. The write is skipped if the latest one had the same tag, which
                makes it safe to replay a stream's last micro-batch.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by.")
        is_deleted = lit(False) if delete is None else coalesce(delete, lit(False))
        with self._writing:
            versions = self._current()
            if not versions:
                self._add(df.where(~is_deleted), _FULL, tag)
            elif not tag or versions[-1].tag != tag:
                self._add(df.withColumn("_deleted", is_deleted), _UPSERT, tag)

    def compact(self) -> None:
        """Merge versions, starting from the oldest that is no larger than all later ones combined.

        The cost therefore scales with the bytes changed: a row is rewritten only as often as the
        data after it doubles, and the number of versions to read stays logarithmic.
        """
        versions = self._current()
        sizes = [
            files.total_size_bytes(self.spark, self._folder(version))
            for version in versions
        ]
        start_indices = [
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        ]
        if not start_indices:
            return
        oldest, *_, newest = versions_to_merge = versions[start_indices[0] :]
        if oldest.kind == _UPSERT:
            df = self._latest(union_all(map(self._layer, versions_to_merge))).drop(
                "_layer", "_part"
            )
        else:
            df = self._resolved(versions_to_merge)
        span = f"{int(newest.number) - oldest.first + 1:09d}"
        self._write(
            df, newest._replace(span=span, kind=oldest.kind, attempt=_new_attempt_id())
        )

    def retire(self, grace_seconds: float = GRACE_SECONDS) -> None:
        """Delete superseded versions written by this instance once their grace period expires."""
        now = time.monotonic()
        for path in filter(self._written.__contains__, self.superseded()):
            if now - self._replaced_at.setdefault(path, now) >= grace_seconds:
                self._written.pop(path).remove()
                del self._replaced_at[path]

    def superseded(self) -> list[str]:
        """List superseded version paths. A retention policy may delete those from past runs."""
        current = self._current()
        stale = (
            v
            for v in self._versions()
            if current and v < current[-1] and v not in current
        )
        return [self._folder(version) for version in stale]

    def _versions(self) -> list[_Version]:
        names = files.list_names(self.spark, self.path)
        return [_Version(*name.split("-", 5)) for name in names if name[0].isdigit()]

    def _folder(self, version: _Version) -> str:
        return f"{self.path}/{'-'.join(version)}"

    def _current(self) -> list[_Version]:
        """Return the latest committed full version and later committed deltas, oldest first."""
        current: list[_Version] = []
        for version in reversed(self._versions()):
            is_compacted = current and int(version.number) >= current[-1].first
            if not is_compacted and files.exists(
                self.spark, f"{self._folder(version)}/_SUCCESS"
            ):
                current.append(version)
                if version.kind == _FULL:
                    break
        return current[::-1]

    def _required(self) -> list[_Version]:
        if versions := self._current():
            return versions
        raise MissingInputError(
            f"No table at {self.path}; run the job that builds it first."
        )

    def _add(self, df: DataFrame, kind: str, tag: str = "") -> None:
        with self._writing:
            number = (
                max((int(version.number) for version in self._versions()), default=0)
                + 1
            )
            num_partitions = (
                str(self.partitions) if kind == _FULL else self._current()[0].partitions
            )
            self._write(
                df,
                _Version(
                    f"{number:09d}",
                    f"{1:09d}",
                    kind,
                    num_partitions,
                    _new_attempt_id(),
                    tag,
                ),
            )

    def _write(self, df: DataFrame, version: _Version) -> None:
        version_dir = self._folder(version)
        self._written[version_dir] = files.NewFolder(self.spark, version_dir)
        # An empty partitioned write produces no Parquet file to infer the schema from.
        files.write_text(self.spark, f"{version_dir}/_schema.json", df.schema.json())
        if self.spread_by:
            partitioned_df = df.withColumn("_part", self._partition(version)).hint(
                "rebalance", "_part"
            )
            writer = partitioned_df.write.partitionBy("_part")
        else:
            writer = df.write
        writer.parquet(version_dir, mode="append", compression=files.COMPRESSION)

    def _partition(self, version: _Version) -> Column:
        return expr(f"int(pmod({self.spread_by}, {version.partitions}))")

    def _layer(self, version: _Version) -> DataFrame:
        """Read one version, with the `_deleted` tombstone flag and its number as `_layer`."""
        version_dir = self._folder(version)
        schema_json = files.read_text(self.spark, f"{version_dir}/_schema.json")
        schema = StructType.fromJson(json.loads(schema_json))
        if self.spread_by:
            schema.add("_part", "integer")
        df = self.spark.read.schema(schema).parquet(version_dir)
        default_cols = {} if version.kind == _UPSERT else {"_deleted": lit(False)}
        return df.withColumns({**default_cols, "_layer": lit(int(version.number))})

    def _resolved(self, versions: list[_Version]) -> DataFrame:
        base_df = _drop_tombstones(
            union_all(self._layer(v) for v in versions if v.kind != _UPSERT)
        )
        upsert_dfs = [
            self._layer(version) for version in versions if version.kind == _UPSERT
        ]
        if not upsert_dfs:
            return base_df
        changes_df = union_all(upsert_dfs)
        latest_df = self._latest(changes_df) if len(upsert_dfs) > 1 else changes_df
        unchanged_df = base_df.join(changes_df, self.key, "left_anti")
        return unchanged_df.unionByName(_drop_tombstones(latest_df)).select(
            *base_df.columns
        )

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        # Aggregate each column separately so that unused columns are pruned before the shuffle.
        value_cols = (name for name in versioned_df.columns if name not in self.key)
        return versioned_df.groupBy(*self.key).agg(
            *(max_by(c, "_layer").alias(c) for c in value_cols)
        )


def _new_attempt_id() -> str:
    return uuid.uuid4().hex[:8]


def _drop_tombstones(versioned_df: DataFrame) -> DataFrame:
    return versioned_df.where(~col("_deleted")).drop("_deleted", "_layer", "_part")


# A live feed mostly updates recent weeks, which this maps to a few adjacent partitions.
_WEEK_PARTITION_EXPR = "unix_date(trunc(review_date, 'week')) div 7"
# Tables that support upserts: key columns and, for streaming lookups, a partition expression.
KEYED_TABLES = {
    "stage_reviews": (["review_id"], None),
    "review_feature_mart": (["review_id"], None),
    "critic_dimension": (["critic_name"], None),
    "anomaly_scores": (["review_id"], None),
    "delivered_reviews": (["file_name", "record_number"], None),
    "quarantined_records": (["file_name", "record_number"], None),
    "model_metrics": (["model_name"], None),
    "live_reviews": (["review_id"], None),
    "live_load_quality": (["week_start"], None),
    "live_critic_days": (["critic_name", "week", "review_date"], _WEEK_PARTITION_EXPR),
    "live_burst_alerts": (["critic_name", "review_date"], _WEEK_PARTITION_EXPR),
    "live_critic_reviews": (["critic_name", "title_id", "review_id"], "hash(title_id)"),
    "live_critic_stats": (["critic_name"], "hash(critic_name)"),
}


class Warehouse:
    """The tables and models of one deployment, under a root directory on shared storage.

    `partitions` is the partition count of the tables used for streaming lookups.
    """

    def __init__(
        self, spark: SparkSession, root: str, partitions: int = NUM_PARTITIONS
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.partitions = partitions
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts as long as the Spark application."""
        parallelism = spark.sparkContext.defaultParallelism
        return cls(spark, files.create_scratch_folder(spark, "warehouse"), parallelism)

    def table(self, name: str) -> Table:
        """Return the named table, whether or not it has been written yet."""
        layout = KEYED_TABLES.get(name, ([], None))
        table = Table(self.spark, f"{self.root}/{name}", *layout, self.partitions)
        return self._tables.setdefault(name, table)

    def read(self, name: str) -> DataFrame:
        """Read a table, raising `MissingInputError` if it has not been built."""
        return self.table(name).read()

    def read_if_present(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self.read(name) if self.table(name).exists() else None

    def register(self, *names: str) -> list[str]:
        """Create or replace temp views for the named tables that exist, and return their names."""
        existing_names = [name for name in names if self.table(name).exists()]
        for name in existing_names:
            self.read(name).createOrReplaceTempView(name)
        return existing_names

    def maintain(self, grace_seconds: float = GRACE_SECONDS) -> None:
        """Compact the tables in use and delete expired versions. Safe while streams are running."""
        for table in list(self._tables.values()):
            table.compact()
            table.retire(grace_seconds)
