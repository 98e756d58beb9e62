"""Shared storage utilities: Hadoop file system access and per-run scratch space."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from criticlens.errors import JobError
from criticlens.session import session_settings

# Text and hash digests make up most stored bytes, and the default codec barely compresses digests.
COMPRESSION = "zstd"
# By default, shuffle files are not deleted until the application runs garbage collection.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialised_folders: WeakKeyDictionary[DataFrame, "NewFolder"] = WeakKeyDictionary()
_intermediate_dfs: ContextVar[list[DataFrame]] = ContextVar("interim")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def row_group_sizes(spark: SparkSession, path: str) -> list[int]:
    """Return a Parquet file's uncompressed bytes per row group, or an empty list for a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.isFile(hadoop_path):
        return []
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(file_system.getConf(), hadoop_path)
    return [row_group.getTotalByteSize() for row_group in footer.getBlocks().toArray()]


def total_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, creating parent folders as needed. Fails if the file exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class NewFolder:
    """A newly created folder. The path must not exist, so cleanup never deletes existing data."""

    def __init__(self, spark: SparkSession, path: str, temporary: bool = False):
        self.path = path
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise JobError(f"{path} exists already.")
        self._file_system.mkdirs(self._location)
        if temporary:
            self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder below `spark.checkpoint.dir`. It is removed when the application ends."""
    return _new_temp_folder(spark, purpose).path


def _new_temp_folder(spark: SparkSession, purpose: str) -> NewFolder:
    path = f"{_get_scratch_root(spark)}/criticlens-{purpose}-{uuid.uuid4().hex}"
    return NewFolder(spark, path, temporary=True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise JobError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    """Return a temporary scratch root for local sessions with no checkpoint directory."""
    folder = tempfile.mkdtemp(prefix="criticlens-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared scratch space and read it back.

    Use this to avoid recomputing results that several steps consume. Unlike a cache, the copy
    survives executor loss and uses no memory; it also allows column pruning and gives joins
    accurate size statistics.
    """
    folder = _new_temp_folder(rows.sparkSession, "rows")
    materialised_df = _materialise_to_parquet(rows.sparkSession, rows, folder.path)
    _materialised_folders[materialised_df] = folder
    _intermediate_dfs.get([]).append(materialised_df)
    return materialised_df


def release_materialised(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by `materialise`, ignoring any others."""
    for df in dfs:
        if folder := _materialised_folders.pop(df, None):
            folder.remove()


def materialise_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `compute`, cleaning up intermediate results and shuffle files."""
    intermediates: list[DataFrame] = []
    token = _intermediate_dfs.set(intermediates)
    try:
        with session_settings(spark, _SHUFFLE_CLEANUP_CONFIG):
            materialise(compute())
        result_df = intermediates.pop()
    finally:
        _intermediate_dfs.reset(token)
        release_materialised(*intermediates)
    _intermediate_dfs.get([]).append(result_df)
    return result_df


@contextmanager
def materialised(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialise a DataFrame for the duration of a `with` block, then delete its files.

    For a streaming micro-batch, pass the session to read it back with as `spark`, because the
    micro-batch's own session has AQE disabled.
    """
    spark = spark or rows.sparkSession
    folder = _new_temp_folder(spark, "step")
    try:
        yield _materialise_to_parquet(spark, rows, folder.path)
    finally:
        folder.remove()


def _materialise_to_parquet(
    spark: SparkSession, rows: DataFrame, folder: str
) -> DataFrame:
    rows.write.parquet(f"{folder}/data", compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(f"{folder}/data")
