"""Utilities for any file system that Spark can access, and scratch space shared by all executors."""

import json
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scratch_roots: dict[str, str] = {}
_scratch_lock = threading.Lock()
_scoped_scratch_root: ContextVar[str | None] = ContextVar(
    "short_lived_root", default=None
)


def join_path(directory: str, *parts: str) -> str:
    """Join path components onto a directory, which may be a URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its file system scheme and no relative components."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def folder_size(spark: SparkSession, directory: str) -> tuple[int, int]:
    """Return the file count and total bytes under a directory, or ``(0, 0)`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return 0, 0
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for a DataFrame without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's auto-broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def write_json_file(
    spark: SparkSession, directory: str, name: str, content: Any
) -> None:
    """Atomically write a small JSON file to a directory, never overwriting an existing file."""
    fs, temp_path = resolve_hadoop_path(
        spark, join_path(directory, f"_{uuid.uuid4().hex}")
    )
    _, target_path = resolve_hadoop_path(spark, join_path(directory, name))
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(join_path(directory, name))


def read_json_file(spark: SparkSession, directory: str, name: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, join_path(directory, name))
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared scratch directory. It is deleted when the application exits."""
    return join_path(
        _scoped_scratch_root.get() or _get_or_create_scratch_root(spark),
        f"{prefix}-{uuid.uuid4().hex[:12]}",
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory within the block and delete it on exit, so a stream does not fill the disk."""
    root = scratch_path(spark, "step")
    fs, hadoop_path = resolve_hadoop_path(spark, root)
    fs.mkdirs(hadoop_path)
    token = _scoped_scratch_root.set(root)
    try:
        yield
    finally:
        _scoped_scratch_root.reset(token)
        fs.delete(hadoop_path, True)


def output_path(spark: SparkSession, directory: str | None, name: str) -> str:
    """Return the path for a named output under ``directory``, or in scratch space if no directory is given."""
    return join_path(directory, name) if directory else scratch_path(spark, name)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, so it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage and gives the planner the actual size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_or_create_scratch_root(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _scratch_lock:
        if app_id not in _scratch_roots:
            root = join_path(
                _get_checkpoint_dir(spark), f"tillhouse-{uuid.uuid4().hex}"
            )
            fs, hadoop_path = resolve_hadoop_path(spark, root)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _scratch_roots[app_id] = root
        return _scratch_roots[app_id]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
