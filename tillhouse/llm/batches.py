"""Helpers for running NumPy and Arrow code inside Spark tasks, on size-bounded slices of each batch."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillhouse.sources.storage import qualify_path, resolve_hadoop_path, scratch_path

SLICE_SIZE = 1 << 20

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_app_ids: set[str] = set()


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as an Arrow UDF.

    ``func`` is broadcast along with any model bound to it, so each worker loads the model once. It is called on
    slices of about ``SLICE_SIZE`` bytes or list items, measured on its first argument. A larger row is never split.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply_to_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in get_row_slices(columns[0]):
                yield broadcast_func.value(*(column[row_slice] for column in columns))
        release_memory()

    return arrow_udf(apply_to_slices, return_type)


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise retain every operator's peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def get_row_slices(values: pa.Array) -> list[slice]:
    """Return consecutive slices of a string, binary or list array, each of about ``SLICE_SIZE`` bytes or items."""
    if not len(values):
        return []
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy() + 1) // SLICE_SIZE
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    ]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings or binaries, and their start offsets plus the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable in the application's Python workers, wherever it is installed.

    Also lowers the Arrow batch size unless the session already sets it. Spark's default suits short rows; with
    documents, each task would hold several copies of a roughly 30 MB batch off-heap.
    """
    spark.conf.set(
        _BATCH_SIZE_SETTING, spark.conf.get(_BATCH_SIZE_SETTING, str(4 * SLICE_SIZE))
    )
    app_id = spark.sparkContext.applicationId
    if app_id in _prepared_app_ids:
        return
    path = scratch_path(spark, "library") + ".zip"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(_build_library_archive())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(qualify_path(spark, path))
    _prepared_app_ids.add(app_id)


@cache
def _build_library_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("tillhouse", resources.files("tillhouse"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
