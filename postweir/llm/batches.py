"""Run vectorized Python functions on column slices to keep task memory bounded."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from postweir.session import is_local

# Target slice size, in bytes of text or list elements. A slice may exceed it by at most one value.
SLICE_SIZE = 2 << 20
# Spark's 64 MB default suits numeric rows, but a worker holds several copies of a text batch.
_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
# Groups below this size in bytes free too little memory to justify the cost of releasing it.
_MEMORY_RELEASE_THRESHOLD = 1 << 18


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8, as Arrow kernels require."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_slices(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply an Arrow function to slices of a string or array column, with one result per value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in _split_by_size(batch, size):
                yield func(batch[row_slice])
        release_memory()

    _prepare_workers()
    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(values)


def flat_map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Slice record batches by ``text`` size and map each slice to any number of rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _split_by_size(batch["text"], size):
                yield func(batch[row_slice])
        release_memory()

    _prepare_workers()
    return df.withColumn("text", sanitize_text()).mapInArrow(apply, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Map each group to any number of rows. The caller must bound the group size."""

    def apply(group: pa.Table) -> pa.Table:
        result = func(group)
        if group.nbytes >= _MEMORY_RELEASE_THRESHOLD:
            release_memory()
        return result

    _prepare_workers()
    return groups.applyInArrow(apply, schema)


def release_memory() -> None:
    """Release unused memory to the OS, since idle workers stay alive during later stages."""
    pa.default_memory_pool().release_unused()
    # Trim the ``malloc`` heap, where NumPy and pandas allocate their arrays.
    pa.system_memory_pool().release_unused()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from a NumPy array split at the given offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets, including the final end offset."""
    offsets = sizes_to_offsets(pc.binary_length(strings).to_numpy())
    joined = pc.binary_join(
        list_array(strings.cast(pa.binary()), np.array([len(strings)])), b""
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8), offsets


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def _split_by_size(values: pa.Array, size: int) -> list[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
    _, slice_starts = np.unique(offsets // size, return_index=True)
    return [slice(start, end) for start, end in pairwise([*slice_starts, len(values)])]


def _prepare_workers() -> None:
    """Cap the Arrow batch size unless already set, and make this package importable on workers."""
    spark = SparkSession.active()
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_BYTES_CONF)
    # A cluster has the package installed, but a local run may have it on ``sys.path`` only.
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    python_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if is_local(sc.master) and root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*python_paths, root])
        )
