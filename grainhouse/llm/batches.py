"""Helpers for running vectorized Arrow and NumPy code in Spark tasks on size-bounded record batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import groupby, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import grainhouse
from grainhouse.llm.vectors import lengths_to_offsets, run_bounds
from grainhouse.operators.skew import repartition_for_fanout
from grainhouse.sources.folder import Folder
from grainhouse.sources.scratch import get_application_folder

# Intermediate arrays use tens of bytes of memory per byte of input text.
BATCH_BYTES = 2 << 20

Columns = Mapping[str, Any]


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch of about ``batch_bytes`` and return its output columns as a DataFrame."""
    return map_batch_stream(df, lambda batches: map(func, batches), schema, batch_bytes)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`map_batches`, but pass ``func`` complete groups, each sorted by ``order``, and their offsets.

    Many small groups are processed in one call. The caller must bound the group size, and keys must not be null.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_groups(batches, keys):
            yield func(batch, _group_bounds(batch, keys))

    return map_batch_stream(
        repartition_for_fanout(df, *keys).sortWithinPartitions(*keys, *order),
        apply,
        schema,
    )


def map_batch_stream(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of batches and return the columns it yields as a DataFrame."""
    _ship_package(df.sparkSession.sparkContext, get_application_folder(df.sparkSession))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(apply, schema)


def apply_batch_udf(
    spark: SparkSession,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **inputs: Column,
) -> Column:
    """Compute a struct column by applying ``func`` to batches of ``inputs``, with one output row per input row."""
    _ship_package(spark.sparkContext, get_application_folder(spark))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    input_names = list(inputs)

    def apply(*arrays: pa.Array) -> pa.Array:
        batches = _split_batch(pa.record_batch(list(arrays), input_names), BATCH_BYTES)
        return pa.concat_batches(
            [_to_record_batch(func(batch), arrow_schema) for batch in batches]
        ).to_struct_array()

    return arrow_udf(apply, schema)(*inputs.values())


def split_stream_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches into ``(key value, batch iterator)`` pairs. The input must be sorted by ``key``."""
    chunks = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(_group_bounds(batch, [key]))
    )
    return groupby(chunks, key=lambda chunk: chunk[key][0].as_py())


def column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a column without nulls to a NumPy array."""
    return batch[name].to_numpy(zero_copy_only=False)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pad_texts(texts: pa.Array, before: bytes = b"", after: bytes = b"") -> pa.Array:
    """Return each text as bytes with prefix ``before`` and suffix ``after``. Nulls are treated as empty."""
    prefix, suffix, separator = (
        pa.scalar(value, pa.large_binary()) for value in (before, after, b"")
    )
    return pc.binary_join_element_wise(
        prefix, texts.cast(pa.large_binary()).fill_null(b""), suffix, separator
    )


def build_list_array(values: Any, parent_indices: np.ndarray, n_lists: int) -> pa.Array:
    """Group ``values`` into ``n_lists`` lists. The values must already be sorted by ``parent_indices``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(parent_indices, minlength=n_lists)).astype(
            np.int32
        ),
        values,
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type, safe=False)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


def _split_batch(batch: pa.RecordBatch, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    row_bytes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    for start, stop in pairwise(
        run_bounds(lengths_to_offsets(row_bytes)[:-1] // batch_bytes)
    ):
        yield batch[start:stop]


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        if last_group_start := _group_bounds(buffered, keys)[-2]:
            yield buffered[:last_group_start]
            buffered = buffered[last_group_start:]
    if buffered is not None:
        yield buffered


def _group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return run_bounds(*(column_to_numpy(batch, key) for key in keys))


@cache
def _ship_package(context: SparkContext, shared_folder: str) -> None:
    """Distribute this package once per application so that executors can import it without installing it."""
    package_dir = Path(grainhouse.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    Folder(context, shared_folder).add_bytes(
        "grainhouse-modules.zip", archive.getvalue()
    )
    context.addPyFile(f"{shared_folder}/grainhouse-modules.zip")
