"""Helpers for running NumPy code on executors over size-bounded Arrow batches."""

import ctypes
import platform
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routelake.llm.arrays import split_by_weight, flatten_binary

# Estimated per-row overhead on top of the text, so that batches of empty strings are bounded too.
_ROW_OVERHEAD_BYTES = 64

# Sending a batch to Python keeps several copies of it in memory, all of them off-heap.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2000000"}


def prefer_small_batches(spark: SparkSession) -> None:
    """Apply ``SMALL_BATCH_CONF`` to the session, unless a batch size is already configured."""
    for key, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, since workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from NumPy arrays, Arrow arrays or lists, cast to ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    """Like ``to_record_batch``, but return an Arrow table for use in grouped map functions."""
    return pa.Table.from_batches([to_record_batch(columns, schema)])


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch with any schema to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(payload: bytes | pa.Buffer) -> pa.RecordBatch:
    """Deserialize a record batch written by ``serialize_batch``."""
    return pa.ipc.open_stream(payload).read_next_batch()


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` bytes of ``text``."""
    for batch in batches:
        row_sizes = np.diff(flatten_binary(batch["text"])[0]) + _ROW_OVERHEAD_BYTES
        for row_slice in split_by_weight(row_sizes, slice_bytes):
            yield batch[row_slice]
    release_memory()


def with_text_columns(
    documents: DataFrame,
    compute_fn: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int,
) -> DataFrame:
    """Add the columns ``compute_fn`` derives from ``text``, replacing any with the same names."""
    added_schema = StructType.fromDDL(schema)
    documents = documents.drop(*added_schema.names)
    added_arrow_schema = to_arrow_schema(added_schema)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            columns = to_record_batch(
                compute_fn(batch["text"]), added_arrow_schema
            ).columns
            yield pa.record_batch(
                batch.columns + columns, batch.schema.names + added_arrow_schema.names
            )

    return documents.mapInArrow(
        append_columns, StructType(documents.schema.fields + added_schema.fields)
    )
