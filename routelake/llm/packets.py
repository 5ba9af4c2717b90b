"""Pack integer or byte string columns into one compressed value, so one row can hold a batch."""

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard

from routelake.llm.arrays import to_binary_array, flatten_binary, lengths_to_offsets

# 64-bit integers, or byte strings without nulls.
ColumnArray = np.ndarray | pa.Array

# Per-column header: encoding, byte width of each value, and number of values.
_HEADER_FORMAT = "<BBI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_NUMBERS, _STEPS, _STRINGS, _RECORDS = range(4)

# Equal-length byte strings up to this size are stored as fixed-width values, like integers.
_RECORD_BYTES = 32


def pack_columns(*columns: ColumnArray) -> bytes:
    """Compress columns of any length into a packet. Small or ascending integers compress best."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    # Flush a block after each section so that every section gets its own entropy coding table.
    blocks = [
        compressor.compress(section)
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column in columns
        for section in _encode_sections(column)
    ]
    return b"".join(blocks) + compressor.flush()


def unpack(packet: bytes) -> list[ColumnArray]:
    """Decompress a packet into its columns. Integers are returned as signed."""
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(packet), np.uint8
    )
    columns = []
    while len(data):
        encoding, width, size = struct.unpack_from(_HEADER_FORMAT, data)
        end = _HEADER_BYTES + width * size
        byte_matrix = data[_HEADER_BYTES:end].reshape(width, size).T
        data = data[end:]
        if encoding == _RECORDS:
            columns.append(
                to_binary_array(np.arange(size + 1) * width, byte_matrix.flatten())
            )
            continue
        values = np.zeros(size, "<i8")
        values.view(np.uint8).reshape(size, 8)[:, :width] = byte_matrix
        if encoding == _STRINGS:
            offsets = lengths_to_offsets(values)
            columns.append(to_binary_array(offsets, data[: offsets[-1]]))
            data = data[offsets[-1] :]
        else:
            columns.append(np.cumsum(values) if encoding == _STEPS else values)
    return columns


def concatenate(parts: Sequence[ColumnArray]) -> ColumnArray:
    """Concatenate one or more columns of the same type."""
    return (
        pa.concat_arrays(parts)
        if isinstance(parts[0], pa.Array)
        else np.concatenate(parts)
    )


def _encode_sections(column: ColumnArray) -> Iterator[bytes]:
    """Yield the header, byte planes and string data. Byte shuffling improves compression."""
    encoding, byte_matrix, string_data = _to_byte_matrix(column)
    yield struct.pack(_HEADER_FORMAT, encoding, byte_matrix.shape[1], len(byte_matrix))
    yield from map(np.ndarray.tobytes, byte_matrix.T)
    yield string_data


def _to_byte_matrix(column: ColumnArray) -> tuple[int, np.ndarray, bytes]:
    """Return a column's encoding, a byte matrix with one row per value, and its string data."""
    encoding = _NUMBERS
    values = column
    string_data = b""
    if isinstance(column, pa.Array):
        offsets, data = flatten_binary(column)
        encoding = _STRINGS
        values = np.diff(offsets)
        string_data = data.tobytes()
        if len(data) and values.min() == values.max() <= _RECORD_BYTES:
            return _RECORDS, data.reshape(len(column), -1), b""
    values = values.astype("<u8")
    if encoding == _NUMBERS and np.all(values[1:] >= values[:-1]):
        encoding = _STEPS
        values = np.diff(values, prepend=np.uint64(0))
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return encoding, values.view(np.uint8).reshape(-1, 8)[:, :width], string_data
