"""Word tokenisation on ASCII whitespace, and rolling-hash fingerprints of word sequences."""

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from routelake.llm.arrays import flatten_binary, concat_ranges, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers, each defining a separate family of rolling hashes.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

# Hashing is vectorised, eight bytes at a time, up to this length. Longer words are hashed one by one.
_SHORT_WORD_BYTES = 64


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def normalise_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to a single space and trim. Null becomes an empty string."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), whitespace_pattern, " ")
    )


def byte_class_mask(pattern: str) -> np.ndarray:
    """Return a 256-entry lookup table marking the bytes that match a regex character class."""
    return np.array([bool(re.match(pattern, chr(byte))) for byte in range(256)])


def lowercase_bytes(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of True in ``mask``, split at ``offsets``."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[offsets] = False
    return (
        np.flatnonzero(mask & ~is_continuation[:-1]),
        np.flatnonzero(mask & ~is_continuation[1:]) + 1,
    )


class WordBatch:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    Text ``i`` spans the bytes ``data[offsets[i]:offsets[i + 1]]`` and the words from ``first[i]``
    up to ``first[i + 1]``. Each word has a byte offset in ``starts`` and a 64-bit hash in ``hashes``.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.offsets, self.data = flatten_binary(texts)
        is_word_byte = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        self.starts, ends = find_runs(is_word_byte, self.offsets)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.hashes = _hash_words(
            lowercase_bytes(self.data) if fold_case else self.data, self.starts, ends
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def fingerprints(
        self,
        starts: np.ndarray,
        widths: np.ndarray | int,
        multiplier: int = HASH_MULTIPLIERS[0],
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of the ``widths`` words beginning at each of ``starts``."""
        n_words = len(self.hashes)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(self.hashes * _powers(multiplier, n_words), out=prefix_sums[1:])
        inverse_powers = _powers(pow(multiplier, -1, 1 << 64), n_words)[starts]
        return mix64(
            (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers
        )


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.append(data, np.zeros(8, np.uint8))
    lengths = ends - starts
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = lengths.astype(np.uint64) * np.uint64(HASH_MULTIPLIERS[0])
    pending = np.flatnonzero(lengths <= _SHORT_WORD_BYTES)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        chunks = uint64_view[starts[pending] + offset] << excess_bits
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining_bytes > 8]
    for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
