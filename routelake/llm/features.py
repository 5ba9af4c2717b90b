"""Hashed n-gram features: space-joined word n-grams, bucketed by CRC-32.

N-gram strings are never materialized. CRC is linear, so an n-gram's checksum can be computed from
the checksum of its first n - 1 words and the checksum and length of its last word.
"""

import zlib

import numpy as np
import pyarrow as pa

from routelake.llm.arrays import to_binary_array, flatten_binary, lengths_to_offsets
from routelake.llm.words import byte_class_mask, lowercase_bytes, find_runs

_IS_WORD_BYTE = byte_class_mask(r"[0-9A-Za-z\x80-\xFF]")


class TextFeatures:
    """N-gram features for a batch of texts. Words are runs of alphanumeric or non-ASCII bytes."""

    def __init__(self, texts: pa.Array, max_words: int, buckets: int):
        self.max_words, self.buckets = max_words, buckets
        offsets, self.data = flatten_binary(texts)
        word_mask = _IS_WORD_BYTE[self.data]
        self.starts, ends = find_runs(word_mask, offsets)
        self.words = to_binary_array(
            lengths_to_offsets(ends - self.starts),
            lowercase_bytes(self.data[word_mask]),
        )
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        """Return (offsets, buckets) for each text's n-grams of 1 to ``max_words`` words."""
        return self._chosen(np.arange(len(self.words)), self._fitting(self.first))

    def across_lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Like ``all``, but only for n-grams that span a line feed."""
        line_starts = np.searchsorted(
            self.starts, np.flatnonzero(self.data == ord("\n"))
        )
        crosses_line = self._fitting(self.first) & ~self._fitting(
            np.union1d(self.first, line_starts)
        )
        word_idx = np.flatnonzero(crosses_line.any(axis=1))[:, None] + np.arange(
            self.max_words
        )
        word_idx = np.unique(word_idx[word_idx < len(self.words)])
        return self._chosen(word_idx, crosses_line[word_idx])

    def _fitting(self, boundaries: np.ndarray) -> np.ndarray:
        """Return a (start word, length) mask of n-grams that cross none of the word-index boundaries."""
        words_remaining = np.repeat(boundaries[1:], np.diff(boundaries)) - np.arange(
            len(self.words)
        )
        return words_remaining[:, None] > np.arange(self.max_words)

    def _chosen(
        self, word_idx: np.ndarray, ngram_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash the n-grams selected by ``ngram_mask``. ``word_idx`` must cover all of their words."""
        checksums = _compute_ngram_crcs(self.words.take(word_idx), self.max_words)
        offsets = lengths_to_offsets(ngram_mask.sum(axis=1))[
            np.searchsorted(word_idx, self.first)
        ]
        return offsets, checksums[ngram_mask] % np.uint32(self.buckets)


def _compute_ngram_crcs(words: pa.Array, max_words: int) -> np.ndarray:
    """Return a matrix whose entry ``[i, j]`` is the CRC-32 of the ``j + 1`` words starting at ``i``."""
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    word_crcs = np.fromiter(map(zlib.crc32, vocab), np.uint32, len(vocab))
    suffix_crcs = np.fromiter(
        (zlib.crc32(b" " + word) for word in vocab), np.uint32, len(vocab)
    )
    sizes, size_idx = np.unique(
        np.diff(flatten_binary(encoded.dictionary)[0]), return_inverse=True
    )
    shift_tables = np.array(
        [_crc_shift_table(size + 1) for size in sizes.tolist()], np.uint32
    ).ravel()
    suffix_crcs = suffix_crcs[codes]
    table_offsets = (size_idx * 1024)[codes]

    checksums = np.zeros((len(words), max_words), np.uint32)
    checksums[:, 0] = ngram_crcs = word_crcs[codes]
    for prefix_len in range(1, max_words):
        prefix_crcs = ngram_crcs[:-1]
        ngram_crcs = suffix_crcs[prefix_len:].copy()
        for byte in range(4):
            ngram_crcs ^= shift_tables[
                table_offsets[prefix_len:]
                + (256 * byte + (prefix_crcs >> 8 * byte & 0xFF))
            ]
        checksums[: len(ngram_crcs), prefix_len] = ngram_crcs
    return checksums


def _crc_shift_table(num_bytes: int) -> np.ndarray:
    """Build a 4 x 256 lookup table of each CRC byte's contribution after ``num_bytes`` more bytes."""
    zeros = bytes(num_bytes)
    bit_contributions = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)]
    ) ^ zlib.crc32(zeros)
    has_bit = np.arange(256)[:, None] >> np.arange(8) & 1
    return np.bitwise_xor.reduce(has_bit * bit_contributions.reshape(4, 1, 8), axis=2)
