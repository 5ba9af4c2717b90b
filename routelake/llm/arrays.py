"""NumPy and Arrow helpers for code that runs on executors."""

import numpy as np
import pyarrow as pa


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into (offsets, bytes), treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array from offsets and bytes; the inverse of ``flatten_binary``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list array into (offsets, elements), treating nulls as empty."""
    return (
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Segments may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into balanced slices; a slice can exceed ``limit`` only by its last item."""
    prefix_sums = lengths_to_offsets(weights)
    num_slices = max(1, -(-int(prefix_sums[-1]) // limit))
    boundaries = np.searchsorted(
        prefix_sums[:-1], np.arange(num_slices) * (prefix_sums[-1] / num_slices)
    )
    boundaries = np.unique(np.append(boundaries, len(weights))).tolist()
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values uniformly and without collisions, using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of uniformly distributed 64-bit hashes.

    ``sort`` is much faster than ``argsort``, so each index is packed into the low bits of its hash.
    This leaves the hashes nearly sorted, which makes the corrective second sort cheap.
    """
    index_bits = len(hashes).bit_length()
    packed_keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    coarse_order = (packed_keys & np.uint64((1 << index_bits) - 1)).view(np.int64)
    nearly_sorted = hashes[coarse_order]
    fine_order = np.argsort(nearly_sorted, kind="stable")
    sorted_hashes = nearly_sorted[fine_order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse = np.empty(len(hashes), np.int64)
    inverse[coarse_order[fine_order]] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], inverse


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the connected components of each (left, right) pair in place, using union-find.

    ``roots`` maps each item to the smallest index in its component.
    """
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
