"""Substring deduplication using fixed-block anchors.

Each document is split into anchors half a window long, so every window contains a complete anchor.
The anchors form an index, which is probed with the rolling half-window at every word. Hits are then
extended: all windows covering any hit are matched against each other in one pass, so a passage that
appears in a million documents needs no pairwise comparison. Matching windows are merged into
maximal duplicate spans.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from routelake.llm.blocks import Blocks, lookup_totals
from routelake.llm.words import HASH_MULTIPLIERS, WordBatch
from routelake.llm.workspace import TempWorkspace, store

_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint>>"
)

# Other probes have weight 1, so a total above this indicates an anchor plus another occurrence.
_ANCHOR_WEIGHT = 1 << 16

# Probe keys are truncated to this many bits more than are needed to number the anchors. This keeps
# them small, and the few false positives are discarded when hits are extended.
_SPARE_BITS = 8


def remove_duplicate_substrings(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Duplicates are detected on the original input and all occurrences are removed, including the
    first and any within the same document. Words are compared without normalisation, using two
    64-bit fingerprints per window. Each input row produces one row with ``doc_id``, the remaining
    ``text`` with its original whitespace, ``n_words``, ``n_removed`` and ``spans`` (the maximal
    removed ranges, as word indices with an exclusive end).

    Null text has no words and stays null. Text shorter than one window is never changed. Duplicate
    rows count as separate occurrences. Other columns are ignored, and empty input returns no rows.
    Each document is processed whole in one task, regardless of length.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs_df = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")
    )
    with TempWorkspace(documents.sparkSession) as workspace:
        blocks = Blocks.of(docs_df, workspace)
        max_anchors = blocks.text_bytes // window
        search = _DuplicateSearch(
            window, min(64, max_anchors.bit_length() + _SPARE_BITS)
        )
        probe_totals = blocks.count(search.probe)
        window_totals = blocks.count(search.extend, probe_totals)
        return store(
            blocks.map(search.cut, _RESULT_SCHEMA, probe_totals, window_totals)
        )


@dataclass(frozen=True)
class _DuplicateSearch:
    """The three per-block passes: probe the anchors, extend the hits and remove duplicates."""

    window: int
    probe_bits: int

    @property
    def anchor(self) -> int:
        return (self.window + 1) // 2

    def probe(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch(batch["text"])
        starts, keys = self._probes(words)
        is_anchor = concat_ranges(0, words.counts)[starts] % self.anchor == 0
        return keys, np.where(is_anchor, _ANCHOR_WEIGHT, 1)

    def extend(
        self, batch: pa.RecordBatch, probe_totals: np.ndarray
    ) -> tuple[np.ndarray, int]:
        return self._extensions(WordBatch(batch["text"]), probe_totals)[1], 1

    def cut(
        self, batch: pa.RecordBatch, probe_totals: np.ndarray, window_totals: np.ndarray
    ) -> list:
        words = WordBatch(batch["text"])
        starts, keys = self._extensions(words, probe_totals)
        is_duplicate = (
            lookup_totals(keys, window_totals).reshape(len(HASH_MULTIPLIERS), -1) > 1
        )
        duplicate_starts = starts[is_duplicate.all(axis=0)]
        is_removed_word = _coverage_mask(
            duplicate_starts, duplicate_starts + self.window, len(words.starts)
        )
        doc_indices, span_starts, span_ends = _find_removed_spans(
            words, is_removed_word
        )

        # Also remove each span's trailing whitespace, stopping at the end of its document.
        next_word_starts = np.append(words.starts, len(words.data))[span_ends]
        is_removed_byte = _coverage_mask(
            words.starts[span_starts],
            np.minimum(next_word_starts, words.offsets[doc_indices + 1]),
            len(words.data),
        )
        remaining_text = to_binary_array(
            lengths_to_offsets(segment_sums(~is_removed_byte, words.offsets)),
            words.data[~is_removed_byte],
        )
        spans = pa.StructArray.from_arrays(
            [
                span_starts - words.first[doc_indices],
                span_ends - words.first[doc_indices],
            ],
            ["start", "end"],
        )
        return [
            batch["doc_id"],
            pc.if_else(batch["text"].is_null(), None, remaining_text).view(
                pa.large_string()
            ),
            words.counts,
            segment_sums(is_removed_word, words.first),
            pa.ListArray.from_arrays(
                np.searchsorted(doc_indices, np.arange(len(batch) + 1)), spans
            ),
        ]

    def _probes(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        starts = words.window_starts(self.anchor)
        unused_bits = 64 - self.probe_bits
        return (
            starts,
            words.fingerprints(starts, self.anchor) >> unused_bits << unused_bits,
        )

    def _extensions(
        self, words: WordBatch, probe_totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts of windows covering a hit, and their fingerprints by hash family."""
        probe_starts, keys = self._probes(words)
        is_hit = np.zeros(len(words.starts), bool)
        is_hit[probe_starts] = lookup_totals(keys, probe_totals) > _ANCHOR_WEIGHT
        cumulative_hits, starts = lengths_to_offsets(is_hit), words.window_starts(
            self.window
        )
        starts = starts[
            cumulative_hits[starts + self.window - self.anchor + 1]
            > cumulative_hits[starts]
        ]
        fingerprints = [
            words.fingerprints(starts, self.window, base) for base in HASH_MULTIPLIERS
        ]
        return starts, np.concatenate(fingerprints)


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any range. Starts and ends must each be unique."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _find_removed_spans(
    words: WordBatch, is_removed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start and exclusive end of each maximal span of removed words."""
    is_continuation = np.zeros(len(is_removed) + 1, bool)
    is_continuation[1:-1] = is_removed[1:] & is_removed[:-1]
    is_continuation[words.first] = False
    starts = np.flatnonzero(is_removed & ~is_continuation[:-1])
    ends = np.flatnonzero(is_removed & ~is_continuation[1:]) + 1
    return np.searchsorted(words.first, starts, side="right") - 1, starts, ends
