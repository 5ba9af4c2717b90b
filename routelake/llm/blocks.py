"""Compute corpus-wide n-gram counts and join them back to the documents that contain them.

Exploding a corpus into one row per n-gram and joining the counts back shuffles many times the
corpus size. Instead, documents are stored in blocks of a few megabytes that are never shuffled.
Each block pre-aggregates its own counts, and ``routelake.llm.exchange`` returns the global total
for each of the block's distinct keys.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.llm.arrays import factorize_hashes, flatten_binary
from routelake.llm.exchange import (
    PACKET_SCHEMA,
    ShardResponses,
    Routes,
    Tally,
    read_responses,
)
from routelake.llm.tasks import (
    arrow_schema,
    serialize_batch,
    deserialize_batch,
    to_record_batch,
    release_memory,
    slice_text_batches,
)
from routelake.llm.workspace import TempWorkspace

BLOCK_BYTES = 4 << 20

_BLOCK_SCHEMA = "rows binary, text_bytes bigint"


@dataclass(frozen=True)
class GlobalCounts:
    """Corpus-wide totals for the keys of every block."""

    answers: ShardResponses

    def summary(self) -> tuple[int, int]:
        """Return the sum of all totals and the number of distinct keys with a positive total."""
        shard_stats = self.answers.notes("occurrences bigint, keys bigint")
        num_occurrences, num_keys = shard_stats.agg(
            F.sum("occurrences"), F.sum("keys")
        ).first()
        return num_occurrences or 0, num_keys or 0


@dataclass(frozen=True)
class Blocks:
    """Documents materialized in blocks, so that block contents are stable across task retries.

    Block functions receive a block's rows followed by one array per ``GlobalCounts`` argument,
    holding the totals of the block's distinct keys in ascending key order.
    """

    stored: DataFrame
    text_bytes: int
    routes: Routes
    workspace: TempWorkspace

    @classmethod
    def of(cls, documents: DataFrame, workspace: TempWorkspace) -> "Blocks":
        """Pack a DataFrame with a ``text`` column into blocks and materialize them."""
        schema = arrow_schema(_BLOCK_SCHEMA)
        max_bytes = BLOCK_BYTES

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches, max_bytes):
                num_bytes = flatten_binary(batch["text"])[0][-1:]
                yield to_record_batch([[serialize_batch(batch)], num_bytes], schema)

        blocks_df = documents.mapInArrow(pack_blocks, _BLOCK_SCHEMA)
        blocks_df = blocks_df.withColumn("block", F.monotonically_increasing_id())
        stored_df = workspace.store(blocks_df, bucket_by="block")
        num_blocks, text_bytes = stored_df.agg(
            F.count("*"), F.sum("text_bytes")
        ).first()
        return cls(
            stored_df,
            text_bytes or 0,
            Routes.among(stored_df.sparkSession, num_blocks),
            workspace,
        )

    def count(
        self, extract_keys: Callable[..., tuple], *prior_counts: GlobalCounts
    ) -> GlobalCounts:
        """Sum weights by key across all blocks.

        ``extract_keys`` returns a block's keys (uniformly distributed 64-bit hashes) and weights.
        """
        routes = self.routes

        def build_requests(
            block_id: int, rows: pa.RecordBatch, *totals: np.ndarray
        ) -> pa.RecordBatch:
            return routes.questions(
                block_id, 0, Tally.of(*extract_keys(rows, *totals))[0]
            )

        requests_df = self._each_block(build_requests, PACKET_SCHEMA, prior_counts)
        return GlobalCounts(
            routes.deliver(requests_df, _aggregate_totals, self.workspace.store)
        )

    def map(
        self, block_fn: Callable[..., Sequence], schema: str, *counts: GlobalCounts
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and build a DataFrame from the columns it returns."""
        output_schema = arrow_schema(schema)
        return self._each_block(
            lambda _, *inputs: to_record_batch(block_fn(*inputs), output_schema),
            schema,
            counts,
        )

    def _each_block(
        self, block_fn: Callable, schema: str, counts: Sequence[GlobalCounts]
    ) -> DataFrame:
        totals_columns = [f"totals_{i}" for i in range(len(counts))]
        blocks_df = self.stored.select("block", "rows")
        for name, global_counts in zip(totals_columns, counts):
            blocks_df = blocks_df.join(
                global_counts.answers.by_block(name).hint("merge"), "block", "left"
            )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(len(batch)):
                    rows = deserialize_batch(batch["rows"][row_idx].as_buffer())
                    totals = [
                        read_responses(batch[name][row_idx].as_py())
                        for name in totals_columns
                    ]
                    totals = [
                        np.empty(0, np.int64) if values is None else values
                        for values in totals
                    ]
                    yield block_fn(batch["block"][row_idx].as_py(), rows, *totals)
            release_memory()

        return blocks_df.mapInArrow(process_partition, schema)


def lookup_totals(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the global total for each key. ``keys`` must be the keys that the block counted."""
    return totals[factorize_hashes(keys)[1]]


def _aggregate_totals(
    tally: Tally, shard: int, shards: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    totals = tally.counts
    return totals, [totals.sum(keepdims=True), np.count_nonzero(totals, keepdims=True)]
