"""Request/response exchange that aggregates keys across blocks and returns a value for each key.

This is a group-by and join for keys too numerous to store as individual rows. Each block sends its
distinct keys once, batched into packets, to the shard that owns their hash range. The shard sees
each key once with its total count, and responses come back in request order.

No sender writes more than ``FAN_OUT`` packets, so packets stay large as the corpus grows. When there
are more shards than that, keys pass through a tree of relays, each of which merges the requests of
a few senders for one hash range. A hot key present in every block therefore costs any task about
``FAN_OUT`` entries, and no task holds more than a few blocks' worth of keys.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.llm.arrays import factorize_hashes, lengths_to_offsets
from routelake.llm.packets import ColumnArray, concatenate, pack_columns, unpack
from routelake.llm.tasks import arrow_schema, to_record_batch, table

FAN_OUT = 256
BLOCKS_PER_SHARD = 3

# A response has the same requester (asker) and owner as its request. Side output has a null asker.
PACKET_SCHEMA = "asker bigint, owner bigint, packet binary"


@dataclass(frozen=True)
class Tally:
    """Distinct keys and their counts, sorted by ascending key hash.

    Keys are either byte strings, which are compared in full, or precomputed integer hashes.
    """

    keys: ColumnArray
    counts: np.ndarray

    @classmethod
    def of(
        cls, keys: ColumnArray, counts: np.ndarray | int = 1
    ) -> tuple["Tally", np.ndarray]:
        """Sum counts by key and return the tally along with each input key's index in it."""
        if isinstance(keys, pa.Array):
            encoded = keys.dictionary_encode()
            order = np.argsort(_hash_keys(encoded.dictionary), kind="stable")
            inverse_order = np.empty_like(order)
            inverse_order[order] = np.arange(len(order))
            distinct_keys = encoded.dictionary.take(order)
            indices = inverse_order[encoded.indices.to_numpy()]
        else:
            distinct_keys, indices = factorize_hashes(_hash_keys(keys))
        totals = np.zeros(len(distinct_keys), np.int64)
        np.add.at(totals, indices, np.asarray(counts, np.int64))
        return cls(distinct_keys, totals), indices

    def packed(self, key_slice: slice = slice(None)) -> bytes:
        """Serialize the tally, or a slice of it, to bytes."""
        return pack_columns(self.keys[key_slice], self.counts[key_slice])


# Takes a shard's tally, the shard index and the number of shards. Returns a response for each key,
# plus any columns to emit as side output.
ShardHandler = Callable[[Tally, int, int], tuple[ColumnArray, Sequence[ColumnArray]]]


@dataclass(frozen=True)
class ShardResponses:
    """The shards' responses to each block (``replies``) and their side output (``noted``)."""

    replies: DataFrame
    noted: DataFrame

    def by_block(self, name: str) -> DataFrame:
        """Return one row per requesting ``block``, with a packet column for ``read_responses``."""
        packets = F.sort_array(F.collect_list(F.struct("owner", "packet")))["packet"]
        return self.replies.groupBy(F.col("asker").alias("block")).agg(
            packets.alias(name)
        )

    def map(
        self, blocks: DataFrame, func: Callable[..., Sequence], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's row (as a dict) and responses to produce output columns.

        Responses are in the order of the block's tally, or None if the tally was empty.
        """
        output_schema = arrow_schema(schema)

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return table(
                func(block.to_pylist()[0], _read_sorted_responses(responses)),
                output_schema,
            )

        grouped_responses = self.replies.groupBy("asker")
        return (
            blocks.groupBy("block")
            .cogroup(grouped_responses)
            .applyInArrow(process_block, schema)
        )

    def notes(self, schema: str) -> DataFrame:
        """Deserialize the shards' side output into rows with the given schema."""
        output_schema = arrow_schema(schema)

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packet in batch["packet"]:
                    yield to_record_batch(unpack(packet.as_py()), output_schema)

        return self.noted.mapInArrow(unpack_batches, schema)


def run_exchange(
    tallies: DataFrame,
    blocks: int,
    handler: ShardHandler,
    store: Callable[[DataFrame], DataFrame],
    keep_answers: bool = True,
) -> ShardResponses:
    """Aggregate keys across ``blocks`` blocks and compute one response per distinct key.

    ``tallies`` holds each ``block`` and its packed ``tally``, and must return the same rows on every
    read. Set ``keep_answers`` to False to skip materializing responses that are read only once.
    """
    routes = Routes.among(tallies.sparkSession, blocks)
    return routes.deliver(routes.ask(tallies), handler, store, keep_answers)


def read_responses(packets: Sequence[bytes] | None) -> ColumnArray | None:
    """Deserialize and concatenate one requester's response packets, which must be sorted by owner."""
    return concatenate([unpack(packet)[0] for packet in packets]) if packets else None


@dataclass(frozen=True)
class Routes:
    """Routing topology. Each level has ``fan ** levels`` owners; the last level's are the shards.

    An owner serves one hash range for one group of requesters. At each successive level, the ranges
    become ``fan`` times narrower and the groups ``fan`` times larger.
    """

    fan: int
    levels: int
    schema: pa.Schema

    @classmethod
    def among(cls, spark: SparkSession, blocks: int) -> "Routes":
        """Build the topology with the fewest levels that has enough shards for ``blocks`` blocks."""
        min_shards = max(
            spark.sparkContext.defaultParallelism, -(-blocks // BLOCKS_PER_SHARD)
        )
        levels = next(levels for levels in count(1) if FAN_OUT**levels >= min_shards)
        fan_out = next(fan_out for fan_out in count(1) if fan_out**levels >= min_shards)
        return cls(fan_out, levels, arrow_schema(PACKET_SCHEMA))

    def questions(self, requester_id: int, level: int, tally: Tally) -> pa.RecordBatch:
        """Partition the tally of a block (level 0) or relay into request packets by hash range."""
        num_groups = self.fan ** (self.levels - level - 1)
        group_id = (
            requester_id if level else xxhash.xxh3_64_intdigest(b"%d" % requester_id)
        ) % num_groups
        key_ranges = (
            (_hash_keys(tally.keys) >> 32) * np.uint64(self.fan ** (level + 1))
        ) >> 32
        range_ids, sizes = np.unique(key_ranges.astype(np.int64), return_counts=True)
        offsets = lengths_to_offsets(sizes).tolist()
        packets = [
            tally.packed(slice(start, end)) for start, end in zip(offsets, offsets[1:])
        ]
        return to_record_batch(
            [
                [requester_id] * len(range_ids),
                range_ids * num_groups + group_id,
                packets,
            ],
            self.schema,
        )

    def ask(self, tallies: DataFrame) -> DataFrame:
        """Build request packets from stored tallies."""

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, tally in zip(batch["block"].to_pylist(), batch["tally"]):
                    yield self.questions(block_id, 0, Tally(*unpack(tally.as_py())))

        return tallies.select("block", "tally").mapInArrow(
            build_requests, PACKET_SCHEMA
        )

    def deliver(
        self,
        requests: DataFrame,
        handler: ShardHandler,
        store: Callable[[DataFrame], DataFrame],
        keep_answers: bool = True,
    ) -> ShardResponses:
        """Route the blocks' requests to the shards and the responses back to the blocks."""
        requests_by_level = []
        for level in range(1, self.levels):
            requests_by_level.append(store(requests))
            requests = self._relay(requests_by_level[-1], level)
        shard_output = self._answer(requests, handler)
        if keep_answers:
            shard_output = store(shard_output)
        responses = shard_output.filter("asker IS NOT NULL")
        for level_requests in reversed(requests_by_level):
            responses = store(self._relay_back(level_requests, responses))
        return ShardResponses(responses, shard_output.filter("asker IS NULL"))

    def _relay(self, requests: DataFrame, level: int) -> DataFrame:
        def forward_requests(owner_requests: pa.Table) -> pa.Table:
            owner = owner_requests["owner"][0].as_py()
            tally = _MergedRequests(owner_requests).tally
            return pa.Table.from_batches([self.questions(owner, level, tally)])

        return requests.groupBy("owner").applyInArrow(forward_requests, PACKET_SCHEMA)

    def _answer(self, requests: DataFrame, handler: ShardHandler) -> DataFrame:
        def handle_requests(owner_requests: pa.Table) -> pa.Table:
            merged = _MergedRequests(owner_requests)
            shard = owner_requests["owner"][0].as_py()
            responses, side_columns = handler(
                merged.tally, shard, self.fan**self.levels
            )
            side_output = table(
                [[None], [shard], [pack_columns(*side_columns)]], self.schema
            )
            return pa.concat_tables(
                [table(merged.replies(responses), self.schema), side_output]
            )

        return requests.groupBy("owner").applyInArrow(handle_requests, PACKET_SCHEMA)

    def _relay_back(self, requests: DataFrame, responses: DataFrame) -> DataFrame:
        def forward_responses(
            owner_requests: pa.Table, owner_responses: pa.Table
        ) -> pa.Table:
            return table(
                _MergedRequests(owner_requests).replies(
                    _read_sorted_responses(owner_responses)
                ),
                self.schema,
            )

        cogrouped = requests.groupBy("owner").cogroup(responses.groupBy("asker"))
        return cogrouped.applyInArrow(forward_responses, PACKET_SCHEMA)


class _MergedRequests:
    """All requests sent to one owner, merged in a deterministic order."""

    def __init__(self, requests: pa.Table):
        self.asked = requests.sort_by("asker").combine_chunks()
        keys, counts = zip(*map(unpack, self.asked["packet"].to_pylist()))
        self.tally, self.places = Tally.of(concatenate(keys), concatenate(counts))
        self.cuts = lengths_to_offsets(list(map(len, counts))).tolist()

    def replies(self, responses: ColumnArray) -> list:
        responses = responses.take(self.places)
        packets = [
            pack_columns(responses[start:end])
            for start, end in zip(self.cuts, self.cuts[1:])
        ]
        return [self.asked["asker"].to_numpy(), self.asked["owner"].to_numpy(), packets]


def _read_sorted_responses(responses: pa.Table) -> ColumnArray | None:
    return read_responses(responses.sort_by("owner")["packet"].to_pylist())


def _hash_keys(keys: ColumnArray) -> np.ndarray:
    if isinstance(keys, np.ndarray):
        return keys.view(np.uint64)
    byte_strings = keys.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
