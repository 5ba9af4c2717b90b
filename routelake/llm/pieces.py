"""SentencePiece encoding using a table of deduplicated chunks, and decoding.

A chunk is a word with its leading whitespace markers. Pieces never cross chunk boundaries, so a
chunk has the same ids in any context. Each block of documents is dictionary-encoded into its
distinct chunks and a layout that maps each position to a chunk. The chunks from all blocks are
merged into one table, sharded across the cluster, where each is segmented once. The ids are then
joined back to the blocks and assembled in position order. Neither texts nor positions are
shuffled, and a word that occurs in every document produces only one entry per block.
"""

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelake.llm.arrays import (
    to_binary_array,
    split_by_weight,
    flatten_binary,
    flatten_lists,
    lengths_to_offsets,
)
from routelake.llm.exchange import Tally, run_exchange, read_responses
from routelake.llm.packets import pack_columns, unpack
from routelake.llm.piece_model import SPACE_MARKER, PieceModel
from routelake.llm.tasks import (
    arrow_schema,
    serialize_batch,
    deserialize_batch,
    to_record_batch,
    slice_text_batches,
)
from routelake.llm.workspace import store

BLOCK_BYTES = 16 << 20

# A block's token ids are assembled in slices of about this many words.
_SLICE_WORDS = 1 << 17

_BLOCK_SCHEMA = "others binary, layout binary, tally binary"


def encode_pieces(
    documents: DataFrame, model: PieceModel, round_trip: bool = False
) -> DataFrame:
    """Replace ``text`` with its ``token_ids``, matching the sentencepiece library's output.

    ``round_trip`` also adds the decoded text as ``decoded``. No BOS or EOS id is added.

    A null or empty text has no ids, and invalid UTF-8 is treated as U+FFFD. Every input row,
    including duplicates, produces one output row that keeps its other columns, except any that the
    new columns overwrite. An empty table produces no rows. Each text is encoded in full within a
    single task, regardless of its length.
    """
    new_columns = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if round_trip else {}
    )
    texts = documents.drop(*new_columns).withColumn("text", F.make_valid_utf8("text"))
    template_df = texts.drop("text").withColumns(
        {c: F.lit(None).cast(t) for c, t in new_columns.items()}
    )
    schema = arrow_schema(template_df.schema.toDDL())
    id_type = np.min_scalar_type(len(model.surfaces))

    def segment_chunks(
        tally: Tally, shard: int, num_shards: int
    ) -> tuple[pa.Array, list]:
        id_lists = (model.segment(chunk.decode()) for chunk in tally.keys.to_pylist())
        return (
            pa.array(
                (array(id_type.char, ids).tobytes() for ids in id_lists),
                pa.large_binary(),
            ),
            [],
        )

    def assemble_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            passthrough, layout, packets = (
                column[0].as_py() for column in block.columns
            )
            passthrough = deserialize_batch(passthrough)
            for rows, token_ids in _assemble_token_ids(
                layout, read_responses(packets), id_type
            ):
                decoded = [_decode_id_lists(token_ids, model)] if round_trip else []
                yield to_record_batch(
                    [*passthrough[rows].columns, token_ids, *decoded], schema
                )

    blocks = store(_build_blocks(texts, model.dummy_prefix), bucket_by="block")
    chunk_ids = run_exchange(
        blocks, blocks.count(), segment_chunks, store, keep_answers=False
    )
    joined = blocks.join(chunk_ids.by_block("ids").hint("merge"), "block", "left")
    return joined.select("others", "layout", "ids").mapInArrow(
        assemble_rows, template_df.schema
    )


def decode_pieces(token_ids: Column, model: PieceModel) -> Column:
    """Decode an array of ids as the sentencepiece library does; null decodes to an empty string.

    A null or out-of-range id fails the job.
    """

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_id_lists(id_lists, model)

    return decode(token_ids)


def _build_blocks(texts: DataFrame, dummy_prefix: bool) -> DataFrame:
    """Return one row per block with its passthrough columns, chunk layout and distinct chunks."""
    schema = arrow_schema(_BLOCK_SCHEMA)
    max_bytes = BLOCK_BYTES

    def build_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        chunks, chunks_per_text = _split_into_chunks(batch["text"], dummy_prefix)
        tally, key_indices = Tally.of(chunks)
        # Assign the smallest codes to the most frequent chunks so that the layout compresses well.
        codes = np.argsort(_argsort_by_frequency(tally.counts))
        layout = pack_columns(chunks_per_text, tally.counts, codes[key_indices])
        keys_only = Tally(tally.keys, np.zeros_like(tally.counts))
        passthrough = serialize_batch(batch.drop_columns("text"))
        return to_record_batch([[passthrough], [layout], [keys_only.packed()]], schema)

    blocks = texts.mapInArrow(
        lambda batches: map(build_block, slice_text_batches(batches, max_bytes)),
        _BLOCK_SCHEMA,
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _assemble_token_ids(
    layout: bytes, ids: pa.Array | None, id_type: np.dtype
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield a block's row slices with their token ids, built from its distinct chunks' ids."""
    chunks_per_text, counts, codes = unpack(layout)
    ids = (
        pa.array([], pa.large_binary())
        if ids is None
        else ids.take(_argsort_by_frequency(counts))
    )
    text_offsets = lengths_to_offsets(chunks_per_text)
    for rows in split_by_weight(chunks_per_text + 1, _SLICE_WORDS):
        offsets, data = flatten_binary(
            ids.take(codes[text_offsets[rows.start] : text_offsets[rows.stop]])
        )
        token_offsets = (
            offsets[lengths_to_offsets(chunks_per_text[rows])] // id_type.itemsize
        )
        yield rows, pa.ListArray.from_arrays(
            token_offsets, data.view(id_type).astype(np.int32)
        )


def _decode_id_lists(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    offsets, ids = flatten_lists(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    if not 0 <= ids.min(initial=0) <= ids.max(initial=0) < len(model.surfaces):
        raise ValueError(f"token ids must be from 0 to {len(model.surfaces) - 1}")
    texts = (model.decode(ids[start:end]) for start, end in zip(offsets, offsets[1:]))
    return pa.array(texts, pa.string())


def _split_into_chunks(
    texts: pa.Array, dummy_prefix: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return all chunks in order, with markers replaced by spaces, and the count per text."""
    texts = pc.replace_substring(texts.cast(pa.large_binary()), SPACE_MARKER, " ")
    if dummy_prefix:
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
    offsets, data = flatten_binary(texts)
    is_marker = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(boundaries, data), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _argsort_by_frequency(counts: np.ndarray) -> np.ndarray:
    return np.argsort(-counts, kind="stable")
