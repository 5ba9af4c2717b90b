"""Byte-level BPE encoding and decoding using the ranks in a ``.tiktoken`` file.

Texts are pre-tokenized into pieces, and each distinct piece in a batch is encoded once. Pieces of
similar length are bucketed into the rows of a padded matrix. In each iteration, every row merges
its leftmost lowest-rank pair and shifts the following tokens left; finished rows are removed.

Token ids match those produced by the tiktoken library.
"""

import base64
import heapq
import os
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelake.llm.arrays import (
    to_binary_array,
    split_by_weight,
    flatten_binary,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
)
from routelake.llm.tasks import with_text_columns

# Pre-tokenization pattern used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, the version that tiktoken uses for pre-tokenization.
_NEWER_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHARACTERS_PATTERN = "[{}]".format(
    regex.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CHARACTERS)
)
_NONCHARACTER = "\uffff"

_SLICE_BYTES = 2 << 20

# A matrix needs one iteration per merge, so its cost is quadratic in its width. The rare pieces
# that exceed the largest width fall back to a heap, which applies merges in the same order.
_PADDED_WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512)

# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
_NO_MERGE = np.iinfo(np.int32).max


class Tokenizer:
    """Byte-level BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        self._pattern = pattern
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged_ids = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = pd.Index(_pack_pair_keys(left, right))
        self._merged = np.append(merged_ids, _NO_MERGE).astype(np.int32)
        self._merges_by_pair: dict[int, int] = {}

    @classmethod
    def load(
        cls, file_name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a rank file from a local directory, which defaults to ``TOKENIZER_DIR``."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name), "rb"
        ) as file:
            lines = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, with no special tokens. Nulls yield empty lists."""
        texts = texts.fill_null("")
        pattern = regex.compile(self._pattern)

        def pretokenize(text: str, has_newer_chars: bool) -> list[str]:
            if not has_newer_chars:
                return pattern.findall(text)
            matches = pattern.finditer(
                regex.sub(_NEWER_CHARACTERS_PATTERN, _NONCHARACTER, text)
            )
            return [text[match.start() : match.end()] for match in matches]

        pieces = map(
            pretokenize,
            texts.to_pylist(),
            pc.match_substring_regex(texts, _NEWER_CHARACTERS_PATTERN).to_pylist(),
        )
        piece_offsets, pieces = flatten_lists(
            pa.array(pieces, pa.list_(pa.large_string()))
        )
        dict_encoded = pieces.dictionary_encode()
        ids, starts, counts = self._encode_pieces(
            dict_encoded.dictionary.cast(pa.large_binary())
        )
        piece_indices = dict_encoded.indices.to_numpy()
        offsets = lengths_to_offsets(counts[piece_indices])[piece_offsets]
        return pa.ListArray.from_arrays(
            offsets, ids[concat_ranges(starts[piece_indices], counts[piece_indices])]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists are empty and null ids are skipped."""
        token_offsets, ids = flatten_lists(token_ids)
        offsets, data = flatten_binary(self._tokens.take(ids))
        return to_binary_array(offsets[token_offsets], data)

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode piece ``i`` as ``ids[starts[i]:][:counts[i]]``, overwriting its byte-level ids."""
        offsets, data = flatten_binary(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]], counts[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )

        buckets = np.where(counts > 1, np.searchsorted(_PADDED_WIDTHS, counts), -1)
        for bucket_idx, width in enumerate(_PADDED_WIDTHS):
            rows = np.flatnonzero(buckets == bucket_idx)
            positions = concat_ranges(starts[rows], counts[rows])
            matrix = np.full((len(rows), width), _NO_MERGE, np.int32)
            matrix[np.arange(width) < counts[rows, None]] = ids[positions]
            matrix = self._merge_rows(matrix)
            counts[rows] = (matrix != _NO_MERGE).sum(axis=1)
            ids[concat_ranges(starts[rows], counts[rows])] = matrix[matrix != _NO_MERGE]
        for row in np.flatnonzero(buckets == len(_PADDED_WIDTHS)):
            if not self._merges_by_pair:
                self._merges_by_pair.update(
                    zip(self._pairs.tolist(), self._merged.tolist())
                )
            merged_ids = _merge_long_piece(
                ids[starts[row] :][: counts[row]].tolist(), self._merges_by_pair
            )
            ids[starts[row] :][: len(merged_ids)], counts[row] = merged_ids, len(
                merged_ids
            )
        return ids, starts, counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(_pack_pair_keys(left, right))]

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row of a padded matrix until no mergeable pairs remain."""
        result, active_rows = np.full_like(tokens, _NO_MERGE), np.arange(len(tokens))
        ranks = np.full_like(tokens, _NO_MERGE)
        has_next = tokens[:, 1:] != _NO_MERGE
        ranks[:, :-1][has_next] = self._rank(
            tokens[:, :-1][has_next], tokens[:, 1:][has_next]
        )
        while len(active_rows):
            merge_pos, merged_ids = ranks.argmin(axis=1), ranks.min(axis=1)
            done = merged_ids == _NO_MERGE
            result[active_rows[done], : tokens.shape[1]] = tokens[done]
            active_rows, tokens, ranks, merge_pos, merged_ids = (
                x[~done] for x in (active_rows, tokens, ranks, merge_pos, merged_ids)
            )

            prefix_mask = np.arange(tokens.shape[1] - 1) <= merge_pos[:, None]
            tokens, ranks = (
                np.where(prefix_mask, x[:, :-1], x[:, 1:]) for x in (tokens, ranks)
            )
            row_indices = np.arange(len(active_rows))
            tokens[row_indices, merge_pos], ranks[row_indices, merge_pos] = (
                merged_ids,
                _NO_MERGE,
            )
            for pair_pos in (merge_pos - 1, merge_pos):
                in_bounds = (pair_pos >= 0) & (pair_pos + 1 < tokens.shape[1])
                r, c = row_indices[in_bounds], pair_pos[in_bounds]
                ranks[r, c] = self._rank(tokens[r, c], tokens[r, c + 1])
        return result


def encode_texts(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, replacing any existing column of that name.

    Null or empty text yields an empty list. Rows are encoded independently and duplicates are kept;
    an empty input yields no rows. Each text is encoded in full by one task, whatever its length.
    """
    return with_text_columns(
        documents,
        lambda texts: [tokenizer.encode(texts)],
        "token_ids array<int>",
        _SLICE_BYTES,
    )


def decode_tokens(token_ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode a column of token ids to bytes. An out-of-vocabulary id raises an error."""

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = split_by_weight(np.diff(flatten_lists(id_lists)[0]), _SLICE_BYTES)
        return pa.concat_arrays(
            [tokenizer.decode(id_lists[chunk]) for chunk in chunks]
        ).cast(pa.binary())

    return decode(token_ids)


def packed(token_ids: Column) -> Column:
    """Pack a column of token ids as little-endian uint32, the format that trainers memory-map."""

    @F.arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        offsets, ids = flatten_lists(id_lists)
        little_endian = ids.to_numpy().astype("<u4").view(np.uint8)
        return to_binary_array(4 * offsets, little_endian).cast(pa.binary())

    return pack(token_ids)


def _merge_long_piece(ids: list[int], merges: Mapping[int, int]) -> list[int]:
    """Apply BPE merges to one piece using a linked list and a min-heap of (rank, position)."""
    tokens, size = [*ids, _NO_MERGE], len(ids)
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))

    def get_pair_rank(pos: int) -> int:
        return merges.get(tokens[pos] << 32 | tokens[next_pos[pos]], _NO_MERGE)

    heap = [
        (rank, pos) for pos in range(size) if (rank := get_pair_rank(pos)) != _NO_MERGE
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = heapq.heappop(heap)
        if get_pair_rank(pos) == rank:
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos] = rank, _NO_MERGE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for affected_pos in (prev_pos[pos], pos):
                if (
                    affected_pos >= 0
                    and (rank := get_pair_rank(affected_pos)) != _NO_MERGE
                ):
                    heapq.heappush(heap, (rank, affected_pos))
    return [token for token in tokens if token != _NO_MERGE]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
