"""SentencePiece BPE model (Kudo and Richardson, 2018): loading, segmentation and decoding."""

import heapq
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

import numpy as np

# The whitespace marker used in the model's pieces. This module replaces it with a plain space.
SPACE_MARKER = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True, repr=False)
class PieceModel:
    """Ids and merge costs of normal pieces, the 256 byte fallback ids, and each id's surface form.

    If ``dummy_prefix`` is set, a space is prepended to each text before encoding.
    """

    ids: dict[str, int]
    costs: dict[str, float]
    byte_ids: list[int]
    surfaces: np.ndarray
    kinds: np.ndarray
    dummy_prefix: bool

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "PieceModel":
        """Load a ``.model`` file from ``folder``, which defaults to ``TOKENIZER_DIR``.

        Raises ``ValueError`` unless it is a BPE model with byte fallback, no text normalisation,
        and no pieces that extend from a word into a following whitespace marker.
        """
        content = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
        sections = [
            (number, dict(_iter_protobuf_fields(value)))
            for number, value in _iter_protobuf_fields(content)
        ]
        settings = dict(sections)
        pieces = [fields for n, fields in sections if n == _PIECES]
        texts = [piece[_TEXT].decode().replace(SPACE_MARKER, " ") for piece in pieces]
        kinds = np.array([piece.get(_KIND, _NORMAL) for piece in pieces])
        if problems := _find_model_problems(settings, texts, kinds):
            raise ValueError(
                f"{name} cannot be applied chunk by chunk: it {', '.join(problems)}"
            )

        ids = {texts[i]: i for i in np.flatnonzero(kinds == _NORMAL).tolist()}
        scores = [
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
        ]
        byte_ids = [texts.index(f"<0x{byte:02X}>") for byte in range(256)]
        surfaces = np.array([text.encode() for text in texts], object)
        surfaces[byte_ids] = np.array([bytes([byte]) for byte in range(256)], object)
        surfaces[kinds == _CONTROL] = b""
        surfaces[kinds == _UNKNOWN] = settings[_TRAINER].get(
            _UNKNOWN_SURFACE, " ⁇ ".encode()
        )
        costs = {text: -scores[i] for text, i in ids.items()}
        dummy_prefix = bool(settings[_NORMALIZER].get(_DUMMY_PREFIX, True))
        return cls(ids, costs, byte_ids, surfaces, kinds, dummy_prefix)

    def segment(self, chunk: str) -> list[int]:
        """Encode a chunk by repeatedly merging the lowest-cost adjacent pair, leftmost on ties."""
        costs, size = self.costs, len(chunk)
        # Symbols are indexed by start offset. An end of 0 marks a symbol merged into its neighbour.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pairs = ((chunk[pos : pos + 2], pos) for pos in range(size - 1))
        heap = [
            (costs[pair], pos, pos + 1, pos + 2) for pair, pos in pairs if pair in costs
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (pair := chunk[prev_starts[start] : end]) in costs:
                heapq.heappush(heap, (costs[pair], prev_starts[start], start, end))
            if end < size and (pair := chunk[start : ends[end]]) in costs:
                heapq.heappush(heap, (costs[pair], start, end, ends[end]))

        token_ids, start = [], 0
        while start < size:
            symbol, start = chunk[start : ends[start]], ends[start]
            if symbol in self.ids:
                token_ids.append(self.ids[symbol])
            else:
                token_ids.extend(self.byte_ids[byte] for byte in symbol.encode())
        return token_ids

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids to text. Control ids are dropped; each invalid UTF-8 byte becomes U+FFFD."""
        is_control = self.kinds[ids] == _CONTROL
        runs = np.split(self.surfaces[ids], np.flatnonzero(is_control))
        text = "".join(_decode_utf8(b"".join(run.tolist())) for run in runs)
        if (
            self.dummy_prefix
            and text
            and self.kinds[ids[is_control.argmin()]] == _NORMAL
        ):
            return text.removeprefix(" ")
        return text


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def _find_model_problems(
    settings: dict[int, dict], texts: list[str], kinds: np.ndarray
) -> list[str]:
    trainer = settings.get(_TRAINER, {})
    normalizer = settings.get(_NORMALIZER, {})
    checks = {
        "is no BPE model": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "puts markers after words": trainer.get(_MARKER_AS_SUFFIX),
        "rewrites characters": any(
            settings.get(section, {}).get(_CHARACTER_MAP)
            for section in (_NORMALIZER, _DENORMALIZER)
        ),
        "drops repeated spaces": normalizer.get(_SQUEEZE_SPACES, True),
        "marks no spaces": not normalizer.get(_MARK_SPACES, True),
        "has user-defined or unused pieces": {*kinds}
        - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        "has pieces that cross a marker": any(
            " " in text.lstrip(" ") for text in texts
        ),
    }
    return [problem for problem, applies in checks.items() if applies]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's (field number, value) pairs: varints as ints, others as bytes."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or read_varint()
            )
