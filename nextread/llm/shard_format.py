"""Binary format of a token shard, which holds complete documents compressed with Re-Pair.

All numbers are little-endian. A shard consists of the magic bytes `REPAIR01`, the CRC-32 of the body, and a body
containing these arrays:

    doc_ids, document_lengths
    alphabet, left, right, rule_lengths, sequence       once per grammar

A shard has one grammar unless a single document exceeds the grammar size limit. In that case, every grammar except
the last encodes 2^20 tokens.

Each array is serialized as its length (uint64), its bit width (uint8), and the values bit-packed at that width,
least significant bit first. Documents with a null id come first in a shard and have no entry in `doc_ids`.
"""

import io
import struct
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from nextread.llm.grammar import MAX_LENGTH, Grammar

MAGIC = b"REPAIR01"

_HEADER = "<8sI"
_ARRAY_HEADER = "<QB"
_GRAMMAR_ARRAYS = ("alphabet", "left", "right", "rule_lengths", "sequence")


@dataclass(frozen=True)
class Shard:
    """A compressed token shard: non-null document ids, per-document token counts and Re-Pair grammars."""

    doc_ids: np.ndarray
    document_lengths: np.ndarray
    grammars: Sequence[Grammar]

    @classmethod
    def of(cls, documents: Sequence[tuple[int | None, np.ndarray]]) -> "Shard":
        """Compress one or more `(doc_id, token_ids)` pairs into a shard."""
        doc_ids, tokens = zip(*documents)
        stream = np.concatenate(tokens)
        return cls(
            np.array([doc_id for doc_id in doc_ids if doc_id is not None], np.int64),
            np.array([len(ids) for ids in tokens]),
            [
                Grammar.of(stream[start : start + MAX_LENGTH])
                for start in range(0, len(stream), MAX_LENGTH)
            ],
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        """Deserialize a shard, raising ValueError if it is truncated or corrupt."""
        body = data[struct.calcsize(_HEADER) :]
        if not data.startswith(struct.pack(_HEADER, MAGIC, zlib.crc32(body))):
            raise ValueError("Not a token shard, or a damaged one")
        stream = io.BytesIO(body)
        doc_ids = _read_array(stream)
        document_lengths = _read_array(stream)
        grammars = []
        while stream.tell() < len(body):
            grammars.append(Grammar(*[_read_array(stream) for _ in _GRAMMAR_ARRAYS]))
        return cls(doc_ids, document_lengths, grammars)

    def to_bytes(self) -> bytes:
        arrays = [self.doc_ids, self.document_lengths]
        arrays += [
            getattr(grammar, name)
            for grammar in self.grammars
            for name in _GRAMMAR_ARRAYS
        ]
        body = b"".join(map(_serialize_array, arrays))
        return struct.pack(_HEADER, MAGIC, zlib.crc32(body)) + body

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the shard-relative range `[start, stop)`."""
        ids = np.empty(stop - start, np.int32)
        for offset in range(start - start % MAX_LENGTH, stop, MAX_LENGTH):
            low = max(start, offset)
            high = min(stop, offset + MAX_LENGTH)
            ids[low - start : high - start] = self.grammars[
                offset // MAX_LENGTH
            ].expand(low - offset, high - offset)
        return ids

    def documents(self, shard_start: int) -> pa.RecordBatch:
        """Return `doc_id`, `start`, `n_tokens` and `ids` per document, with `start` offset by `shard_start`."""
        offsets = np.append(0, np.cumsum(self.document_lengths))
        null_doc_ids = pa.nulls(
            len(self.document_lengths) - len(self.doc_ids), pa.int64()
        )
        return pa.record_batch(
            {
                "doc_id": pa.concat_arrays([null_doc_ids, pa.array(self.doc_ids)]),
                "start": shard_start + offsets[:-1],
                "n_tokens": self.document_lengths,
                "ids": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), self.tokens(0, offsets[-1])
                ),
            }
        )


def _word_dtype(bit_width: int) -> np.dtype:
    return np.dtype("<u4" if bit_width <= 32 else "<u8")


def _serialize_array(values: np.ndarray) -> bytes:
    bit_width = int(values.astype(np.uint64).max(initial=0)).bit_length()
    words = values.astype(_word_dtype(bit_width))
    bits = np.unpackbits(words.view(np.uint8), bitorder="little").reshape(
        len(values), 8 * words.itemsize
    )
    packed = np.packbits(bits[:, :bit_width].ravel(), bitorder="little")
    return struct.pack(_ARRAY_HEADER, len(values), bit_width) + packed.tobytes()


def _read_array(stream: io.BytesIO) -> np.ndarray:
    count, bit_width = struct.unpack(
        _ARRAY_HEADER, stream.read(struct.calcsize(_ARRAY_HEADER))
    )
    packed = np.frombuffer(stream.read((count * bit_width + 7) // 8), np.uint8)
    bits = np.zeros((count, 8 * _word_dtype(bit_width).itemsize), np.uint8)
    bits[:, :bit_width] = np.unpackbits(
        packed, count=count * bit_width, bitorder="little"
    ).reshape(count, bit_width)
    return (
        np.packbits(bits.ravel(), bitorder="little")
        .view(_word_dtype(bit_width))
        .astype(np.int64)
    )
