"""Tokenizer loading and cached tokenization, so that each distinct word is encoded only once per task."""

import os
import re
import string
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from nextread.llm.texts import utf8_bytes

ID_LIST_TYPE = pa.list_(pa.int32())

_CACHE_BYTES = 32 * 2**20
_MAX_CHUNKS = 64
_PARTS_PER_CALL = 4096
_WORDS_PER_TEXT = 128

# Latin letters that lowercase to a single letter and never compose with each other under Unicode normalization.
_LETTERS = "".join(
    letter for letter in map(chr, range(0x180)) if letter.lower().isalpha()
)

# Sample of whitespace, punctuation, case and scripts used to validate an encoder against its library before use.
PROBE_TEXT = "  It's 12,345.6 km, isn't it?\n\nÇa va.\n\tDon't  stop... ﬁne 東京 x=y; \U0001f9ec "

_BatchEncoder = Callable[[list[str]], list[list[int]]]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a tokenizer file so that executors don't need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class SegmentEncoder:
    """Tokenizes texts by splitting them at guaranteed token boundaries and encoding the distinct segments.

    `can_split[a, b]` indicates whether a text can be split between bytes a and b. Encoded segments are cached
    across calls, and the cache is cleared when it exceeds its size limit.
    """

    def __init__(
        self, can_split: np.ndarray, encode_parts: Callable[[pa.Array], pa.ListArray]
    ):
        self._may_cut = can_split.ravel()
        self._encode_parts = encode_parts
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        ids = self._look_up(parts)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, text_offsets)), ids.values
        )

    def _look_up(self, parts: pa.Array) -> pa.ListArray:
        """Return the token ids of each segment, encoding cache misses.

        The hash table is built from `parts` only, so it stays small as the cache grows.
        """
        if self._parts.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        dict_array = parts.dictionary_encode()
        dict_indices = pc.index_in(self._parts, dict_array.dictionary)
        hit_indices = dict_indices.drop_null().to_numpy()
        cached_ids = self._ids.filter(dict_indices.is_valid()).chunks
        miss_indices = np.delete(np.arange(len(dict_array.dictionary)), hit_indices)
        batch_starts = range(0, len(miss_indices), _PARTS_PER_CALL)
        new_parts = [
            dict_array.dictionary.take(miss_indices[start : start + _PARTS_PER_CALL])
            for start in batch_starts
        ]
        new_ids = [*map(self._encode_parts, new_parts)]
        self._parts, self._ids = _append_chunks(self._parts, new_parts), _append_chunks(
            self._ids, new_ids
        )
        positions = np.empty(len(dict_array.dictionary), np.int32)
        positions[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(positions)
        )
        ids = pa.chunked_array([*cached_ids, *new_ids], ID_LIST_TYPE).combine_chunks()
        return ids.take(positions.take(dict_array.indices.to_numpy()))

    def _forget(self) -> None:
        self._parts = pa.chunked_array([], pa.large_string())
        self._ids = pa.chunked_array([], ID_LIST_TYPE)


def make_word_encoder(tokenizer_json: bytes) -> SegmentEncoder:
    """Build an encoder that matches the `tokenizers` library's output, without added special tokens or truncation.

    The tokenizer must end a token where whitespace begins, and between a letter and a period or comma, as
    GPT-2 style and word-level BPE do. Raises ValueError if the encoder and the library disagree on `PROBE_TEXT`.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_parts = partial(_encode_each, tokenizer)
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        ends_word = np.array([token.endswith(suffix) for token in tokens])
        encode_parts = partial(
            _encode_concatenated, tokenizer, _make_plain_encoder(tokenizer), ends_word
        )

    can_split = np.zeros((256, 256), bool)
    can_split[ord("!") : ord("~") + 1, list(b" \n")] = True
    can_split[np.ix_(list(string.ascii_letters.encode()), list(b".,"))] = True
    if not tokenizer.encode(" \n", add_special_tokens=False).ids:
        can_split[:, list(b" \n")] = True
    encoder = SegmentEncoder(can_split, encode_parts)
    if encoder(pa.array([PROBE_TEXT])).tolist() != [
        tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
    ]:
        raise ValueError(
            "This tokenizer doesn't encode words independently of each other"
        )
    return encoder


def _append_chunks(values: pa.ChunkedArray, chunks: list[pa.Array]) -> pa.ChunkedArray:
    """Append chunks without copying, and combine them once there are more than `_MAX_CHUNKS`."""
    values = pa.chunked_array([*values.chunks, *chunks], values.type)
    return (
        values
        if values.num_chunks <= _MAX_CHUNKS
        else pa.chunked_array([values.combine_chunks()])
    )


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _encode_each(tokenizer: Tokenizer, parts: pa.Array) -> pa.ListArray:
    return pa.array(_ids(tokenizer, parts.tolist()), ID_LIST_TYPE)


def _make_plain_encoder(tokenizer: Tokenizer) -> _BatchEncoder:
    """Build an encoder for texts that contain only `_LETTERS` and spaces.

    If normalization and pre-tokenization map each letter independently, use a much faster translation table instead.
    """
    encode_full = partial(_ids, tokenizer)
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    patterns = (
        re.findall(rb'"pattern":(.*?),"content"', normalizer.__getstate__())
        if normalizer is not None
        else []
    )
    if (
        pre_tokenizer is None
        or set(patterns) - {rb'{"Regex":"\\s+"}'}
        or any(re.fullmatch(r"[\w ]+", t) for t in added_tokens)
    ):
        return encode_full

    def preprocess(letter: str) -> str:
        pieces = pre_tokenizer.pre_tokenize_str(
            letter if normalizer is None else normalizer.normalize_str(letter)
        )
        return " ".join(piece for piece, _ in pieces)

    def encode_fast(texts: list[str]) -> list[list[int]]:
        return _ids(base_tokenizer, [text.translate(table) for text in texts])

    base_tokenizer = Tokenizer(tokenizer.model)
    table = {ord(" "): " "} | {ord(letter): preprocess(letter) for letter in _LETTERS}
    base_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    probes = [_LETTERS, _LETTERS[::-1], " ".join(_LETTERS)]
    return encode_fast if encode_fast(probes) == encode_full(probes) else encode_full


def _encode_concatenated(
    tokenizer: Tokenizer,
    encode_plain: _BatchEncoder,
    ends_word: np.ndarray,
    parts: pa.Array,
) -> pa.ListArray:
    """Encode segments, concatenating plain words and splitting their ids at end-of-word tokens.

    This amortizes the library's per-text overhead, which exceeds the cost of encoding a word. Every word produces
    at least one end-of-word token, so if the counts match, each word has exactly one.
    """
    is_word = pc.match_substring_regex(parts, rf"^[ \n]?[{_LETTERS}]+$").to_numpy(
        zero_copy_only=False
    )
    words = parts.filter(is_word).to_numpy(zero_copy_only=False).tolist()
    texts = [
        " ".join(words[start : start + _WORDS_PER_TEXT])
        for start in range(0, len(words), _WORDS_PER_TEXT)
    ]
    ids = np.fromiter(chain.from_iterable(encode_plain(texts)), np.int32)
    offsets = np.flatnonzero(np.append(True, ends_word[ids])).astype(np.int32)
    if len(offsets) != len(words) + 1:
        return _encode_each(tokenizer, parts)
    encoded = pa.concat_arrays(
        [
            pa.ListArray.from_arrays(offsets, ids),
            _encode_each(tokenizer, parts.filter(~is_word)),
        ]
    )
    return encoded.take(
        np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
    )
