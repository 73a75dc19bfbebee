"""SentencePiece encoding and decoding of a corpus, in a single pass without a shuffle.

Encoding uses `backtracking` and produces exactly the same ids as the sentencepiece library. The model must be BPE
with byte fallback, no normalization and a dummy prefix (leading space). Models detected as incompatible are rejected.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from nextread.llm.backtracking import SPACE_MARK, BacktrackingEncoder
from nextread.llm.texts import TextTransform, map_texts
from nextread.llm.vocabularies import (
    ID_LIST_TYPE,
    PROBE_TEXT,
    SegmentEncoder,
    broadcast_file,
)


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id` and token `ids` per row, without BOS or EOS tokens. Null or empty texts get an empty array."""
    model_file = broadcast_file(documents.sparkSession, model_path)

    def make_transform() -> TextTransform:
        return make_piece_encoder(SentencePieceProcessor(model_proto=model_file.value))

    return documents.select(
        "doc_id", map_texts(documents, make_transform, "array<int>").alias("ids")
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id` and the `text` that sentencepiece decodes from `ids`. Null or empty `ids` give an empty string."""
    model_file = broadcast_file(encoded.sparkSession, model_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode(SentencePieceProcessor(model_proto=model_file.value), ids)

    return encoded.select(
        "doc_id", decode(coalesce(array_compact("ids"), array())).alias("text")
    )


def encode_and_decode(documents: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id`, token `ids` and the decoded `text`, using one Python pass instead of two.

    The round trip is lossless, except that null becomes an empty string and U+2581 becomes a space.
    """
    model_file = broadcast_file(documents.sparkSession, model_path)

    def make_transform() -> TextTransform:
        model = SentencePieceProcessor(model_proto=model_file.value)
        encode = make_piece_encoder(model)

        def round_trip(texts: pa.Array) -> pa.StructArray:
            ids = encode(texts)
            return pa.StructArray.from_arrays(
                [ids, _decode(model, ids)], ["ids", "text"]
            )

        return round_trip

    pieces = map_texts(
        documents, make_transform, "struct<ids: array<int>, text: string>"
    )
    return documents.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", "pieces.*"
    )


def make_piece_encoder(model: SentencePieceProcessor) -> TextTransform:
    """Build the function that tasks use to encode an array of texts into an array of token id lists."""
    bpe_encoder = BacktrackingEncoder(model)
    segment_encoder = SegmentEncoder(
        bpe_encoder.cut_table(),
        lambda segments: pa.array(
            map(bpe_encoder.encode, segments.tolist()), ID_LIST_TYPE
        ),
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        prefixed_texts = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        return segment_encoder(pc.if_else(pc.equal(texts, ""), texts, prefixed_texts))

    if encode(pa.array([PROBE_TEXT])).tolist() != [model.encode(PROBE_TEXT)]:
        raise ValueError(
            "Only merge-type models with byte fallback, a leading space and no normalization work here"
        )
    return encode


def _decode(model: SentencePieceProcessor, ids: pa.ListArray) -> pa.StringArray:
    return pa.array(
        [model.decode(row.values.to_numpy().tolist()) or "" for row in ids], pa.string()
    )
