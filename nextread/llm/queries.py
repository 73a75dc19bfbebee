"""Queries that run each corpus operator with production settings, given a session and a directory of Parquet tables.

Long arrays and texts are reported as digests so that runs can be compared.
Tokenizer files are loaded from the directory set in TOKENIZER_DIR.
"""

import zlib
from collections.abc import Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    timestamp_seconds,
    transform,
)

from nextread.llm.exact_duplicates import find_exact_duplicates
from nextread.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from nextread.llm.mixing import MixSettings, Source, plan_mix
from nextread.llm.multi_index import find_nearest_neighbors
from nextread.llm.near_duplicates import find_near_duplicates
from nextread.llm.secret_scan import PATTERNS, scan_secrets
from nextread.llm.sentence_pieces import encode_and_decode
from nextread.llm.token_counts import compute_length_histogram, count_tokens
from nextread.llm.token_files import TokenShardStore
from nextread.llm.vocabularies import resolve_tokenizer_path
from nextread.llm.web_archives import WebArchive
from nextread.session import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1
MIX_SETTINGS = MixSettings(budget=1.5, max_copies=2)
MIX_WEIGHTS = (5, 2, 1)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_on_training_split(documents: DataFrame) -> LanguageModel:
    """Fit the language identification model on the documents that are not held out."""
    return fit_language_model(documents.where(~is_held_out()))


def cycled_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign `MIX_WEIGHTS` to the sources in round-robin order."""
    return dict(zip(sources, cycle(MIX_WEIGHTS)))


def compute_piece_digests(encoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, SHA-256 digests of the comma-joined ids and decoded text, and `extra_cols`."""
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per token length, with totals, cumulative share and tokens retained if truncated to it."""
    return compute_length_histogram(
        count_tokens(
            read_table(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
        )
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and holdout flag."""
    documents = read_table(spark, data_dir)
    predictions = identify_languages(documents, fit_on_training_split(documents))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, read them back, and return each document's start offset, length and token id CRC-32."""
    store = TokenShardStore(spark, new_scratch_path(spark))
    store.write(
        read_table(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER),
        EOS_TOKEN_ID,
    )

    def with_checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
        ]
        return batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )

    return store.map_documents(
        with_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of both results."""
    return compute_piece_digests(
        encode_and_decode(
            read_table(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
        )
    )


def web_archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages and build the index from the written files. Pages have no timestamp, so use the Unix epoch."""
    archive = WebArchive(spark, new_scratch_path(spark))
    archive.write(
        read_table(spark, data_dir, "pages"), captured_at=timestamp_seconds(lit(0))
    )
    return archive.build_index().select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
        "index_part",
        "index_line",
    )


def multi_index_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbors of each vector whose id is divisible by 100."""
    return find_nearest_neighbors(
        read_table(spark, data_dir, "embeddings"), col("vec_id") % 100 == 0
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_mix(read_table(spark, data_dir), cycled_weights, MIX_SETTINGS)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts, a digest of those matches, and all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return scan_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in the group as kept."""
    return find_exact_duplicates(read_table(spark, data_dir), keep="largest")
