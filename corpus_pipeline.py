"""Pipeline from raw documents to training tokens: language ID, deduplication, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves the input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from nextread.llm.exact_duplicates import drop_exact_duplicates
from nextread.llm.language_id import filter_by_language_confidence
from nextread.llm.mixing import mix_sources
from nextread.llm.near_duplicates import drop_near_duplicates
from nextread.llm.queries import (
    MIX_SETTINGS,
    PIECE_MODEL,
    cycled_weights,
    fit_on_training_split,
    compute_piece_digests,
    read_table,
)
from nextread.llm.sentence_pieces import encode_and_decode
from nextread.llm.vocabularies import resolve_tokenizer_path
from nextread.sources.store import TableStore


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language the model was trained on, dropping null texts and texts with no letters.

    If the training split (25% is held out) has no document with both a language label and a letter, only null
    texts and texts with no letters are dropped.
    """
    return filter_by_language_confidence(docs, fit_on_training_split(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no words or a null id are always kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting each document zero, one or two times with its original id."""
    return mix_sources(docs, cycled_weights, MIX_SETTINGS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, digests of the token ids and decoded text, and `ids`."""
    return compute_piece_digests(
        encode_and_decode(docs, resolve_tokenizer_path(PIECE_MODEL)), "ids"
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    store = TableStore.scratch(spark)
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs
