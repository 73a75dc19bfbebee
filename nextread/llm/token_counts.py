"""Exact token counts from a histogram of tokenized document lengths.

The corpus is tokenized once and only per-length counts are shuffled. Suffix sums over that histogram then give
totals, quantiles and token counts after truncation at any context limit, without rescanning the corpus.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, floor, lit, when

from nextread.llm.texts import TextTransform, map_texts
from nextread.llm.vocabularies import broadcast_file, make_word_encoder
from nextread.session import checkpoint

# Suffix sums are computed within buckets of this many lengths. Only bucket totals are summed in a single partition.
_LENGTHS_PER_BUCKET = 64


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id` and `n_tokens` per row using a `tokenizers` JSON file. Null or empty text has 0 tokens."""
    tokenizer = broadcast_file(documents.sparkSession, tokenizer_path)

    def make_counter() -> TextTransform:
        encode = make_word_encoder(tokenizer.value)
        return lambda texts: pc.list_value_length(encode(texts))

    return documents.select(
        "doc_id",
        map_texts(documents, make_counter, "int").cast("long").alias("n_tokens"),
    )


def compute_length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct `n_tokens`. Duplicate rows are counted, and empty input returns no rows.

    - `n_documents`: number of documents of exactly this length.
    - `documents_at_least`, `tokens_at_least`: document and token counts for documents of at least this length.
    - `truncated_tokens`: corpus token count if every document is truncated to this length.
    - `cumulative_share`: fraction of documents of at most this length.
    - `total_documents`, `total_tokens`: corpus totals.
    """
    length = col("n_tokens")
    count = col("n_documents")
    counts = checkpoint(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_documents"))
    )
    bucketed = counts.withColumns(
        {
            "band": floor(length / _LENGTHS_PER_BUCKET),
            "documents": count,
            "tokens": count * length,
        }
    )
    units = ("documents", "tokens")

    def sum_above(value_col: str, order_col: str, *partition_cols: str) -> Column:
        return F.sum(value_col).over(
            Window.partitionBy(*partition_cols).orderBy(desc(order_col))
        ) - col(value_col)

    bucket_sums = (
        bucketed.groupBy("band")
        .agg(*[F.sum(unit).alias(unit) for unit in units])
        .select(
            "band",
            *[sum_above(unit, "band").alias(f"{unit}_above_band") for unit in units],
            *[
                F.sum(unit).over(Window.partitionBy()).alias(f"total_{unit}")
                for unit in units
            ],
        )
    )
    joined = bucketed.join(bucket_sums, "band")
    longer_documents, longer_tokens = (
        col(f"{unit}_above_band") + sum_above(unit, "n_tokens", "band")
        for unit in units
    )
    return joined.select(
        "n_tokens",
        "n_documents",
        (longer_documents + count).alias("documents_at_least"),
        (longer_tokens + count * length).alias("tokens_at_least"),
        (col("total_tokens") - longer_tokens + longer_documents * length).alias(
            "truncated_tokens"
        ),
        (1 - longer_documents / col("total_documents")).alias("cumulative_share"),
        "total_documents",
        "total_tokens",
    )


def compute_truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `truncated_tokens` and `cut_documents` per `context_limit`, which need not occur in the histogram."""
    limit = col("context_limit")
    exceeds_limit = col("n_tokens") > limit
    # Suffix sums decrease with length, so their maxima come from the shortest length over the limit.
    n_long_documents = F.max(
        when(exceeds_limit, col("documents_at_least")).otherwise(0)
    )
    long_document_tokens = F.max(
        when(exceeds_limit, col("tokens_at_least")).otherwise(0)
    )
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<long>"))
        )
        .groupBy("context_limit")
        .agg(
            (
                F.max("total_tokens") - long_document_tokens + limit * n_long_documents
            ).alias("truncated_tokens"),
            n_long_documents.alias("cut_documents"),
        )
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability `share` in [0, 1], return the smallest `n_tokens` whose cumulative share reaches it."""
    decimal_probabilities = array(
        *[lit(Decimal(str(p))).cast("decimal(13,12)") for p in probabilities]
    )
    cumulative_count = (
        col("total_documents") - col("documents_at_least") + col("n_documents")
    )
    return (
        histogram.withColumn("share", explode(decimal_probabilities))
        .where(cumulative_count >= col("share") * col("total_documents"))
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
