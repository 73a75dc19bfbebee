"""Build the article catalog and content embeddings, and measure their coverage of the click logs."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    count_if,
    least,
    lit,
    sqrt,
    transform,
    when,
    zeroifnull,
)

from nextread.columns import (
    ARTICLE_COL,
    CATALOG_COLS,
    CLICK_KEYS,
    USER_COL,
    require_columns,
)
from nextread.functions.arrays import explode_records
from nextread.functions.numeric import is_finite, min_max_scale
from nextread.operators.joins import union_named_tables
from nextread.operators.scaling import compute_column_ranges


def build_catalog(articles: DataFrame) -> DataFrame:
    """Select the catalog columns, renaming the article id to match the click log's join key."""
    return articles.select(col("article_id").alias(ARTICLE_COL), *CATALOG_COLS)


def build_article_attributes(articles: DataFrame) -> DataFrame:
    """Return the catalog with publication time scaled to [0, 1] as `created_scaled`, null if all times are equal."""
    created_range = compute_column_ranges(articles, ["created_at_ts"])["created_at_ts"]
    return build_catalog(articles).withColumn(
        "created_scaled", min_max_scale("created_at_ts", *created_range, None)
    )


def get_vector_columns(columns: list[str]) -> list[str]:
    """Return the column names that contain "emb", in numeric order (emb_2 before emb_10)."""
    vector_cols = [name for name in columns if "emb" in name]
    if not vector_cols:
        raise ValueError("The vector table has no column whose name contains 'emb'")
    return sorted(
        vector_cols,
        key=lambda name: [int(number) for number in re.findall("[0-9]+", name)],
    )


def pack_vectors(wide_vectors: DataFrame) -> DataFrame:
    """Pack the per-dimension columns into an `embedding` array and add its L2 `norm`.

    A vector is valid if it has no nulls, is finite and is not all zeros; otherwise its norm is null. Values are left
    unchanged: single precision halves shuffle size, and tasks that need unit vectors normalize them at full precision.
    """
    require_columns(wide_vectors, ["article_id"], "The vector table")
    sum_squares = aggregate(
        col("embedding").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    norm = col("length")
    return (
        wide_vectors.select(
            "article_id",
            array(*get_vector_columns(wide_vectors.columns)).alias("embedding"),
        )
        .withColumn("length", sqrt(sum_squares))
        .select(
            "article_id",
            when(is_finite(norm) & (norm > 0), norm).alias("norm"),
            "embedding",
        )
    )


def normalize_vectors(packed_df: DataFrame) -> DataFrame:
    """Scale packed vectors to unit length and keep the original `norm`; both are null unless `is_usable`."""
    norm = col("norm")
    normalized = when(norm.isNotNull(), transform("embedding", lambda x: x / norm))
    return packed_df.select(
        "article_id",
        norm.isNotNull().alias("is_usable"),
        norm,
        normalized.alias("embedding"),
    )


def filter_valid_vectors(packed_df: DataFrame) -> DataFrame:
    """Return the `article_id` and `embedding` of valid vectors. Expects stored or checkpointed packed vectors."""
    return packed_df.dropna(subset="norm").select("article_id", "embedding")


def log_coverage(
    train_log: DataFrame,
    test_log: DataFrame,
    articles: DataFrame,
    wide_vectors: DataFrame,
) -> DataFrame:
    """Return one row of cold-start statistics per log: duplicates, single-click users and unmatched articles."""
    logs = {"train": train_log, "test": test_log}
    source = col("source")
    combined_df = union_named_tables(
        {name: log.select(*CLICK_KEYS) for name, log in logs.items()}, "source"
    )

    clicks = combined_df.groupBy("source", *CLICK_KEYS).count()
    clicks_per_user = clicks.groupBy(USER_COL).agg(
        *[count_if(source == name).alias(name) for name in logs],
        *[
            F.sum(when(source == name, col("count"))).alias(f"{name}_rows")
            for name in logs
        ],
    )
    user_counts = clicks_per_user.agg(
        explode_records(
            {
                "log_name": name,
                "n_rows": zeroifnull(F.sum(f"{name}_rows")),
                "n_clicks": zeroifnull(F.sum(name)),
                "n_users": count_if(col(name) > 0),
                "one_click_users": count_if(col(name) == 1),
                "shared_users": count_if(least(*logs) > 0),
            }
            for name in logs
        )
    )

    ids_by_source = {
        name: log.select(col(ARTICLE_COL).alias("article_id"))
        for name, log in logs.items()
    }
    ids_by_source |= {
        "catalog": articles.select("article_id"),
        "vectors": wide_vectors.select("article_id"),
    }
    source_flags_df = (
        union_named_tables(ids_by_source, "source")
        .groupBy("article_id")
        .agg(*[bool_or(source == name).alias(name) for name in ids_by_source])
    )
    article_counts = source_flags_df.agg(
        explode_records(
            {
                "log_name": name,
                "clicked_articles": count_if(name),
                "unknown_articles": count_if(col(name) & ~col("catalog")),
                "vectorless_articles": count_if(col(name) & ~col("vectors")),
                "unclicked_articles": count_if(col("catalog") & ~col(name)),
            }
            for name in logs
        )
    )
    return user_counts.join(article_counts, "log_name")
