"""Per-user and per-article click sequences, and history length statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, flatten, floor, lit, percentile, size

from nextread.columns import ARTICLE_COL, CLICK_KEYS, TIMESTAMP_COL, USER_COL
from nextread.functions.arrays import collect_ordered_list
from nextread.operators.groups import Groups
from nextread.session import checkpoint

CLICKS_PER_SEGMENT = 10_000


def truncate_history(history: DataFrame, max_length: int, latest: bool) -> DataFrame:
    """Keep the latest or earliest `max_length` clicks of each user's history."""
    position = (
        col("history_length") - 1 - col("click_no") if latest else col("click_no")
    )
    return history.where(position < max_length)


def build_sequence_segments(
    clicks: DataFrame, clicks_per_segment: int = CLICKS_PER_SEGMENT
) -> DataFrame:
    """Collect numbered clicks into bounded-length arrays, with one row per user and `segment_no`."""
    return clicks.groupBy(
        USER_COL, floor(col("click_no") / clicks_per_segment).alias("segment_no")
    ).agg(
        collect_ordered_list(ARTICLE_COL, "click_no").alias("article_ids"),
        collect_ordered_list(TIMESTAMP_COL, "click_no").alias("click_times"),
    )


def build_click_sequences(
    clicks: DataFrame, clicks_per_segment: int = CLICKS_PER_SEGMENT
) -> DataFrame:
    """Collect numbered clicks into one row per user for export.

    Segments are sorted and packed in parallel and only concatenated here. Each output row must still fit in one
    task, so downstream jobs read numbered clicks or the output of `build_sequence_segments` instead.
    """
    concatenated = [
        flatten(collect_ordered_list(name, "segment_no")).alias(name)
        for name in ("article_ids", "click_times")
    ]
    sequences = (
        build_sequence_segments(clicks, clicks_per_segment)
        .groupBy(USER_COL)
        .agg(*concatenated)
    )
    return sequences.select(
        USER_COL, size("article_ids").alias("n_clicks"), "article_ids", "click_times"
    )


def order_clicks_by_article(click_log: DataFrame) -> DataFrame:
    """Order each article's distinct clicks by time, adding a zero-based `reader_no` and the gap since the previous click."""

    def number_clicks(article_groups: Groups, df: DataFrame) -> DataFrame:
        clicks = article_groups.gather(df.select(*CLICK_KEYS)).distinct()
        numbered = (
            article_groups.over(clicks)
            .number("reader_no")
            .previous("before", col(TIMESTAMP_COL))
        )
        return numbered.rows.select(
            *CLICK_KEYS,
            "reader_no",
            (col(TIMESTAMP_COL) - col("before")).alias("gap_ms"),
        )

    return Groups.of(click_log, [ARTICLE_COL], [TIMESTAMP_COL, USER_COL]).by_size(
        click_log, number_clicks
    )


def compute_history_length_distribution(history: DataFrame) -> DataFrame:
    """Count users per history length, with their cumulative share and the exact mean and median length."""
    users_by_length = history.where(col("click_no") == 0).groupBy("history_length")
    user_counts = checkpoint(users_by_length.agg(count("*").alias("n_users")))
    n_users, mean, median = user_counts.agg(
        F.sum("n_users"),
        F.sum(col("history_length") * col("n_users")) / F.sum("n_users"),
        percentile("history_length", 0.5, col("n_users")),
    ).first()
    return (
        Groups.of(user_counts, [], ["history_length"])
        .sum_before("shorter", col("n_users"))
        .rows.select(
            col("history_length").cast("int"),
            "n_users",
            ((col("shorter") + col("n_users")) / lit(n_users)).alias(
                "cumulative_share"
            ),
            lit(mean).cast("double").alias("mean_length"),
            lit(median).cast("double").alias("median_length"),
        )
    )
