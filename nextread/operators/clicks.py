"""Transform raw log rows into deduplicated clicks, histories and prediction targets.

A click is a distinct (user, article, time) triple. A user's clicks are ordered by time, then article id.
A history table has the log's columns, a zero-based `click_no` and the user's `history_length`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from nextread.columns import (
    ARTICLE_COL,
    CLICK_KEYS,
    CONTEXT_COLS,
    TIMESTAMP_COL,
    USER_COL,
)
from nextread.functions.numeric import fill_null
from nextread.operators.groups import Groups
from nextread.operators.joins import union_named_tables
from nextread.operators.scaling import compute_column_ranges

TARGET_COL = "target_article_id"

_NULLS_LAST_SENTINEL = 2**31


def _deduplicate_by_priority(
    log: DataFrame, priority_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per click, ordered by `priority_cols`, then by the context columns with nulls last."""
    context_sort_keys = [
        fill_null(col(name).cast("long"), _NULLS_LAST_SENTINEL).alias(name)
        for name in CONTEXT_COLS
    ]
    first_row = col("kept")
    return (
        log.groupBy(USER_COL, TIMESTAMP_COL, ARTICLE_COL)
        .agg(
            F.min(struct(*priority_cols, *context_sort_keys)).alias("kept"),
            count("*").alias("copies"),
        )
        .select(
            *CLICK_KEYS,
            *[
                when(first_row[name] < _NULLS_LAST_SENTINEL, first_row[name])
                .cast("int")
                .alias(name)
                for name in CONTEXT_COLS
            ],
            *[first_row[name].alias(name) for name in priority_cols],
            "copies",
        )
    )


def deduplicate_clicks(log: DataFrame) -> DataFrame:
    """Deduplicate clicks, keeping the row with the lowest context values so the result is independent of row order."""
    return _deduplicate_by_priority(log).drop("copies")


def _union_logs(train_log: DataFrame, test_log: DataFrame) -> DataFrame:
    return union_named_tables({False: train_log, True: test_log}, "is_test")


def merge_logs(train_log: DataFrame, test_log: DataFrame) -> DataFrame:
    """Union and deduplicate both logs, preferring train rows. Add each click's `log_name` and number of `copies`."""
    log_name = when(col("is_test"), "test").otherwise("train")
    clicks = _deduplicate_by_priority(_union_logs(train_log, test_log), ["is_test"])
    return clicks.select(
        *CLICK_KEYS, *CONTEXT_COLS, log_name.alias("log_name"), "copies"
    )


def order_clicks(log: DataFrame, test_log: DataFrame | None = None) -> DataFrame:
    """Return deduplicated clicks with a zero-based `click_no` and the user's click count, `user_clicks`.

    If `test_log` is given, the logs are combined as in `merge_logs`.
    """
    raw_df, priority_cols = (
        (log, []) if test_log is None else (_union_logs(log, test_log), ["is_test"])
    )

    def deduplicate_and_number(user_groups: Groups, subset_df: DataFrame) -> DataFrame:
        clicks = _deduplicate_by_priority(
            user_groups.gather(subset_df), priority_cols
        ).select(*CLICK_KEYS, *CONTEXT_COLS)
        return user_groups.over(clicks).number("click_no", size="user_clicks").rows

    return Groups.of(raw_df, [USER_COL], [TIMESTAMP_COL, ARTICLE_COL]).by_size(
        raw_df, deduplicate_and_number
    )


def is_last_click() -> Column:
    """Return a condition that matches each user's last ordered click."""
    return col("click_no") == col("user_clicks") - 1


def build_history(clicks: DataFrame, keep_last: Column | bool = False) -> DataFrame:
    """Build the history table from ordered clicks, dropping each user's last click unless `keep_last` is true."""
    history_length = col("user_clicks") - when(lit(keep_last), 0).otherwise(1)
    history = clicks.withColumn("history_length", history_length).where(
        col("click_no") < col("history_length")
    )
    return history.drop("user_clicks")


def get_last_clicks(clicks: DataFrame, keep_lone: Column | bool = False) -> DataFrame:
    """Return each user's last ordered click, excluding single-click users unless `keep_lone` is true."""
    has_target = (col("user_clicks") > 1) | lit(keep_lone)
    return clicks.where(is_last_click() & has_target).drop("user_clicks")


def as_targets(last_clicks: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert last clicks to the target schema used for labeling and evaluation, keeping any `extra_cols`."""
    return last_clicks.select(USER_COL, col(ARTICLE_COL).alias(TARGET_COL), *extra_cols)


def extract_targets(log: DataFrame) -> DataFrame:
    """Return the last article of each user with at least two clicks, using a single aggregation of the raw log."""
    click = struct(TIMESTAMP_COL, ARTICLE_COL)
    first_last_df = log.groupBy(USER_COL).agg(
        F.min(click).alias("first"), F.max(click).alias("last")
    )
    return first_last_df.where(col("first") != col("last")).select(
        USER_COL, col("last")[ARTICLE_COL].alias(TARGET_COL)
    )


def time_span(log: DataFrame) -> float:
    """Return the milliseconds between the first and last click, used to normalize gaps between clicks."""
    return compute_column_ranges(log, [TIMESTAMP_COL])[TIMESTAMP_COL].width
