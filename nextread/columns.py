"""Column names shared across pipeline stages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

USER_COL = "user_id"
ARTICLE_COL = "click_article_id"
TIMESTAMP_COL = "click_timestamp"
SPLIT_COL = "split_name"

USER_ARTICLE_KEYS = (USER_COL, ARTICLE_COL)
CLICK_KEYS = (USER_COL, ARTICLE_COL, TIMESTAMP_COL)
SPLITS = ("train", "val", "test")

# Device and location codes for a click, in log file column order.
CONTEXT_COLS = (
    "click_environment",
    "click_devicegroup",
    "click_os",
    "click_country",
    "click_region",
    "click_referrer_type",
)

CATALOG_COLS = ("category_id", "created_at_ts", "words_count")
SIMILARITY_COLS = (
    "sim0",
    "time_diff0",
    "word_diff0",
    "sim_max",
    "sim_min",
    "sim_sum",
    "sim_mean",
)
RECALL_COLS = ("score", "recall_rank")
ACTIVITY_COLS = ("click_size", "time_diff_mean", "active_level")
PREFERENCE_COLS = ("user_time_hob1", "user_time_hob2", "words_hbo")
POPULARITY_COLS = ("article_user_num", "article_time_diff_mean", "article_hot_level")

# Feature columns in storage order, then grouped into dense (numeric) and sparse (id) ranker inputs.
FEATURE_COLS = (
    *SIMILARITY_COLS,
    *RECALL_COLS,
    *ACTIVITY_COLS,
    *CONTEXT_COLS,
    *PREFERENCE_COLS,
    *CATALOG_COLS,
    *POPULARITY_COLS,
    "is_cat_hab",
)
DENSE_COLS = (
    *SIMILARITY_COLS,
    *RECALL_COLS,
    *ACTIVITY_COLS,
    *PREFERENCE_COLS,
    "created_at_ts",
    "words_count",
    *POPULARITY_COLS,
    "is_cat_hab",
)
SPARSE_COLS = (ARTICLE_COL, "category_id", *CONTEXT_COLS)


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    """Raise a ValueError listing any required columns missing from `df`."""
    existing_cols = set(df.columns)
    missing_cols = [
        name for name in dict.fromkeys(required_cols) if name not in existing_cols
    ]
    if missing_cols:
        raise ValueError(f"{table_name} lacks the columns: {', '.join(missing_cols)}")
