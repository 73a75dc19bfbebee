"""Queries that divide the click log into histories, targets and user splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from nextread.columns import CLICK_KEYS, CONTEXT_COLS, SPLIT_COL, USER_COL
from nextread.operators import sequences, splits
from nextread.operators.clicks import (
    build_history,
    is_last_click,
    get_last_clicks,
    order_clicks,
)
from nextread.operators.joins import union_named_tables
from nextread.queries.dataset import Dataset
from nextread.session import checkpoint
from nextread.sources.store import TableStore


def leave_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return history and target clicks for users with at least two clicks, partitioned by `click_role`."""
    clicks = order_clicks(Dataset(spark, data_dir).train_log).where(
        col("user_clicks") > 1
    )
    role = when(is_last_click(), "target").otherwise("history").alias("click_role")
    clicks_with_role = clicks.select(
        *CLICK_KEYS, col("click_no").cast("int"), role, *CONTEXT_COLS
    )
    return (
        TableStore.scratch(spark)
        .write("clicks", clicks_with_role, partition_by="click_role")
        .select(*clicks_with_role.columns)
    )


def leave_last_out_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split clicks into history and targets, including single-click users in both so that no user is dropped."""
    clicks = checkpoint(
        order_clicks(Dataset(spark, data_dir).train_log).drop(*CONTEXT_COLS)
    )
    history = build_history(clicks, keep_last=col("user_clicks") == 1)
    targets = get_last_clicks(clicks, keep_lone=True)
    clicks_with_role = union_named_tables(
        {"history": history, "target": targets}, "click_role"
    )
    return clicks_with_role.select(
        *CLICK_KEYS, col("click_no").cast("int"), "click_role"
    )


def split_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an exact 80/20 train/validation split of the users who have a target click."""
    user_split = splits.split_users(Dataset(spark, data_dir).targets())
    return (
        TableStore.scratch(spark)
        .write("rank_user_split", user_split)
        .select(USER_COL, SPLIT_COL, "val_users")
    )


def holdout_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of users, write one table per click role and return each click with its role."""
    clicks = splits.hold_out_users(
        checkpoint(order_clicks(Dataset(spark, data_dir).train_log))
    )
    TableStore.scratch(spark).write_all(
        {
            role: clicks.where(col("click_role") == role).select(
                *CLICK_KEYS, *CONTEXT_COLS
            )
            for role in ("train", "val_history", "val_target")
        }
    )
    return clicks.select(
        *CLICK_KEYS,
        col("user_clicks").cast("int"),
        is_last_click().alias("is_last"),
        "click_role"
    )


def apply_user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join history and target clicks with the stored user split."""
    dataset = Dataset(spark, data_dir)
    return splits.apply_user_split(
        order_clicks(dataset.train_log), dataset.user_split
    ).select(*CLICK_KEYS, SPLIT_COL, "click_role")


def user_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training user to a cross-validation fold."""
    return splits.assign_folds(Dataset(spark, data_dir).train_features)


def user_click_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's chronological click sequence from the train and test logs."""
    dataset = Dataset(spark, data_dir)
    return sequences.build_click_sequences(
        order_clicks(dataset.train_log, dataset.test_log)
    )


def article_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each article's clicks in chronological order."""
    return sequences.order_clicks_by_article(Dataset(spark, data_dir).train_log)


def history_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of history lengths across users."""
    return sequences.compute_history_length_distribution(
        Dataset(spark, data_dir).history()
    )
