"""Pack each user's rows into a single training batch, so listwise losses see complete candidate lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, floor, lit, when

from nextread.columns import SPLIT_COL, SPLITS, USER_COL
from nextread.functions.numeric import draw
from nextread.operators.groups import Groups
from nextread.operators.labels import compute_list_sizes
from nextread.session import checkpoint


def assign_user_batches(
    features_df: DataFrame, max_batch_rows: int = 256, seed: int = 2020
) -> DataFrame:
    """Assign each user a `batch_id` and add batch statistics. Only single-user batches can exceed `max_batch_rows`.

    Greedy packing would be sequential. Instead, each split's users are randomly ordered and given row offsets by
    a cumulative sum. Offsets are bucketed at a fixed stride that leaves room for the longest list to overflow.
    Users with more than half a batch of rows get their own batch. Either way, batches average more than half full.
    """
    n_rows = col("n_rows")
    users_df = compute_list_sizes(features_df).select(
        USER_COL, SPLIT_COL, n_rows, (2 * n_rows > max_batch_rows).alias("is_alone")
    )
    groups = Groups.of(
        checkpoint(users_df), [SPLIT_COL, "is_alone"], [draw(seed, USER_COL), USER_COL]
    )
    groups_with_offsets = groups.sum_before(
        "start", when(col("is_alone"), 1).otherwise(n_rows)
    ).totals(longest=F.max(n_rows))

    stride = when(col("is_alone"), 1).otherwise(max_batch_rows + 1 - col("longest"))
    group_index = 2 * (array_position(lit(list(SPLITS)), col(SPLIT_COL)) - 1) + col(
        "is_alone"
    ).cast("int")
    batch_window = Window.partitionBy("batch_id")
    return groups_with_offsets.rows.withColumn(
        "batch_id", floor(col("start") / stride) * 2 * len(SPLITS) + group_index
    ).select(
        USER_COL,
        SPLIT_COL,
        n_rows.cast("int"),
        "batch_id",
        F.sum(n_rows).over(batch_window).cast("int").alias("batch_rows"),
        count("*").over(batch_window).cast("int").alias("batch_users"),
        F.min(n_rows).over(batch_window).cast("int").alias("min_user_rows"),
        F.max(n_rows).over(batch_window).cast("int").alias("max_user_rows"),
    )
