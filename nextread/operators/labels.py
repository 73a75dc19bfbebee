"""Label candidates against the held-out click and report class balance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, when

from nextread.columns import ARTICLE_COL, SPLIT_COL, USER_COL
from nextread.operators.clicks import TARGET_COL
from nextread.operators.recall.lists import collect_candidate_lists, rank_candidates

UNLABELED = -1
CANDIDATES_PER_SEGMENT = 1_000


def get_user_splits_and_targets(
    targets_df: DataFrame,
    user_split_df: DataFrame,
    test_log_df: DataFrame | None = None,
) -> DataFrame:
    """Return the split and target of each user who has both. Other users in `test_log_df` get the test split."""
    labeled_users_df = targets_df.join(
        user_split_df.select(USER_COL, SPLIT_COL), USER_COL
    )
    if test_log_df is None:
        return labeled_users_df
    return labeled_users_df.join(
        test_log_df.select(USER_COL).distinct(), USER_COL, "full"
    ).fillna({SPLIT_COL: "test"})


def label_candidates(candidates_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Rank and label the stored candidates for `users_df`: 1 for the target, 0 otherwise, or -1 if there is no target.

    `users_df` has one row per user with `target_article_id`; its other columns are passed through. Each row also
    gets its user's `list_size` and `has_positive`.
    """
    target = col(TARGET_COL)
    label = when(target.isNull(), UNLABELED).otherwise(
        (col(ARTICLE_COL) == target).cast("int")
    )
    labeled_groups = (
        rank_candidates(candidates_df).join(users_df).with_columns(label=label)
    )
    return labeled_groups.totals(
        list_size=count("*"), has_positive=F.max(col("label") == 1)
    ).rows.drop(TARGET_COL)


def collect_labeled_lists(
    labeled_df: DataFrame, segment_candidates: int = CANDIDATES_PER_SEGMENT
) -> DataFrame:
    """Collect labeled candidates into arrays in rank order, splitting long lists across rows by `segment_no`."""
    segments_df = labeled_df.withColumn(
        "segment_no", floor(col("recall_rank") / segment_candidates).cast("int")
    )
    return collect_candidate_lists(
        segments_df,
        [USER_COL, SPLIT_COL, "segment_no"],
        article_ids=ARTICLE_COL,
        scores="score",
        labels="label",
    )


def compute_list_sizes(labeled_df: DataFrame) -> DataFrame:
    """Count rows and positives per user and split."""
    return labeled_df.groupBy(USER_COL, SPLIT_COL).agg(
        count("*").alias("n_rows"), count_if(col("label") == 1).alias("n_positive")
    )


def compute_class_balance(labeled_df: DataFrame) -> DataFrame:
    """Summarize users, list sizes and positives per split. Label statistics are null for the unlabeled test split."""
    n_rows = F.sum("n_rows")
    n_users = count("*")
    hit_users = count_if(col("n_positive") > 0)
    label_stats = {
        "positive_rows": F.sum("n_positive"),
        "positive_rate": F.sum("n_positive") / n_rows,
        "hit_users": hit_users,
        "miss_users": n_users - hit_users,
        "hit_share": hit_users / n_users,
    }
    return (
        compute_list_sizes(labeled_df)
        .groupBy(SPLIT_COL)
        .agg(
            n_rows.alias("n_rows"),
            n_users.alias("n_users"),
            F.min("n_rows").alias("min_rows"),
            avg("n_rows").alias("mean_rows"),
            F.max("n_rows").alias("max_rows"),
            *[
                when(col(SPLIT_COL) != "test", value).alias(name)
                for name, value in label_stats.items()
            ],
        )
    )


def build_hit_miss_report(labeled_df: DataFrame) -> DataFrame:
    """Return one row with the count and mean list size of users with and without a positive, plus the positive rate."""
    is_hit = col("n_positive") > 0
    return compute_list_sizes(labeled_df).agg(
        count_if(is_hit).alias("hit_users"),
        count_if(~is_hit).alias("miss_users"),
        avg(when(is_hit, col("n_rows"))).alias("hit_mean_rows"),
        avg(when(~is_hit, col("n_rows"))).alias("miss_mean_rows"),
        (F.sum("n_positive") / F.sum("n_rows")).alias("positive_rate"),
    )
