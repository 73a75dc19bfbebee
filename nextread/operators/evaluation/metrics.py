"""Compute AUC, NDCG, MRR and hit rate for scored user-article pairs.

A scored table has user, article, `label` and `pred_score` columns. The `keys` columns identify what is compared,
such as models or epochs, so one pass evaluates them all. Rows without a label or a finite score are excluded.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    least,
    lit,
    log2,
    try_divide,
    when,
    zeroifnull,
)

from nextread.columns import USER_ARTICLE_KEYS, USER_COL
from nextread.functions.arrays import explode_records
from nextread.functions.numeric import is_finite, fill_null
from nextread.operators.groups import Groups, top_n_per_group
from nextread.operators.recall.lists import ranking_sort_keys
from nextread.session import checkpoint

TOP = 5
SCORE_COL = "pred_score"


def _is_valid() -> Column:
    return fill_null(col("label").isin(0, 1) & is_finite(SCORE_COL), False)


def _is_positive() -> Column:
    return col("label") == 1


def with_pred_rank(
    scored_df: DataFrame, score_col: Column | str = SCORE_COL
) -> DataFrame:
    """Add `pred_rank`, the 1-based rank within each user, to a stored or checkpointed scored table."""
    ranked_df = (
        Groups.of(scored_df, [USER_COL], ranking_sort_keys(score_col))
        .number("pred_rank")
        .rows
    )
    return ranked_df.select(
        *scored_df.columns, (col("pred_rank") + 1).cast("int").alias("pred_rank")
    )


def _compute_auc_by_negative_set(
    df: DataFrame, keys: Sequence[str], negative_filters: Mapping[str, Column]
) -> DataFrame:
    """Compute the exact AUC per key of all positives against each named set of negatives.

    Rows are first counted per distinct score; a cumulative sum then gives the positives above each score.
    """
    positives = col("positives")
    counts_df = checkpoint(
        df.groupBy(*keys, SCORE_COL).agg(
            count_if(_is_positive()).alias("positives"),
            *[
                count_if(~_is_positive() & condition).alias(name)
                for name, condition in negative_filters.items()
            ],
        )
    )
    cumulative_df = (
        Groups.of(counts_df, keys, [-col(SCORE_COL)])
        .sum_before("above", positives)
        .rows
    )
    positives_above = col("above") + positives / 2
    return cumulative_df.groupBy(*keys).agg(
        *[
            try_divide(
                F.sum(positives_above * col(name)),
                F.sum(positives).cast("double") * F.sum(name),
            ).alias(name)
            for name in negative_filters
        ]
    )


def compute_auc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return class counts, the skipped row count and exact AUC per key. AUC is null if either class is missing."""
    is_valid = _is_valid()
    counts_df = scored_df.groupBy(*keys).agg(
        count_if(is_valid & _is_positive()).alias("n_positive"),
        count_if(is_valid & ~_is_positive()).alias("n_negative"),
        count_if(~is_valid).alias("n_skipped"),
    )
    return counts_df.join(
        _compute_auc_by_negative_set(
            scored_df.where(is_valid), keys, {"auc": lit(True)}
        ),
        list(keys),
        "left",
    )


def _rank_within_user(scored_df: DataFrame, keys: Sequence[str]) -> Groups:
    valid_df = scored_df.where(_is_valid()).select(
        *keys, *USER_ARTICLE_KEYS, "label", SCORE_COL
    )
    return Groups.of(valid_df, [*keys, USER_COL], ranking_sort_keys(SCORE_COL)).number(
        "rank"
    )


def _aggregate_per_user(
    ranked_df: DataFrame, keys: Sequence[str], *k_values: int
) -> DataFrame:
    rank = col("rank") + 1
    first_positive_rank = F.min("first_place")
    ties_df = ranked_df.groupBy(*keys, USER_COL, SCORE_COL).agg(
        count("*").alias("rows"),
        count_if(_is_positive()).alias("positives"),
        F.min(when(_is_positive(), rank)).alias("first_place"),
        *[
            avg(when(rank <= k, 1 / log2(rank + 1)).otherwise(0.0)).alias(
                f"discount{k}"
            )
            for k in k_values
        ],
    )
    ideal_dcg_lookup = lit(
        list(
            accumulate(
                (1 / math.log2(n + 1) for n in range(1, max(k_values) + 1)), initial=0.0
            )
        )
    )

    def build_metrics_at_k(k: int) -> list[Column]:
        dcg = F.sum(col("positives") * col(f"discount{k}"))
        ideal_dcg = get(ideal_dcg_lookup, least(F.sum("positives"), lit(k)).cast("int"))
        return [
            when(first_positive_rank <= k, 1).otherwise(0).alias(f"hit{k}"),
            when(first_positive_rank <= k, 1 / first_positive_rank)
            .otherwise(0.0)
            .alias(f"rr{k}"),
            zeroifnull(try_divide(dcg, ideal_dcg)).alias(f"ndcg{k}"),
        ]

    return ties_df.groupBy(*keys, USER_COL).agg(
        F.sum("rows").cast("int").alias("n_rows"),
        F.sum("positives").cast("int").alias("n_positive"),
        first_positive_rank.cast("int").alias("first_positive_rank"),
        *[metric for k in k_values for metric in build_metrics_at_k(k)],
    )


def compute_user_metrics(
    scored_df: DataFrame, keys: Sequence[str], k: int = TOP
) -> DataFrame:
    """Compute hit, reciprocal rank and NDCG at `k` for each key and user in a stored scored table.

    For NDCG, rows with tied scores share the mean discount of their ranks.
    """
    return _aggregate_per_user(_rank_within_user(scored_df, keys).rows, keys, k)


def compute_metrics_at_k(
    scored_df: DataFrame,
    keys: Sequence[str],
    k_values: Sequence[int] = range(1, TOP + 1),
) -> DataFrame:
    """Average `compute_user_metrics` over all users per key and cutoff `topk`, ranking once for all cutoffs."""
    metric_prefixes = {"ndcg": "ndcg", "mrr": "rr", "hit_rate": "hit"}
    return (
        _aggregate_per_user(_rank_within_user(scored_df, keys).rows, keys, *k_values)
        .groupBy(*keys)
        .agg(
            explode_records(
                {"topk": k, "user_count": count("*")}
                | {
                    name: avg(f"{prefix}{k}")
                    for name, prefix in metric_prefixes.items()
                }
                for k in k_values
            )
        )
    )


def evaluate(scored_df: DataFrame, keys: Sequence[str], k: int = TOP) -> DataFrame:
    """Evaluate a stored scored table, returning a `full` row and a `hit` row per key.

    `full` covers all users and measures recall and ranking together. `hit` covers users with a positive and
    measures the ranker alone.
    """
    ranked_df = (
        _rank_within_user(scored_df, keys)
        .totals(has_positive=F.max(_is_positive()))
        .rows
    )
    has_positive = col("n_positive") > 0

    def build_slice_metrics(slice_name: str, user_filter: Column) -> dict[str, object]:
        return {
            "slice_name": slice_name,
            "user_count": count_if(user_filter),
            "pos_user_count": count_if(has_positive),
            f"ndcg{k}": avg(when(user_filter, col(f"ndcg{k}"))),
            f"mrr{k}": avg(when(user_filter, col(f"rr{k}"))),
            f"hr{k}": avg(when(user_filter, col(f"hit{k}"))),
        }

    slice_metrics_df = (
        _aggregate_per_user(ranked_df, keys, k)
        .groupBy(*keys)
        .agg(
            explode_records(
                [
                    build_slice_metrics("full", lit(True)),
                    build_slice_metrics("hit", has_positive),
                ]
            )
        )
    )
    auc_df = _compute_auc_by_negative_set(
        ranked_df, keys, {"full": lit(True), "hit": col("has_positive")}
    )
    auc_df = auc_df.unpivot(list(keys), ["full", "hit"], "slice_name", "auc")
    return slice_metrics_df.join(auc_df, [*keys, "slice_name"]).select(
        *keys,
        "slice_name",
        "user_count",
        "pos_user_count",
        "auc",
        f"ndcg{k}",
        f"mrr{k}",
        f"hr{k}",
    )


def pivot_metric_slices(
    metrics_df: DataFrame, keys: Sequence[str], k: int = TOP
) -> DataFrame:
    """Pivot the result of `evaluate` to one row per key, with columns such as `full_auc` and `hit_mrr5`."""
    metric_cols = ("auc", f"ndcg{k}", f"mrr{k}", f"hr{k}")
    return (
        metrics_df.groupBy(*keys)
        .pivot("slice_name", ["full", "hit"])
        .agg(*[F.max(name).alias(name) for name in metric_cols])
    )


def compute_mrr_and_hit_rate(
    scored_df: DataFrame,
    keys: Sequence[str],
    score_col: Column | str = SCORE_COL,
    k: int = TOP,
) -> DataFrame:
    """Compute MRR and hit rate per key, over all users and over users with a positive.

    Cheaper than `evaluate`: only each user's top `k` rows and one row per positive user are shuffled.
    """
    valid_df = scored_df.where(_is_valid())
    top_k_df = top_n_per_group(
        valid_df, [*keys, USER_COL], ranking_sort_keys(score_col), k, "rank"
    )
    first_hit_df = top_k_df.groupBy(*keys, USER_COL).agg(
        F.min(when(_is_positive(), col("rank") + 1)).alias("place")
    )
    totals_df = first_hit_df.groupBy(*keys).agg(
        count("*").alias("full"),
        zeroifnull(F.sum(1 / col("place"))).alias(f"mrr{k}"),
        count("place").alias(f"hr{k}"),
    )
    hit_users_df = (
        valid_df.where(_is_positive())
        .groupBy(*keys)
        .agg(count_distinct(USER_COL).alias("hit"))
    )
    return totals_df.join(hit_users_df, list(keys), "left").select(
        *keys,
        *[
            (col(metric) / col(slice_name)).alias(f"{slice_name}_{metric}")
            for slice_name in ("full", "hit")
            for metric in (f"mrr{k}", f"hr{k}")
        ],
    )
