"""Profile a feature table by split and column. Each audit makes one pass and keeps little state per feature."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    count_if,
    floor,
    isnan,
    percentile_approx,
    stddev_samp,
    try_divide,
    when,
)

from nextread.columns import (
    DENSE_COLS,
    SPARSE_COLS,
    SPLIT_COL,
    USER_COL,
    require_columns,
)
from nextread.functions.arrays import explode_records
from nextread.functions.numeric import finite, is_finite
from nextread.operators.groups import Groups
from nextread.session import checkpoint

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

_GROUP_KEYS = [SPLIT_COL, "feature_name"]


def unpivot_features(
    features_df: DataFrame, feature_cols: Sequence[str], value_type: str
) -> DataFrame:
    """Unpivot feature columns to long format: split, `feature_name` and `feature_value`."""
    require_columns(features_df, [SPLIT_COL, *feature_cols], "The feature table")
    values_df = features_df.select(
        SPLIT_COL, *[col(name).cast(value_type) for name in feature_cols]
    )
    return values_df.unpivot(
        SPLIT_COL, list(feature_cols), "feature_name", "feature_value"
    )


def data_quality_report(
    features_df: DataFrame, feature_cols: Sequence[str] = DENSE_COLS
) -> DataFrame:
    """Count null, NaN, infinite and finite values, and report the min, max, mean and stddev of the finite ones."""
    value = col("feature_value")
    finite_value = finite("feature_value")
    return (
        unpivot_features(features_df, feature_cols, "double")
        .groupBy(*_GROUP_KEYS)
        .agg(
            count_if(value.isNull()).alias("null_count"),
            count_if(isnan(value)).alias("nan_count"),
            count_if(~isnan(value) & ~is_finite(value)).alias("inf_count"),
            F.count(finite_value).alias("finite_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
            stddev_samp(finite_value).alias("std_value"),
        )
    )


def compute_approximate_quartiles(
    features_df: DataFrame,
    feature_cols: Sequence[str] = DENSE_COLS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quartiles of the finite values with mergeable sketches. Relative rank error is at most 1/`accuracy`."""
    finite_value = finite("feature_value")
    estimates = percentile_approx(finite_value, list(QUARTILES.values()), accuracy)
    return (
        unpivot_features(features_df, feature_cols, "double")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count(finite_value).alias("finite_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUARTILES)],
        )
    )


def compute_exact_quartiles(
    features_df: DataFrame, feature_cols: Sequence[str] = DENSE_COLS
) -> DataFrame:
    """Compute exact quartiles of the finite values from their value counts, using linear interpolation."""
    value = col("feature_value")
    count = col("count")
    preceding_count = col("before")
    counts_df = checkpoint(
        unpivot_features(features_df, feature_cols, "double")
        .where(is_finite(value))
        .groupBy(*_GROUP_KEYS, value)
        .count()
    )
    cumulative_df = (
        Groups.of(counts_df, _GROUP_KEYS, [value])
        .sum_before("before", count, total="finite_count")
        .rows
    )
    quartiles = []
    for name, quantile in QUARTILES.items():
        rank = (col("finite_count") - 1) * quantile
        lower, upper = (
            F.max(when(preceding_count <= round_fn(rank), value))
            for round_fn in (floor, ceil)
        )
        quartiles.append((lower + (upper - lower) * (rank - floor(rank))).alias(name))
    return cumulative_df.groupBy(*_GROUP_KEYS, "finite_count").agg(*quartiles)


def compute_vocabulary_overlap(
    features_df: DataFrame, feature_cols: Sequence[str] = (USER_COL, *SPARSE_COLS)
) -> DataFrame:
    """Count each ID column's distinct values in train, in val, in both, and in val only."""
    values_df = unpivot_features(
        features_df.where(col(SPLIT_COL) != "test"), feature_cols, "long"
    ).dropna(subset="feature_value")
    split_flags_df = values_df.groupBy("feature_name", "feature_value").agg(
        *[bool_or(col(SPLIT_COL) == split).alias(split) for split in ("train", "val")]
    )

    def build_overlap_stats(feature_name: str) -> dict[str, object]:
        in_train, in_val = (
            (col("feature_name") == feature_name) & col(split)
            for split in ("train", "val")
        )
        return {
            "feature_name": feature_name,
            "train_unique": count_if(in_train),
            "val_unique": count_if(in_val),
            "overlap_count": count_if(in_train & in_val),
            "val_only_count": count_if(in_val & ~in_train),
            "val_only_rate": try_divide(count_if(in_val & ~in_train), count_if(in_val)),
        }

    return split_flags_df.agg(explode_records(map(build_overlap_stats, feature_cols)))
