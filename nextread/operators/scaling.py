"""Min-max scaling over a whole table, within groups, or fitted on training rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from nextread.functions.numeric import finite, min_max_scale
from nextread.operators.joins import with_join_hint
from nextread.session import checkpoint


class Range(NamedTuple):
    """The minimum and maximum finite values of a column; both are None if it has no finite values."""

    low: float | None
    high: float | None

    @property
    def width(self) -> float:
        return 0.0 if self.low is None else self.high - self.low


def compute_column_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, Range]:
    """Compute the ranges of several columns in a single pass."""
    bounds = df.agg(
        *[array(F.min(finite(name)), F.max(finite(name))) for name in columns]
    ).first()
    return {name: Range(*min_max) for name, min_max in zip(columns, bounds)}


def scale_by_ranges(ranges: Mapping[str, Range]) -> dict[str, Column]:
    """Build min-max scaling expressions from ranges fitted on other rows.

    Results may fall outside [0, 1]. Constant columns are only shifted, and non-finite values become null.
    """
    return {
        name: (finite(name) - lit(bounds.low)) / (bounds.width or 1.0)
        for name, bounds in ranges.items()
    }


def scale_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    input_col: str,
    output_col: str,
    if_constant: Column | float,
) -> DataFrame:
    """Min-max scale `input_col` into `output_col` per group; intended for a few large groups, such as epochs or folds."""
    if not keys:
        return df.withColumn(
            output_col,
            min_max_scale(
                input_col,
                *compute_column_ranges(df, [input_col])[input_col],
                if_constant
            ),
        )
    keyed = df.withColumn("_group", struct(*keys))
    ranges = checkpoint(
        keyed.groupBy("_group").agg(
            F.min(input_col).alias("_low"), F.max(input_col).alias("_high")
        )
    )
    return (
        keyed.join(with_join_hint(ranges), "_group")
        .withColumn(
            output_col, min_max_scale(input_col, col("_low"), col("_high"), if_constant)
        )
        .drop("_group", "_low", "_high")
    )
