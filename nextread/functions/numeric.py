"""Scalar expressions that safely handle nulls, NaN, infinities and very large values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    floor,
    greatest,
    least,
    lit,
    log1p,
    rint,
    signum,
    try_divide,
    when,
    xxhash64,
)

MILLIS_PER_DAY = 86_400_000
MIN_SAMPLE_PROB = 0.0001


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Null returns null."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite(value: Column | str) -> Column:
    """Cast to double, replacing non-finite values with null."""
    return when(is_finite(value), as_column(value).cast("double"))


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls with the literal `default`."""
    return coalesce(value, lit(default))


def min_max_scale(
    value: Column | str,
    low: Column | float | None,
    high: Column | float | None,
    if_constant: Column | float | None,
) -> Column:
    """Scale [low, high] to [0, 1] without clipping. Non-null values map to `if_constant` when low equals high."""
    value, low, high = (
        col.cast("double") for col in (as_column(value), lit(low), lit(high))
    )
    scaled = when(high > low, try_divide(value - low, high - low))
    return scaled.when(
        (high == low) & value.isNotNull(), lit(if_constant).cast("double")
    )


def sigmoid(value: Column) -> Column:
    """Compute 1/(1+exp(-x)), saturating at 0 and 1 for extreme values."""
    return 1.0 / (1.0 + exp(-value))


def softplus(value: Column) -> Column:
    """Compute ln(1+exp(x)) without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def log1p_clipped(value: Column | str) -> Column:
    """Return ln(1+x) for positive finite values and 0 otherwise."""
    return log1p(greatest(finite(value), lit(0.0)))


def clean_probability(value: Column | str) -> Column:
    """Clip a sampling probability so it is safe to divide by. Null and non-finite values default to 1."""
    return greatest(least(finite(value), lit(1.0)), lit(MIN_SAMPLE_PROB))


def denoised(value: Column | str) -> Column:
    """Round a score to nine decimal places, rounding half away from zero.

    Floating-point sums vary slightly with row order. Ranking on the rounded value prevents that error from
    breaking ties, and is much cheaper than Spark's decimal arithmetic.
    """
    scaled = as_column(value) * 1e9
    rounded = rint(scaled)
    return (
        when(F.abs(scaled - rounded) == 0.5, scaled + signum(scaled) * 0.5).otherwise(
            rounded
        )
        / 1e9
    )


def days_between(end_ms: Column | str, start_ms: Column | str) -> Column:
    """Return the days between two epoch-millisecond timestamps, rounded toward negative infinity."""
    return floor(
        (as_column(end_ms).cast("double") - as_column(start_ms)) / MILLIS_PER_DAY
    )


def draw(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a uniformly distributed 64-bit integer.

    Unlike `rand`, the result is deterministic regardless of row order, partitioning or task retries.
    """
    return xxhash64(lit(seed), *key_cols)
