"""Salted joins between rows and per-group attributes on skewed join keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from nextread.operators.joins import can_broadcast

SALT_COL = "salt"

# Only groups with more than 1 / MAX_SALTED_GROUPS of all rows are salted, so their count stays below this limit.
MAX_SALTED_GROUPS = 16_384
_MIN_ROWS_PER_SALT = 128


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    n_rows: int,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `df` to the materialized table `groups`, which has one row per `key`.

    `groups.group_size` is the row count per key, and `n_rows` must be at least its sum. The added `salt` column
    splits large groups into buckets by the hash of `salt_by`. Rows are shuffled by key and salt unless `groups`
    is small enough to broadcast.
    """
    rows_per_salt = max(_MIN_ROWS_PER_SALT, math.ceil(n_rows / MAX_SALTED_GROUPS))
    n_salts = ceil(col("group_size") / rows_per_salt)

    def salt_expr(n_buckets: Column) -> Column:
        return pmod(xxhash64(salt_by), coalesce(n_buckets, lit(1)))

    n_groups, avg_row_bytes = groups.agg(
        count("*"), avg(octet_length(struct("*").cast("string")))
    ).first()
    if can_broadcast(groups, math.ceil((avg_row_bytes or 0) / 8), n_groups):
        return df.join(broadcast(groups), key, how).withColumn(
            SALT_COL, salt_expr(n_salts)
        )
    hot_keys = groups.where(col("group_size") > rows_per_salt).select(
        key, n_salts.alias("n_salts")
    )
    salted = (
        df.join(broadcast(hot_keys), key, "left")
        .withColumn(SALT_COL, salt_expr(col("n_salts")))
        .drop("n_salts")
    )
    replicated_groups = groups.withColumn(
        SALT_COL, explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_groups.hint("merge"), [key, SALT_COL], how)
