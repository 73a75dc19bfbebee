"""Helpers for unions and for choosing a join strategy from measured table sizes."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from nextread.session import get_row_count

BROADCAST_BYTES_SETTING = "spark.nextread.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 48
_VALUE_BYTES = 8


def can_broadcast(
    df: DataFrame, array_values: int = 0, n_rows: int | None = None
) -> bool:
    """Return whether a stored or checkpointed table fits the broadcast threshold, based on its row count.

    `array_values` is the maximum number of array elements per row, which Spark's own size estimate ignores.
    """
    threshold_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = _ROW_OVERHEAD_BYTES + _VALUE_BYTES * (len(df.columns) + array_values)
    return (
        get_row_count(df) if n_rows is None else n_rows
    ) * row_bytes <= threshold_bytes


def with_join_hint(
    df: DataFrame, array_values: int = 0, n_rows: int | None = None
) -> DataFrame:
    """Add a join hint to a stored or checkpointed table for use on the right side of a join.

    Use a broadcast join if `can_broadcast` allows it. Otherwise use a sort-merge join, where AQE handles skewed keys.
    """
    return (
        broadcast(df) if can_broadcast(df, array_values, n_rows) else df.hint("merge")
    )


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_named_tables(
    dfs_by_name: Mapping[object, DataFrame], name_col: str
) -> DataFrame:
    """Combine DataFrames with `union_tables`, recording each one's name in `name_col`."""
    return union_tables(
        df.withColumn(name_col, lit(name)) for name, df in dfs_by_name.items()
    )
