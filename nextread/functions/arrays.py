"""Expressions over array columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    collect_list,
    concat,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from nextread.functions.numeric import as_column


def collect_ordered_list(value: Column | str, *order_by: Column | str) -> Column:
    """Collect a group's values into an array, sorted ascending by `order_by`."""
    sort_keys = [as_column(key).alias(f"key{i}") for i, key in enumerate(order_by)]
    return sort_array(
        collect_list(struct(*sort_keys, as_column(value).alias("value")))
    )["value"]


def pad_array(values: Column | str, length: int, in_front: bool) -> Column:
    """Zero-pad an id array of at most `length` elements to that length. Null is treated as an empty array."""
    values = coalesce(values, array().cast("array<bigint>"))
    padding = array_repeat(lit(0).cast("bigint"), length - size(values))
    return concat(padding, values) if in_front else concat(values, padding)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode a row into one row per record, where each record maps column names to columns or literals.

    Inside `agg`, this builds a report with a fixed set of rows in a single pass, even if the input is empty.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))
