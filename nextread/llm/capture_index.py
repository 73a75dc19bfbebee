"""Build a globally sorted capture index using an external merge sort.

Each task that reads archives sorts its captures into a run. The runs are then range-partitioned into partitions of
bounded size, and each partition merges its run segments with a loser tree. The sort key ends with the record's file
and offset, so even the captures of a single URL can be spread across many partitions.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
)
from pyspark.sql.types import StructType

from nextread.operators.groups import Groups
from nextread.session import estimate_task_count

SORT_KEYS = ("url_key", "timestamp", "page_id", "file", "offset")
CAPTURES_PER_RANGE = 100_000

Item = TypeVar("Item")

_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?(\[[^\]]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style sort key, such as `com,example)/a?x=1&y=2`.

    Lowercases the URL, reverses the host labels, sorts the query parameters, and strips the scheme, user info,
    `www.`, default port and fragment.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)$", ""),
        regexp_replace(path, "^/?", ")/"),
        regexp_replace(sorted_query, "^(?=.)", "?"),
    )


def build_sorted_runs(captures: DataFrame) -> DataFrame:
    """Add `url_key` and sort the captures within each partition, without a shuffle."""
    return captures.withColumn("url_key", url_key(col("url"))).sortWithinPartitions(
        *SORT_KEYS
    )


def merge_capture_runs(
    runs: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Merge stored runs, adding `index_part` and `index_line` in `SORT_KEYS` order with null page ids first."""
    n_partitions = estimate_task_count(
        runs.sparkSession, runs.count(), captures_per_range
    )
    schema = (
        StructType(runs.schema.fields.copy())
        .add("index_part", "long")
        .add("index_line", "long")
    )
    return runs.repartitionByRange(n_partitions, *SORT_KEYS).mapInArrow(
        _merge_range, schema
    )


def with_capture_versions(index_df: DataFrame) -> DataFrame:
    """Add a zero-based `version` per URL and a `changed` flag for payload changes to the stored index."""
    url_groups = Groups.of(index_df, ["url_key"], ["index_part", "index_line"])
    versioned_df = (
        url_groups.number("version").previous("before", col("payload_digest")).rows
    )
    return versioned_df.withColumn(
        "changed", ~col("payload_digest").eqNullSafe(col("before"))
    ).drop("before")


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge k sorted runs with a loser tree, using one comparison per item per tree level.

    Run i is leaf k + i, and each internal node stores the loser of its comparison. When the winning run advances,
    only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(runs)

    def sorts_before(i: int, j: int) -> bool:
        return heads[j] is None or (heads[i] is not None and heads[i] < heads[j])

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = k + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the concatenated run segments in one range partition.

    A new segment starts wherever the sort key decreases, so the input can arrive in any order.
    """
    if not (batches := list(batches)):
        return
    captures = pa.Table.from_batches(batches)
    columns = [
        captures[name].fill_null(-(2**63)) if name == "page_id" else captures[name]
        for name in SORT_KEYS
    ]
    keys = list(zip(*(column.to_pylist() for column in columns), range(len(captures))))
    bounds = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
    merged = captures.take(
        [
            key[-1]
            for key in loser_tree_merge(
                [keys[start:end] for start, end in pairwise(bounds)]
            )
        ]
    )
    merged = merged.append_column(
        "index_part", pa.array(np.full(len(merged), TaskContext.get().partitionId()))
    )
    yield from merged.append_column(
        "index_line", pa.array(np.arange(len(merged)))
    ).to_batches()
