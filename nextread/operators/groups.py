"""Skew-aware window functions and joins.

A plain window sends a whole group to one task, which becomes a straggler when a hot key, such as a crawler or a
front-page article, holds a large share of the rows. `Groups` detects skewed groups from a small sample and
range-partitions them into ordered slices. Windows then run per slice, and a summary table with one row per slice
carries counts and sums across slices, so results are exact. Without skew, every operation is a plain window or join.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lag,
    lit,
    max_by,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from nextread.functions.numeric import as_column, fill_null
from nextread.session import get_row_count, stored, estimate_task_count

SLICE_ROWS_SETTING = "spark.nextread.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# These two limits bound the sample size, the boundary count and every broadcast table here, regardless of input size.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 24

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carry"
_UNSLICED = -1

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Keep the first `limit` rows of each group, with their 0-based rank in `rank_col`.

    Spark also applies limits of up to 1000 before the shuffle, so skewed groups need no slicing here.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col) - 1
    )


@dataclass(frozen=True)
class Groups:
    """A grouped, ordered view of a DataFrame. Chain methods to add columns, then get the result from `rows`."""

    _frame: DataFrame
    _keys: Sequence[str]
    _order: Order
    _n_rows: int
    _cuts: "_Cuts | None"

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Order) -> "Groups":
        """Group by `keys` and sort ascending by `order_by`. Without keys, the whole table is one group.

        `df` is counted and sampled eagerly, so it should be a stored or checkpointed table.
        """
        n_rows = get_row_count(df)
        rows_per_slice = _get_rows_per_slice(df)
        if not keys:
            rows_per_slice = math.ceil(
                n_rows / estimate_task_count(df.sparkSession, n_rows, rows_per_slice)
            )
        rows_per_slice = max(rows_per_slice, math.ceil(n_rows / MAX_SLICES))
        boundaries = (
            _Cuts.find(df, _global_sort_key(keys, order_by), rows_per_slice)
            if n_rows > rows_per_slice
            else None
        )
        return cls(df, keys, order_by, n_rows, boundaries).over(df)

    @classmethod
    def at_most(
        cls, max_group_size: int, df: DataFrame, keys: Sequence[str], order_by: Order
    ) -> "Groups":
        """Like `of`, for any DataFrame with a known maximum group size. Skips all extra passes if that fits in a slice."""
        if max_group_size <= _get_rows_per_slice(df):
            return cls(df, keys, order_by, 0, None)
        return cls.of(stored(df), keys, order_by)

    def over(self, df: DataFrame) -> "Groups":
        """Apply the same grouping to a DataFrame derived from this one, without resampling."""
        if self._cuts:
            df = self._cuts.assign(df, _global_sort_key(self._keys, self._order))
        return replace(self, _frame=df)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self._frame.drop(_SLICE_COLUMN)

    @property
    def is_sliced(self) -> bool:
        """Whether any group is skewed, in which case operations scan their input more than once."""
        return self._cuts is not None

    def by_size(
        self, df: DataFrame, transform: Callable[["Groups", DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `transform` separately to the non-skewed and skewed groups, and union the results.

        Non-skewed groups can then be repartitioned in one shuffle, and only skewed groups incur slicing overhead.
        """
        if not self._cuts:
            return transform(self, df)
        maybe_skewed = self._cuts.may_be_cut(self._keys)
        non_skewed_df = df.where(~maybe_skewed)
        skewed_df = df.where(maybe_skewed)
        unsliced_groups = replace(self, _frame=non_skewed_df, _cuts=None)
        return transform(unsliced_groups, non_skewed_df).unionByName(
            transform(self.over(skewed_df), skewed_df)
        )

    def gather(self, df: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
        """Repartition this DataFrame, or one derived from it, by group key so per-group steps share one shuffle.

        If any group is skewed, `df` is returned unchanged, and those steps pre-aggregate and shuffle instead.
        """
        if self._cuts:
            return df
        return df.repartition(
            estimate_task_count(df.sparkSession, self._n_rows, rows_per_task),
            *self._keys,
        )

    def where(self, condition: Column | str) -> "Groups":
        """Keep the rows that meet the condition."""
        return replace(self, _frame=self._frame.where(condition))

    def with_columns(self, **columns: Column) -> "Groups":
        """Add row-wise columns."""
        return replace(self, _frame=self._frame.withColumns(columns))

    def drop(self, *names: str) -> "Groups":
        """Remove columns."""
        return replace(self, _frame=self._frame.drop(*names))

    def number(self, output_col: str, size: str | None = None) -> "Groups":
        """Add a 0-based row number within each group, and optionally the group's row count as column `size`."""
        return self._running(
            row_number().over(self._ordered).cast("long") - 1,
            F.count("*"),
            output_col,
            size,
        )

    def sum_before(
        self, output_col: str, value: Column, total: str | None = None
    ) -> "Groups":
        """Add the exclusive cumulative sum of `value` per group, and optionally the group's sum as column `total`."""
        return self._running(
            _exclusive_cumsum(value, self._ordered), F.sum(value), output_col, total
        )

    def previous(self, output_col: str, value: Column) -> "Groups":
        """Add `value` lagged by one row within each group, null for the group's first row."""
        local_lag = lag(value).over(self._ordered)
        if not self._cuts:
            return self.with_columns(**{output_col: local_lag})
        last_value = max_by(value, _global_sort_key(self._keys, self._order))
        carry_df = self._across_slices(
            last_value, lambda summary, window: lag(summary).over(window)
        )
        is_first_in_slice = row_number().over(self._ordered) == 1
        return self._with_carry(
            carry_df,
            {
                output_col: when(is_first_in_slice, col(_CARRY_COLUMN)).otherwise(
                    local_lag
                )
            },
        )

    def totals(self, **aggregates: Column) -> "Groups":
        """Add group-level aggregates to each row."""
        local_aggs = {
            name: value.over(Window.partitionBy(*self._parts))
            for name, value in aggregates.items()
        }
        if not self._cuts:
            return self.with_columns(**local_aggs)
        group_aggs = struct(*[value.alias(name) for name, value in aggregates.items()])
        totals_df = self._cut_rows.groupBy(*self._keys).agg(
            group_aggs.alias(_CARRY_COLUMN), collect_set(_SLICE_COLUMN).alias("ids")
        )
        is_unsliced = col(_SLICE_COLUMN) == _UNSLICED
        return self._with_carry(
            totals_df.select(explode("ids").alias(_SLICE_COLUMN), _CARRY_COLUMN),
            {
                name: when(is_unsliced, local_aggs[name]).otherwise(
                    col(_CARRY_COLUMN)[name]
                )
                for name in aggregates
            },
        )

    def join(self, other_df: DataFrame, how: str = "inner") -> "Groups":
        """Inner or left join a DataFrame that has few rows per group, replicating those rows for each slice."""
        if self._cuts:
            slices_df = broadcast(self._cuts.slices(self._keys))
            other_df = other_df.join(slices_df, list(self._keys), "left").withColumn(
                _SLICE_COLUMN, fill_null(_SLICE_COLUMN, _UNSLICED)
            )
        return replace(self, _frame=self._frame.join(other_df, self._parts, how))

    @property
    def _parts(self) -> list[str]:
        return [*self._keys, _SLICE_COLUMN] if self._cuts else list(self._keys)

    @property
    def _ordered(self) -> WindowSpec:
        return Window.partitionBy(*self._parts).orderBy(*self._order)

    @property
    def _cut_rows(self) -> DataFrame:
        """The rows of skewed groups. The first filter is logically redundant, but can be pushed down to the scan."""
        return self._frame.where(self._cuts.may_be_cut(self._keys)).where(
            col(_SLICE_COLUMN) != _UNSLICED
        )

    def _running(
        self,
        local_cumsum: Column,
        aggregate: Column,
        output_col: str,
        total: str | None,
    ) -> "Groups":
        """Extend a per-slice cumulative sum to the whole group, optionally adding the group's `aggregate` as `total`."""

        def build_columns(cumsum: Column, group_total: Column) -> dict[str, Column]:
            return {output_col: cumsum} | ({total: group_total} if total else {})

        local_total = aggregate.over(_unbounded_window(self._ordered))
        if not self._cuts:
            return self.with_columns(**build_columns(local_cumsum, local_total))

        def compute_offset_and_total(summary: Column, window: WindowSpec) -> Column:
            return array(
                _exclusive_cumsum(summary, window),
                F.sum(summary).over(_unbounded_window(window)),
            )

        slice_offset = col(_CARRY_COLUMN)[0]
        cross_slice_total = col(_CARRY_COLUMN)[1]
        columns = build_columns(
            local_cumsum + fill_null(slice_offset, 0),
            coalesce(cross_slice_total, local_total),
        )
        return self._with_carry(
            self._across_slices(aggregate, compute_offset_and_total), columns
        )

    def _across_slices(
        self, summary: Column, window_fn: Callable[[Column, WindowSpec], Column]
    ) -> DataFrame:
        """Aggregate `summary` per slice, then apply `window_fn` across each group's ordered slices."""
        summaries_df = self._cut_rows.groupBy(_SLICE_COLUMN).agg(
            summary.alias("summary")
        )
        return summaries_df.withColumn(
            "group", self._cuts.group_of(col(_SLICE_COLUMN))
        ).select(
            _SLICE_COLUMN,
            window_fn(
                col("summary"), Window.partitionBy("group").orderBy(_SLICE_COLUMN)
            ).alias(_CARRY_COLUMN),
        )

    def _with_carry(
        self, carry_df: DataFrame, columns: Mapping[str, Column]
    ) -> "Groups":
        joined_df = self._frame.join(broadcast(carry_df), _SLICE_COLUMN, "left")
        return replace(self, _frame=joined_df.withColumns(columns).drop(_CARRY_COLUMN))


@dataclass(frozen=True)
class _Cuts:
    """Sorted slice boundaries for skewed groups, stored as an array in a single-row DataFrame."""

    table: DataFrame
    count: int
    group_hashes: Sequence[int]

    @classmethod
    def find(
        cls, df: DataFrame, sort_key: Column, rows_per_slice: int
    ) -> "_Cuts | None":
        stride = min(rows_per_slice, SAMPLES_PER_SLICE)
        sample_df = df.select(sort_key.alias("place")).sample(
            stride / rows_per_slice, seed=0
        )

        def is_slice_boundary(sampled_key: Column, index: Column) -> Column:
            return (index % stride == 0) & (
                get("places", index - stride)["group"] == sampled_key["group"]
            )

        boundaries = (
            sample_df.agg(sort_array(collect_list("place")).alias("places"))
            .select(F.filter("places", is_slice_boundary).alias("cuts"))
            .withColumn(
                "hashes",
                array_distinct(
                    F.transform("cuts", lambda boundary: F.hash(boundary["group"]))
                ),
            )
            .toArrow()
        )
        if not len(boundaries["cuts"][0]):
            return None
        boundaries_df = df.sparkSession.createDataFrame(boundaries.select(["cuts"]))
        return cls(
            boundaries_df, len(boundaries["cuts"][0]), boundaries["hashes"][0].as_py()
        )

    def at(self, index: Column) -> Column:
        return get(self.table.scalar(), index)

    def may_be_cut(self, keys: Sequence[str]) -> Column:
        return F.hash(_group_key(keys)).isin(self.group_hashes)

    def assign(self, df: DataFrame, sort_key: Column) -> DataFrame:
        """Assign slice IDs by binary search: 2i+1 before a group's first boundary i, and 2i+2 from boundary i onward."""
        search_index = col("_cuts_passed")
        df = df.withColumns({"_place": sort_key, "_cuts_passed": lit(0)})
        for power in reversed(range(self.count.bit_length())):
            step = when(
                self.at(search_index + (2**power - 1)) <= col("_place"), 2**power
            ).otherwise(0)
            df = df.withColumn("_cuts_passed", search_index + step)
        slice_id = (
            when(
                self.at(search_index - 1)["group"] == col("_place.group"),
                2 * search_index,
            )
            .when(
                self.at(search_index)["group"] == col("_place.group"),
                2 * search_index + 1,
            )
            .otherwise(_UNSLICED)
        )
        # The explode blocks predicate pushdown. Filters pushed into the binary search would double in size at each step.
        return df.withColumn(_SLICE_COLUMN, explode(array(slice_id))).drop(
            "_place", "_cuts_passed"
        )

    def group_of(self, slice_id: Column) -> Column:
        return self.at(shiftright(slice_id - 1, 1))["group"]

    def slices(self, keys: Sequence[str]) -> DataFrame:
        """Return every slice ID with its group keys."""
        slice_ids_df = self.table.sparkSession.range(1, 2 * self.count + 1).select(
            col("id").cast("int").alias(_SLICE_COLUMN)
        )
        return slice_ids_df.select(
            _SLICE_COLUMN,
            *[self.group_of(col(_SLICE_COLUMN))[key].alias(key) for key in keys],
        )


def _get_rows_per_slice(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _group_key(keys: Sequence[str]) -> Column:
    """Combine the group keys into a struct. The constant field keeps it valid when there are no keys."""
    return struct(*keys, lit(0).alias("_any"))


def _global_sort_key(keys: Sequence[str], order_by: Order) -> Column:
    """Build a struct that sorts the whole table by group key, then by `order_by`."""
    sort_keys = [
        as_column(key).alias(f"key{index}") for index, key in enumerate(order_by)
    ]
    return struct(_group_key(keys).alias("group"), *sort_keys)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    return fill_null(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), 0
    )
