"""Connected components of pairwise matches within groups of any size, without materializing the pairs.

Members are compared in tiles of bounded weight. Within a tile, only members that are not yet connected are compared,
and at most one edge is emitted per member. A typical group fits in one tile. An oversized group is split into blocks
that share a few anchors, which connects a large cluster of similar members in linear time. Members left outside their
group's largest component are then compared with every member they share a bucket with, so no match is missed.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from nextread.llm.components import connected_components
from nextread.llm.skew import salted_join
from nextread.operators.joins import with_join_hint
from nextread.session import checkpoint, estimate_task_count

_NUM_ANCHORS = 8
_TILES_PER_TASK = 16
_EDGES_PER_BATCH = 65_536
_HOST, _BOTH, _GUEST = range(3)

# Takes a tile's payloads and returns a function from a query index and candidate indexes to the matching candidates.
Matcher = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class Linker:
    """Clusters matching members. `payloads` holds each `id` and the binary `payload` that `matcher` compares."""

    payloads: DataFrame
    matcher: Matcher
    tile_weight: int

    def components(self, members: DataFrame, n_members: int) -> DataFrame:
        """Return the connected components of matches among rows of `group`, `id`, `weight` and a `buckets` array."""
        n_blocks = least(self._tiles(F.sum("weight")), ceil(F.count("*") / 2)).alias(
            "n_blocks"
        )
        groups = members.groupBy("group").agg(
            F.count("*").alias("group_size"), n_blocks
        )
        groups = checkpoint(groups.where(col("group_size") > 1))
        enriched = checkpoint(salted_join(members, groups, "group", n_members, "id"))
        is_anchor = pmod(xxhash64("id", "group"), "group_size") < _NUM_ANCHORS
        blocks = when(is_anchor, _all_buckets("n_blocks")).otherwise(
            array(_assign_bucket("n_blocks"))
        )
        block_rows = enriched.withColumn("block", explode(blocks)).withColumn(
            "label", col("id")
        )
        components = connected_components(
            self._links(_assign_to_tiles(block_rows, xxhash64("group", "block"), _BOTH))
        )
        if groups.where(col("n_blocks") > 1).isEmpty():
            return components
        oversized = enriched.where(col("n_blocks") > 1).join(
            with_join_hint(components), "id", "left"
        )
        oversized = checkpoint(
            oversized.select(
                "group",
                "id",
                "weight",
                "buckets",
                coalesce("label", "id").alias("label"),
            )
        )
        return connected_components(
            components.union(self._links(self._seat_strays(oversized, n_members)))
        )

    def _tiles(self, weight: Column) -> Column:
        return ceil(weight / self.tile_weight)

    def _seat_strays(self, members: DataFrame, n_members: int) -> DataFrame:
        """Build tile assignments for the members outside their group's largest component.

        These members are hashed into query batches (`party`). Candidates that share a bucket with a batch are split
        into partitions (`part`), and each batch-partition pair forms a tile.
        """
        labels = members.groupBy("group", "label").agg(
            F.count("*").alias("count"), F.sum("weight").alias("weight")
        )
        groups = labels.groupBy("group").agg(
            F.sum("count").alias("group_size"),
            max_by("label", "weight").alias("core"),
            self._tiles(F.sum("weight") - F.max("weight")).alias("n_parties"),
        )
        members = salted_join(
            members,
            checkpoint(groups.where(col("n_parties") > 0)),
            "group",
            n_members,
            "id",
        )
        batch_key = when(
            col("label") != col("core"), xxhash64("group", _assign_bucket("n_parties"))
        )
        members = checkpoint(
            members.select(
                "group", "id", "label", "weight", "buckets", batch_key.alias("party")
            )
        )
        queries = members.where(col("party").isNotNull())
        query_buckets = checkpoint(
            queries.select(
                "group", explode("buckets").alias("bucket"), "party"
            ).distinct()
        )
        candidates = checkpoint(
            members.select(
                "group", explode("buckets").alias("bucket"), "id", "label", "weight"
            )
            .join(with_join_hint(query_buckets), ["group", "bucket"])
            .select("party", "id", "label", "weight")
            .distinct()
        )
        parts = with_join_hint(
            checkpoint(
                candidates.groupBy("party").agg(
                    self._tiles(F.sum("weight")).alias("n_parts")
                )
            )
        )
        queries = queries.join(parts, "party").withColumn(
            "part", explode(_all_buckets("n_parts"))
        )
        candidates = candidates.join(parts, "party").withColumn(
            "part", _assign_bucket("n_parts")
        )
        tile = xxhash64("party", "part")
        return _assign_to_tiles(queries, tile, _HOST).union(
            _assign_to_tiles(candidates, tile, _GUEST)
        )

    def _links(self, assignments: DataFrame) -> DataFrame:
        """Join the payloads to their tile assignments and return the match edges found within each tile."""
        assignments = checkpoint(assignments)
        matcher = self.matcher
        n_assignments, total_weight = assignments.agg(
            F.count("*"), F.sum("weight")
        ).first()
        n_tasks = estimate_task_count(
            assignments.sparkSession,
            total_weight or 0,
            self.tile_weight * _TILES_PER_TASK,
        )
        return (
            self.payloads.join(with_join_hint(assignments, n_rows=n_assignments), "id")
            .select("tile", "role", "label", "payload")
            .repartition(n_tasks, "tile")
            .sortWithinPartitions("tile", "role")
            .mapInArrow(
                lambda batches: _link_tiles(batches, matcher), "id long, label long"
            )
        )


def _assign_bucket(count: str) -> Column:
    return pmod(xxhash64("id", lit(count)), count)


def _all_buckets(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _assign_to_tiles(members: DataFrame, tile: Column, role: int) -> DataFrame:
    return members.select(
        tile.alias("tile"), lit(role).alias("role"), "id", "label", "weight"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.tolist() for column in batch.columns))
    )
    edges = set()
    for _, tile_rows in groupby(rows, itemgetter(0)):
        _, roles, labels, payloads = zip(*tile_rows)
        merged_labels = _merge_matching_labels(
            roles, np.array(labels), matcher(payloads)
        )
        edges.update(
            (old, new) for old, new in zip(labels, merged_labels.tolist()) if old != new
        )
        if len(edges) >= _EDGES_PER_BATCH:
            yield _edges_to_batch(edges)
            edges = set()
    if edges:
        yield _edges_to_batch(edges)


def _merge_matching_labels(
    roles: tuple[int, ...], labels: np.ndarray, find_matches: Callable
) -> np.ndarray:
    """Compare each query with the later candidates that have a different label, and merge the labels of matches.

    `_HOST` rows are queries, `_GUEST` rows are candidates, and `_BOTH` rows act as both.
    """
    first_candidate = roles.count(_HOST)
    for query in range(len(roles) - roles.count(_GUEST)):
        start = max(query + 1, first_candidate)
        candidates = start + np.flatnonzero(labels[start:] != labels[query])
        if len(candidates) and len(matches := find_matches(query, candidates)):
            matched_labels = np.append(labels[matches], labels[query])
            matched_labels.sort()
            labels[
                matched_labels.take(matched_labels.searchsorted(labels), mode="clip")
                == labels
            ] = matched_labels[0]
    return labels


def _edges_to_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, pa.int64()) for column in zip(*edges)], ["id", "label"]
    )
