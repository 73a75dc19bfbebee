"""Nearest-neighbor search over article content embeddings.

Each query is compared with the members of the index cells it probes. Both sides are split into partitions of bounded
size, and each task searches one partition pair and emits only its top-k pairs. No vector is copied per cell or per task.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, lit, xxhash64

from nextread.functions.matrices import rowwise_dot, normalize_rows
from nextread.operators.groups import top_n_per_group
from nextread.operators.joins import can_broadcast, union_tables
from nextread.operators.recall.coclicks import nearest_neighbors
from nextread.operators.tiles import map_partition_pairs
from nextread.session import checkpoint, get_row_count, estimate_task_count

CONTENT_NEIGHBORS = 9
VECTORS_PER_TILE = 32_768
SIMILARITY_SCHEMA = "item_i long, item_j long, sim double"

# A task decodes member vectors in small batches, so it can handle several member tiles.
MEMBER_TILES_PER_TASK = 4
MEMBER_BATCH_SIZE = 2048

_DOT_PRODUCTS_PER_BATCH = 2_000_000

# Exceeds the rounding error of a float32 dot product of two unit vectors.
_PREFILTER_TOLERANCE = 1e-4

# Exceeds the difference between two cosine similarities that are equal to nine decimals.
_TIE_TOLERANCE = 1e-8

# Above this candidate density, another matrix multiplication is cheaper than rescoring pairs individually.
_DENSITY_THRESHOLD = 0.05


def find_exact_neighbors(
    vectors: DataFrame, count: int, vectors_per_tile: int
) -> DataFrame:
    """Find each article's `count` nearest neighbors by brute-force cosine search; intended for small catalogs."""
    return search_brute_force(
        vectors, prune_duplicate_vectors(vectors, count), count, vectors_per_tile
    )


def prune_duplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Drop duplicate vectors that can never be returned as neighbors, since ties are broken by lowest id."""
    hashed = vectors.withColumn("fingerprint", xxhash64("embedding"))
    frequent_hashes = checkpoint(
        hashed.groupBy("fingerprint").count().where(col("count") > count + 1)
    )

    def limit_duplicates(df: DataFrame) -> DataFrame:
        limited = top_n_per_group(
            df, ["fingerprint", "embedding"], ["article_id"], count + 1, "copy_no"
        )
        return checkpoint(limited.select("article_id", "embedding"))

    if not can_broadcast(frequent_hashes):
        return limit_duplicates(hashed)
    infrequent, duplicates = (
        hashed.join(broadcast(frequent_hashes), "fingerprint", how)
        for how in ("left_anti", "left_semi")
    )
    return union_tables(
        [infrequent.select("article_id", "embedding"), limit_duplicates(duplicates)]
    )


def search_brute_force(
    queries: DataFrame, members: DataFrame, count: int, vectors_per_tile: int
) -> DataFrame:
    """Find each query's `count` nearest neighbors among all members."""
    cell = lit(0)
    return search_cells(
        queries.withColumn("cells", array(cell)),
        members.withColumn("cell", cell),
        count,
        vectors_per_tile,
    )


def search_cells(
    queries: DataFrame, members: DataFrame, count: int, vectors_per_tile: int
) -> DataFrame:
    """Find each query's `count` nearest neighbors among members whose `cell` is in the query's `cells`.

    Both inputs are read more than once, so they should be stored, checkpointed or cheap to derive from such a table.
    The optional query column `floor` is a cosine similarity that `count` neighbors are known to reach; tasks drop
    pairs below it.
    """
    n_query_partitions = estimate_task_count(
        queries.sparkSession, get_row_count(queries), vectors_per_tile
    )
    n_member_partitions = max(
        math.ceil(get_row_count(members) / vectors_per_tile / MEMBER_TILES_PER_TASK), 1
    )
    lower_bound = (
        col("floor") if "floor" in queries.columns else lit(-math.inf).alias("floor")
    )
    queries = queries.select(
        "article_id", "embedding", "cells", lower_bound
    ).repartition(n_query_partitions, "article_id")
    sort_keys = ["cell", "article_id"]
    members = (
        members.select(*sort_keys, "embedding")
        .repartitionByRange(n_member_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    pairs = map_partition_pairs(
        queries, members, partial(_search_tile, count=count), SIMILARITY_SCHEMA
    )
    return nearest_neighbors(pairs, count)


def _search_tile(queries: pa.Table, members: pa.Table, count: int) -> pa.Table:
    """Prefilter all pairs in a tile in float32, then rescore the remaining candidates in float64."""
    query_ids = queries["article_id"].to_numpy()
    query_vectors = normalize_rows(queries["embedding"])
    queries_f32 = query_vectors.astype(np.float32)
    lower_bounds = queries["floor"].to_numpy()
    top_ids = np.zeros((len(queries), count), np.int64)
    top_sims = np.full((len(queries), count), -np.inf)
    for query_rows, member_batch in _iter_cell_batches(queries, members):
        member_ids = member_batch["article_id"].to_numpy()
        member_vectors = normalize_rows(member_batch["embedding"])
        members_f32 = member_vectors.astype(np.float32)
        k = min(
            count + 1, len(member_batch)
        )  # One extra, since a query may match itself.
        batch_size = _DOT_PRODUCTS_PER_BATCH // len(member_batch)
        for start in range(0, len(query_rows), batch_size):
            rows = query_rows[start : start + batch_size]
            thresholds = np.maximum(top_sims[rows, -1], lower_bounds[rows])
            candidate_mask = _prefilter_mask(
                members_f32 @ queries_f32[rows].T, k, thresholds
            )
            if np.count_nonzero(candidate_mask) > max(
                _DENSITY_THRESHOLD * candidate_mask.size, 2 * k * len(rows)
            ):
                candidate_mask = _top_k_mask(member_vectors @ query_vectors[rows].T, k)
            member_idx, column_idx = np.divmod(
                np.flatnonzero(candidate_mask), len(rows)
            )
            is_not_self = query_ids[rows[column_idx]] != member_ids[member_idx]
            member_idx = member_idx[is_not_self]
            query_idx = rows[column_idx[is_not_self]]
            sims = rowwise_dot(query_vectors, query_idx, member_vectors, member_idx)
            _merge_top_k(top_ids, top_sims, query_idx, member_ids[member_idx], sims)
    matches = np.nonzero(top_sims > lower_bounds[:, None] - _TIE_TOLERANCE)
    return pa.table(
        {
            "item_i": query_ids[matches[0]],
            "item_j": top_ids[matches],
            "sim": top_sims[matches],
        }
    )


def _iter_cell_batches(
    queries: pa.Table, members: pa.Table
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Yield (query row indices, member batch) pairs for each probed cell. Members must be sorted by cell and id."""
    probe_lists = queries["cells"].combine_chunks()
    probed_cells = probe_lists.flatten().to_numpy()
    order = np.argsort(probed_cells, kind="stable")
    probed_cells = probed_cells[order]
    query_rows = pc.list_parent_indices(probe_lists).to_numpy()[order]
    for cell, offset, size in zip(
        *np.unique(members["cell"].to_numpy(), return_index=True, return_counts=True)
    ):
        rows = query_rows[
            np.searchsorted(probed_cells, cell) : np.searchsorted(
                probed_cells, cell, side="right"
            )
        ]
        if len(rows):
            for start in range(0, size, MEMBER_BATCH_SIZE):
                yield rows, members.slice(
                    offset + start, min(MEMBER_BATCH_SIZE, size - start)
                )


def _merge_top_k(
    top_ids: np.ndarray,
    top_sims: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    sims: np.ndarray,
) -> None:
    """Merge new neighbors into the given `rows` of the running top-k arrays, in place."""
    updated_rows = np.unique(rows)
    count = top_ids.shape[1]
    rows = np.append(rows, updated_rows.repeat(count))
    ids = np.append(ids, top_ids[updated_rows])
    sims = np.append(sims, top_sims[updated_rows])
    order = np.lexsort((ids, -sims.round(9), rows))
    top_idx = order[
        np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(count)
    ]
    top_ids[updated_rows], top_sims[updated_rows] = ids[top_idx], sims[top_idx]


def _prefilter_mask(
    scores: np.ndarray, count: int, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of approximate scores that may be in their column's top `count` and meet its threshold.

    The count-th highest per-band maximum is a cheap lower bound on a column's count-th highest score. Rows are
    assigned to bands round-robin, because articles on the same story tend to have nearby ids.
    """
    n_bands = min(len(scores), 8 * count)
    bands = scores[: len(scores) - len(scores) % n_bands].reshape(
        -1, n_bands, scores.shape[1]
    )
    return (
        scores
        >= np.maximum(
            np.sort(bands.max(axis=0), axis=0)[-count], thresholds.astype(np.float32)
        )
        - _PREFILTER_TOLERANCE
    )


def _top_k_mask(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of each column's top `count` exact scores, rounded to nine decimals; earlier rows win ties."""
    sort_key = (
        np.rint(scores * 1e9).astype(np.int64) * len(scores)
        - np.arange(len(scores))[:, None]
    )
    return sort_key >= np.partition(sort_key, -count, axis=0)[-count]
