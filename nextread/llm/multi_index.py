"""Approximate nearest neighbor search by Euclidean distance using an inverted multi-index.

Each vector is assigned to a cell (see `codebooks`). Cells are packed in order into tiles, partitions of bounded
size, and a large cell spans several. Each query probes its nearest cells and is routed to their tiles, where those
cells' entries are reranked by exact distance. The probe depth is calibrated by running trial queries with
brute-force search and choosing a depth that reaches the target recall.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    sequence,
    size,
    xxhash64,
)

from nextread.functions.matrices import to_list_array, to_matrix
from nextread.llm.codebooks import Codebooks
from nextread.operators.groups import top_n_per_group
from nextread.operators.joins import with_join_hint
from nextread.session import checkpoint, estimate_task_count
from nextread.sources.store import TableStore

# Bounds the size of the codebooks and the cell offset table, the only data that is broadcast.
MAX_CENTROIDS = 1024

_ENTRIES_PER_CELL = 8
_PROBES_PER_TASK = 20_000
_NEIGHBORS_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Index settings. `sample_size` caps the codebook training set; `trials` caps the calibration queries."""

    neighbors: int = 10
    recall: float = 0.98
    sample_size: int = 32_768
    trials: int = 200
    tile_rows: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: stored `entries`, cell offsets, and the probe depth (`steps`) with its trial recall."""

    entries: DataFrame
    codebooks: Codebooks
    cell_offsets: np.ndarray
    steps: int
    trial_recall: float
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "MultiIndex | None":
        """Build an index over the output of `filter_valid_vectors`, or return None if it is empty."""
        if not (n_rows := vectors.count()):
            return None
        sample_key = pmod(xxhash64("vec_id", lit(settings.seed)), lit(n_rows))
        sample_df = (
            vectors.where(sample_key < settings.sample_size)
            .orderBy(sample_key, "vec_id")
            .limit(settings.sample_size)
        )
        sample = _to_embedding_matrix(sample_df.toArrow())
        n_centroids = min(
            math.ceil(math.sqrt(n_rows / _ENTRIES_PER_CELL)), MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(sample, n_centroids, settings.seed)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column(
                    "cell", pa.array(codebooks.cells(_to_embedding_matrix(batch)))
                )
                for batch in batches
            )

        schema = vectors.withColumn("cell", col("vec_id")).schema
        entries = TableStore.scratch(vectors.sparkSession).write(
            "entries", vectors.mapInArrow(assign_cells, schema)
        )
        counts = entries.groupBy("cell").count().toArrow()
        offsets = np.zeros(n_centroids * n_centroids + 1, np.int64)
        offsets[counts["cell"].to_numpy() + 1] = counts["count"].to_numpy()
        depths = _measure_probe_depths(entries, codebooks, sample, settings)
        probe_depth = int(np.quantile(depths, settings.recall, method="higher"))
        return cls(
            entries,
            codebooks,
            np.cumsum(offsets),
            probe_depth,
            float(np.mean(depths <= probe_depth)),
            settings,
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for queries in the `filter_valid_vectors` output format."""
        spark = queries.sparkSession
        k = self.settings.neighbors
        tile_rows = self.settings.tile_rows
        codebooks = self.codebooks
        probe_depth = self.steps
        offsets = spark.sparkContext.broadcast(self.cell_offsets)

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for query_id, query in zip(
                    batch["vec_id"].tolist(), _to_embedding_matrix(batch)
                ):
                    cells_by_tile = _select_probe_cells(
                        codebooks.walk(query),
                        offsets.value,
                        probe_depth,
                        k + 1,
                        tile_rows,
                    )
                    yield pa.record_batch(
                        {
                            "query_id": [query_id] * len(cells_by_tile),
                            "embedding": to_list_array(
                                np.tile(query, (len(cells_by_tile), 1))
                            ),
                            "tile": list(cells_by_tile),
                            "cells": pa.array(
                                cells_by_tile.values(), pa.list_(pa.int32())
                            ),
                        }
                    )

        @arrow_udf("long")
        def assign_tile(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            starts = offsets.value[cells.to_numpy()]
            stops = offsets.value[cells.to_numpy() + 1]
            return pa.array(
                (starts + hashes.to_numpy() % (stops - starts)) // tile_rows
            )

        def rerank(probes: pa.Table, entries: pa.Table) -> pa.Table:
            return _rerank(probes, entries, k)

        repartitioned = queries.repartition(
            estimate_task_count(spark, queries.count() * probe_depth, 10**7)
        )
        probes = repartitioned.mapInArrow(
            generate_probes,
            "query_id long, embedding array<double>, tile long, cells array<int>",
        )
        probes = checkpoint(probes)
        # Salt hot tiles to limit skew: each replica of a tile serves a bounded number of queries.
        n_salts = ceil(count("*") / tile_rows).alias("n_shares")
        salt_counts = with_join_hint(checkpoint(probes.groupBy("tile").agg(n_salts)))
        entries = self.entries.withColumn(
            "tile", assign_tile("cell", xxhash64("vec_id"))
        ).join(salt_counts, "tile")
        salted_dfs = (
            probes.join(salt_counts, "tile").withColumn(
                "share", pmod(xxhash64("query_id"), "n_shares")
            ),
            entries.withColumn("share", explode(sequence(lit(0), col("n_shares") - 1))),
        )
        n_tasks = estimate_task_count(spark, probes.count(), _PROBES_PER_TASK)
        salted_probes, salted_entries = (
            df.drop("n_shares").repartition(n_tasks, "tile", "share")
            for df in salted_dfs
        )
        candidates = salted_probes.groupBy("tile", "share").cogroup(
            salted_entries.groupBy("tile", "share")
        )
        candidates = candidates.applyInArrow(
            rerank, "query_id long, vec_id long, score double"
        )
        top_k = top_n_per_group(
            candidates, ["query_id"], ["score", "vec_id"], k, "place"
        )
        return top_k.select(
            "query_id", (col("place") + 1).alias("rank"), "vec_id", "score"
        )


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for valid rows, deduplicated by id and checkpointed.

    Drops null ids, null or all-zero vectors, vectors with null or non-finite values, and vectors whose dimension
    differs from the most common one.
    """

    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < math.inf, lit(False))

    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    valid_df = embeddings.select(col("vec_id").cast("long"), "embedding").where(
        col("vec_id").isNotNull() & is_valid
    )
    dim = valid_df.agg(mode(size("embedding"), deterministic=True)).first()[0]
    same_dim_df = valid_df.where(size("embedding") == lit(dim))
    return checkpoint(
        same_dim_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def find_nearest_neighbors(
    embeddings: DataFrame, is_query: Column, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Find the approximate nearest neighbors of each valid row matching `is_query`, excluding the row itself.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the double-precision Euclidean distance. Ties go to the
    smaller id. If there are too few other vectors, all are returned. Rows dropped by `filter_valid_vectors` are
    ignored, and empty input gives an empty result.
    """
    vectors = filter_valid_vectors(embeddings)
    index = MultiIndex.build(vectors, settings)
    return (
        index.search(vectors.where(is_query))
        if index
        else embeddings.sparkSession.createDataFrame([], _NEIGHBORS_SCHEMA)
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_matrix(rows["embedding"]).astype(np.float64)


def _measure_probe_depths(
    entries: DataFrame,
    codebooks: Codebooks,
    sample: np.ndarray,
    settings: IndexSettings,
) -> np.ndarray:
    """Find the true neighbors of distinct sampled vectors by brute force and return the probe depth needed for each."""
    queries = sample[
        np.sort(np.unique(sample, axis=0, return_index=True)[1])[: settings.trials]
    ]
    n_candidates = settings.neighbors + 1

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_embedding_matrix(batch)
            scores = np.square(vectors).sum(axis=1) - 2 * queries @ vectors.T
            top_indices = np.argpartition(
                scores, min(n_candidates, len(batch)) - 1, axis=1
            )[:, :n_candidates]
            yield pa.record_batch(
                {
                    "trial": np.repeat(np.arange(len(queries)), top_indices.shape[1]),
                    "gap": np.take_along_axis(scores, top_indices, axis=1).ravel(),
                    "cell": batch["cell"].take(top_indices.ravel()),
                }
            )

    candidates = entries.mapInArrow(
        search_brute_force, "trial long, gap double, cell long"
    )
    neighbors = top_n_per_group(
        candidates, ["trial"], ["gap", "cell"], n_candidates, "place"
    ).where(col("place") > 0)
    true_cells = neighbors.groupBy("trial").agg(collect_list("cell")).collect()
    return np.array(
        [
            depth
            for trial, cells in true_cells
            for depth in codebooks.steps_to(queries[trial], cells)
        ]
        or [1]
    )


def _select_probe_cells(
    ranked_cells: Iterator[int],
    offsets: np.ndarray,
    probe_depth: int,
    min_entries: int,
    tile_rows: int,
) -> dict[int, list]:
    """Group the non-empty cells among the first `probe_depth` by tile, probing further to reach `min_entries`."""
    cells_by_tile, n_entries = defaultdict(list), 0
    for depth, cell in enumerate(ranked_cells):
        if depth >= probe_depth and n_entries >= min_entries:
            break
        start, stop = offsets[cell : cell + 2].tolist()
        if stop > start:
            n_entries += stop - start
            for tile in range(start // tile_rows, (stop - 1) // tile_rows + 1):
                cells_by_tile[tile].append(cell)
    return cells_by_tile


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's k nearest entries from its probed cells within a single tile."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(probes) and len(entries):
        ids = entries["vec_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        vectors = _to_embedding_matrix(entries)
        for query_id, query, probed_cells in zip(
            probes["query_id"].to_pylist(),
            _to_embedding_matrix(probes),
            probes["cells"],
        ):
            rows = np.flatnonzero(
                np.isin(cells, probed_cells.values.to_numpy()) & (ids != query_id)
            )
            distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
            candidates = np.flatnonzero(
                distances <= np.sort(distances)[:k].max(initial=0)
            )
            top_k = candidates[
                np.lexsort((ids[rows[candidates]], distances[candidates]))[:k]
            ]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
