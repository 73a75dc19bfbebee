import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from nextread.llm import queries
from nextread.llm.codebooks import Codebooks
from nextread.llm.multi_index import (
    IndexSettings,
    MultiIndex,
    find_nearest_neighbors,
    filter_valid_vectors,
)


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")
    return df.withColumns(
        {name: lit(name) for name in ("cell", "tile", "score", "rank")}
    )


def check_neighbours_and_get_recall(neighbors_df, vectors):
    """Check each query's neighbor order and exact distances, and return recall@10 and the sorted query IDs."""
    neighbors_by_query = defaultdict(list)
    hits = []
    vectors = vectors.astype(np.float64)
    for row in sorted(neighbors_df.collect()):
        neighbors_by_query[row.query_id].append(row)
    for query_id, rows in neighbors_by_query.items():
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        distances[query_id] = np.inf
        assert [row.rank for row in rows] == list(range(1, 11))
        expected = {(distances[row.vec_id], row.vec_id) for row in rows}
        assert [(row.score, row.vec_id) for row in rows] == sorted(expected)
        hits += [
            row.vec_id in np.argsort(distances, kind="stable")[:10] for row in rows
        ]
    return np.mean(hits), sorted(neighbors_by_query)


def test_probe_order_visits_each_cell_once_by_increasing_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(200, 7)), 9, seed=0)
    query = rng.normal(size=7)
    centroids = np.array(
        [
            np.concatenate([a, b])
            for a in codebooks.halves[0]
            for b in codebooks.halves[1]
        ]
    )
    probe_order = list(codebooks.walk(query))
    assert probe_order == np.argsort(np.linalg.norm(centroids - query, axis=1)).tolist()
    assert probe_order[0] == codebooks.cells(query[None])[0] and codebooks.steps_to(
        query, probe_order
    ) == list(range(1, 82))


def test_sample_recall_meets_threshold(spark, sample_folder):
    vectors = np.array(
        pq.read_table(f"{sample_folder}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    recall, query_ids = check_neighbours_and_get_recall(
        queries.multi_index_neighbors(spark, sample_folder), vectors
    )
    assert recall >= 0.9 and query_ids == list(range(0, len(vectors), 100))


def test_clustered_vectors_with_many_duplicates_need_few_probes(strained_spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[rng.integers(0, 40, 4000)] * 4 + rng.normal(
        size=(4000, 16)
    )
    vectors = vectors.astype(np.float32)
    vectors[::3] = vectors[0]
    valid_df = filter_valid_vectors(
        create_embeddings_df(strained_spark, enumerate(vectors.tolist()))
    )
    index = MultiIndex.build(valid_df, IndexSettings(sample_size=1500, tile_rows=50))
    recall, query_ids = check_neighbours_and_get_recall(
        index.search(valid_df.where(col("vec_id") % 20 == 0)), vectors
    )
    assert recall >= 0.9 and len(query_ids) == 200 and index.trial_recall >= 0.98
    assert index.entries.count() == 4000 and index.steps < index.codebooks.size**2 / 10


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (9, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (5, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        (10, None),
        (20, []),
        (30, [0.0, -0.0]),
        (40, [1.0, None]),
        (50, [1.0, math.nan]),
        (60, [-math.inf, 1.0]),
        (70, [1.0, 0.0, 0.0]),
    ]
    neighbors_df = find_nearest_neighbors(
        create_embeddings_df(spark, rows), col("vec_id") % 10 == 0
    )
    assert sorted(neighbors_df.collect()) == [
        (0, 1, 5, 0.0),
        (0, 2, 3, 2.0),
        (0, 3, 9, 2.0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, None)], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]]
)
def test_returns_no_rows_without_candidates_or_queries(spark, rows):
    neighbors_df = find_nearest_neighbors(
        create_embeddings_df(spark, rows), col("vec_id") == 0
    )
    assert neighbors_df.collect() == []
    assert neighbors_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
