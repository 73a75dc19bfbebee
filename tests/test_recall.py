"""Tests that compare similarities and candidate lists with brute-force reference results."""

import math
import random

import numpy as np
import pytest
from nextread.operators.recall.sequence_vectors import (
    SkipGramConfig,
    chunk_histories,
    train_article_vectors,
    find_clicks_at_distance,
    sample_shard_negatives,
    build_noise_distribution,
)
from nextread.queries import recall
from nextread.queries.shared_sql import HISTORY_CTE
from tests.support import run_sql


def create_history_df(spark, sequences):
    rows = [
        (user, article, position * position, position, len(articles))
        for user, articles in sequences.items()
        for position, article in enumerate(articles)
    ]
    return spark.createDataFrame(
        rows,
        "user_id long, click_article_id long, click_timestamp long, click_no long, history_length long",
    )


def test_consecutively_clicked_articles_have_similar_embeddings(spark, sample_folder):
    embeddings = (
        recall.article_word2vec(spark, sample_folder)
        .toPandas()
        .set_index("click_article_id")
    )
    clicks = run_sql(
        f"WITH {HISTORY_CTE} FROM history ORDER BY user_id, click_no", sample_folder
    ).to_pandas()
    assert (
        embeddings.n_clicks.to_dict()
        == clicks.click_article_id.value_counts().to_dict()
    )

    vectors = np.stack(embeddings.embedding)
    assert (
        vectors.shape[1] == 16
        and np.isfinite(vectors).all()
        and vectors.any(axis=1).all()
    )
    vectors -= vectors.mean(axis=0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    indices = embeddings.index.get_indexer(clicks.click_article_id)
    is_consecutive = (clicks.click_no.to_numpy()[1:] > 0) & (
        indices[1:] != indices[:-1]
    )
    similarities = vectors @ vectors.T
    consecutive_similarity = similarities[indices[1:], indices[:-1]][
        is_consecutive
    ].mean()
    assert consecutive_similarity > similarities.mean() + 0.1
    assert (
        consecutive_similarity
        > similarities[indices, np.random.default_rng(0).permutation(indices)].mean()
        + 0.3
    )


@pytest.mark.parametrize("piece_clicks", [2, 7, 1000])
def test_chunking_histories_does_not_drop_or_duplicate_pairs(spark, piece_clicks):
    sequences = {1: list(range(100, 130)), 2: [1], 3: [2, 3, 4]}
    chunks = chunk_histories(
        create_history_df(spark, sequences), SkipGramConfig(piece_clicks=piece_clicks)
    )
    chunks = chunks.orderBy("piece", "click_no").toArrow()
    articles = chunks["click_article_id"].to_numpy()
    for distance in range(1, 6):
        end_indices = find_clicks_at_distance(chunks, distance)
        expected = [
            pair
            for sequence in sequences.values()
            for pair in zip(sequence, sequence[distance:])
        ]
        assert sorted(
            zip(articles[end_indices - distance], articles[end_indices])
        ) == sorted(expected)


def test_each_shard_samples_negatives_from_global_noise_distribution(strained_spark):
    counts_df = strained_spark.range(100).selectExpr(
        "id AS click_article_id", "if(id = 7, 1296, 16) AS n_clicks"
    )
    samples = sample_shard_negatives(
        build_noise_distribution(counts_df), 5, offset=0.3
    ).toPandas()
    proportions = samples.n_draws / samples.groupby("tile").n_draws.transform("sum")
    assert len(samples) == 500
    np.testing.assert_allclose(
        proportions, np.where(samples.click_article_id == 7, 216, 8) / 1008, atol=1e-4
    )


def test_each_article_gets_distinct_embedding_with_small_shards(awkward):
    history_df = awkward.saved_history()
    vectors = train_article_vectors(
        history_df, SkipGramConfig(shard_clicks=20, piece_clicks=10)
    ).toPandas()
    assert len(vectors) == history_df.select("click_article_id").distinct().count()
    assert (
        len(set(map(tuple, vectors.embedding))) == len(vectors)
        and np.isfinite(np.stack(vectors.embedding)).all()
    )
    assert train_article_vectors(history_df.where("click_no < 0")).isEmpty()
