"""Queries that build, persist, fuse and evaluate candidate lists."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from nextread.columns import USER_COL
from nextread.functions.numeric import min_max_scale
from nextread.operators.catalog import build_article_attributes
from nextread.operators.evaluation import recall_quality
from nextread.operators.recall import lists
from nextread.operators.recall.cell_index import approximate_neighbors
from nextread.operators.recall.coclicks import (
    coclick_similarity,
    nearest_neighbors,
    pair_similarity,
    rank_neighbors,
)
from nextread.operators.recall.cold_start import cold_start_candidates, reading_summary
from nextread.operators.recall.fusion import fuse_paths
from nextread.operators.recall.pruned_search import exact_neighbors
from nextread.operators.recall.recommend import (
    COCLICK_PATH,
    CONTENT_PATH,
    neighbor_weights,
    recommend,
)
from nextread.operators.recall.sequence_vectors import train_article_vectors
from nextread.operators.scaling import compute_column_ranges
from nextread.plans.recall import run_path_comparison
from nextread.plans.workspace import Workspace
from nextread.queries.dataset import Dataset
from nextread.session import checkpoint, run_concurrently, stored
from nextread.sources.recall_lists import PATH_NAMES, RecallLists
from nextread.sources.store import TableStore

SWEEP_PERCENTAGES = (0, 10, 50, 100)


def user_history_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build the per-user click history profile used by the cold-start rules."""
    dataset = Dataset(spark, folder)
    profiles = checkpoint(reading_summary(dataset.history(), dataset.articles))
    created_ts_range = compute_column_ranges(profiles, ["last_created_ts"])[
        "last_created_ts"
    ]
    return profiles.withColumn(
        "last_created_scaled",
        min_max_scale("last_created_ts", *created_ts_range, if_constant=None),
    )


def popular_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 500 most-clicked articles in the click history."""
    return lists.get_popular_articles(Dataset(spark, folder).history())


def itemcf_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute, rank and persist the similarity of all co-clicked article pairs."""
    dataset = Dataset(spark, folder)
    pairs = pair_similarity(
        dataset.saved_history(),
        build_article_attributes(dataset.articles),
        dataset.time_span(),
    )
    return TableStore.scratch(spark).write(
        "coclick_similarity", rank_neighbors(pairs, dataset.articles.count())
    )


def embedding_neighbors_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Find and persist each article's nine exact nearest neighbors by content embedding."""
    return TableStore.scratch(spark).write(
        "content_neighbors", exact_neighbors(Dataset(spark, folder).vectors())
    )


def embedding_neighbors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find nine approximate nearest neighbors per article with a k-means index; most match the exact search."""
    return approximate_neighbors(Dataset(spark, folder).vectors()).select(
        "item_i", "neighbor_rank", "item_j", "sim"
    )


def itemcf_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Generate 300 candidates per user from co-click neighbors."""
    dataset = Dataset(spark, folder)
    attributes = build_article_attributes(dataset.articles)

    def build_coclick_neighbors() -> tuple[DataFrame, DataFrame]:
        history = dataset.saved_history()
        select_top_k = partial(nearest_neighbors, count=COCLICK_PATH.neighbors)
        return history, checkpoint(
            coclick_similarity(
                history, attributes, dataset.time_span(), per_article=select_top_k
            )
        )

    (history, coclick_neighbors), content_neighbors = run_concurrently(
        spark,
        [
            build_coclick_neighbors,
            lambda: checkpoint(exact_neighbors(dataset.vectors())),
        ],
    )
    return recommend(
        history,
        neighbor_weights(
            coclick_neighbors, content_neighbors, attributes, COCLICK_PATH.neighbors
        ),
        COCLICK_PATH,
    )


def itemcf_recall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate co-click recall against each user's held-out last click."""
    return recall_quality.recall_metrics(
        stored(itemcf_recall(spark, folder)), Dataset(spark, folder).targets()
    )


def embedding_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Generate 500 candidates per user from content neighbors."""
    dataset = Dataset(spark, folder)
    history, content_neighbors = run_concurrently(
        spark,
        [dataset.saved_history, lambda: checkpoint(exact_neighbors(dataset.vectors()))],
    )
    weights = neighbor_weights(
        content_neighbors,
        content_neighbors,
        build_article_attributes(dataset.articles),
        CONTENT_PATH.neighbors,
    )
    return recommend(history, weights, CONTENT_PATH)


def popular_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Pad the stored ItemCF lists to 300 candidates with popular articles."""
    dataset = Dataset(spark, folder)
    history = dataset.saved_history()
    itemcf_candidates = dataset.paths.where(col("path_name") == "itemcf")
    popular = checkpoint(lists.get_popular_articles(history, COCLICK_PATH.popular))
    return lists.pad_with_popular(
        itemcf_candidates, history, popular, COCLICK_PATH.candidates
    )


def cold_start_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored embedding candidates that pass the cold-start rules."""
    dataset = Dataset(spark, folder)
    embedding_candidates = dataset.paths.where(col("path_name") == "embedding")
    return cold_start_candidates(
        embedding_candidates, dataset.saved_history(), dataset.articles
    )


def fuse_recall_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Fuse the stored recall paths into the top 200 candidates per user by weighted score."""
    return fuse_paths(Dataset(spark, folder).paths)


def recall_store_by_path(spark: SparkSession, folder: str) -> DataFrame:
    """Persist candidates by recall path name and read them back as one row per path and user."""
    paths = Dataset(spark, folder).paths
    recall_store = RecallLists(TableStore.scratch(spark))
    path_names = recall_store.write(paths)
    reloaded_paths = recall_store.read(*path_names) if path_names else paths
    return lists.collect_candidate_lists(
        reloaded_paths,
        ["path_name", USER_COL],
        article_ids="click_article_id",
        scores="score",
    )


def article_word2vec(spark: SparkSession, folder: str) -> DataFrame:
    """Train Word2Vec article embeddings on click sequences and persist them."""
    dataset = Dataset(spark, folder)
    return TableStore.scratch(spark).build(
        "sequence_vectors", lambda: train_article_vectors(dataset.saved_history())
    )


def recall_hit_rate_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored recall path's hit rate at top-k cutoffs from 10 to 300."""
    dataset = Dataset(spark, folder)
    return recall_quality.hit_rate_curve(dataset.paths, dataset.targets())


def recall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hit rate, MRR and NDCG for the stored candidates and export the metrics as CSV."""
    dataset = Dataset(spark, folder)
    metrics = recall_quality.recall_metrics(dataset.candidates, dataset.targets())
    return TableStore.scratch(spark).export_csv("recall_metrics", metrics)


def recall_path_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and persist the three recall paths from the raw log, then evaluate each and their equal-weight fusion."""
    return run_path_comparison(
        Dataset(spark, folder), Workspace.scratch(spark), dict.fromkeys(PATH_NAMES, 1.0)
    )


def recall_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top 10 stored candidates alongside the ground-truth next click."""
    dataset = Dataset(spark, folder)
    return recall_quality.recall_details(
        dataset.candidates, dataset.targets(), dataset.articles
    )


def fusion_weight_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hit counts and MRR over a grid of embedding and cold-start fusion weights."""
    dataset = Dataset(spark, folder)
    grid = list(product(SWEEP_PERCENTAGES, repeat=2))
    weight_configs = [
        {
            "itemcf": 1.0,
            "embedding": embedding_pct / 100,
            "cold_start": cold_start_pct / 100,
        }
        for embedding_pct, cold_start_pct in grid
    ]
    results = recall_quality.sweep_fusion_weights(
        dataset.paths, dataset.targets(), weight_configs
    )
    pct_cols = [
        get(lit(list(values)), "setting_no").alias(col_name)
        for col_name, values in zip(("embedding_pct", "cold_start_pct"), zip(*grid))
    ]
    return results.select(*pct_cols, "*").drop("setting_no")
