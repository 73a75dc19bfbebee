"""Article embeddings trained on user click sequences using skip-gram with negative sampling.

The model is a table with one row per article, so no machine holds the whole vocabulary. Each epoch has several steps.
In each step, a join gives every task the vectors for the articles in its click shards and for their negatives, which
are sampled according to global click counts. Shards are trained independently and their weights are averaged.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
)

from nextread.columns import ARTICLE_COL, USER_COL
from nextread.functions.matrices import add_to_rows, sigmoid, to_list_array, to_matrix
from nextread.functions.numeric import draw
from nextread.operators.groups import Groups
from nextread.operators.joins import union_tables
from nextread.operators.tiles import group_by_tile
from nextread.session import checkpoint, stored, estimate_task_count

_BATCH_PAIRS = 256
_SHARED_NEGATIVES = 32
_NEGATIVE_SAMPLES_PER_SHARD = 16_384
_MAX_SHARDS_PER_TASK = 24

# Cap the update of an article that dominates a mini-batch at the equivalent of this many of its pairs.
_MAX_REPEATS = 4


@dataclass(frozen=True)
class SkipGramConfig:
    """Skip-gram hyperparameters and distributed training settings.

    An epoch has `merges` steps, each ending with weight averaging across shards. In a step, each shard trains on up to
    about `shard_clicks` clicks. Increasing either improves convergence per epoch but reduces parallelism.
    """

    size: int = 16
    window: int = 5
    negatives: int = 5
    epochs: int = 1
    learning_rate: float = 0.05
    seed: int = 2020
    merges: int = 4
    shard_clicks: int = 50_000
    piece_clicks: int = 1_000


def train_article_vectors(
    history: DataFrame, settings: SkipGramConfig = SkipGramConfig()
) -> DataFrame:
    """Train on a stored or checkpointed history table and return each article's `embedding` and `n_clicks`."""
    # An article's weights are its center vector concatenated with its context vector.
    initial_weights = [
        draw(settings.seed, ARTICLE_COL, lit(dim)) / 2.0**64 / settings.size
        for dim in range(2 * settings.size)
    ]
    click_counts = checkpoint(
        history.groupBy(ARTICLE_COL).agg(count("*").alias("n_clicks"))
    )
    model = click_counts.withColumn(
        "weights", array(*initial_weights).cast("array<float>")
    )
    noise_distribution = build_noise_distribution(click_counts)

    n_shards = max(
        math.ceil(history.count() / settings.merges / settings.shard_clicks), 1
    )
    bucket = pmod("piece", lit(n_shards * settings.merges))
    clicks = chunk_histories(history, settings).withColumn("tile", bucket % n_shards)
    for step in range(settings.epochs * settings.merges):
        shards = clicks.where(floor(bucket / n_shards) == step % settings.merges)
        negatives = sample_shard_negatives(
            noise_distribution,
            n_shards,
            np.random.default_rng([settings.seed, step]).random(),
        )
        model = stored(
            _train_and_average_shards(
                model, shards, negatives, n_shards, settings, step
            )
        )
    return model.select(
        ARTICLE_COL, "n_clicks", F.slice("weights", 1, settings.size).alias("embedding")
    )


def build_noise_distribution(click_counts: DataFrame) -> DataFrame:
    """Assign each article an interval [`low`, `high`) of [0, 1), with width proportional to `n_clicks` ** 0.75."""
    weight = ceil(F.pow("n_clicks", 0.75) * 100)
    cumulative = (
        Groups.of(click_counts, [], [ARTICLE_COL])
        .sum_before("before", weight, total="total")
        .rows
    )
    prefix_sum = col("before")
    total = col("total")
    return checkpoint(
        cumulative.select(
            ARTICLE_COL,
            (prefix_sum / total).alias("low"),
            ((prefix_sum + weight) / total).alias("high"),
        )
    )


def sample_shard_negatives(
    intervals: DataFrame, n_shards: int, offset: float
) -> DataFrame:
    """Draw negatives by systematic sampling, assigned to shards round-robin; return `tile`, article and `n_draws`."""
    start, stop = (
        floor(col(bound) * (n_shards * _NEGATIVE_SAMPLES_PER_SHARD) + offset)
        for bound in ("low", "high")
    )
    point = explode(sequence(start, least(stop, start + n_shards) - 1))
    return (
        intervals.where(stop > start)
        .withColumn("point", point)
        .select(
            (col("point") % n_shards).alias("tile"),
            ARTICLE_COL,
            ceil((stop - col("point")) / n_shards).alias("n_draws"),
        )
    )


def chunk_histories(history: DataFrame, settings: SkipGramConfig) -> DataFrame:
    """Split histories into chunks with random ids, so that a crawler's clicks are spread across many shards.

    The last clicks of a chunk are repeated in the next, flagged by `is_lead_in`, so no pair is lost at a boundary.
    """
    first_chunk, last_chunk = (
        floor((col("click_no") + offset) / settings.piece_clicks)
        for offset in (0, settings.window)
    )
    return history.withColumn(
        "piece_no", explode(sequence(first_chunk, last_chunk))
    ).select(
        draw(settings.seed, USER_COL, "piece_no").alias("piece"),
        "click_no",
        ARTICLE_COL,
        (col("piece_no") > first_chunk).alias("is_lead_in"),
    )


def find_clicks_at_distance(chunks: pa.Table, distance: int) -> np.ndarray:
    """Return indices of non-lead-in clicks exactly `distance` after another click in their chunk; input must be sorted."""
    chunk_ids = chunks["piece"].to_numpy()
    is_lead_in = chunks["is_lead_in"].to_numpy()
    return (
        np.flatnonzero(
            (chunk_ids[distance:] == chunk_ids[:-distance]) & ~is_lead_in[distance:]
        )
        + distance
    )


def _train_and_average_shards(
    model: DataFrame,
    shards: DataFrame,
    negatives: DataFrame,
    n_shards: int,
    settings: SkipGramConfig,
    step: int,
) -> DataFrame:
    """Train shards independently, then average each article's weights, weighted by its click count per shard.

    Shards where an article is only a negative sample have negligible weight, so they matter only if no shard has a
    click on it. Several shards share a task, which receives and returns each of their articles only once.
    """
    n_tasks = math.ceil(n_shards / min(math.isqrt(n_shards), _MAX_SHARDS_PER_TASK))
    samples = (
        union_tables([shards, negatives])
        .withColumnRenamed("tile", "shard")
        .withColumn("tile", col("shard") % n_tasks)
    )
    tile_weights = (
        samples.select("tile", ARTICLE_COL)
        .distinct()
        .join(model.drop("n_clicks").hint("merge"), ARTICLE_COL)
    )
    trained = (
        group_by_tile(samples, n_tasks)
        .cogroup(group_by_tile(tile_weights, n_tasks))
        .applyInArrow(
            partial(_train_shards, settings=settings, step=step),
            f"{ARTICLE_COL} long, count double, weights array<float>",
        )
    )
    means = [
        expr(f"sum(weights[{dim}] * count) / sum(count)")
        for dim in range(2 * settings.size)
    ]
    # Shuffle the raw rows: partial aggregation would combine nothing and double the row width.
    trained = trained.repartition(
        estimate_task_count(model.sparkSession, n_tasks, 1), ARTICLE_COL
    )
    averaged = trained.groupBy(ARTICLE_COL).agg(
        array(*means).cast("array<float>").alias("trained")
    )
    updated = model.join(averaged.hint("merge"), ARTICLE_COL, "left")
    return updated.select(
        ARTICLE_COL, "n_clicks", coalesce("trained", "weights").alias("weights")
    )


def _train_shards(
    uses: pa.Table, articles: pa.Table, *, settings: SkipGramConfig, step: int
) -> pa.Table:
    """Train a task's shards and average their `weights`. `uses` holds their clicks and their negatives' `n_draws`."""
    articles = articles.sort_by(ARTICLE_COL)
    is_click = pc.field("n_draws").is_null()
    ids = articles[ARTICLE_COL].to_numpy()
    weights = to_matrix(articles["weights"])
    weighted_sums = np.zeros(weights.shape)
    counts = np.zeros(len(ids))
    for shard in np.unique(uses.filter(is_click)["shard"].to_numpy()):
        shard_samples = uses.filter(pc.field("shard") == shard)
        shard_articles, inverse = np.unique(
            shard_samples[ARTICLE_COL].to_numpy(), return_inverse=True
        )
        rows = np.searchsorted(ids, shard_articles)
        n_draws = shard_samples["n_draws"].fill_null(0).to_numpy()
        trained = _train_shard(
            shard_samples.filter(is_click),
            shard_articles,
            weights[rows],
            np.bincount(inverse, n_draws),
            settings,
            step,
        )
        click_counts = np.bincount(inverse, n_draws == 0) + 1e-9
        weighted_sums[rows] += trained * click_counts[:, None]
        counts[rows] += click_counts
    is_trained = counts > 0
    means = np.divide(
        weighted_sums, counts[:, None], out=weighted_sums, where=is_trained[:, None]
    ).astype(np.float32)
    return pa.table(
        {
            ARTICLE_COL: ids[is_trained],
            "count": counts[is_trained],
            "weights": to_list_array(means[is_trained]),
        }
    )


def _train_shard(
    clicks: pa.Table,
    articles: np.ndarray,
    weights: np.ndarray,
    sampling_weights: np.ndarray,
    settings: SkipGramConfig,
    step: int,
) -> np.ndarray:
    """Run one SGD pass over a shard. The result is deterministic given its rows, so a failed task can be retried."""
    clicks = clicks.sort_by([("piece", "ascending"), ("click_no", "ascending")])
    rng = np.random.default_rng([settings.seed, step, clicks["shard"][0].as_py()])
    tokens = np.searchsorted(articles, clicks[ARTICLE_COL].to_numpy())
    pairs = []
    for distance in range(1, settings.window + 1):
        positions = find_clicks_at_distance(clicks, distance)
        positions = positions[
            rng.integers(settings.window, size=len(positions)) >= distance - 1
        ]
        pairs += [
            (tokens[positions], tokens[positions - distance]),
            (tokens[positions - distance], tokens[positions]),
        ]
    pairs = rng.permutation(np.hstack(pairs).T)

    center_vectors, context_vectors = (half.copy() for half in np.hsplit(weights, 2))
    batch_starts = range(0, len(pairs), _BATCH_PAIRS)
    negative_batches = rng.choice(
        len(articles),
        (len(batch_starts), _SHARED_NEGATIVES),
        p=sampling_weights / sampling_weights.sum(),
    )
    for start, negatives in zip(batch_starts, negative_batches):
        progress = (step + start / len(pairs)) / (settings.epochs * settings.merges)
        learning_rate = settings.learning_rate * (1 - progress)
        _apply_sgd_step(
            center_vectors,
            context_vectors,
            pairs[start : start + _BATCH_PAIRS],
            negatives,
            settings.negatives,
            learning_rate,
        )
    return np.hstack([center_vectors, context_vectors])


def _apply_sgd_step(
    center_vectors: np.ndarray,
    context_vectors: np.ndarray,
    pairs: np.ndarray,
    negatives: np.ndarray,
    negatives_per_pair: int,
    learning_rate: float,
) -> None:
    """Apply an in-place SGD update for a mini-batch of (center, context) pairs with shared negative samples."""

    def compute_damping(rows: np.ndarray) -> np.ndarray:
        _, inverse, repeats = np.unique(rows, return_inverse=True, return_counts=True)
        return np.minimum(_MAX_REPEATS / repeats, 1).astype(np.float32)[inverse, None]

    center_idx, context_idx = pairs.T
    center_emb = center_vectors[center_idx]
    positive_emb = context_vectors[context_idx]
    negative_emb = context_vectors[negatives]
    positive_grad = learning_rate * sigmoid(
        -(center_emb * positive_emb).sum(axis=1, keepdims=True)
    )
    negative_grad = (
        learning_rate
        * sigmoid(center_emb @ negative_emb.T)
        * (negatives_per_pair / len(negatives))
    )
    add_to_rows(
        center_vectors,
        center_idx,
        (positive_grad * positive_emb - negative_grad @ negative_emb)
        * compute_damping(center_idx),
    )
    updated_rows = np.concatenate([context_idx, negatives])
    add_to_rows(
        context_vectors,
        updated_rows,
        np.vstack([positive_grad * center_emb, -negative_grad.T @ center_emb])
        * compute_damping(updated_rows),
    )
