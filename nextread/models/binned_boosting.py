"""Histogram-based gradient boosting that reproduces MLlib's GBTClassifier on large tables.

Each tree level is one Spark aggregation over cached blocks, and only the histograms by leaf, input and bin are
collected. Only the smaller of two sibling leaves is aggregated; the larger is derived by subtraction from the parent.
Thresholds, sampling and loss match MLlib, so the trees do too, unless rounding breaks a tie between splits.
"""

import gc
import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from nextread.functions.matrices import sigmoid
from nextread.models.binned_rows import (
    Block,
    Split,
    Tree,
    update_margins,
    after_trees,
    build_binned_blocks,
    compute_leaf_histograms,
    to_bins,
)
from nextread.models.tree_choices import SplitCandidates

# Tasks apply up to this many trees to the cached margins on the fly before the blocks are re-cached.
_TREES_PER_CACHE = 10

# Truncate the lineage: every task receives all of it since the last checkpoint, even when reading from the cache.
_TREES_PER_CHECKPOINT = 100

# Gains within this relative tolerance are tied and the first is chosen, so summation order doesn't affect the split.
_GAIN_TOLERANCE = 1e-11


def fit_binned_click_probability(
    estimator: GBTClassifier, train_df: DataFrame, input_array: Column
) -> Column:
    """Fit on the checkpointed `train_df` and return a click probability column for `input_array`.

    The `features` column must contain the inputs, followed by a missing-value indicator for each.
    """
    candidates = SplitCandidates(estimator, train_df)
    thresholds = candidates.thresholds[: len(candidates.thresholds) // 2]
    seeds = range(
        estimator.getSeed() + 1, estimator.getSeed() + 1 + estimator.getMaxIter()
    )
    train_inputs = F.slice(vector_to_array("features"), 1, len(thresholds))
    blocks = build_binned_blocks(
        train_df, train_inputs, seeds, estimator.getSubsamplingRate(), thresholds
    )
    trees = _fit_boosted_trees(blocks, estimator, candidates)

    @arrow_udf("double")
    def predict_probability(inputs: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                2
                * update_margins(
                    np.zeros(len(inputs)), to_bins(inputs, thresholds), trees
                )
            )
        )

    return predict_probability(input_array)


def _fit_boosted_trees(
    blocks: RDD, estimator: GBTClassifier, candidates: SplitCandidates
) -> list[Tree]:
    trees, cached_rdds = [], []
    histogram_shape = {
        "n_inputs": len(candidates.thresholds) // 2,
        "n_bins": estimator.getMaxBins() + 1,
    }
    try:
        for start in range(0, estimator.getMaxIter(), _TREES_PER_CACHE):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if start % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            current_blocks = blocks.map(
                lambda block: block | {"draws": block["draws"][:_TREES_PER_CACHE]}
            )
            cached_rdds.append(current_blocks.persist(StorageLevel.MEMORY_AND_DISK))
            for tree_idx in range(
                start, min(start + _TREES_PER_CACHE, estimator.getMaxIter())
            ):
                compute_histograms = partial(
                    _aggregate_leaf_histograms,
                    current_blocks,
                    trees[start:],
                    **histogram_shape,
                    is_first=not tree_idx,
                )
                trees.append(
                    _grow_tree(compute_histograms, estimator, candidates, tree_idx)
                )
                while len(cached_rdds) > 2:
                    cached_rdds.pop(0).unpersist()
            blocks = blocks.map(partial(after_trees, trees=trees[start:]))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _aggregate_leaf_histograms(
    blocks: RDD, *arguments: object, **options: object
) -> np.ndarray:
    """Sum `compute_leaf_histograms` over all blocks, using a tree reduction with a fan-in of at most about 100."""

    def aggregate_partition(partition: Iterator[Block]) -> Iterator[np.ndarray]:
        # Workers run GC after each task, and scanning all loaded modules takes longer than this aggregation.
        if not gc.get_freeze_count():
            gc.freeze()
        yield compute_leaf_histograms(partition, *arguments, **options)

    return blocks.mapPartitions(aggregate_partition).treeReduce(
        add, math.ceil(math.log(blocks.getNumPartitions() + 1, 100))
    )


def _grow_tree(
    compute_histograms: Callable[[Sequence[Split], Sequence[int]], np.ndarray],
    estimator: GBTClassifier,
    candidates: SplitCandidates,
    tree_idx: int,
) -> Tree:
    splits = []
    pending_leaves = [0]
    feature_subsets = candidates.features(tree_idx)
    histograms = dict(enumerate(compute_histograms(splits, pending_leaves)))
    leaf_totals = [histograms[0][:, 0].sum(axis=1)]
    for level in range(1, estimator.getMaxDepth() + 1):
        siblings = []
        for leaf in pending_leaves:
            if level > 1 and _is_pure(histograms[leaf]):
                continue
            if best_split := _find_best_split(
                histograms[leaf],
                next(feature_subsets),
                candidates,
                estimator.getMinInstancesPerNode(),
            ):
                column, split_bin = best_split
                splits.append((leaf, column, split_bin))
                leaf_totals[leaf] = histograms[leaf][:, column, : split_bin + 1].sum(
                    axis=1
                )
                leaf_totals.append(
                    histograms[leaf][:, column, split_bin + 1 :].sum(axis=1)
                )
                siblings.append(
                    (leaf, len(splits)) if split_bin else (len(splits), leaf)
                )
        if not siblings or level == estimator.getMaxDepth():
            break
        pending_leaves = [leaf for pair in siblings for leaf in pair][::-1]
        small_leaves, large_leaves = zip(
            *[sorted(pair, key=lambda leaf: leaf_totals[leaf][0]) for pair in siblings]
        )
        for small_leaf, large_leaf, small_hist in zip(
            small_leaves, large_leaves, compute_histograms(splits, small_leaves)
        ):
            large_hist = histograms[min(small_leaf, large_leaf)] - small_hist
            histograms[small_leaf], histograms[large_leaf] = small_hist, large_hist * (
                large_hist[0] > 0
            )
    counts, target_sums = np.transpose(leaf_totals)
    return splits, target_sums / np.maximum(counts, 1) * (
        estimator.getStepSize() if tree_idx else 1
    )


def _is_pure(histogram: np.ndarray) -> bool:
    """Return whether all rows in a leaf have the same target."""
    count, sum_squares = histogram[:, -1, 0]
    return (
        abs(sum_squares - histogram[1, 0].sum() ** 2 / count)
        < count * np.finfo(float).eps
    )


def _find_best_split(
    histogram: np.ndarray,
    features: Sequence[int],
    candidates: SplitCandidates,
    min_leaf_rows: int,
) -> tuple[int, int] | None:
    """Return the (input, split bin) that most reduces a leaf's squared error, or None if no split reduces it.

    A split on a missing-value indicator is represented as a split on its input at bin 0.
    """
    is_indicator, columns = np.divmod(features, len(candidates.thresholds) // 2)
    cumulative = histogram[:, columns].cumsum(axis=2)
    (n_left, left_sum), (n_right, right_sum) = (
        cumulative,
        cumulative[:, :, -1:] - cumulative,
    )
    threshold_indices = np.arange(histogram.shape[2]) - 1 + is_indicator[:, None]
    n_thresholds = np.array(
        [[len(candidates.thresholds[feature])] for feature in features]
    )
    is_valid = (
        (threshold_indices >= 0)
        & (threshold_indices < n_thresholds)
        & (np.minimum(n_left, n_right) >= min_leaf_rows)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = np.where(
            is_valid,
            n_left * n_right * (left_sum / n_left - right_sum / n_right) ** 2,
            0,
        )
    best_idx, split_bin = np.unravel_index(
        (gains >= gains.max() * (1 - _GAIN_TOLERANCE)).argmax(), gains.shape
    )
    return (
        (int(columns[best_idx]), int(split_bin))
        if gains[best_idx, split_bin] > 0
        else None
    )
