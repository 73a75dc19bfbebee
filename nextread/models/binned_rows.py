"""Binned training blocks with one byte per input value, and the histograms used to choose tree splits."""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, expr

from nextread.functions.matrices import to_matrix

# Less than any real value. Thresholds group it with the lowest values, so each input also gets a missing indicator.
MISSING_SENTINEL = -1e30

_BATCHES_PER_BLOCK = 16
_BITS_PER_SAMPLE_MASK = 30

# (leaf, input, split bin): the leaf's rows above the split bin move to a new leaf. The n-th split creates leaf n.
Split = tuple[int, int, int]

# The splits in creation order, and each leaf's contribution to a row's margin.
Tree = tuple[Sequence[Split], np.ndarray]

# A block of rows: input `bins`, labels as `signs`, current `margins`, and a sample mask per remaining tree in `draws`.
Block = dict[str, np.ndarray]


def to_bins(
    values: pa.Array | pa.ChunkedArray, thresholds: Sequence[np.ndarray]
) -> np.ndarray:
    """Return one row of bin indices per input: 0 for a missing value, else 1 plus the number of thresholds below it."""
    columns = zip(to_matrix(values).T, thresholds)
    return np.array(
        [
            (1 + np.searchsorted(bin_edges, column)) * (column != MISSING_SENTINEL)
            for column, bin_edges in columns
        ],
        np.uint8,
    )


def update_margins(
    margins: np.ndarray, bins: np.ndarray, trees: Sequence[Tree]
) -> np.ndarray:
    """Return `margins` plus the predictions of `trees` for the binned rows."""
    return sum(
        (
            leaf_values.take(_assign_leaves(bins, splits))
            for splits, leaf_values in trees
        ),
        margins,
    )


def build_binned_blocks(
    df: DataFrame,
    input_array: Column,
    seeds: Sequence[int],
    subsampling_rate: float,
    thresholds: Sequence[np.ndarray],
) -> RDD:
    """Bin `input_array` and pack the labeled rows into blocks. Each seed samples the rows for one tree."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := [
            (to_bins(batch["values"], thresholds), batch.drop_columns("values"))
            for batch in islice(batches, _BATCHES_PER_BLOCK)
        ]:
            table = pa.Table.from_batches(other_cols for _, other_cols in chunk)
            bitmasks = np.ascontiguousarray(to_matrix(table["draws"]).T)
            sample_masks = [
                np.packbits((bitmask & (1 << bit)) != 0)
                for bitmask in bitmasks
                for bit in range(_BITS_PER_SAMPLE_MASK)
            ]
            yield pa.record_batch(
                {
                    "block": [
                        pickle.dumps(
                            {
                                "bins": np.hstack([bins for bins, _ in chunk]),
                                "signs": (2 * table["label"].to_numpy() - 1).astype(
                                    np.int8
                                ),
                                "margins": np.zeros(len(table)),
                                "draws": np.array(sample_masks[: len(seeds)]),
                            }
                        )
                    ]
                }
            )

    input_df = df.select(
        "label",
        input_array.alias("values"),
        _sample_bitmasks(seeds, subsampling_rate).alias("draws"),
    )
    return input_df.mapInArrow(pack_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _sample_bitmasks(seeds: Sequence[int], subsampling_rate: float) -> Column:
    """Encode which seeds sample the row as integer bitmasks, which are much cheaper to transfer than columns."""
    bit_exprs = [
        f"shiftleft(int(rand({seed}) < {subsampling_rate}D), {i % _BITS_PER_SAMPLE_MASK})"
        for i, seed in enumerate(seeds)
    ]
    bitmasks = [
        expr(" | ".join(bit_exprs[start : start + _BITS_PER_SAMPLE_MASK]))
        for start in range(0, len(bit_exprs), _BITS_PER_SAMPLE_MASK)
    ]
    # The lambda excludes the sampling from whole-stage codegen, which would generate a method too large to compile.
    return concat(array(*bitmasks), expr("transform(array(), nothing -> 0)"))


def after_trees(block: Block, trees: Sequence[Tree]) -> Block:
    """Return the block with `trees` applied to its margins and their sample masks dropped."""
    return block | {
        "margins": update_margins(block["margins"], block["bins"], trees),
        "draws": block["draws"][len(trees) :],
    }


def compute_leaf_histograms(
    blocks: Iterable[Block],
    trees: Sequence[Tree],
    splits: Sequence[Split],
    leaves: Sequence[int],
    n_inputs: int,
    n_bins: int,
    is_first: bool,
) -> np.ndarray:
    """Compute counts and target sums by leaf, input and bin over the rows sampled for the tree after `trees`.

    An extra input puts all rows in bin 0 and sums their squared targets. The first tree's targets are the
    signed labels; later trees use the negative gradients of the logistic loss.

    To do four additions in one, inputs are paired in 2D histograms and count and target share a complex number.
    """
    pair_histograms = np.zeros(
        ((n_inputs + 1) // 2, len(leaves), n_bins, n_bins), np.complex128
    )
    histograms = np.zeros((n_inputs + 1, len(leaves), n_bins), np.complex128)
    for block in blocks:
        row_indices, leaf_positions = _get_sampled_rows(
            block, len(trees), splits, leaves
        )
        bins, signs, margins = (
            block[name].take(row_indices, axis=-1, mode="clip")
            for name in ("bins", "signs", "margins")
        )
        targets = signs.astype(np.float64)
        if not is_first:
            with np.errstate(over="ignore"):
                targets = (
                    4
                    * targets
                    / (1 + np.exp(2 * targets * update_margins(margins, bins, trees)))
                )
        flat_indices = (
            leaf_positions.astype(np.min_scalar_type(pair_histograms[0].size)) * n_bins
            + bins[::2]
        ) * n_bins
        flat_indices[: n_inputs // 2] += bins[1::2]
        increments = 1 + 1j * targets
        for pair_histogram, indices in zip(pair_histograms, flat_indices):
            np.add.at(pair_histogram.ravel(), indices.astype(np.intp), increments)
        histograms[-1, :, 0].imag += np.bincount(
            leaf_positions, targets**2, len(leaves)
        )
    histograms[:-1:2], histograms[1:-1:2] = pair_histograms.sum(
        axis=3
    ), pair_histograms[: n_inputs // 2].sum(axis=2)
    histograms[-1, :, 0].real = histograms[0].real.sum(axis=1)
    return np.array([histograms.real, histograms.imag]).transpose(2, 0, 1, 3)


def _get_sampled_rows(
    block: Block, mask_idx: int, splits: Sequence[Split], leaves: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the sampled rows in `leaves`, and the position of each row's leaf in `leaves`."""
    leaf_ids = _assign_leaves(block["bins"], splits)
    leaf_positions = np.zeros(len(splits) + 1, np.intp)
    leaf_positions[list(leaves)] = range(len(leaves))
    is_sampled = np.unpackbits(block["draws"][mask_idx], count=len(leaf_ids)).view(bool)
    row_indices = np.flatnonzero(
        is_sampled & np.any([leaf_ids == leaf for leaf in leaves], axis=0)
    )
    return row_indices, leaf_positions.take(leaf_ids.take(row_indices))


def _assign_leaves(bins: np.ndarray, splits: Sequence[Split]) -> np.ndarray:
    """Return each row's leaf id. Vectorized byte comparisons are faster than traversing the tree row by row."""
    leaf_ids = np.zeros(bins.shape[1], np.min_scalar_type(len(splits)))
    for new_leaf, (leaf, column, split_bin) in enumerate(splits, 1):
        leaf_ids += ((leaf_ids == leaf) & (bins[column] > split_bin)).view(
            np.uint8
        ) * leaf_ids.dtype.type(new_leaf - leaf)
    return leaf_ids
