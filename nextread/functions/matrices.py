"""Arrow list columns as numpy matrices, and arithmetic on them, for use inside tasks."""

import numpy as np
import pyarrow as pa

_ROWS_PER_CHUNK = 256


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One matrix row per list; the lists are equally long and there is at least one."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Usable vectors as the rows of a double-precision matrix, each scaled to length 1."""
    matrix = to_matrix(vectors).astype(np.float64)
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """One list per matrix row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sigmoid(values: np.ndarray) -> np.ndarray:
    """1/(1+exp(-x)) without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def add_to_rows(matrix: np.ndarray, rows: np.ndarray, amounts: np.ndarray) -> None:
    """Add each of `amounts` to its row of a contiguous matrix, in place; rows may repeat."""
    width = matrix.size // max(len(matrix), 1)
    np.add.at(
        matrix.ravel(),
        (rows[:, None] * width + np.arange(width)).ravel(),
        amounts.ravel(),
    )


def rowwise_dot(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """The dot products of chosen rows of two matrices, a few at a time so that no large copy is made."""
    products = np.empty(len(left_rows))
    for start in range(0, len(products), _ROWS_PER_CHUNK):
        part = slice(start, start + _ROWS_PER_CHUNK)
        products[part] = np.einsum(
            "ij,ij->i", left[left_rows[part]], right[right_rows[part]]
        )
    return products
