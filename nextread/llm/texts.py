"""Helpers for reading the text column and applying Arrow UDFs to it in size-bounded slices."""

import ctypes
import gc
import platform
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

SLICE_BYTES = 4 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_M_TRIM_THRESHOLD = -1
_M_MMAP_THRESHOLD = -3

TextTransform = Callable[[pa.Array], pa.Array]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD so that Python can decode it."""
    return make_valid_utf8(text_or_empty())


def row_as_struct() -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to roughly one slice, unless the session already sets a batch size.

    Each batch is buffered several times off-heap, so the 64 MB default would dominate peak memory usage.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES * 3 // 4)


def map_texts(
    documents: DataFrame, make_transform: Callable[[], TextTransform], return_type: str
) -> Column:
    """Map each text to a `return_type` value. `make_transform` builds the per-slice transform once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_memory()
        transform = make_transform()
        for texts in batches:
            for batch_slice in slices(texts):
                yield transform(texts[batch_slice])

    use_small_batches(documents.sparkSession)
    return arrow_udf(apply, return_type)(valid_utf8_text())


def _release_memory() -> None:
    """Release unused memory so that it doesn't accumulate across operators in reused Python workers."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@contextmanager
def reusing_memory() -> Iterator[None]:
    """Make glibc retain freed memory for reuse, avoiding the page faults caused by returning it to the OS.

    On exit, the malloc thresholds are left at the maximum values that glibc's dynamic adjustment can reach.
    """
    set_option = (
        ctypes.CDLL(None).mallopt
        if platform.libc_ver()[0] == "glibc"
        else lambda *_: None
    )
    set_option(_M_MMAP_THRESHOLD, 32 * 2**20)
    set_option(_M_TRIM_THRESHOLD, 256 * 2**20)
    try:
        yield
    finally:
        set_option(_M_TRIM_THRESHOLD, 64 * 2**20)


def slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of at most `SLICE_BYTES`. A text over that limit gets its own slice."""
    _, offsets = utf8_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their offsets: the start of each text, then the end of the last."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
