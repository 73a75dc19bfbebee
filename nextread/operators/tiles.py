"""Helpers for splitting work into numbered tiles of bounded size, each processed by one function call in a task."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, when

from nextread.session import checkpoint, estimate_task_count

_ARROW_BATCH_BYTES = 2**20


def group_by_tile(df: DataFrame, n_tasks: int) -> GroupedData:
    """Group by consecutive `tile` ids, assigned to tasks round-robin to avoid the skew of hash partitioning."""
    n_tasks = estimate_task_count(df.sparkSession, n_tasks, 1)
    # New attribute ids allow both sides of a cogroup to derive from the same DataFrame.
    df = df.toDF(*df.columns).withColumn("task", (col("tile") % n_tasks).cast("int"))
    return df.repartitionById(n_tasks, "task").groupBy("task", "tile")


def map_partition_pairs(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to every pair of non-empty `left` and `right` partitions. Callers must bound partition sizes.

    Each side is checkpointed once, and each task of the Cartesian product reads its two partitions from the checkpoints.
    Shuffling into a grid of tiles would write each side to disk once per partition of the other.
    """

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables_by_side = [], []
        for batch in batches:
            for tables, payloads in zip(tables_by_side, batch.columns):
                tables += [
                    pa.ipc.open_stream(payload.as_buffer()).read_all()
                    for payload in payloads
                    if payload.is_valid
                ]
        if all(tables_by_side):
            yield from func(*map(pa.concat_tables, tables_by_side)).to_batches()

    # Emit each payload only when paired with the other partition's first payload, so the task receives it once.
    is_first_left = col("left_no") == 0
    is_first_right = col("right_no") == 0
    return (
        _serialize_partitions(right, "right")
        .join(
            _serialize_partitions(left, "left").hint("shuffle_replicate_nl"),
            is_first_left | is_first_right,
        )
        .select(
            when(is_first_right, col("left")).alias("left"),
            when(is_first_left, col("right")).alias("right"),
        )
        .mapInArrow(process_tile, schema)
    )


def _serialize_partitions(df: DataFrame, payload_col: str) -> DataFrame:
    """Serialize each partition into a few checkpointed rows of Arrow IPC payloads, numbered from 0."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        payload_no = 0
        for batch in filter(len, batches):
            rows_per_payload = max(len(batch) * _ARROW_BATCH_BYTES // batch.nbytes, 1)
            for start in range(0, len(batch), rows_per_payload):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as writer:
                    writer.write_batch(batch.slice(start, rows_per_payload))
                yield pa.record_batch(
                    {
                        f"{payload_col}_no": [payload_no],
                        payload_col: [sink.getvalue().to_pybytes()],
                    }
                )
                payload_no += 1

    return checkpoint(
        df.mapInArrow(
            serialize_batches, f"{payload_col}_no long, `{payload_col}` binary"
        )
    )
