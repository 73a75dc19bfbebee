"""Streaming file source for click logs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nextread.operators.joins import union_tables
from nextread.sources.raw import CLICK_LOG_SCHEMA

# Duplicates can arrive arbitrarily late, so the deduplication state holds every click. RocksDB keeps it off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Arrivals:
    """Input folders, read options and trigger settings for a stream of click files.

    Without `interval`, a query processes the available files and stops; on restart, it resumes from its checkpoint.
    `state_partitions` is fixed on a query's first run and defaults to the session's shuffle partitions.
    """

    folders: Sequence[str]
    file_format: str = "parquet"
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def clicks(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of clicks, using a separate session to leave the caller's settings unchanged."""
        session = spark.newSession()
        n_partitions = self.state_partitions or spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        for name, value in {
            **_STATE_STORE_SETTINGS,
            "spark.sql.shuffle.partitions": n_partitions,
        }.items():
            session.conf.set(name, value)
        reader = session.readStream.format(self.file_format).schema(CLICK_LOG_SCHEMA)
        reader = reader.options(header=True, maxFilesPerTrigger=self.files_per_batch)
        return union_tables(reader.load(folder) for folder in self.folders)

    def start(self, writer: DataStreamWriter, checkpoint_folder: str) -> StreamingQuery:
        """Start a streaming query with this source's trigger and the given checkpoint location."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_folder)
            .start()
        )
