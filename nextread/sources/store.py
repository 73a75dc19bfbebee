"""Versioned table storage on any Hadoop-compatible file system."""

import json
import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nextread.session import run_concurrently, new_scratch_path, write_parquet

_log = logging.getLogger(__name__)

_SNAPSHOT = "whole"
_APPENDED = "added"

# On numeric data, higher compression levels are much slower and save little space.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern, in sorted order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in statuses or [])


@dataclass(frozen=True)
class TableStore:
    """A table store with atomic writes, so an interrupted run never exposes partial data.

    Each write goes to a new version folder under the table's name and is committed by Spark's `_SUCCESS` marker.
    Nothing is overwritten or deleted. An externally written `<name>.parquet` can also be read.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "TableStore":
        """Create an empty store in the cluster's shared checkpoint folder."""
        return cls(spark, new_scratch_path(spark))

    def under(self, name: str) -> "TableStore":
        """Return a store rooted at the given subfolder."""
        return TableStore(self.spark, f"{self.folder}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.paths(name))

    def paths(self, name: str) -> list[str]:
        """Return the paths of the table's latest committed snapshot and any subsequent appends."""
        paths = glob_paths(self.spark, f"{self.folder}/{name}.parquet")
        for marker in glob_paths(self.spark, f"{self._versions(name)}/_SUCCESS"):
            version_path = marker.removesuffix("/_SUCCESS")
            paths = (
                [version_path]
                if version_path.endswith(_SNAPSHOT)
                else [*paths, version_path]
            )
        return paths

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table, raising `FileNotFoundError` if it has no committed version."""
        paths = self.paths(name)
        if not paths:
            raise FileNotFoundError(f"No finished table {name!r} in {self.folder}")
        return self.spark.read.parquet(*paths)

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write `df` as a new snapshot, optionally partitioned by `partition_by`, and read it back."""
        return self.spark.read.schema(df.schema).parquet(
            self._write_version(name, df, _SNAPSHOT, partition_by)
        )

    def replace(self, name: str, df: DataFrame) -> str:
        """Write `df` as a new snapshot and return its path."""
        return self._write_version(name, df, _SNAPSHOT)

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write several tables concurrently and read them back."""
        return run_concurrently(
            self.spark, [partial(self.write, name, df) for name, df in tables.items()]
        )

    def append(self, name: str, df: DataFrame) -> str:
        """Atomically append rows to the table and return the path they were written to."""
        return self._write_version(name, df, _APPENDED)

    def build(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it has a committed version; otherwise compute and write it."""
        if not self.has(name):
            return self.write(name, compute())
        _log.info("Reusing %s/%s", self.folder, name)
        return self.read(name)

    def pin_settings(self, name: str, settings: Mapping[str, object]) -> None:
        """Record the settings used to build this store's tables, raising `ValueError` if they later differ."""
        settings_json = json.dumps(settings, sort_keys=True)
        if not self.has(name):
            self.write(
                name,
                self.spark.range(1, numPartitions=1).select(
                    lit(settings_json).alias("settings")
                ),
            )
        elif (stored_json := self.read(name).first().settings) != settings_json:
            raise ValueError(
                f"{self.folder} was built with other settings; use a new folder. They were: {stored_json}"
            )

    def export_csv(
        self, name: str, df: DataFrame, reuse: bool = False, gzip: bool = False
    ) -> DataFrame:
        """Export `df` as CSV with a header and read it back. With `reuse`, skip the write if already committed."""
        if not (reuse and self.has(name)):
            path = self._next_path(name, _SNAPSHOT)
            df.write.options(**(_GZIP_OPTIONS if gzip else {})).csv(path, header=True)
            _log.info("Exported %s", path)
        return self.spark.read.csv(self.paths(name), schema=df.schema, header=True)

    def _write_version(
        self,
        name: str,
        df: DataFrame,
        version_type: str,
        partition_by: str | None = None,
    ) -> str:
        path = self._next_path(name, version_type)
        start_time = time.monotonic()
        write_parquet(df, path, partition_by)
        _log.info("Wrote %s in %.1f s", path, time.monotonic() - start_time)
        return path

    def _versions(self, name: str) -> str:
        return f"{self.folder}/{name}/[0-9]*-{{{_SNAPSHOT},{_APPENDED}}}"

    def _next_path(self, name: str, version_type: str) -> str:
        version_paths = glob_paths(self.spark, self._versions(name))
        last_version = (
            int(version_paths[-1].rsplit("/", 1)[1].split("-")[0])
            if version_paths
            else 0
        )
        return f"{self.folder}/{name}/{last_version + 1:09d}-{version_type}"
