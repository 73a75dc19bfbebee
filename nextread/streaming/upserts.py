"""Keyed tables that support micro-batch upserts."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from nextread.operators.joins import union_tables
from nextread.sources.store import TableStore


class UpsertTable:
    """A merge-on-read table. Each batch appends only its changed rows, so its cost is independent of table size.

    `merge` combines the versions of each key into one row, and must ignore duplicate versions so that replaying
    a batch is idempotent. After `max_parts` batches, only the changed keys are compacted into one part of the
    `<name>_settled` table. A full compaction runs only when that table also reaches `max_parts` parts.

    Folders superseded by a compaction are deleted at the next one, giving readers time to finish. Only folders
    written by this instance are deleted, so a stream retains at most `4 * max_parts` of its own folders.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 32,
    ):
        self.name = name
        self._merge = merge
        self._max_parts = max_parts
        self._recent = _TableParts(store, name)
        self._settled = _TableParts(store, f"{name}_settled")

    def read(self) -> DataFrame:
        """Return the current row per key. Recent parts are listed first to avoid missing rows during a compaction."""
        recent = self._recent.read()
        return self._merge(
            union_tables([recent, self._settled.read()])
            if len(self._settled)
            else recent
        )

    def upsert(self, changes: DataFrame) -> None:
        """Atomically upsert `changes`, which holds one row per changed key."""
        if len(self._recent) < self._max_parts:
            self._recent.append(changes)
            return
        if len(self._settled) < self._max_parts:
            self._settled.append(self._merge(self._recent.read()))
        else:
            self._settled.replace(self.read())
        self._recent.replace(changes)


@dataclass
class _TableParts:
    """A stored table wrapper that tracks the folders it writes so that superseded ones can be deleted."""

    store: TableStore
    name: str
    _current: list[str] = field(default_factory=list, init=False)
    _superseded: list[str] = field(default_factory=list, init=False)

    def __len__(self) -> int:
        return len(self.store.paths(self.name))

    def read(self) -> DataFrame:
        return self.store.read(self.name)

    def append(self, df: DataFrame) -> None:
        self._current.append(self.store.append(self.name, df))

    def replace(self, df: DataFrame) -> None:
        snapshot_path = self.store.replace(self.name, df)
        spark = self.store.spark
        for folder in self._superseded:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        self._superseded, self._current = self._current, [snapshot_path]
