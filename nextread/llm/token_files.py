"""Store a corpus as a single stream of token ids, ordered by `doc_id`, in grammar-compressed shards.

The folder contains `shards/*.repair` files of concatenated shards (see `shard_format`) and a `manifest` table with
each shard's `file`, `offset`, `n_bytes`, `n_documents`, `n_tokens` and `start` position in the stream.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
)

from nextread.llm.files import (
    create_file,
    resolve_folder_uri,
    generate_file_name,
    open_file,
)
from nextread.llm.grammar import MAX_LENGTH
from nextread.llm.shard_format import Shard
from nextread.llm.texts import (
    valid_utf8_text,
    reusing_memory,
    slices,
    use_small_batches,
)
from nextread.llm.vocabularies import SegmentEncoder, broadcast_file, make_word_encoder
from nextread.operators.groups import Groups
from nextread.session import checkpoint, estimate_task_count
from nextread.sources.store import TableStore

_TEXT_BYTES_PER_FILE = 48 * 2**20
_SHARDS_PER_READER = 16
_STRETCH_TOKENS = 2**20
_SHARD_MANIFEST_SCHEMA = (
    "part long, file string, offset long, n_bytes long, n_documents long, n_tokens long"
)

_Document = tuple[int | None, np.ndarray]


@dataclass(frozen=True)
class TokenShardStore:
    """Reads and writes token shards in a folder that must be accessible to all executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = MAX_LENGTH,
    ) -> DataFrame:
        """Tokenize each row with a `tokenizers` JSON file, append `end_id`, write shards and return the manifest.

        Null or empty text is stored as `end_id` alone. Null document ids sort first. Rows with duplicate ids are
        all kept, ordered by text. A shard holds at most `shard_tokens` tokens, or a single longer document.
        """
        use_small_batches(self.spark)
        texts = documents.select(
            col("doc_id").cast("long"), valid_utf8_text().alias("text")
        )
        n_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_files = estimate_task_count(self.spark, n_bytes, _TEXT_BYTES_PER_FILE)
        uri = resolve_folder_uri(self.spark, self.folder)
        tokenizer = broadcast_file(self.spark, tokenizer_path)

        def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with reusing_memory():
                encoded = _encode_documents(
                    batches, make_word_encoder(tokenizer.value), end_id
                )
                yield from _write_shards(
                    _compress_to_shards(encoded, shard_tokens), uri
                )

        sorted_texts = texts.repartitionByRange(n_files, "doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        shard_entries = checkpoint(
            sorted_texts.mapInArrow(write_file, _SHARD_MANIFEST_SCHEMA)
        )
        manifest = (
            Groups.of(shard_entries, [], ["part", "offset"])
            .sum_before("start", col("n_tokens"))
            .rows
        )
        return TableStore(self.spark, self.folder).write(
            "manifest", manifest.drop("part")
        )

    @property
    def manifest(self) -> DataFrame:
        return TableStore(self.spark, self.folder).read("manifest")

    def documents(self) -> DataFrame:
        """Read each document's `doc_id`, `start` in the stream, `n_tokens` and `ids`, including the end token."""
        return self.map_documents(
            lambda batch: batch,
            "doc_id long, start long, n_tokens long, ids array<int>",
        )

    def map_documents(
        self, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply `transform` to each shard's `documents` as they are decoded, to avoid sending token ids to the JVM."""
        uri = resolve_folder_uri(self.spark, self.folder)
        manifest = self.manifest

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with reusing_memory():
                for entry, shard in _read_shards(batches, uri):
                    yield transform(shard.documents(entry["start"]))

        partitioned = manifest.repartitionByRange(
            estimate_task_count(self.spark, manifest.count(), _SHARDS_PER_READER),
            "start",
        )
        return partitioned.mapInArrow(read, schema)

    def spans(self, ranges: DataFrame) -> DataFrame:
        """Read token spans by random access, returning `first`, `stop` and `ids` per distinct range in `ranges`.

        Spans may cross document and shard boundaries, and only the grammar rules that cover them are expanded.
        Out-of-bounds positions are ignored, and a span with no in-bounds positions produces no row.
        """
        uri = resolve_folder_uri(self.spark, self.folder)
        shards = self.manifest.withColumn("end", col("start") + col("n_tokens"))
        total_tokens = shards.agg(F.max("end")).first()[0] or 0

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry, shard in _read_shards(batches, uri):
                ids = shard.tokens(
                    entry["low"] - entry["start"], entry["high"] - entry["start"]
                )
                yield pa.record_batch(
                    {name: [entry[name]] for name in ("first", "stop", "low")}
                    | {"ids": [ids]}
                )

        # Range join spans to shards on fixed-size bins. Keep only the first shared bin to avoid duplicate matches.
        clamped_bounds = greatest("first", lit(0)), least("stop", lit(total_tokens))
        overlaps = (
            ranges.select(col("first").cast("long"), col("stop").cast("long"))
            .dropna()
            .distinct()
            .where(clamped_bounds[0] < clamped_bounds[1])
            .withColumn("stretch", _explode_range_bins(*clamped_bounds))
            .join(
                shards.withColumn(
                    "stretch", _explode_range_bins(col("start"), col("end"))
                ),
                "stretch",
            )
            .withColumns(
                {"low": greatest("first", "start"), "high": least("stop", "end")}
            )
            .where(
                (col("low") < col("high"))
                & (floor(col("low") / _STRETCH_TOKENS) == col("stretch"))
            )
        )
        chunks = overlaps.orderBy("low", "high").mapInArrow(
            read, "first long, stop long, low long, ids array<int>"
        )
        sorted_chunks = sort_array(collect_list(struct("low", "ids")))
        return chunks.groupBy("first", "stop").agg(
            flatten(sorted_chunks["ids"]).alias("ids")
        )


def _explode_range_bins(start: Column, stop: Column) -> Column:
    return explode(
        sequence(floor(start / _STRETCH_TOKENS), floor((stop - 1) / _STRETCH_TOKENS))
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: SegmentEncoder, end_id: int
) -> Iterator[_Document]:
    for batch in batches:
        for batch_slice in slices(batch["text"]):
            for doc_id, ids in zip(
                batch["doc_id"][batch_slice].tolist(),
                encoder(batch["text"][batch_slice]),
            ):
                yield doc_id, np.append(ids.values.to_numpy(), end_id)


def _compress_to_shards(
    documents: Iterator[_Document], shard_tokens: int
) -> Iterator[Shard]:
    buffer, n_tokens = [], 0
    for doc_id, ids in documents:
        if buffer and n_tokens + len(ids) > shard_tokens:
            yield Shard.of(buffer)
            buffer, n_tokens = [], 0
        buffer.append((doc_id, ids))
        n_tokens += len(ids)
    if buffer:
        yield Shard.of(buffer)


def _write_shards(shards: Iterator[Shard], uri: str) -> Iterator[pa.RecordBatch]:
    """Write the shards to a single file and yield their manifest entries after closing it."""
    if (first_shard := next(shards, None)) is None:
        return
    relative_path = f"shards/{generate_file_name('.repair')}"
    entries = []
    with create_file(f"{uri}/{relative_path}") as file:
        for shard in chain([first_shard], shards):
            offset = file.tell()
            entries.append(
                {
                    "part": TaskContext.get().partitionId(),
                    "file": relative_path,
                    "offset": offset,
                    "n_bytes": file.write(shard.to_bytes()),
                    "n_documents": len(shard.document_lengths),
                    "n_tokens": int(shard.document_lengths.sum()),
                }
            )
    yield pa.RecordBatch.from_pylist(entries)


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[tuple[dict, Shard]]:
    """Yield each row with the shard it references. Consecutive rows for the same shard share a single read."""
    start, shard = None, None
    for batch in batches:
        for entry in batch.to_pylist():
            if entry["start"] != start:
                with open_file(f"{uri}/{entry['file']}") as file:
                    start, shard = entry["start"], Shard.from_bytes(
                        file.read_at(entry["n_bytes"], entry["offset"])
                    )
            yield entry, shard
