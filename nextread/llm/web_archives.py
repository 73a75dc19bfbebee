"""Store web pages in WARC files, with payload deduplication and a sorted capture index.

The folder contains `warc/*.warc.gz` files, a `manifest` table that lists them, and the `runs` and `index` tables
(see `capture_index`). Page ids are stored in the extension fields WARC-Page-ID and WARC-Refers-To-Page-ID.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    lit,
    make_valid_utf8,
    nullif,
    regexp_replace,
    replace,
    sha2,
    struct,
    timestamp_add,
    trim,
    unhex,
    unix_seconds,
    when,
)

from nextread.llm.capture_index import merge_capture_runs, build_sorted_runs
from nextread.llm.files import (
    create_file,
    resolve_folder_uri,
    generate_file_name,
    open_file,
)
from nextread.llm.skew import salted_join
from nextread.llm.texts import use_small_batches
from nextread.llm.warc_format import (
    Record,
    serialize_message,
    parse_message,
    read_records,
    serialize_record,
    format_sha1_digest,
)
from nextread.session import checkpoint, estimate_task_count
from nextread.sources.store import TableStore

# WARC 1.1 profile for revisit records whose payload digest matches that of an archived record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_BATCH_BYTES = 8 * 2**20
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


@dataclass(frozen=True)
class WebArchive:
    """Reads and writes a WARC archive in a folder that must be accessible to all executors."""

    spark: SparkSession
    folder: str

    def write(self, pages: DataFrame, captured_at: Column) -> DataFrame:
        """Write one record per row of `page_id`, `url` and `html`, and return the manifest.

        Among pages with identical payloads, the largest id is written as a response and the rest as revisits.
        Null HTML defaults to an empty payload, a null or empty URL to `about:blank`, and a null timestamp to the
        epoch. Duplicate rows each get a record of the same type. A page with a null id is a response only if all
        pages with that payload have null ids.
        """
        use_small_batches(self.spark)
        uri = resolve_folder_uri(self.spark, self.folder)
        manifest = _with_originals(pages, captured_at).mapInArrow(
            lambda batches: _write_files(batches, uri),
            "file string, n_records long, n_bytes long",
        )
        return self._tables.write("manifest", manifest)

    def captures(self, with_html: bool = False) -> DataFrame:
        """Parse the WARC files into one row per response or revisit record, with its `file`, `offset` and `length`.

        For revisits, `payload_bytes` and `payload_digest` still describe the full payload, but `html` is null.
        """
        uri = resolve_folder_uri(self.spark, self.folder)
        manifest = self._tables.read("manifest")
        schema = (
            _CAPTURE_SCHEMA.append(pa.field("html", pa.string()))
            if with_html
            else _CAPTURE_SCHEMA
        )
        files = manifest.select("file").repartitionByRange(
            estimate_task_count(self.spark, manifest.count(), 1), "file"
        )
        ddl_schema = ", ".join(
            f"{field.name} {'string' if field.type == pa.string() else 'long'}"
            for field in schema
        )
        return files.mapInArrow(
            lambda batches: _read_files(batches, uri, schema), ddl_schema
        )

    def build_index(self) -> DataFrame:
        """Scan the WARC files, then write and return the capture index sorted by URL key and timestamp."""
        runs = self._tables.write("runs", build_sorted_runs(self.captures()))
        return self._tables.write("index", merge_capture_runs(runs))

    @property
    def _tables(self) -> TableStore:
        return TableStore(self.spark, self.folder)


def _with_originals(pages: DataFrame, captured_at: Column) -> DataFrame:
    """Return each `page`, its `payload` and the `original` page it revisits (null for responses)."""
    # Escape spaces and remove control characters, since whitespace in the URL would break the header line.
    url = regexp_replace(
        replace(trim(make_valid_utf8("url")), lit(" "), lit("%20")), r"\p{Cntrl}", ""
    )
    epoch_seconds = coalesce(unix_seconds(captured_at.cast("timestamp")), lit(0))
    utc_timestamp = timestamp_add(
        "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    page = struct(
        col("page_id").cast("long").alias("id"),
        coalesce(nullif(url, lit("")), lit(UNKNOWN_URL)).alias("url"),
        date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    )
    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    payload_groups = hashed.groupBy("content").agg(
        F.max("page").alias("largest"), count("*").alias("group_size")
    )
    duplicate_groups = checkpoint(payload_groups.where(col("group_size") > 1))
    original = when(~col("largest.id").eqNullSafe(col("page.id")), col("largest"))
    joined = salted_join(
        hashed, duplicate_groups, "content", pages.count(), "page", "left"
    )
    return joined.select("page", "payload", original.alias("original"))


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's pages to a single WARC file and yield its manifest entry after closing it."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_row := next(rows, None)) is None:
        return
    file_name = generate_file_name(".warc.gz")
    n_records = 0
    with create_file(f"{uri}/warc/{file_name}") as file:
        file.write(_build_warcinfo_record(file_name, first_row["page"]["date"]))
        for row in chain([first_row], rows):
            file.write(_build_page_record(**row))
            n_records += 1
        n_bytes = file.tell()
    yield pa.record_batch(
        {"file": [f"warc/{file_name}"], "n_records": [n_records], "n_bytes": [n_bytes]}
    )


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return serialize_record(
        fields, b"software: nextread\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, payload: bytes, original: dict | None) -> bytes:
    digest = format_sha1_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Page-ID": original["id"],
        }
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return serialize_record(
        fields,
        serialize_message("HTTP/1.1 200 OK", headers, b"" if original else payload),
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for relative_path in chain.from_iterable(
        batch["file"].tolist() for batch in batches
    ):
        with open_file(f"{uri}/{relative_path}") as file:
            for record in read_records(file):
                if record.fields["WARC-Type"] != "warcinfo":
                    rows.append(_parse_capture(relative_path, record))
                    n_bytes += len(record.block) + record.length
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_capture(relative_path: str, record: Record) -> dict:
    fields, (headers, payload) = record.fields, parse_message(record.block)
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "timestamp": fields["WARC-Date"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(headers["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "file": relative_path,
        "offset": record.offset,
        "length": record.length,
        "html": payload if fields["WARC-Type"] == "response" else None,
    }
