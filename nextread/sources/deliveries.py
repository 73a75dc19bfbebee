"""Click file ingestion: parse lines, quarantine malformed ones and merge new clicks into the stored log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from nextread.columns import CLICK_KEYS, CONTEXT_COLS
from nextread.operators.clicks import deduplicate_clicks
from nextread.operators.groups import Groups
from nextread.operators.joins import with_join_hint
from nextread.session import checkpoint, run_concurrently
from nextread.sources.raw import CLICK_LOG_SCHEMA
from nextread.sources.store import TableStore

CLICKS_TABLE = "clicks"

# A leading byte order mark and trailing carriage return are stripped before validation. A valid line has
# three ids and six optional codes, each limited in length to avoid overflowing its type.
_BOM_AND_CR_PATTERN = r"\A\ufeff|\r\z"
_VALID_LINE_PATTERN = r"\A[0-9]{1,18}(,[0-9]{1,18}){2}(,[0-9]{0,9}){6}\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `line_id`, `file_name` and `line_text`, numbered by file path and position in the file."""
    lines = checkpoint(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_name").alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("read_no"),
            col("value").alias("line_text"),
        )
    )
    numbered = Groups.of(lines, [], ["file_path", "block_start", "read_no"]).number(
        "line_id"
    )
    return numbered.rows.select("line_id", "file_name", "line_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a `status` column and parse valid lines into the nine log columns. Malformed lines never fail the job."""
    n_fields = len(CLICK_LOG_SCHEMA)
    text, fields = col("text"), col("fields")
    status = (
        when(text.startswith("user_id,"), "header")
        .when(size(fields) != n_fields, "bad_field_count")
        .when(text.rlike(_VALID_LINE_PATTERN), "ok")
        .otherwise("bad_value")
    )
    parsed_columns = {
        field.name: when(
            col("status") == "ok", get(fields, index).try_cast(field.dataType)
        )
        for index, field in enumerate(CLICK_LOG_SCHEMA)
    }
    return (
        lines.withColumn("text", regexp_replace("line_text", _BOM_AND_CR_PATTERN, ""))
        .withColumn("fields", split(text, ",", n_fields + 1))
        .withColumn("status", status)
        .withColumns(parsed_columns)
        .drop("text", "fields")
    )


def ingest_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """Write valid lines to `delivered_clicks`, append malformed ones to `quarantine`, and return all parsed lines.

    The quarantine table retains lines from earlier deliveries, and re-ingesting a delivery adds no duplicates.
    """
    parsed_lines = checkpoint(parse_lines(lines))
    status = col("status")
    malformed_lines = parsed_lines.where(~status.isin("ok", "header")).select(
        *lines.columns, "status"
    )
    if store.has("quarantine"):
        malformed_lines = malformed_lines.join(
            store.read("quarantine"), malformed_lines.columns, "left_anti"
        )
    run_concurrently(
        store.spark,
        [
            lambda: store.write(
                "delivered_clicks",
                parsed_lines.where(status == "ok").select(
                    *CLICK_KEYS, *CONTEXT_COLS, "line_id"
                ),
            ),
            lambda: store.append("quarantine", malformed_lines),
        ],
    )
    return parsed_lines


def init_click_table(click_log: DataFrame, store: TableStore) -> DataFrame:
    """Create the click table from the deduplicated log if it does not already exist."""
    return store.build(
        CLICKS_TABLE,
        lambda: deduplicate_clicks(click_log).withColumn(
            "line_id", lit(None).cast("long")
        ),
    )


def merge_delivery(parsed_lines: DataFrame, store: TableStore) -> DataFrame:
    """Insert new clicks into the click table, keeping the first line per click key, and return the table.

    Only new clicks are written, in one atomic append, so the merge is idempotent and safe to retry.
    """
    first_line = F.min(struct("line_id", *CONTEXT_COLS)).alias("line")
    incoming = checkpoint(
        parsed_lines.where(col("status") == "ok")
        .groupBy(*CLICK_KEYS)
        .agg(first_line)
        .select(*CLICK_KEYS, "line.*")
    )
    existing = store.read(CLICKS_TABLE)
    # Semi-join against the incoming keys first to avoid shuffling the much larger stored table.
    matched_keys = existing.select(*CLICK_KEYS).join(
        with_join_hint(incoming.select(*CLICK_KEYS)), list(CLICK_KEYS), "left_semi"
    )
    store.append(
        CLICKS_TABLE,
        incoming.join(matched_keys, list(CLICK_KEYS), "left_anti").select(
            *existing.columns
        ),
    )
    return store.read(CLICKS_TABLE)
