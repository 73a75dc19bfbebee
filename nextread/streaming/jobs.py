"""Streaming jobs and readers for their output tables.

The jobs use no watermarks, so late clicks are never dropped. Each keeps its checkpoint alongside its table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    element_at,
    inline,
    struct,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from nextread.columns import ARTICLE_COL, CLICK_KEYS, TIMESTAMP_COL, USER_COL
from nextread.functions.arrays import collect_ordered_list
from nextread.operators.features.vocabulary import HISTORY_LENGTH
from nextread.operators.groups import top_n_per_group
from nextread.operators.recall.lists import get_most_clicked
from nextread.sources.raw import CLICK_LOG_SCHEMA
from nextread.sources.store import TableStore
from nextread.streaming.arrivals import Arrivals
from nextread.streaming.upserts import UpsertTable

_CLICK_LOG_TABLE = "click_log"
_POPULARITY_TABLE = "article_popularity"
_HISTORY_TABLE = "recent_histories"


def _checkpoint_folder(store: TableStore, table_name: str) -> str:
    return f"{store.folder}/checkpoints/{table_name}"


def start_click_log(arrivals: Arrivals, store: TableStore) -> StreamingQuery:
    """Start a query that deduplicates incoming clicks and appends each to the click log exactly once."""
    new_clicks = arrivals.clicks(store.spark).dropDuplicates(list(CLICK_KEYS))
    writer = new_clicks.writeStream.format("parquet").option(
        "path", f"{store.folder}/{_CLICK_LOG_TABLE}"
    )
    return arrivals.start(writer, _checkpoint_folder(store, _CLICK_LOG_TABLE))


def read_click_log(store: TableStore) -> DataFrame:
    """Read the clicks committed by `start_click_log`."""
    return store.spark.read.schema(CLICK_LOG_SCHEMA).parquet(
        f"{store.folder}/{_CLICK_LOG_TABLE}"
    )


def _popularity_table(store: TableStore) -> UpsertTable:
    def merge_totals(versions: DataFrame) -> DataFrame:
        aggregations = {
            "n_clicks": F.max,
            "first_click_ts": F.min,
            "last_click_ts": F.max,
        }
        return versions.groupBy(ARTICLE_COL).agg(
            *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
        )

    return UpsertTable(store, _POPULARITY_TABLE, merge_totals)


def start_article_popularity(arrivals: Arrivals, store: TableStore) -> StreamingQuery:
    """Start a query that upserts each article's distinct click count and first and last click timestamps."""
    totals = (
        arrivals.clicks(store.spark)
        .select(*CLICK_KEYS)
        .dropDuplicates()
        .groupBy(ARTICLE_COL)
        .agg(
            count("*").alias("n_clicks"),
            F.min(TIMESTAMP_COL).alias("first_click_ts"),
            F.max(TIMESTAMP_COL).alias("last_click_ts"),
        )
    )
    table = _popularity_table(store)
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: table.upsert(batch)
    )
    return arrivals.start(writer, _checkpoint_folder(store, _POPULARITY_TABLE))


def read_article_popularity(store: TableStore, ranked: int = 500) -> DataFrame:
    """Read article totals, adding the mean time between clicks and `popularity_rank` for the top `ranked` articles."""
    totals = _popularity_table(store).read()
    mean_gap = try_divide(
        col("last_click_ts") - col("first_click_ts"), col("n_clicks") - 1
    )
    top_articles = broadcast(get_most_clicked(totals, ranked).drop("n_clicks"))
    return totals.withColumn("mean_gap_ms", mean_gap).join(
        top_articles, ARTICLE_COL, "left"
    )


def _history_table(store: TableStore) -> UpsertTable:
    def merge_histories(versions: DataFrame) -> DataFrame:
        return _collect_recent_histories(versions.select(USER_COL, inline("clicks")))

    return UpsertTable(store, _HISTORY_TABLE, merge_histories)


def _collect_recent_histories(clicks: DataFrame) -> DataFrame:
    """Collect each user's latest distinct clicks, oldest first, truncating beforehand to limit skew from crawlers."""
    latest = top_n_per_group(
        clicks.distinct(),
        [USER_COL],
        [desc(TIMESTAMP_COL), desc(ARTICLE_COL)],
        HISTORY_LENGTH,
        "age",
    )
    return latest.groupBy(USER_COL).agg(
        collect_ordered_list(struct(ARTICLE_COL, TIMESTAMP_COL), -col("age")).alias(
            "clicks"
        )
    )


def start_recent_histories(arrivals: Arrivals, store: TableStore) -> StreamingQuery:
    """Start a query that upserts each user's recent click history.

    The table is the only state: a user's new clicks are merged with the stored ones. An evicted click is older
    than all retained clicks, so any late duplicates of it are evicted too.
    """
    table = _history_table(store)
    writer = arrivals.clicks(store.spark).select(*CLICK_KEYS).writeStream
    writer = writer.foreachBatch(
        lambda batch, _: table.upsert(_collect_recent_histories(batch))
    )
    return arrivals.start(writer, _checkpoint_folder(store, _HISTORY_TABLE))


def read_recent_histories(store: TableStore) -> DataFrame:
    """Read each user's `recent_articles`, oldest first, and their last click."""
    last_click = element_at("clicks", -1)
    return (
        _history_table(store)
        .read()
        .select(
            USER_COL,
            col("clicks")[ARTICLE_COL].alias("recent_articles"),
            last_click[ARTICLE_COL].alias("last_article_id"),
            last_click[TIMESTAMP_COL].alias("last_click_ts"),
        )
    )


STREAMS = {
    _CLICK_LOG_TABLE: start_click_log,
    _POPULARITY_TABLE: start_article_popularity,
    _HISTORY_TABLE: start_recent_histories,
}
