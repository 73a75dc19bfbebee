"""Tests that streaming jobs match batch results despite out-of-order input, failures and restarts."""

from collections import defaultdict
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from nextread.sources.store import TableStore
from nextread.streaming import jobs
from nextread.streaming.arrivals import Arrivals
from nextread.streaming.upserts import UpsertTable
from tests.awkward_tables import make_edge_case_tables
from tests.support import assert_same_rows, run_sql

TRAIN = ["train_click_log"]
BOTH = ["train_click_log", "test_click_log"]


def sorted_distinct_clicks(logs):
    rows = [row for name in logs for row in make_edge_case_tables()[name].to_pylist()]
    return sorted(
        {
            (row["click_timestamp"], row["click_article_id"], row["user_id"])
            for row in rows
        }
    )


def popularity_of(clicks):
    times_by_article = defaultdict(list)
    for timestamp, article, _ in clicks:
        times_by_article[article].append(timestamp)
    ranked_articles = sorted(
        times_by_article.items(), key=lambda entry: (-len(entry[1]), entry[0])
    )
    return [
        (
            article,
            len(times),
            times[0],
            times[-1],
            (times[-1] - times[0]) / (len(times) - 1) if times[1:] else None,
            rank,
        )
        for rank, (article, times) in enumerate(ranked_articles)
    ]


def histories_of(clicks):
    histories, last_clicks = defaultdict(list), {}
    for timestamp, article, user in clicks:
        histories[user].append(article)
        last_clicks[user] = article, timestamp
    return [
        (user, articles[-50:], *last_clicks[user])
        for user, articles in histories.items()
    ]


def write_input_batch(input_dir, logs, batch_id, write_fn=pq.write_table):
    """Write one third of each shuffled log to the input directory. The data repeats every three batches."""
    input_dir.mkdir(exist_ok=True)
    for name in logs:
        log = make_edge_case_tables()[name]
        write_fn(
            log.take(list(range(batch_id % 3, len(log), 3))),
            input_dir / f"{name}-{batch_id}",
        )


def test_click_log_deduplicates_clicks(store, awkward_folder, tmp_path):
    input_dir = tmp_path / "inbox"
    for batch_ids in ([0, 1], [2, 3]):
        for batch_id in batch_ids:
            write_input_batch(input_dir, TRAIN, batch_id, pyarrow.csv.write_csv)
        jobs.start_click_log(
            Arrivals([str(input_dir)], "csv", files_per_batch=1), store
        ).awaitTermination()
    stored = jobs.read_click_log(store).toArrow()
    clicks = run_sql(
        "SELECT DISTINCT user_id, click_article_id, click_timestamp FROM train_click_log",
        awkward_folder,
    )
    assert_same_rows(stored.select(clicks.column_names), clicks)
    assert not len(
        run_sql(
            "FROM stored EXCEPT FROM train_click_log", awkward_folder, stored=stored
        )
    )


@pytest.mark.parametrize(
    ("start", "read", "brute_force", "logs"),
    [
        (
            jobs.start_article_popularity,
            jobs.read_article_popularity,
            popularity_of,
            TRAIN,
        ),
        (jobs.start_recent_histories, jobs.read_recent_histories, histories_of, BOTH),
    ],
    ids=["popularity", "histories"],
)
def test_batch_replay_after_crash_is_idempotent(
    store, tmp_path, monkeypatch, start, read, brute_force, logs
):
    for batch_id in range(4):
        write_input_batch(tmp_path / "inbox", logs, batch_id)
    source = Arrivals([str(tmp_path / "inbox")], files_per_batch=len(logs))
    upsert = UpsertTable.upsert

    def crash_after_upsert(table, updates_df):
        upsert(table, updates_df)
        if len(store.paths(table.name)) == 2:
            raise RuntimeError("stopped before the batch was committed")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(UpsertTable, "upsert", crash_after_upsert)
        start(source, store).awaitTermination()
    start(source, store).awaitTermination()
    assert sorted(read(store).collect()) == sorted(
        brute_force(sorted_distinct_clicks(logs))
    )


def create_max_value_table(store, max_parts):
    return UpsertTable(
        store,
        "values",
        lambda df: df.groupBy("id").agg(F.max("value").alias("value")),
        max_parts,
    )


def create_updates_df(spark, start_id, stop_id, value):
    return spark.range(start_id, stop_id, numPartitions=1).withColumn(
        "value", lit(value)
    )


def test_compaction_limits_parts_and_directories_and_keeps_latest_rows(spark, store):
    prior_run_path = Path(store.append("values", create_updates_df(spark, 0, 1, -1)))
    table = create_max_value_table(store, max_parts=2)
    for batch_id in range(20):
        table.upsert(create_updates_df(spark, batch_id, 21, batch_id))
        assert max(len(store.paths(name)) for name in ("values", "values_settled")) <= 2
        assert len(list(Path(store.folder).glob("*/*"))) <= 1 + 4 * 2
    assert (
        dict(table.read().collect()) == {key: min(key, 19) for key in range(21)}
        and prior_run_path.exists()
    )


def test_incremental_compaction_rewrites_only_changed_keys(spark, store):
    table = create_max_value_table(store, max_parts=3)
    for batch_id in range(10):
        table.upsert(create_updates_df(spark, 0, 1 if batch_id else 1000, batch_id))
    assert [
        spark.read.parquet(path).count() for path in store.paths("values_settled")
    ] == [1000, 1, 1]
    assert dict(table.read().collect()) == dict.fromkeys(range(1000), 0) | {0: 9}


def test_interrupted_compaction_does_not_drop_or_duplicate_rows(
    spark, store, monkeypatch
):
    def fail_on_replace(*_):
        raise RuntimeError("stopped after the recent parts were settled")

    table = create_max_value_table(store, max_parts=2)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(TableStore, "replace", fail_on_replace)
        for batch_id in range(3):
            table.upsert(create_updates_df(spark, batch_id, 3, batch_id))
    assert sorted(table.read().collect()) == [(0, 0), (1, 1), (2, 1)]
    create_max_value_table(store, max_parts=2).upsert(create_updates_df(spark, 2, 3, 2))
    assert sorted(table.read().collect()) == [(0, 0), (1, 1), (2, 2)]
