"""Test that expensive operators keep disk usage bounded while still returning complete results."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from nextread.columns import CONTEXT_COLS, DENSE_COLS
from nextread.functions.matrices import to_list_array
from nextread.models.training import TrainingSettings, fit_with_validation
from nextread.operators.recall import content
from nextread.operators.recall.sequence_vectors import (
    SkipGramConfig,
    train_article_vectors,
)
from nextread.session import checkpoint, get_shared_folder, stored

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class NewFileTracker:
    """Track files matching a pattern that are created in the given folders after initialization."""

    def __init__(self, folders, pattern):
        self.folders, self.pattern = folders, pattern
        self.before = self.sizes()

    def sizes(self):
        size_by_path = {}
        for folder in self.folders:
            for path in Path(folder.removeprefix("file:")).rglob(self.pattern):
                try:
                    size_by_path[path] = path.stat().st_size
                except FileNotFoundError:
                    continue
        return size_by_path

    def n_bytes(self):
        return sum(
            size for path, size in self.sizes().items() if path not in self.before
        )


def track_new_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return NewFileTracker(
        [local_dir.getPath() for local_dir in local_dirs], "shuffle_*.data"
    )


@pytest.fixture
def hoarding_spark(spark):
    """Return a session that retains shuffle files for measurement and disables broadcast joins."""
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_KEY, "false")
    session.conf.set("spark.nextread.broadcastBytes", "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def random_vectors(spark, count):
    """Return a DataFrame of random vectors, their size in bytes and their cosine similarity matrix."""
    matrix = np.random.default_rng(1).normal(size=(count, 1000)).astype(np.float32)
    unit_vectors = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    table = pa.table(
        {"article_id": np.arange(count), "embedding": to_list_array(matrix)}
    )
    return (
        checkpoint(spark.createDataFrame(table)),
        matrix.nbytes,
        unit_vectors @ unit_vectors.T,
    )


def test_shuffle_files_are_cleaned_up_after_write(spark, store):
    for write in (checkpoint, stored, lambda df: store.write("numbers", df)):
        tracker = track_new_shuffle_files(spark)
        written_df = write(
            spark.range(200_000)
            .selectExpr("xxhash64(id) AS value")
            .repartition(4, "value")
        )
        # Spark deletes shuffle files asynchronously, so re-read the table until they are gone.
        assert any(
            written_df.count() == 200_000 and tracker.n_bytes() < 100_000
            for _ in range(20)
        )
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None


def create_long_histories(spark):
    """Create histories for 40 users with 100 clicks each (10% on one hot article), plus article attributes."""
    history_df = spark.range(4000).selectExpr(
        "id div 100 AS user_id",
        "if(id % 10 = 0, 0, pmod(xxhash64(id), 3000)) AS click_article_id",
        "id AS click_timestamp",
        "id % 100 AS click_no",
        "100L AS history_length",
    )
    return history_df, spark.range(3000).selectExpr(
        "id AS click_article_id", "id / 3000 AS created_scaled"
    )


def test_training_does_not_materialize_encoded_rows_per_epoch(spark):
    features_df = stored(
        spark.range(10_000).selectExpr(
            "id div 10 AS user_id",
            "id % 97 AS click_article_id",
            "int(id % 10 = 0) AS label",
            "'train' AS split_name",
            *[f"randn({seed}) AS {name}" for seed, name in enumerate(DENSE_COLS)],
        )
    )
    tracker = NewFileTracker([get_shared_folder(spark)], "part-*")
    trial = fit_with_validation(features_df, TrainingSettings("balanced", epochs=3))
    assert tracker.n_bytes() < 800 * 10_000
    assert trial.losses.count() == 3


def test_shards_in_same_task_share_article_vectors(hoarding_spark):
    history_df, _ = create_long_histories(hoarding_spark)
    tracker = track_new_shuffle_files(hoarding_spark)
    n_articles = train_article_vectors(
        history_df, SkipGramConfig(merges=1, shard_clicks=63, piece_clicks=20)
    ).count()
    assert tracker.n_bytes() < 64 * n_articles * 128
    assert n_articles == history_df.select("click_article_id").distinct().count()


def test_duplicate_pruning_does_not_materialize_unique_vectors(spark):
    vectors_df, n_bytes, _ = random_vectors(spark, 300)
    tracker = NewFileTracker([get_shared_folder(spark)], "part-*")
    assert content.prune_duplicate_vectors(vectors_df, 9).count() == 300
    assert tracker.n_bytes() < n_bytes / 10


def create_synthetic_candidates(spark):
    """Create 10 candidates with random features and a 20-click history for each of 2,000 users."""
    features_df = stored(
        spark.range(20_000).selectExpr(
            "id div 10 AS user_id",
            "id % 97 AS click_article_id",
            "int(id % 10 = 0) AS label",
            "'train' AS split_name",
            *[f"randn({seed}) AS {name}" for seed, name in enumerate(DENSE_COLS[:2])],
        )
    )
    history_df = spark.range(40_000).selectExpr(
        "id div 20 AS user_id",
        "id % 89 AS click_article_id",
        "id % 20 AS click_no",
        "20L AS history_length",
    )
    return features_df, history_df


def test_training_writes_each_logit_once_and_no_gradients(spark):
    features_df, _ = create_synthetic_candidates(spark)
    tracker = NewFileTracker([get_shared_folder(spark)], "part-*")
    trial = fit_with_validation(features_df, TrainingSettings("balanced", epochs=3))
    assert tracker.n_bytes() < 3 * 25 * 20_000
    assert trial.losses.count() == 3


@pytest.fixture
def scattering_spark(hoarding_spark):
    """Configure `hoarding_spark` with more shuffle partitions than clicks per user, as on a large cluster."""
    hoarding_spark.conf.set("spark.sql.shuffle.partitions", "40")
    hoarding_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return hoarding_spark


def create_synthetic_click_log(spark):
    """Create a click log with 20 clicks for each of 3,000 users, plus the article catalog."""
    clicks_df = spark.range(60_000).selectExpr(
        "id div 20 AS user_id",
        "pmod(xxhash64(id), 500) AS click_article_id",
        "id AS click_timestamp",
        *[f"int(id div 20 % 5) AS {name}" for name in CONTEXT_COLS],
    )
    return clicks_df, spark.range(500).selectExpr(
        "id AS article_id",
        "id % 9 AS category_id",
        "id AS created_at_ts",
        "int(id) AS words_count",
    )
