"""Tests that read back the side output tables that jobs write in addition to their returned result."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from nextread.cli import main
from nextread.columns import CLICK_KEYS
from nextread.plans.model_input import run_model_input
from nextread.queries import clicks, encoding, encoding_sql, features
from nextread.queries.dataset import Dataset
from nextread.sources.store import TableStore
from tests.awkward_tables import make_edge_case_tables
from tests.support import assert_same_rows, run_sql, write_tables

pytestmark = pytest.mark.slow


@pytest.fixture
def scratch_tables(monkeypatch, store):
    """Redirect the scratch tables written by queries to the test's store and return that store."""
    monkeypatch.setattr(TableStore, "scratch", lambda _: store)
    return store


def min_max_scale_by_train(values, splits):
    values = np.where(np.isfinite(values), values, np.nan)
    low, high = (
        reduce_fn(values[splits == "train"], axis=0)
        for reduce_fn in (np.fmin.reduce, np.fmax.reduce)
    )
    return np.nan_to_num((values - low) / np.where(high > low, high - low, 1))


def append_dummy_holdout_click(log_table, folder):
    """Return the log plus one dummy click per user, so the offline SQL treats all real clicks as history."""
    dummy_click_sql = "user_id, 999999 AS click_article_id, max(click_timestamp) OVER () AS click_timestamp"
    return run_sql(
        f"FROM {log_table} UNION ALL BY NAME SELECT DISTINCT {dummy_click_sql} FROM {log_table}",
        folder,
    )


def test_content_components_require_enough_vectors(spark, tmp_path, store):
    tables = make_edge_case_tables() | {
        "articles_emb": make_edge_case_tables()["articles_emb"][:16]
    }
    dataset = Dataset(spark, write_tables(tmp_path / "few", tables))
    with pytest.raises(ValueError, match="needs more vectors"):
        run_model_input(dataset, dataset.tables, store, content=True)


def test_svd_writes_features_and_report(spark, awkward, scratch_tables):
    articles = {
        row.article_id: row
        for row in encoding.article_svd(spark, awkward.folder).collect()
    }
    stored = scratch_tables.read("rank_features_svd").toPandas()
    assert len(stored) == awkward.features.count()
    expected = [articles[article].components for article in stored.click_article_id]
    np.testing.assert_array_equal(stored.filter(like="article_svd_"), expected)
    missing_rates = dict(
        scratch_tables.read("svd_report")
        .select("split_name", "missing_share")
        .collect()
    )
    assert missing_rates == pytest.approx(
        (1 - stored.groupby("split_name").has_vector.mean()).to_dict()
    )


def test_holdout_writes_one_table_per_role(spark, awkward, scratch_tables):
    roles_df = clicks.holdout_users(spark, awkward.folder)
    for role in ("train", "val_history", "val_target"):
        stored = sorted(scratch_tables.read(role).select(*CLICK_KEYS).collect())
        assert stored and stored == sorted(
            roles_df.where(roles_df.click_role == role).select(*CLICK_KEYS).collect()
        )


def test_model_input_reports_match_reference_sql(awkward, store):
    run_model_input(awkward, awkward.tables, store)
    assert_same_rows(
        store.read("vocabulary_sizes").toArrow(),
        run_sql(encoding_sql.VOCABULARY_SIZES, awkward.folder),
    )
    assert_same_rows(
        store.read("unknown_rates").toArrow(),
        run_sql(encoding_sql.OOV_RATES, awkward.folder),
    )
    train_stats_sql = f"FROM ({encoding_sql.FEATURE_HEALTH}) WHERE split_name = 'train'"
    ranges_sql = f"SELECT feature_name, min_value, max_value {train_stats_sql}"
    assert_same_rows(
        store.read("scaling_ranges").toArrow(), run_sql(ranges_sql, awkward.folder)
    )
