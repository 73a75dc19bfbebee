"""Tests for random user splits and batches: exact sizes, unbiased sampling and independence from row order."""

import pytest
from pyspark.sql.functions import array_repeat, col, explode, get, lit

from nextread.operators.features.batches import assign_user_batches
from nextread.queries import clicks, encoding
from nextread.queries.shared_sql import HISTORY_CTE
from tests.support import assert_same_rows, run_sql


def test_split_includes_only_users_with_a_target(spark, awkward_folder):
    split = clicks.split_users(spark, awkward_folder).toPandas()
    targets = run_sql(f"WITH {HISTORY_CTE} FROM targets", awkward_folder)
    assert sorted(split.user_id) == sorted(targets["user_id"].to_pylist())
    assert (
        set(split.val_users) == {(split.split_name == "val").sum()} == {len(split) // 5}
    )


def test_holdout_samples_one_fifth_of_all_users(spark, sample_folder):
    held_out = clicks.holdout_users(spark, sample_folder).toArrow()
    roles = held_out.to_pandas()
    assert (
        roles[roles.click_role != "train"].user_id.nunique()
        == roles.user_id.nunique() // 5
    )
    assert set(roles.click_role) == {"train", "dropped", "val_history", "val_target"}
    expected_sql = f"""
        WITH {HISTORY_CTE}
        SELECT user_id, click_article_id, click_timestamp, user_clicks::INT AS user_clicks,
            click_no = user_clicks - 1 AS is_last,
            CASE WHEN user_id IN (SELECT user_id FROM held_out WHERE click_role = 'train') THEN 'train'
                WHEN user_clicks = 1 THEN 'dropped' WHEN is_last THEN 'val_target' ELSE 'val_history' END AS click_role
        FROM clicks"""
    assert_same_rows(held_out, run_sql(expected_sql, sample_folder, held_out=held_out))


def assert_valid_batches(assignments):
    for _, batch in assignments.groupby("batch_id"):
        assert batch.split_name.nunique() == 1
        assert len(batch) == 1 or batch.n_rows.sum() <= 256
        batch_stats = batch[
            ["batch_rows", "batch_users", "min_user_rows", "max_user_rows"]
        ]
        assert (
            batch_stats
            == [batch.n_rows.sum(), len(batch), batch.n_rows.min(), batch.n_rows.max()]
        ).all(axis=None)
    for _, split in assignments.groupby("split_name"):
        assert split.batch_id.nunique() <= 1 + split.n_rows.sum() / 128


@pytest.mark.parametrize(
    "sizes", [[1], [13], [1, 127, 128], [1, 129], [2, 128, 129, 255, 256, 300]]
)
def test_batches_are_packed_efficiently_without_splitting_users(spark, sizes):
    rows_per_user = get(lit(sizes), (col("id") % len(sizes)).cast("int"))
    df = spark.range(600).select(
        col("id").alias("user_id"),
        lit("train").alias("split_name"),
        explode(array_repeat(lit(0), rows_per_user)).alias("label"),
    )
    assignments = assign_user_batches(df).toPandas()
    assert len(assignments) == 600
    assert_valid_batches(assignments)
    assert abs(assignments.user_id.corr(assignments.batch_id)) < 0.2


def test_batch_assignment_is_independent_of_user_slicing(
    spark, strained_spark, sample_folder
):
    assignments = encoding.pack_query_batches(spark, sample_folder).toArrow()
    assert_valid_batches(assignments.to_pandas())
    assert_same_rows(
        encoding.pack_query_batches(strained_spark, sample_folder).toArrow(),
        assignments,
    )
