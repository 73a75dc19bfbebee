"""Tests for negative sampling: row selection, sampling bias and reproducibility."""

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from nextread.operators.labels import collect_labeled_lists
from nextread.queries import features, sampling
from nextread.queries.shared_sql import CANDIDATES_CTE, HISTORY_CTE
from tests.support import assert_same_rows, run_sql

LABELED_CANDIDATES_SQL = f"""
WITH {HISTORY_CTE}, {CANDIDATES_CTE}
SELECT *, (click_article_id = target)::INT AS label
FROM candidates JOIN targets USING (user_id) LEFT JOIN rank_user_split USING (user_id)
"""


def create_identical_candidate_lists(spark, n_users, n_candidates):
    """Create the same candidate list for every user, with the positive at rank 3."""
    rank = col("recall_rank")
    users_df = spark.range(n_users).toDF("user_id")
    ranks = sequence(lit(0), lit(n_candidates - 1))
    return users_df.withColumn("recall_rank", explode(ranks)).withColumns(
        {
            "click_article_id": rank.cast("long"),
            "label": (rank == 3).cast("int"),
            "has_positive": lit(True),
        }
    )


def test_long_candidate_list_is_split_into_segments(spark):
    df = create_identical_candidate_lists(spark, 1, 5).withColumns(
        {"score": -col("recall_rank"), "split_name": lit("val")}
    )
    segments = (
        collect_labeled_lists(df, segment_candidates=2)
        .select("segment_no", "article_ids", "labels")
        .collect()
    )
    assert sorted(segments) == [(0, [0, 1], [0, 0]), (1, [2, 3], [0, 1]), (2, [4], [0])]


def assert_bucket_contents(actual, labeled_candidates, buckets):
    expected = {}
    for user, rows in labeled_candidates.groupby("user_id"):
        if rows.label.any():
            expected[user, "pos"] = set(rows[rows.label == 1].click_article_id), 1
            for name, min_rank, max_rank, quota in buckets:
                in_bucket = (rows.label == 0) & rows.recall_rank.between(
                    min_rank, max_rank or 10**9
                )
                if pool := set(rows[in_bucket].click_article_id):
                    expected[user, name] = pool, min(quota, len(pool))
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for row in actual:
        pool, sample_size = expected[row[:2]]
        assert (row.bucket_size, row.taken, len(row.article_ids)) == (
            len(pool),
            sample_size,
            sample_size,
        )
        assert row.article_ids == sorted(pool.intersection(row.article_ids))


def assert_user_and_article_sampling(candidates, negatives_per_sample):
    positives = candidates[candidates.label == 1]
    negatives = candidates[candidates.label == 0]
    assert (
        positives.is_kept.all() and not (positives.by_user | positives.by_article).any()
    )
    assert positives[["user_quota", "article_quota"]].isna().all(axis=None)
    assert (negatives.is_kept == (negatives.by_user | negatives.by_article)).all()
    for entity, key in (("user", "user_id"), ("article", "click_article_id")):
        for _, group in negatives.groupby(key):
            quota = min(max(len(group) // negatives_per_sample, 1), 5)
            assert set(group[f"{entity}_quota"]) == {quota}
            assert 1 <= group[f"by_{entity}"].sum() <= quota


def test_two_way_sampling_keeps_every_user_and_article(strained_spark, awkward_folder):
    candidates = sampling.sample_negatives_two_way(
        strained_spark, awkward_folder
    ).toArrow()
    columns = ["user_id", "click_article_id", "label"]
    assert_same_rows(
        candidates.select(columns),
        run_sql(LABELED_CANDIDATES_SQL, awkward_folder).select(columns),
    )
    assert_user_and_article_sampling(candidates.to_pandas(), 1000)
