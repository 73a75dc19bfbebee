import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, count, when

from nextread.llm import queries, queries_sql
from nextread.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from nextread.llm.skew import SALT_COL, salted_join
from tests.llm.corpus import documents, sorted_rows, make_edge_case_documents
from tests.support import assert_same_rows, get_executed_plan, run_sql

ENTRY_SCHEMA = "print struct<digest: binary, witness: long>, rank long"


def expected_groups(rows, select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text].append(doc_id)
    for doc_id, text in rows:
        keep_id = select_id(
            (other_id for other_id in ids_by_text[text] if other_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(ids_by_text[text]), doc_id == keep_id, sha256(
            text.encode()
        ).hexdigest()


@pytest.mark.parametrize("run_length", [4, 40, 5000])
def test_merged_runs_are_sorted_and_bounded_at_any_tree_depth(spark, run_length):
    rng = random.Random(0)
    values = [0 if rank % 3 == 0 else rng.randrange(900) for rank in range(2000)]
    entries = [
        ((sha256(str(value).encode()).digest(), 0), rank)
        for rank, value in enumerate(values)
    ]
    runs = [
        row.run
        for row in sorted(
            merge_runs(
                spark.createDataFrame(entries, ENTRY_SCHEMA), 2000, run_length
            ).collect()
        )
    ]
    expected = sorted(
        (*entries[values.index(value)], values.count(value)) for value in set(values)
    )
    assert [entry[1:] for run in runs for entry in run] == expected
    assert max(map(len, runs)) <= 2 * run_length


def test_digest_collisions_are_not_merged(spark):
    entries = [((b"one digest for all", rank % 2), rank) for rank in range(100)]
    [(_, run)] = merge_runs(
        spark.createDataFrame(entries, ENTRY_SCHEMA), 100, run_length=3
    ).collect()
    assert [entry[2:] for entry in run] == [(0, 50), (1, 50)]


@pytest.mark.parametrize(
    "session, keep, choose",
    [("spark", "largest", max), ("strained_spark", "smallest", min)],
)
def test_deduplicates_edge_cases_and_skewed_group(request, session, keep, choose):
    spark = request.getfixturevalue(session)
    df, rows = make_edge_case_documents(spark)
    extra_rows = [
        (None, "a"),
        (50, "A"),
        (51, "a "),
        (52, "lowest id"),
        (53, "highest id"),
    ]
    extra_rows += [
        (1000 + n, "hot" if n % 2 else f"text {n % 4000}") for n in range(9000)
    ]
    df = df.union(
        documents(
            spark,
            [text for _, text in extra_rows],
            doc_id=[doc_id for doc_id, _ in extra_rows],
        )
    )
    expected = list(expected_groups(rows + extra_rows, choose))
    assert sorted_rows(find_exact_duplicates(df, keep)) == sorted_rows(expected)
    deduped_df = drop_exact_duplicates(df, keep)
    assert sorted_rows(deduped_df.select("doc_id")) == sorted_rows(
        {(row[0],) for row in expected if row[3]}
    )
    assert deduped_df.columns == df.columns and deduped_df.subtract(df).isEmpty()


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduped_df = drop_exact_duplicates(
        documents(spark, ["a", "b", "a", "c", "b"], doc_id=[1, 1, 2, 3, 0])
    )
    assert sorted_rows(deduped_df.select("doc_id", "text")) == [
        (1, "b"),
        (2, "a"),
        (3, "c"),
    ]
    assert "Exchange hashpartitioning" not in get_executed_plan(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_salted_join_splits_hot_key(request, session):
    spark = request.getfixturevalue(session)
    df = spark.range(9000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    )
    joined_df = salted_join(
        df, df.groupBy("key").agg(count("*").alias("group_size")), "key", 9000, "id"
    )
    bucket_sizes = [
        row["count"] for row in joined_df.groupBy("key", SALT_COL).count().collect()
    ]
    assert sum(bucket_sizes) == 9000 and max(bucket_sizes) < 200


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_folder):
    result_df = queries.exact_duplicate_groups(spark, sample_folder)
    assert_same_rows(
        result_df.toArrow(), run_sql(queries_sql.EXACT_DUPLICATE_GROUPS, sample_folder)
    )
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)
