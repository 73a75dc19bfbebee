"""Tests that sliced groups match standard window functions while distributing skewed groups across tasks."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from nextread.operators.groups import Groups, top_n_per_group
from nextread.operators.joins import BROADCAST_BYTES_SETTING, with_join_hint
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = (
        ["hot"] * 400
        + ["hot too"] * 150
        + [None] * 120
        + [f"cold {n % 40}" for n in range(100)]
        + ["last"]
    )
    return [
        (key, rng.choice([0.0, 1.5, -math.inf]), serial, rng.randrange(9))
        for serial, key in enumerate(keys)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_group_operations_match_python_reference(request, session, keys, rows):
    df = request.getfixturevalue(session).createDataFrame(
        rows, "key string, score double, serial long, value long"
    )
    result_df = (
        Groups.of(df, keys, [-col("score"), "serial"])
        .number("position", size="size")
        .sum_before("before", col("value"), total="total")
        .previous("previous", col("value"))
        .totals(highest=F.max("serial"))
        .rows.select(
            "serial", "position", "size", "before", "total", "previous", "highest"
        )
    )

    def get_group_key(row):
        return str(row[0]) if keys else ""

    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (get_group_key(row), -row[1], row[2])),
        get_group_key,
    ):
        _, _, serials, values = zip(*group_rows)
        expected += [
            (
                serial,
                n,
                len(values),
                sum(values[:n]),
                sum(values),
                values[n - 1] if n else None,
                max(serials),
            )
            for n, serial in enumerate(serials)
        ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_group_join_matches_dataframe_join(strained_spark, rows):
    df = strained_spark.createDataFrame(
        rows, "key string, score double, serial long, value long"
    )
    tags = [("hot", 1), ("hot", 2), ("cold 3", 3), ("absent", 4)]
    tags_df = strained_spark.createDataFrame(tags, "key string, tag int")
    for how in ("inner", "left"):
        joined_df = (
            Groups.of(df, ["key"], ["serial"])
            .join(tags_df, how)
            .rows.select("serial", "tag")
        )
        assert sorted(joined_df.collect()) == sorted(
            df.join(tags_df, "key", how).select("serial", "tag").collect()
        )


def test_skewed_group_is_distributed_across_partitions(spark):
    df = spark.range(1_200_000).withColumn(
        "key", when(col("id") % 10 > 0, -1).otherwise(col("id"))
    )
    numbered_df = Groups.of(df, ["key"], ["id"]).number("position").rows
    partition_stats = (
        numbered_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("position"))
        .collect()
    )
    assert max(max_position for _, _, max_position in partition_stats) == 1_080_000 - 1
    assert max(count for _, count, _ in partition_stats) < 1_080_000 / 2


def test_only_oversized_groups_are_processed_separately(strained_spark, rows):
    df = strained_spark.createDataFrame(
        rows, "key string, score double, serial long, value long"
    )
    key_sets = []

    def record_keys(groups, subset_df):
        key_sets.append({row.key for row in subset_df.collect()})
        return groups.rows

    assert (
        Groups.of(df, ["key"], ["serial"])
        .by_size(df, record_keys)
        .orderBy("serial")
        .collect()
        == rows
    )
    regular_keys, oversized_keys = key_sets
    assert (
        oversized_keys == {"hot", "hot too", None} and not regular_keys & oversized_keys
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("key", col("id") % 2),
        ["key"],
        ["id"],
        2,
        "position",
    )
    assert sorted(map(tuple, top_df.collect())) == [
        (0, 0, 0),
        (1, 1, 0),
        (2, 0, 1),
        (3, 1, 1),
    ]
    assert "Partial" in get_executed_plan(top_df).split("Exchange")[1]


def test_join_hint_broadcasts_only_tables_within_size_threshold(spark):
    facts_df = spark.range(10**9)
    lookup_df = spark.range(1000)
    assert "BroadcastHashJoin" in get_executed_plan(
        facts_df.join(with_join_hint(lookup_df), "id")
    )
    assert "SortMergeJoin" in get_executed_plan(
        facts_df.join(with_join_hint(lookup_df, array_values=10**5), "id")
    )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    facts_df = session.range(400_000, numPartitions=8).withColumn(
        "key", greatest(col("id") % 10_000, lit(9_000))
    )
    joined_df = (
        facts_df.join(with_join_hint(session.range(10_000).toDF("key")), "key")
        .groupBy("key")
        .sum("id")
    )
    assert len(joined_df.collect()) == 1_000
    assert "skew=true" in get_executed_plan(joined_df)
