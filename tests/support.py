"""Test helpers for creating a Spark session, writing tables, running reference SQL and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from nextread.session import build_session


def create_local_session() -> SparkSession:
    """Create a local session tuned for many small jobs, where compilation would cost more than execution."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def write_tables(folder: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to `<name>.parquet` and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(sql: str, folder: str | Path, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the folder's Parquet tables and any extra Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and comparing floats to a relative tolerance of 1e-9."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    sort_cols = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    if sort_cols:
        actual, expected = (
            table.sort_by([(name, "ascending") for name in sort_cols])
            for table in (actual, expected)
        )
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        _assert_same_values(
            f"length of {name}",
            pc.list_value_length(actual),
            pc.list_value_length(expected),
        )
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"{name}: {actual.type} != {expected.type}"
    actual_values, expected_values = (
        column.drop_null().to_numpy(zero_copy_only=False)
        for column in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-12, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)


def auc(df: pd.DataFrame, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of correctly ordered (positive, negative) pairs, counting ties as half."""
    score_diffs = np.subtract.outer(
        scores[df.label == 1].to_numpy(), scores[df.label == 0].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def rank_within_user(df: pd.DataFrame, scores: pd.Series) -> pd.Series:
    """Return each row's 1-based rank per user by descending score, breaking ties by article ID."""
    sorted_df = df.assign(order=-scores).sort_values(["order", "click_article_id"])
    return (sorted_df.groupby("user_id").cumcount() + 1)[df.index]


def mrr_at_5(df: pd.DataFrame, scores: pd.Series) -> float:
    """Compute MRR@5 over users with at least one positive label."""
    first_positive_rank = (
        rank_within_user(df, scores)[df.label == 1].groupby(df.user_id).min()
    )
    return ((first_positive_rank <= 5) / first_positive_rank).mean()
