"""Tests for table storage, raw file readers and click ingestion."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from nextread.columns import CLICK_KEYS, CONTEXT_COLS
from nextread.operators.catalog import pack_vectors, normalize_vectors
from nextread.sources import deliveries
from nextread.sources.feature_tables import read_features
from nextread.sources.narrowing import downcast_integers
from nextread.sources.raw import RawInputs


def ids(df):
    return sorted(row.id for row in df.collect())


def create_failing_df(spark):
    return spark.range(10).where(assert_true(col("id") < 5).isNull())


def test_failed_write_leaves_table_unchanged(spark, store):
    store.write("numbers", spark.range(2))
    for write_fn in (store.write, store.append):
        with pytest.raises(PySparkException):
            write_fn("numbers", create_failing_df(spark))
    assert ids(store.read("numbers")) == [0, 1]


def test_append_adds_rows_and_write_overwrites_without_deleting_files(spark, store):
    store.append("numbers", spark.range(1))
    store.append("numbers", spark.range(1, 3))
    assert ids(store.read("numbers")) == [0, 1, 2]
    existing_files = set(Path(store.folder).rglob("*"))
    store.write("numbers", spark.range(7, 8))
    assert ids(store.read("numbers")) == [7]
    assert existing_files <= set(Path(store.folder).rglob("*"))


def test_build_reuses_only_committed_tables(spark, store):
    with pytest.raises(PySparkException):
        store.build("numbers", lambda: create_failing_df(spark))
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    assert ids(store.build("numbers", lambda: spark.range(2))) == [0, 1]
    assert ids(store.build("numbers", pytest.fail)) == [0, 1]


def test_read_features_rejects_unknown_or_missing_variants(store):
    with pytest.raises(ValueError, match="Unknown variant"):
        read_features(store, "top1000")
    with pytest.raises(FileNotFoundError):
        read_features(store, "hard_negatives")


def test_only_features_common_to_all_splits_are_read(spark, store):
    store.under("rank_features").write_all(
        {
            "train": spark.sql("SELECT 1 AS user_id, 0.5d AS score, 0.5d AS sim0"),
            "val": spark.sql("SELECT 2 AS user_id, 0.5d AS score"),
        }
    )
    assert read_features(store).columns == ["user_id", "score"]


def test_embedding_columns_are_selected_by_name_in_numeric_order(spark, tmp_path):
    (tmp_path / "articles_emb.csv").write_text(
        "emb_10,title,article_id,emb_2\n4,some text,7,3\n"
    )
    packed_df = pack_vectors(RawInputs(spark, str(tmp_path)).wide_vectors)
    assert normalize_vectors(packed_df).collect() == [(7, True, 5.0, [0.6, 0.8])]


@pytest.mark.parametrize("header", ["id,emb_0", "article_id,title"])
def test_embedding_file_requires_id_and_embedding_columns(spark, tmp_path, header):
    (tmp_path / "articles_emb.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match="vector table"):
        pack_vectors(RawInputs(spark, str(tmp_path)).wide_vectors)


@pytest.mark.parametrize(
    "text",
    [
        "article_id,category_id,created_at_ts,words_count\n1,2,yesterday,4\n",
        "category_id,article_id,created_at_ts,words_count\n1,2,3,4\n",
    ],
)
def test_raw_file_read_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "articles.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        RawInputs(spark, str(tmp_path)).articles.collect()


def test_reads_test_log_with_custom_name_and_case_insensitive_header(spark, tmp_path):
    (tmp_path / "week_2.csv").write_text(
        ",".join([*CLICK_KEYS, *CONTEXT_COLS]).title() + "\n1,2,3,4,5,6,7,8,\n"
    )
    assert RawInputs(spark, str(tmp_path), "week_2").test_log.collect() == [
        (1, 2, 3, 4, 5, 6, 7, 8, None)
    ]


def test_ingestion_numbers_lines_in_order_and_quarantines_malformed_lines(
    spark, store, tmp_path
):
    # The malformed line in the second file is synthetic.
    (tmp_path / "a.csv").write_bytes(b"user_id,click_article_id\r\n1,2,3,,,,,,\r\n")
    (tmp_path / "b.csv").write_text(
        "one,two\n" + "".join(f"{user},2,3,1,1,1,1,1,1\n" for user in range(100))
    )
    deliveries.ingest_lines(deliveries.read_lines(spark, f"{tmp_path}/*.csv"), store)
    assert store.read("quarantine").collect() == [
        (2, "b.csv", "one,two", "bad_field_count")
    ]
    assert [
        row.user_id
        for row in store.read("delivered_clicks").orderBy("line_id").collect()
    ] == [1, *range(100)]


def test_quarantine_accumulates_malformed_lines_without_duplicates(spark, store):
    # Both malformed lines are synthetic.
    for name in ("monday.csv", "tuesday.csv", "monday.csv"):
        lines = [
            (0, name, "cut,short"),
            (1, name, "cut,short"),
            (2, name, "1,2,3,,,,,,"),
        ]
        deliveries.ingest_lines(
            spark.createDataFrame(
                lines, "line_id long, file_name string, line_text string"
            ),
            store,
        )
    quarantined = sorted(
        store.read("quarantine").select("file_name", "line_id").collect()
    )
    assert quarantined == [
        ("monday.csv", 0),
        ("monday.csv", 1),
        ("tuesday.csv", 0),
        ("tuesday.csv", 1),
    ]


def test_merge_delivery_is_idempotent(awkward, store):
    parsed_df = deliveries.parse_lines(awkward.tables.read("click_csv_lines"))
    results = []
    for _ in range(2):
        deliveries.init_click_table(awkward.train_log, store)
        results.append(
            deliveries.merge_delivery(parsed_df, store).orderBy(*CLICK_KEYS).collect()
        )
    assert results[0] == results[1]


def test_downcast_integers_preserves_values(awkward):
    downcast_df, _ = downcast_integers(awkward.train_log)
    boundary_dtypes = {
        "click_os": "bigint",
        "click_country": "smallint",
        "click_region": "smallint",
    }
    assert (
        dict(downcast_df.select(*CONTEXT_COLS).dtypes)
        == dict.fromkeys(CONTEXT_COLS, "tinyint") | boundary_dtypes
    )
    assert downcast_df.collect() == awkward.train_log.collect()
