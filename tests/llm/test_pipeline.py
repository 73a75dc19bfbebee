import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    expected_near_duplicate_clusters,
    make_edge_case_documents,
    split_words,
)
from tests.support import write_tables

pytestmark = pytest.mark.slow


def test_each_stage_transforms_previous_stage_output(
    spark, store, sample_documents, piece_model
):
    rng = random.Random(0)
    rows = [row for row in sample_documents if len(split_words(row["text"])) > 100][
        :120
    ]
    duplicates = [row["text"] for row in rows[:10]] + [
        row["text"] + " and the end" for row in rows[5:20]
    ]
    texts = [row["text"] for row in rows] + duplicates + [None, "", "12 345 ..."]
    languages = [row["lang"] for row in rows] + [None] * (len(texts) - len(rows))
    df = documents(
        spark,
        texts,
        lang=languages,
        source=[rng.choice(["a", "b", "c", None]) for _ in texts],
    )
    columns, ids_by_stage = df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = store.write(name, stage(spark, df, "unused"))
        ids_by_stage[name] = sorted(row.doc_id for row in df.select("doc_id").collect())

    assert ids_by_stage["language_id"] == list(range(len(texts) - 3))
    assert ids_by_stage["exact_dedup"] == sorted(
        {texts[doc_id]: doc_id for doc_id in ids_by_stage["language_id"]}.values()
    )
    representatives = sorted(
        set(
            expected_near_duplicate_clusters(
                [texts[doc_id] for doc_id in ids_by_stage["exact_dedup"]]
            )
        )
    )
    assert (
        ids_by_stage["near_dedup"]
        == [ids_by_stage["exact_dedup"][index] for index in representatives]
        != ids_by_stage["exact_dedup"]
    )
    words_before, words_after = (
        sum(len(split_words(texts[doc_id])) for doc_id in ids_by_stage[name])
        for name in ("near_dedup", "mix")
    )
    assert (
        set(ids_by_stage["mix"]) <= set(ids_by_stage["near_dedup"])
        and max(Counter(ids_by_stage["mix"]).values()) == 2
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.01)
        and ids_by_stage["encode"] == ids_by_stage["mix"]
    )
    assert all(row.ids == piece_model.encode(texts[row.doc_id]) for row in df.collect())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_does_not_modify_edge_case_rows_or_conflicting_columns(
    spark, name, stage
):
    df = make_edge_case_documents(spark)[0].fillna("en", "lang")
    output_rows = stage(spark, df, "unused").collect()
    assert (
        output_rows
        and set(output_rows) <= set(df.collect())
        and output_rows[0][4:] == CONFLICTING_COLUMN_NAMES
    )


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    encoded_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, {"documents": schema.empty_table()})
    )
    assert encoded_df.isEmpty() and encoded_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
