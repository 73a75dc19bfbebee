import struct
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextread.llm import queries, token_files
from nextread.llm.grammar import MAX_LENGTH, MIN_PAIR_FREQUENCY, Grammar
from nextread.llm.shard_format import Shard
from nextread.llm.token_files import TokenShardStore
from nextread.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import documents, make_edge_case_documents

PHRASES = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=6), st.integers(1, 12)
    )
)


@settings(max_examples=400, deadline=None, database=None)
@given(PHRASES, st.data())
def test_any_slice_of_serialized_grammar_decodes_to_original_ids(phrases, data):
    ids = [token_id for phrase, repeats in phrases for token_id in phrase * repeats]
    shard = Shard.from_bytes(Shard.of([(-5, np.array(ids, np.int64))]).to_bytes())
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    assert (
        shard.tokens(0, len(ids)).tolist() == ids
        and shard.tokens(start, stop).tolist() == ids[start:stop]
    )
    remaining_pairs = Counter(
        (a, b)
        for grammar in shard.grammars
        for a, b in pairwise(grammar.sequence)
        if a != b
    )
    assert max(remaining_pairs.values(), default=0) < MIN_PAIR_FREQUENCY


def test_more_frequent_overlapping_pair_is_replaced_first():
    grammar = Grammar.of(
        np.array([0, 1, 2, 3, 0, 1, 2, 4, 0, 1, 2, 5, 0, 1, 2, 6, 1, 2])
    )
    assert list(zip(grammar.left, grammar.right, grammar.rule_lengths)) == [
        (1, 2, 2),
        (0, 7, 3),
    ]
    assert grammar.sequence.tolist() == [8, 3, 8, 4, 8, 5, 8, 6, 7]


@pytest.mark.parametrize(
    "ids", [np.tile(np.arange(5000), 8), np.zeros(100_001, int)], ids=["passage", "run"]
)
def test_compresses_repeated_sequences(ids):
    grammar = Grammar.of(ids)
    assert len(grammar.sequence) < 40 and np.array_equal(
        grammar.expand(0, len(ids)), ids
    )


def test_long_document_spans_multiple_grammars():
    ids = np.random.default_rng(0).zipf(1.3, 2 * MAX_LENGTH + 5) % 2**18
    shard = Shard.from_bytes(Shard.of([(1, ids)]).to_bytes())
    assert len(shard.grammars) == 3 and np.array_equal(
        shard.documents(0)["ids"].values, ids
    )
    assert np.array_equal(
        shard.tokens(MAX_LENGTH - 9, MAX_LENGTH + 9),
        ids[MAX_LENGTH - 9 : MAX_LENGTH + 9],
    )


def test_rejects_corrupted_shard():
    serialized = Shard.of([(1, np.array([4, 5, 6]))]).to_bytes()
    for corrupted in (serialized[:-1], serialized[:-1] + b"\xff", b""):
        with pytest.raises(ValueError, match="damaged"):
            Shard.from_bytes(corrupted)


def test_reads_edge_case_rows_in_id_order_and_by_offset(
    spark, tmp_path, library_ids, monkeypatch
):
    (df, rows), shard_store = make_edge_case_documents(spark), TokenShardStore(
        spark, str(tmp_path / "token files")
    )
    manifest_df = shard_store.write(
        df, resolve_tokenizer_path(queries.WORD_TOKENIZER), end_id=1, shard_tokens=10
    )
    (tmp_path / "token files/shards/left-by-a-lost-executor.repair").write_bytes(
        b"unfinished"
    )
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    expected = [[*library_ids(text), 1] for _, text in rows]
    offsets = accumulate(map(len, expected), initial=0)
    assert manifest_df.count() > manifest_df.select("file").distinct().count() > 1
    assert [
        tuple(row) for row in shard_store.documents().orderBy("start").collect()
    ] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, offsets, expected)
    ]

    monkeypatch.setattr(token_files, "_STRETCH_TOKENS", 64)
    token_stream = sum(expected, [])
    spans = [
        (0, 1),
        (3, 200),
        (3, 200),
        (-4, 2),
        (9000, 9003),
        (len(token_stream) - 3, 10**15),
        (7, 7),
        (None, 4),
    ]
    actual = shard_store.spans(
        spark.createDataFrame(spans, "first long, stop long")
    ).collect()
    assert sorted(actual) == sorted(
        (start, stop, token_stream[max(start, 0) : stop])
        for start, stop in set(spans[:-2])
    )


def test_empty_corpus_produces_empty_token_stream(spark, tmp_path):
    shard_store = TokenShardStore(spark, str(tmp_path))
    assert shard_store.write(
        documents(spark, []), resolve_tokenizer_path(queries.WORD_TOKENIZER), end_id=1
    ).isEmpty()
    assert shard_store.documents().isEmpty()


def test_sample_round_trip_matches_reference_tokenizer(
    spark, sample_folder, sample_documents, library_ids
):
    encoded = [[*library_ids(row["text"]), 1] for row in sample_documents]
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for row, start, ids in zip(
            sample_documents, accumulate(map(len, encoded), initial=0), encoded
        )
    ]
    assert sorted(queries.token_shards(spark, sample_folder).collect()) == expected
