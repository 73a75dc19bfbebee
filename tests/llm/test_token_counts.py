from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from nextread.llm import queries, texts, vocabularies
from nextread.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    count_tokens,
    compute_truncated_totals,
)
from nextread.llm.vocabularies import resolve_tokenizer_path, make_word_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    make_edge_case_documents,
)

LENGTHS = [0, 3, 3, 3, 10, 10, 50, 50, 51, 4000]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def tokenizer_path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def histogram(spark):
    return compute_length_histogram(
        spark.createDataFrame(pa.table({"n_tokens": LENGTHS}))
    )


def test_word_encoder_matches_reference_tokenizer(tokenizer_path):
    encode = make_word_encoder(Path(tokenizer_path).read_bytes())
    tokenizer = Tokenizer.from_file(tokenizer_path)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.text("aSst' \n\t.,1é\xa0́Σ") | st.text(), max_size=4))
    def assert_encodings_match(batch):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert encode(pa.array(batch, pa.string())).tolist() == expected

    assert_encodings_match()


def test_small_slices_and_full_cache_do_not_affect_encoding(monkeypatch, library_ids):
    monkeypatch.setattr(vocabularies, "_CACHE_BYTES", 200)
    monkeypatch.setattr(texts, "SLICE_BYTES", 40)
    encode = make_word_encoder(
        Path(resolve_tokenizer_path(queries.WORD_TOKENIZER)).read_bytes()
    )
    batch = pa.array(EDGE_CASE_TEXTS[1:])
    actual = [
        ids
        for batch_slice in texts.slices(batch)
        for ids in encode(batch[batch_slice]).tolist()
    ]
    assert actual == [library_ids(text) for text in EDGE_CASE_TEXTS[1:]]


def test_encoding_does_not_copy_or_reindex_word_cache(library_ids):
    words = ["".join(letters) for letters in product("abcdefghi", repeat=5)]
    encode = make_word_encoder(
        Path(resolve_tokenizer_path(queries.WORD_TOKENIZER)).read_bytes()
    )
    pool = pa.default_memory_pool()
    for start in range(0, len(words), 800):
        encode(pa.array([" ".join(words[start : start + 800])]))
    text = "iiiii unseen aaaab"
    bytes_before = pool.total_bytes_allocated()
    assert encode(pa.array([text])).tolist() == [library_ids(text)]
    assert pool.total_bytes_allocated() - bytes_before < 16 * len(words)


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: None,
        lambda tokenizer: tokenizer.add_tokens(["ing"]),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("ph", "f")
        ),
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFKD()),
        lambda tokenizer: setattr(tokenizer, "normalizer", None),
    ],
)
def test_word_normalization_matches_reference_tokenizer(change):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    change(tokenizer)
    latin_text = " ".join(
        [
            "Singing photos",
            *[f"{letter}a{letter}{letter}" for letter in map(chr, range(0x41, 0x250))],
        ]
    )
    for text in (latin_text, "photos Größe ÉTÉ"):
        actual = make_word_encoder(tokenizer.to_str().encode())(
            pa.array([text])
        ).tolist()
        assert actual == [tokenizer.encode(text, add_special_tokens=False).ids]


def test_rejects_tokenizer_without_word_splitting():
    tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    with pytest.raises(ValueError, match="independently"):
        make_word_encoder(tokenizer.to_str().encode())


def test_counts_tokens_in_edge_case_rows(spark, tokenizer_path):
    (df, rows), tokenizer = make_edge_case_documents(spark), Tokenizer.from_file(
        tokenizer_path
    )
    expected = [
        (doc_id, len(tokenizer.encode(text, add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert sorted_rows(count_tokens(df, tokenizer_path)) == sorted_rows(expected)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library_ids):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, cast(X'61FF62' AS string) AS text")
    assert count_tokens(
        malformed_df, resolve_tokenizer_path(queries.WORD_TOKENIZER)
    ).first()[1] == len(library_ids("a�b"))


def test_suffix_sums_match_known_values(histogram):
    assert sorted(map(tuple, histogram.drop("cumulative_share").collect())) == [
        (0, 1, 10, 4180, 0, 10, 4180),
        (3, 3, 9, 4180, 27, 10, 4180),
        (10, 2, 6, 4171, 69, 10, 4180),
        (50, 2, 4, 4151, 229, 10, 4180),
        (51, 1, 2, 4051, 231, 10, 4180),
        (4000, 1, 1, 4000, 4180, 10, 4180),
    ]


def test_truncated_totals_support_arbitrary_limits(histogram):
    limits = [0, 1, 3, 4, 49, 50, 2048, 4000, 10**6]
    expected = [
        (limit, sum(min(n, limit) for n in LENGTHS), sum(n > limit for n in LENGTHS))
        for limit in limits
    ]
    assert sorted_rows(compute_truncated_totals(histogram, limits)) == sorted_rows(
        expected
    )


def test_quantiles_are_exact_at_cdf_boundaries(histogram):
    expected = {
        0.0: 0,
        0.1: 0,
        0.11: 3,
        0.4: 3,
        0.5: 10,
        0.9: 51,
        0.999: 4000,
        1.0: 4000,
    }
    assert (
        dict(compute_length_quantiles(histogram, list(expected)).collect()) == expected
    )


def test_empty_corpus_has_empty_histogram(spark):
    histogram = compute_length_histogram(
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(queries.WORD_TOKENIZER)
        )
    )
    assert histogram.isEmpty() and compute_truncated_totals(histogram, [8]).isEmpty()


def test_sample_histogram_matches_brute_force(
    strained_spark, sample_folder, sample_documents, library_ids
):
    lengths = [len(library_ids(row["text"])) for row in sample_documents]
    rows = queries.token_length_histogram(strained_spark, sample_folder).collect()
    assert {row.n_tokens: row.n_documents for row in rows} == Counter(lengths)
    for row in rows:
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert row.cumulative_share == pytest.approx(
            sum(length <= row.n_tokens for length in lengths) / len(lengths)
        )
