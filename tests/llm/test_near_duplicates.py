import random

import numpy as np
import pytest

from nextread.llm import queries, queries_sql
from nextread.llm.components import connected_components
from nextread.llm.minhash import MinHash
from nextread.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    documents,
    sorted_rows,
    expected_near_duplicate_clusters,
    make_edge_case_documents,
    random_words,
    shingles,
    connected_component_labels,
)
from tests.support import assert_same_rows, run_sql


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_words(rng, 1)[0]
    return " ".join(words)


def collect_component_ids(df):
    return [row.component_id for row in sorted(df.collect())]


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("shift", [0, 50, 200, 400])
def test_corrected_estimates_are_unbiased(bits, shift):
    rng = random.Random(0)
    minhash = MinHash(bits=bits)
    estimates = []
    for _ in range(60):
        words = random_words(rng, 404 + shift)
        texts = [" ".join(part).encode() for part in (words[:404], words[shift:])]
        signatures = minhash.signatures(
            np.array([minhash.minima(minhash.shingle_hashes(text)) for text in texts])
        )
        bit_planes = minhash.planes(signatures)
        estimates.extend(minhash.estimates(bit_planes[:, :, 0], bit_planes[:, :, 1:]))
    assert len(signatures[0]) == 16 * bits
    assert np.mean(estimates) == pytest.approx((400 - shift) / (400 + shift), abs=0.04)


def test_candidate_verification_matches_pairwise_jaccard():
    rng = random.Random(3)
    base = random_words(rng, 100)
    variants = [apply_random_edits(rng, base, 2).split() for _ in range(40)]
    texts = [
        apply_random_edits(rng, rng.choice(variants), rng.randrange(3))
        for _ in range(150)
    ] + ["", ""]
    find_matches = MinHash().confirm([text.encode() for text in texts])
    shingle_sets = list(map(shingles, texts))
    for i, a in enumerate(shingle_sets):
        expected = [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and 100 * len(a & b) >= 75 * len(a | b)
        ]
        assert find_matches(i, np.delete(np.arange(len(texts)), i)).tolist() == expected


def test_connected_components_of_path_star_and_random_graphs(strained_spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 200))]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    components_df = connected_components(
        strained_spark.createDataFrame(edges * 2, "id long, label long")
    )
    expected = [
        (node, label)
        for node, label in enumerate(connected_component_labels(300, edges))
        if node != label
    ]
    assert sorted(components_df.collect()) == expected


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, chain = (
        random_words(rng, count) for count in (404, 404, 160)
    )
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:304],
            below_threshold,
            below_threshold[:303],
            chain[:104],
            chain[20:124],
            chain[10:114],
        )
    ]
    texts += ["Two WORDS", "two\twords\n", "two words more", "É x", "é x"]
    assert collect_component_ids(find_near_duplicates(documents(spark, texts))) == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        7,
        7,
        9,
        10,
        11,
    ]


def test_clusters_spanning_many_tiles_stay_connected(strained_spark):
    rng = random.Random(2)
    base, chain, shared_prefix = (random_words(rng, count) for count in (120, 400, 60))
    texts = [
        apply_random_edits(rng, base, rng.choice([0, 1, 1, 2, 3, 5]))
        for _ in range(150)
    ]
    outlier = apply_random_edits(rng, base, 5).split()
    texts += [apply_random_edits(rng, outlier, 1) for _ in range(10)] + [
        " ".join(base)
    ] * 150
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 290, 10)]
    texts += [" ".join(shared_prefix + random_words(rng, 15)) for _ in range(60)]
    rng.shuffle(texts)
    assert collect_component_ids(
        find_near_duplicates(documents(strained_spark, texts), tile_documents=16)
    ) == expected_near_duplicate_clusters(texts)


def test_retains_all_edge_case_rows(spark):
    df, rows = make_edge_case_documents(spark)
    expected = [(doc_id, len(shingles(text)), doc_id, True) for doc_id, text in rows]
    assert sorted_rows(find_near_duplicates(df)) == sorted_rows(expected)


def test_deduplication_leaves_retained_rows_unchanged(spark):
    df = documents(
        spark, ["a b", "A  b", "a b", "", "", "a b"], doc_id=[7, 3, 3, 8, 9, None]
    )
    assert sorted_rows(drop_near_duplicates(df)) == sorted_rows(
        df.where("doc_id IS DISTINCT FROM 7")
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_matches_reference_sql(spark, sample_folder):
    actual = queries.near_duplicate_classes(spark, sample_folder).toArrow()
    assert_same_rows(actual, run_sql(queries_sql.NEAR_DUPLICATE_CLASSES, sample_folder))
