"""Tests for dimensionality reduction, approximate quartiles and lightweight model inputs."""

import math

import numpy as np
import pytest
from nextread.operators.features.reduction import fit_svd, compute_principal_components
from nextread.plans.model_input import run_model_input
from nextread.queries import encoding
from nextread.queries.features_sql import device_modes
from nextread.queries.sampling_sql import LABELED_CANDIDATES
from nextread.queries.shared_sql import VECTORS_CTE
from tests.support import run_sql


def load_normalized_embeddings(folder):
    vectors = run_sql(
        f"WITH {VECTORS_CTE} FROM vectors ORDER BY article_id", folder
    ).to_pandas()
    return vectors.article_id.tolist(), np.stack(vectors.embedding)


def assert_same_up_to_signs(components, matrix):
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    expected = np.zeros_like(components)
    expected[:, : len(singular_values)] = (left_vectors * singular_values)[
        :, : components.shape[1]
    ]
    np.testing.assert_allclose(
        components, expected * np.sign((components * expected).sum(axis=0)), atol=1e-8
    )
    return singular_values**2


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_svd_matches_numpy(request, spark, tables):
    folder = request.getfixturevalue(tables)
    ids, matrix = load_normalized_embeddings(folder)
    actual = (
        encoding.article_svd(spark, folder)
        .toPandas()
        .set_index("article_id")
        .sort_index()
    )
    assert actual[actual.has_vector].index.tolist() == ids
    assert_same_up_to_signs(np.stack(actual[actual.has_vector].components), matrix)
    assert not np.stack(actual[~actual.has_vector].components).any()
    row_counts = (
        run_sql("FROM rank_features", folder)
        .to_pandas()
        .click_article_id.value_counts()
    )
    assert (
        actual.feature_rows[actual.feature_rows > 0].to_dict() == row_counts.to_dict()
    )


def test_svd_requires_more_vectors_than_components(awkward):
    with pytest.raises(ValueError, match="SVD to 16 values"):
        fit_svd(awkward.vectors().limit(16))


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_pca_matches_numpy(request, spark, tables):
    folder = request.getfixturevalue(tables)
    ids, matrix = load_normalized_embeddings(folder)
    actual = encoding.article_pca(spark, folder).toPandas().sort_values("article_index")
    assert list(zip(actual.article_index, actual.article_id)) == list(enumerate(ids, 1))
    variances = assert_same_up_to_signs(
        np.stack(actual.components), matrix - matrix.mean(axis=0)
    )
    np.testing.assert_allclose(
        actual.variance_share, variances[:64].sum() / variances.sum()
    )


def test_pca_of_identical_vectors_is_zero(spark):
    vectors_df = spark.range(7).selectExpr(
        "id AS article_id", "array(0.6d, 0.8d) AS embedding"
    )
    reduced = compute_principal_components(vectors_df, 3).collect()
    assert {(*row.components, row.variance_share) for row in reduced} == {
        (0, 0, 0, None)
    }


def test_approximate_quartiles_are_within_rank_error_tolerance(spark, sample_folder):
    features = run_sql("FROM rank_features", sample_folder).to_pandas()
    for row in encoding.feature_quartiles_approx(spark, sample_folder).collect():
        values = features[features.split_name == row.split_name][
            row.feature_name
        ].astype(float)
        values = np.sort(values[np.isfinite(values)])
        assert row.finite_count == len(values)
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            low = math.floor((quantile - 0.001) * len(values)) - 1
            high = math.ceil((quantile + 0.001) * len(values))
            assert values[low] <= estimate <= values[high]


def test_model_input_error_lists_missing_columns(awkward, store):
    store.write("rank_features", awkward.features.drop("sim0", "click_os"))
    with pytest.raises(ValueError, match="click_os, sim0"):
        run_model_input(awkward, store, store)
