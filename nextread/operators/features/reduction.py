"""Reduce the dimensionality of content embeddings with truncated SVD and PCA.

Both are fitted from the vectors' second moments. Each task computes partial sums that Spark then aggregates, so
only one square matrix of size (dimensions + 1) is collected and decomposed, regardless of the number of articles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, zeroifnull

from nextread.columns import ARTICLE_COL, SPLIT_COL
from nextread.functions.matrices import to_list_array, normalize_rows
from nextread.operators.groups import Groups
from nextread.operators.joins import with_join_hint

SVD_COMPONENTS = 16
PCA_COMPONENTS = 64

# Unit vectors have a total variance of at most 1; anything below this tolerance is floating-point noise.
_VARIANCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Projection:
    """A fitted projection: orthonormal basis vectors, stored as columns, and their explained variance ratio."""

    center: np.ndarray
    directions: np.ndarray
    variance_share: float | None

    def apply(self, embeddings_df: DataFrame) -> DataFrame:
        """Replace `embedding` with `components`, the projection of the L2-normalized embedding."""
        center, directions = self.center, self.directions

        @arrow_udf("array<double>")
        def project(embeddings: pa.Array) -> pa.Array:
            return to_list_array((normalize_rows(embeddings) - center) @ directions)

        return embeddings_df.withColumn("components", project("embedding")).drop(
            "embedding"
        )


def fit_svd(embeddings_df: DataFrame, n_components: int = SVD_COMPONENTS) -> Projection:
    """Fit a truncated SVD on valid embeddings, L2-normalized but not centered."""
    count, mean, second_moments = _compute_moments(embeddings_df)
    if min(count, len(mean)) <= n_components:
        raise ValueError(
            f"SVD to {n_components} values needs more vectors and dimensions than {count} and {len(mean)}"
        )
    directions = _top_eigenvectors(second_moments, n_components)
    return Projection(
        np.zeros_like(mean),
        directions,
        _explained_variance_ratio(directions, mean, second_moments),
    )


def fit_pca(embeddings_df: DataFrame, n_components: int = PCA_COMPONENTS) -> Projection:
    """Fit PCA on valid embeddings after L2 normalization. Components beyond the data's rank are zero."""
    _, mean, second_moments = _compute_moments(embeddings_df)
    directions = _top_eigenvectors(second_moments - np.outer(mean, mean), n_components)
    return Projection(
        mean, directions, _explained_variance_ratio(directions, mean, second_moments)
    )


def _sum_outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum outer products within a partition. Prepending 1 to each vector also yields the vectors' count and sum."""
    total = 0
    for batch in batches:
        augmented = np.insert(normalize_rows(batch["embedding"]), 0, 1.0, axis=1)
        total = total + augmented.T @ augmented
    if np.ndim(total):
        yield pa.record_batch(
            {"place": np.arange(total.size), "product": total.ravel()}
        )


def _compute_moments(embeddings_df: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    partial_sums_df = embeddings_df.select("embedding").mapInArrow(
        _sum_outer_products, "place long, product double"
    )
    sums = (
        partial_sums_df.groupBy("place")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("place")
    )
    if not len(sums):
        return 0, np.zeros(0), np.zeros((0, 0))
    gram_matrix = sums["product"].to_numpy().reshape(int(np.sqrt(len(sums))), -1)
    count = gram_matrix[0, 0]
    return int(count), gram_matrix[0, 1:] / count, gram_matrix[1:, 1:] / count


def _top_eigenvectors(moments: np.ndarray, n_components: int) -> np.ndarray:
    """Return the leading eigenvectors, making each one's largest-magnitude entry positive for reproducibility."""
    eigenvalues, eigenvectors = np.linalg.eigh(moments)
    directions = np.zeros((len(moments), n_components))
    for index, vector in enumerate(
        eigenvectors.T[eigenvalues > _VARIANCE_TOLERANCE][::-1][:n_components]
    ):
        directions[:, index] = vector * np.sign(vector[np.abs(vector).argmax()])
    return directions


def _explained_variance_ratio(
    directions: np.ndarray, mean: np.ndarray, second_moments: np.ndarray
) -> float | None:
    covariance = second_moments - np.outer(mean, mean)
    total_variance = np.trace(covariance)
    return (
        min(
            float(np.trace(directions.T @ covariance @ directions) / total_variance),
            1.0,
        )
        if total_variance > _VARIANCE_TOLERANCE
        else None
    )


def compute_principal_components(
    embeddings_df: DataFrame, n_components: int = PCA_COMPONENTS
) -> DataFrame:
    """Return PCA `components` for stored or checkpointed valid embeddings, with a 1-based `article_index` in ID order."""
    projection = fit_pca(embeddings_df, n_components)
    ordered_articles = Groups.of(
        embeddings_df.select("article_id"), [], ["article_id"]
    ).over(projection.apply(embeddings_df))
    return ordered_articles.number("place").rows.select(
        "article_id",
        (col("place") + 1).alias("article_index"),
        "components",
        lit(projection.variance_share).cast("double").alias("variance_share"),
    )


def get_svd_columns(n_components: int = SVD_COMPONENTS) -> tuple[str, ...]:
    """Return the SVD feature column names."""
    return tuple(f"article_svd_{index}" for index in range(n_components))


def with_svd_features(
    features_df: DataFrame, components_df: DataFrame, n_components: int = SVD_COMPONENTS
) -> DataFrame:
    """Add each candidate's stored or checkpointed components as columns, zero-filled when `has_vector` is false."""
    lookup_df = with_join_hint(
        components_df.select(col("article_id").alias(ARTICLE_COL), "components"),
        n_components,
    )
    components = col("components")
    return features_df.join(lookup_df, ARTICLE_COL, "left").select(
        *features_df.columns,
        components.isNotNull().alias("has_vector"),
        *[
            zeroifnull(components[index]).alias(name)
            for index, name in enumerate(get_svd_columns(n_components))
        ],
    )


def missing_vector_report(features_df: DataFrame, projection: Projection) -> DataFrame:
    """Report the fraction of rows without a vector per split, and the projection's explained variance ratio."""
    return features_df.groupBy(SPLIT_COL).agg(
        F.count("*").alias("n_rows"),
        avg((~col("has_vector")).cast("double")).alias("missing_share"),
        lit(projection.variance_share).cast("double").alias("explained_variance"),
    )
