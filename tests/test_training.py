"""Tests for the additive rankers' training objectives and Newton steps."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from nextread.functions.numeric import sigmoid
from nextread.models.training import TrainingSettings, fit

pytestmark = pytest.mark.slow

LISTWISE_RECIPE = TrainingSettings("query_softmax", epochs=2)

# Label lists with many positives, one positive, no positives and only positives.
LABELS = {1: [1, 0, 0] * 30, 2: [0, 0, 1, 0], 3: [0, 0], 4: [1]}


def collect_article_weights(ranker):
    return dict(
        ranker.id_weights.table.where("id.column = 0")
        .select("id.value", "weights.z1")
        .collect()
    )


def lists(spark, n_rows, user_expr, article_expr, label_expr):
    columns = (
        f"{user_expr} AS user_id",
        f"{article_expr} AS click_article_id",
        f"int({label_expr}) AS label",
    )
    return spark.range(n_rows).selectExpr(
        *columns, "'train' AS split_name", "1d AS score"
    )


def test_id_weights_do_not_collide(spark):
    weights = collect_article_weights(
        fit(
            lists(spark, 200, "id div 2", "if(id % 2 = 0, 5, 131076)", "id % 2 = 0"),
            LISTWISE_RECIPE,
        )
    )
    assert weights[5] > 0.5 and weights[131_076] < -0.5


def test_fit_uses_every_row_of_long_candidate_list(strained_spark):
    weights = collect_article_weights(
        fit(lists(strained_spark, 5000, "1L", "id", "id = 77"), LISTWISE_RECIPE)
    )
    assert len(weights) == 5000 and weights.pop(77) > 0 and max(weights.values()) < 0


def test_model_is_independent_of_partitioning_slicing_and_broadcasting(
    spark, strained_spark, awkward_folder
):
    def fit_and_score(session, n_partitions):
        features_df = session.read.parquet(
            f"{awkward_folder}/rank_features.parquet"
        ).repartition(n_partitions)
        scored_df = (
            fit(features_df, LISTWISE_RECIPE)
            .logits(features_df)
            .orderBy("user_id", "click_article_id")
        )
        return scored_df.toArrow()["z1"].to_numpy()

    np.testing.assert_allclose(
        fit_and_score(spark, 2), fit_and_score(strained_spark, 64), atol=1e-4
    )


def test_ridge_regularization_shrinks_weights(awkward):
    baseline, regularized = (
        fit(
            awkward.features,
            replace(LISTWISE_RECIPE, epochs=1, term_ridge=r, id_ridge=r),
        )
        for r in (1.0, 1e4)
    )
    assert (
        np.linalg.norm(regularized.term_weights["z1"])
        < np.linalg.norm(baseline.term_weights["z1"]) / 50
    )
    assert (
        max(collect_article_weights(regularized).values())
        < max(collect_article_weights(baseline).values()) / 50
    )


def test_rejects_empty_training_set_and_unknown_objective(awkward):
    with pytest.raises(ValueError, match="no training rows"):
        fit(awkward.features.where("split_name = 'val'"), LISTWISE_RECIPE)
    with pytest.raises(ValueError, match="Unknown objective"):
        TrainingSettings("hinge", epochs=1)
