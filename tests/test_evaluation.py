"""Tests for evaluation results that have no single-query SQL equivalent, and for input validation."""

from pathlib import Path

import numpy as np
import pytest

from nextread.operators.evaluation.ensembles import MODEL_WEIGHTS, blend_stacked
from nextread.operators.evaluation.metrics import compute_user_metrics


def test_ndcg_averages_discounts_across_tied_scores(spark):
    scores = [0.9, 0.9, 0.5, 0.1, 0.1, 0.1, 0.0]
    labels = [0, 1, 0, 0, 0, 1, 0]
    scored_df = spark.createDataFrame(
        [(1, article, *row) for article, row in enumerate(zip(scores, labels))],
        "user_id long, click_article_id long, pred_score double, label int",
    )
    discounts = 1 / np.log2(np.arange(2, 7))
    ndcg = (discounts[:2].mean() + discounts[3:].sum() / 3) / discounts[:2].sum()
    assert tuple(compute_user_metrics(scored_df, []).first()) == (
        1,
        7,
        2,
        2,
        1,
        0.5,
        pytest.approx(ndcg),
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_stacked_blend_converges_to_optimum(request, data):
    pairs = blend_stacked(request.getfixturevalue(data).scores).toPandas()
    inputs = np.column_stack([*[pairs[f"{model}_scaled"] for model in MODEL_WEIGHTS]])
    is_labeled = pairs.label.notna().to_numpy()
    residuals = (pairs.label - pairs.pred_score)[is_labeled]
    # At the optimum, the residuals sum to 0 and each weight is the dot product of its input with the residuals.
    assert residuals.sum() == pytest.approx(0, abs=1e-8)
    intercepts = np.log(pairs.pred_score / (1 - pairs.pred_score)) - inputs @ (
        residuals @ inputs[is_labeled]
    )
    assert np.ptp(intercepts) < 1e-8
