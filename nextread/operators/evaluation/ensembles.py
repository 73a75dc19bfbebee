"""Blend scores from multiple models using fixed weights or stacking."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, when

from nextread.columns import USER_ARTICLE_KEYS
from nextread.functions.numeric import is_finite, min_max_scale, sigmoid, softplus
from nextread.operators.evaluation.metrics import SCORE_COL
from nextread.operators.scaling import compute_column_ranges
from nextread.session import checkpoint

MODEL_WEIGHTS = {"ranker": 0.3, "classifier": 0.4, "attention": 0.3}

_MAX_NEWTON_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-7


def join_model_scores(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the user-article pairs that have a finite score from every model, with the first model's label.

    `<model>_score` is the raw score and `<model>_scaled` is min-max scaled over these pairs, or 1 if constant.
    """
    model_name = col("model_name")
    score_cols = [f"{name}_score" for name in models]
    pairs_df = checkpoint(
        scores.where(model_name.isin(*models) & is_finite(SCORE_COL))
        .groupBy(*USER_ARTICLE_KEYS)
        .agg(
            F.max(when(model_name == models[0], col("label"))).alias("label"),
            *[
                F.max(when(model_name == name, col(SCORE_COL))).alias(f"{name}_score")
                for name in models
            ],
        )
        .dropna(subset=score_cols)
    )
    ranges = compute_column_ranges(pairs_df, score_cols)
    return pairs_df.withColumns(
        {
            f"{model}_scaled": min_max_scale(name, *ranges[name], if_constant=1.0)
            for model, name in zip(models, score_cols)
        }
    )


def blend_weighted(
    scores: DataFrame, weights: Mapping[str, float] = MODEL_WEIGHTS
) -> DataFrame:
    """Add the weighted sum of the scaled scores as `pred_score`; raise if no pair is scored by every model."""
    pairs_df = join_model_scores(scores, list(weights))
    if pairs_df.isEmpty():
        raise ValueError(f"The models {', '.join(weights)} share no scored pair")
    return pairs_df.withColumn(
        SCORE_COL,
        sum(weight * col(f"{model}_scaled") for model, weight in weights.items()),
    )


def blend_stacked(
    scores: DataFrame,
    models: Sequence[str] = tuple(MODEL_WEIGHTS),
    penalty: float = 1.0,
) -> DataFrame:
    """Add `pred_score`, the click probability from an L2-regularized logistic regression on the scaled scores.

    The model is fitted on labeled pairs and applied to all pairs. The score is null unless both classes are present.
    """
    pairs_df = join_model_scores(scores, models)
    features = [*[col(f"{model}_scaled") for model in models], lit(1.0)]
    train_df = pairs_df.dropna(subset="label")
    click_rate = train_df.agg(avg("label")).first()[0]
    if click_rate in (None, 0, 1):
        return pairs_df.withColumn(SCORE_COL, lit(None).cast("double"))
    initial_weights = np.append(
        np.zeros(len(models)), np.log(click_rate / (1 - click_rate))
    )
    penalties = np.append(np.full(len(models), penalty), 0.0)
    return pairs_df.withColumn(
        SCORE_COL,
        sigmoid(
            _linear_combination(
                features, _newton_fit(train_df, features, initial_weights, penalties)
            )
        ),
    )


def _linear_combination(features: Sequence[Column], weights: np.ndarray) -> Column:
    return sum(weight * feature for weight, feature in zip(weights.tolist(), features))


def _newton_fit(
    train_df: DataFrame,
    features: Sequence[Column],
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit the weights with damped Newton steps. Each computes the loss, gradient and Hessian in one aggregation."""
    feature_names = [f"x{index}" for index in range(len(features))]
    features_df = train_df.select(
        "label",
        *[feature.alias(name) for feature, name in zip(features, feature_names)],
    )
    columns = [col(name) for name in feature_names]
    logit = col("logit")
    probability = col("chance")
    label = col("label")
    agg_exprs = [
        F.sum(softplus(logit) - label * logit),
        array(*[F.sum((probability - label) * x) for x in columns]),
        array(
            *[
                array(
                    *[F.sum(probability * (1 - probability) * x * y) for y in columns]
                )
                for x in columns
            ]
        ),
    ]
    step, best_loss = np.zeros_like(weights), np.inf
    for _ in range(_MAX_NEWTON_STEPS):
        trial_weights = weights + step
        scored_df = features_df.withColumn(
            "logit", _linear_combination(columns, trial_weights)
        ).withColumn("chance", sigmoid(logit))
        loss, gradient, hessian = scored_df.agg(*agg_exprs).first()
        loss += penalties @ trial_weights**2 / 2
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        step = -np.linalg.solve(
            hessian + np.diag(penalties), gradient + penalties * weights
        )
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return weights + step
    raise RuntimeError(
        f"The second-level model did not converge in {_MAX_NEWTON_STEPS} steps"
    )
