"""K-fold cross-validation grouped by user: out-of-fold scores for train, and fold-averaged scores for val and test."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from nextread.columns import USER_ARTICLE_KEYS, SPLIT_COL, SPLITS, USER_COL
from nextread.functions.numeric import sigmoid
from nextread.models.training import TrainingSettings, fit
from nextread.operators.evaluation.logits import margin
from nextread.operators.evaluation.metrics import SCORE_COL, evaluate, with_pred_rank
from nextread.operators.joins import with_join_hint, union_tables, union_named_tables
from nextread.operators.scaling import scale_within_groups
from nextread.operators.splits import assign_folds
from nextread.plans.submission import export_submission, list_rejected_users
from nextread.session import checkpoint, run_concurrently, stored
from nextread.sources.store import TableStore

FOLD_TRAINING_CONFIG = TrainingSettings("binary", epochs=4)

_SCORE_TABLES = dict(zip(SPLITS, ("out_of_fold_scores", "val_scores", "test_scores")))


def run_cross_validation(
    features: DataFrame,
    store: TableStore,
    n_folds: int = 5,
    settings: TrainingSettings = FOLD_TRAINING_CONFIG,
) -> DataFrame:
    """Score each train row with the model that held out its user, and other rows with the mean of all fold models.

    Scores are min-max scaled within each fold, and within val and test. Also writes the val metrics and a
    submission from the test scores.
    """
    fold_no = col("fold_no")
    user_folds = checkpoint(
        assign_folds(features.where(col(SPLIT_COL) == "train"), n_folds)
    )
    features_with_folds = stored(
        features.join(with_join_hint(user_folds), USER_COL, "left")
    )

    def fit_and_score_fold(fold: int) -> DataFrame:
        ranker = fit(features_with_folds.where(fold_no != fold), settings)
        return checkpoint(
            ranker.logits(
                features_with_folds.where(fold_no.isNull() | (fold_no == fold))
            )
        )

    logits = run_concurrently(
        store.spark, [partial(fit_and_score_fold, fold) for fold in range(n_folds)]
    )
    mean_scores = checkpoint(
        union_named_tables(dict(enumerate(logits)), "model_no")
        .groupBy(
            *USER_ARTICLE_KEYS,
            SPLIT_COL,
            "label",
            when(col(SPLIT_COL) == "train", col("model_no")).alias("fold_no")
        )
        .agg(avg(sigmoid(margin())).alias(SCORE_COL))
    )
    scaled_scores = scale_within_groups(
        mean_scores, [SPLIT_COL, "fold_no"], SCORE_COL, SCORE_COL, if_constant=1.0
    )
    score_tables = store.write_all(
        {
            name: with_pred_rank(scaled_scores.where(col(SPLIT_COL) == split))
            for split, name in _SCORE_TABLES.items()
        }
    )
    _, val_scores, test_scores = score_tables
    run_concurrently(
        store.spark,
        [
            lambda: store.write("metrics", evaluate(val_scores, [])),
            lambda: list_rejected_users(test_scores, store),
            lambda: export_submission(test_scores, store, "cross_validation"),
        ],
    )
    return union_tables(score_tables)
