"""Predict click probability with gradient-boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from nextread.columns import USER_ARTICLE_KEYS
from nextread.functions.numeric import finite, fill_null
from nextread.models.binned_boosting import fit_binned_click_probability
from nextread.models.binned_rows import MISSING_SENTINEL
from nextread.operators.evaluation.metrics import SCORE_COL
from nextread.session import checkpoint

# Minimum number of training rows at which the speedup from binned blocks outweighs the JVM-to-Python overhead.
BINNED_ROWS_SETTING = "spark.nextread.binnedTreeRows"
DEFAULT_BINNED_ROWS = 400_000

_MIN_ROWS_PER_TASK = 8_000
_MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees. Depth 5 allows up to 32 leaves."""

    trees: int = 300
    depth: int = 5
    learning_rate: float = 0.05
    row_share: float = 0.7
    column_share: float = 0.7
    min_leaf_rows: int = 20
    seed: int = 2020


def score_with_boosted_trees(
    train_df: DataFrame,
    scoring_df: DataFrame,
    input_cols: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit `label` on the `input_cols` of `train_df`, and add the predicted click probability to `scoring_df`."""
    n_rows = train_df.count()
    if not n_rows:
        raise ValueError("There are no training rows")
    missing_indicators = [finite(name).isNull().cast("double") for name in input_cols]
    filled_inputs = [fill_null(finite(name), MISSING_SENTINEL) for name in input_cols]
    feature_vector = array_to_vector(array(*filled_inputs, *missing_indicators))
    # Every tree level is a Spark job, so small tables use few partitions. A fixed layout makes sampling reproducible.
    parallelism = train_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        2, min(n_rows // _MIN_ROWS_PER_TASK, parallelism), n_rows // _MAX_ROWS_PER_TASK
    )
    examples_df = (
        train_df.repartition(n_partitions, *USER_ARTICLE_KEYS)
        .sortWithinPartitions(*USER_ARTICLE_KEYS)
        .select("label", feature_vector.alias("features"))
    )
    estimator = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(settings.column_share),
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    if n_rows >= int(
        train_df.sparkSession.conf.get(BINNED_ROWS_SETTING, str(DEFAULT_BINNED_ROWS))
    ):
        return scoring_df.select(
            "*",
            fit_binned_click_probability(
                estimator, checkpoint(examples_df), array(*filled_inputs)
            ).alias(SCORE_COL),
        )
    predictions_df = estimator.fit(checkpoint(examples_df)).transform(
        scoring_df.withColumn("features", feature_vector)
    )
    return predictions_df.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias(SCORE_COL)
    )
