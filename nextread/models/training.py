"""Train additive rankers with Newton steps computed in Spark.

Each epoch scores all training rows, differentiates the loss with respect to each row's logits, and aggregates the
derivatives three ways: into one small matrix for the term weights, by id for the id weights, and by article for the
vectors. Only the matrix is collected. All aggregations are plain sums, so the model is independent of partitioning.

The wide encoded rows stay in one cached table, partitioned by user. Histories, logits and derivatives are cached and
co-partitioned with it, so per-list operations need no shuffle. Each epoch's caches replace the previous epoch's.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    row_number,
    struct,
    xxhash64,
)

from nextread.columns import ARTICLE_COL, USER_ARTICLE_KEYS, SPLIT_COL, USER_COL
from nextread.functions.matrices import to_matrix
from nextread.models.attention import ArticleVectors, Histories
from nextread.models.examples import (
    INPUTS,
    Encoder,
    id_keys,
    scoring_tasks,
    weighted_terms,
)
from nextread.models.objectives import OBJECTIVES
from nextread.models.ranker import LOGIT_COLUMNS, IdWeights, Ranker
from nextread.operators.groups import Groups
from nextread.operators.joins import union_tables
from nextread.options import require_option
from nextread.session import (
    run_concurrently,
    default_setting,
    new_scratch_path,
    stored,
    write_parquet,
)

# Confidently wrong predictions have near-zero curvature and would cause huge Newton steps without this floor.
_MIN_CURVATURE_PER_SLOPE = 0.05

# Weights are rounded to this many decimals to remove floating-point noise caused by summation order.
_DECIMALS = 6

_EXAMPLE_COL = "example_no"
_PAIR_HASH_COL = "pair_hash"

# Unless this is disabled, Spark reshuffles co-partitioned tables when the join has an additional key.
_CO_PARTITION_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True)
class TrainingSettings:
    """Training objective and hyperparameters. `window` is the `latest` or `earliest` history to attend to, if any.

    The ridge values are L2 penalties on the weights, added to a loss that is summed over the training rows.
    """

    objective: str
    epochs: int
    window: str | None = None
    term_ridge: float = 3.0
    id_ridge: float = 10.0
    seed: int = 2020

    def __post_init__(self) -> None:
        require_option(self.objective, OBJECTIVES, "objective")
        if self.epochs < 1 or min(self.term_ridge, self.id_ridge) <= 0:
            raise ValueError(
                f"Training needs at least one epoch and positive ridges: {self}"
            )


@dataclass(frozen=True)
class TrainingResult:
    """The ranker, validation logits and training losses for each epoch, numbered from 1."""

    rankers: Mapping[int, Ranker]
    logits: DataFrame
    losses: DataFrame


def fit(
    features: DataFrame, recipe: TrainingSettings, history: DataFrame | None = None
) -> Ranker:
    """Fit on the train split of a materialized feature table and return the ranker from the last epoch."""
    with _training_context(features, ["train"], recipe, history) as trainer:
        ranker = trainer.start()
        for _ in range(recipe.epochs):
            ranker = trainer.step(ranker, trainer.scored(ranker))
    return ranker


def fit_with_validation(
    features: DataFrame, recipe: TrainingSettings, history: DataFrame | None = None
) -> TrainingResult:
    """Like `fit`, but keep each epoch's ranker and score the val split with it. Val labels never affect the weights."""
    spark = features.sparkSession
    paths = [new_scratch_path(spark) for _ in range(recipe.epochs)]
    with _training_context(features, ["train", "val"], recipe, history) as trainer:
        ranker, rankers = trainer.start(), {}
        scored_df = trainer.scored(ranker)
        for epoch, path in enumerate(paths, 1):
            ranker = rankers[epoch] = trainer.step(
                ranker, scored_df.where(col(SPLIT_COL) == "train")
            )
            scored_df = trainer.scored(ranker, all_splits=True)
            write_parquet(scored_df.select(*LOGIT_COLUMNS), path)
    logits = spark.read.parquet(*paths)
    train_logits, val_logits = (
        logits.where(col(SPLIT_COL) == split) for split in ("train", "val")
    )
    return TrainingResult(
        rankers, val_logits, OBJECTIVES[recipe.objective].losses(train_logits)
    )


@contextmanager
def _training_context(
    features: DataFrame,
    splits: Sequence[str],
    recipe: TrainingSettings,
    history: DataFrame | None,
) -> Iterator["_Training"]:
    filtered_df = features.where(col(SPLIT_COL).isin(*splits))
    with default_setting(filtered_df.sparkSession, _CO_PARTITION_KEYS_SETTING, "false"):
        with closing(_Training(filtered_df, recipe, history)) as trainer:
            yield trainer


class _Training:
    """Holds the cached, encoded examples and updates a ranker one epoch at a time."""

    def __init__(
        self, features: DataFrame, recipe: TrainingSettings, history: DataFrame | None
    ):
        is_train = col(SPLIT_COL) == "train"
        self.recipe = recipe
        self.objective = OBJECTIVES[recipe.objective]
        self.caches = {}
        self.encoder = Encoder.fit(features.where(is_train))
        self.lists = Groups.of(features, [USER_COL], [ARTICLE_COL])
        self.histories = Histories.of(history, recipe.window) if recipe.window else None

        # Partition by user unless an oversized list would cause skew or null user ids would be dropped by the join.
        partition_by_user = (
            not self.lists.is_sliced
            and features.where(col(USER_COL).isNull()).isEmpty()
        )
        self.n_tasks = scoring_tasks(features)
        self.keys = [USER_COL if partition_by_user else _PAIR_HASH_COL, _EXAMPLE_COL]
        self.examples = self._cached("examples", self._numbered_examples(features))
        self.train = self.examples.where(is_train)
        if self.histories and partition_by_user:
            clicks = self._cached(
                "clicks", self._beside_examples(self.histories.clicks)
            )
            self.histories = replace(
                self.histories, clicks=clicks, n_tasks=self.n_tasks
            )

    def close(self) -> None:
        for cached_df in reversed(self.caches.values()):
            cached_df.unpersist()

    def start(self) -> Ranker:
        initial_weights = dict.fromkeys(
            self.objective.heads, [0.0] * self.encoder.n_terms
        )
        vectors = self.histories and ArticleVectors.start(
            self.train, self.histories, self.recipe.seed
        )
        return Ranker(
            self.encoder, initial_weights, window=self.recipe.window, vectors=vectors
        )

    def scored(self, ranker: Ranker, all_splits: bool = False) -> DataFrame:
        """Return the logits for the train split, or for all splits, without the input columns.

        The result is cached unless it is only read by the next step, in a single pass.
        """
        scored_df = self._beside_examples(
            ranker.score(self.examples if all_splits else self.train, self.histories)
        )
        should_cache = all_splits or self.objective.rereads or self.lists.is_sliced
        return self._cached("logits", scored_df) if should_cache else scored_df

    def step(self, ranker: Ranker, scored_df: DataFrame) -> Ranker:
        heads = self.objective.heads
        clipped_curvatures = {
            f"{head}_curvature": greatest(
                f"{head}_curvature", _MIN_CURVATURE_PER_SLOPE * F.abs(f"{head}_slope")
            )
            for head in heads
        }
        derivatives_df = self.objective.derivatives(
            self.lists.over(scored_df)
        ).withColumns(clipped_curvatures)
        attention_cols = ("own", "attention_sum", "affinity") if ranker.vectors else ()
        derivatives_df = derivatives_df.select(
            *self.keys,
            *attention_cols,
            *clipped_curvatures,
            *[f"{head}_slope" for head in heads],
        )
        derivatives_df = self._cached(
            "derivatives", self._beside_examples(derivatives_df)
        )
        joined_df = self.train.join(derivatives_df.hint("shuffle_hash"), self.keys)

        term_weights = {}
        residual_gradients = {}
        ridge = self.recipe.term_ridge
        for head, moments in zip(
            heads, _compute_gradient_and_hessian(joined_df, heads, self.encoder.n_terms)
        ):
            old_weights = np.array(ranker.term_weights[head])
            gradient = moments[0]
            hessian = moments[1:]
            delta = -np.linalg.solve(
                hessian + ridge * np.eye(len(old_weights)),
                gradient + ridge * old_weights,
            ).round(_DECIMALS)
            term_weights[head] = (old_weights + delta).tolist()
            residual_gradients[f"{head}_slope"] = col(f"{head}_slope") + col(
                f"{head}_curvature"
            ) * weighted_terms(delta)

        # Id weights and vectors fit only the residual left after the term weight update.
        joined_df = joined_df.withColumns(residual_gradients)
        affinity_df = joined_df.withColumnsRenamed(
            {"z1_slope": "slope", "z1_curvature": "curvature"}
        )
        id_weights, vectors = run_concurrently(
            joined_df.sparkSession,
            [
                lambda: self._stepped_ids(joined_df, ranker.id_weights),
                lambda: ranker.vectors
                and ranker.vectors.stepped(
                    affinity_df, self.histories, self.recipe.id_ridge
                ),
            ],
        )
        return Ranker(
            self.encoder,
            term_weights,
            id_weights,
            ranker.window,
            vectors,
            ranker.epoch + 1,
        )

    def _numbered_examples(self, features: DataFrame) -> DataFrame:
        """Encode examples and assign unique `keys`. Only identical rows tie, so recomputation is deterministic."""
        # Make the plan unique: identical plans share a cache, which the first run to finish would unpersist for both.
        examples_df = self.encoder(features.where(lit(uuid.uuid4().hex).isNotNull()))
        if _PAIR_HASH_COL in self.keys:
            examples_df = examples_df.withColumn(
                _PAIR_HASH_COL, xxhash64(*USER_ARTICLE_KEYS)
            )
        window_spec = Window.partitionBy(self.keys[0]).orderBy(*examples_df.columns)
        return self._beside_examples(examples_df).withColumn(
            _EXAMPLE_COL, row_number().over(window_spec)
        )

    def _beside_examples(self, df: DataFrame) -> DataFrame:
        """Co-partition `df` with the examples; Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.n_tasks, self.keys[0])

    def _cached(self, name: str, df: DataFrame) -> DataFrame:
        """Cache `df` under `name`, replacing any previous entry. Unlike a checkpoint, this preserves partitioning."""
        if name in self.caches:
            self.caches[name].unpersist()
        self.caches[name] = df.persist()
        df.count()
        return df

    def _stepped_ids(self, df: DataFrame, old_weights: IdWeights | None) -> IdWeights:
        """Take an independent Newton step per id, damped because all ids in a row are updated simultaneously."""
        ridge = self.recipe.id_ridge
        n_id_cols = len(self.encoder.ids)
        weight_exprs = []
        for head in self.objective.heads:
            weight = F.max(f"weights.{head}") if old_weights else lit(0.0)
            delta = (F.sum(f"{head}_slope") + ridge * weight) / (
                n_id_cols * F.sum(f"{head}_curvature") + ridge
            )
            weight_exprs.append(F.round(weight - delta, _DECIMALS).alias(head))
        exploded_df = df.withColumn("id", explode(array(*id_keys(self.encoder.ids))))
        weights_df = (
            union_tables(
                [exploded_df, old_weights.table] if old_weights else [exploded_df]
            )
            .groupBy("id")
            .agg(struct(*weight_exprs).alias("weights"))
        )
        return (
            replace(old_weights, table=stored(weights_df))
            if old_weights
            else IdWeights.of(stored(weights_df))
        )


def _compute_gradient_and_hessian(
    df: DataFrame, heads: Sequence[str], n_terms: int
) -> np.ndarray:
    """Return one matrix per head: the gradient with respect to the term weights in row 0, followed by the Hessian."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(heads), 1 + n_terms, n_terms))
        for batch in batches:
            terms = to_matrix(batch["terms"]).astype(np.float64)
            for head_sums, head in zip(sums, heads):
                head_sums[0] += batch[f"{head}_slope"].to_numpy() @ terms
                head_sums[1:] += (
                    terms.T * batch[f"{head}_curvature"].to_numpy()
                ) @ terms
        yield pa.record_batch({"place": np.arange(sums.size), "total": sums.ravel()})

    input_df = df.select(
        "terms",
        *[f"{head}_{suffix}" for head in heads for suffix in ("slope", "curvature")],
    )
    sums_df = (
        input_df.mapInArrow(aggregate_partition, "place long, total double")
        .groupBy("place")
        .agg(F.sum("total").alias("total"))
    )
    return (
        sums_df.toArrow()
        .sort_by("place")["total"]
        .to_numpy()
        .reshape(len(heads), 1 + n_terms, n_terms)
    )
