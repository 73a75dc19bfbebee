"""Input tables for the queries."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nextread.columns import CONTEXT_COLS, SPLIT_COL
from nextread.operators.catalog import pack_vectors, filter_valid_vectors
from nextread.operators.clicks import (
    build_history,
    order_clicks,
    extract_targets,
    time_span,
)
from nextread.operators.features.vocabulary import build_split_histories
from nextread.session import checkpoint
from nextread.sources.feature_tables import read_features
from nextread.sources.raw import RawInputs
from nextread.sources.store import TableStore


class Dataset(RawInputs):
    """Access to a directory's raw inputs and previous run outputs, plus commonly used derived DataFrames."""

    @property
    def candidates(self) -> DataFrame:
        return self.tables.read("recall_candidates")

    @property
    def paths(self) -> DataFrame:
        return self.tables.read("recall_paths")

    @property
    def user_split(self) -> DataFrame:
        return self.tables.read("rank_user_split")

    @property
    def scores(self) -> DataFrame:
        return self.tables.read("model_scores")

    @property
    def logits(self) -> DataFrame:
        return self.tables.read("model_logits")

    @cached_property
    def features(self) -> DataFrame:
        return read_features(self.tables)

    @property
    def train_features(self) -> DataFrame:
        return self.features.where(col(SPLIT_COL) == "train")

    def history(self) -> DataFrame:
        """Return the train log without each user's last click. Not materialized, so intended for a single pass."""
        return build_history(order_clicks(self.train_log))

    def saved_history(self) -> DataFrame:
        """Write and return `history` without its context columns, so repeated reads benefit from column pruning."""
        return TableStore.scratch(self.spark).write(
            "history", self.history().drop(*CONTEXT_COLS)
        )

    def targets(self) -> DataFrame:
        return extract_targets(self.train_log)

    def time_span(self) -> float:
        return time_span(self.train_log)

    def vectors(self) -> DataFrame:
        """Checkpoint the content embeddings and return the valid ones."""
        return filter_valid_vectors(checkpoint(pack_vectors(self.wide_vectors)))

    def feature_histories(self) -> DataFrame:
        """Return checkpointed click histories for the users in the feature table."""
        return checkpoint(
            build_split_histories(self.features, self.train_log, self.test_log)
        )
