"""Map IDs and categorical codes to contiguous indexes, and use them to encode ID columns and click histories."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from nextread.columns import (
    ARTICLE_COL,
    CLICK_KEYS,
    CONTEXT_COLS,
    SPARSE_COLS,
    SPLIT_COL,
    USER_COL,
)
from nextread.functions.arrays import collect_ordered_list, pad_array
from nextread.functions.numeric import fill_null
from nextread.operators.clicks import build_history, order_clicks
from nextread.operators.features.audit import unpivot_features
from nextread.operators.groups import Groups
from nextread.operators.joins import with_join_hint
from nextread.operators.labels import compute_list_sizes
from nextread.operators.sequences import truncate_history
from nextread.session import checkpoint, stored

HISTORY_LENGTH = 50
PADDING_ID = 0

_VOCAB_KEY_COLUMNS = ["feature_name", "feature_value"]


class IndexOffsets(NamedTuple):
    """Start offsets for vocabulary indexes. The preceding index is used for out-of-vocabulary values."""

    first_article: int
    first_other: int

    def unknown(self, feature_col: str) -> int:
        return max(
            (self.first_article if feature_col == ARTICLE_COL else self.first_other)
            - 1,
            0,
        )


ALL_SPLITS_OFFSETS = IndexOffsets(first_article=1, first_other=0)
TRAIN_ONLY_OFFSETS = IndexOffsets(first_article=2, first_other=1)


def build_split_histories(
    features_df: DataFrame,
    train_log_df: DataFrame,
    test_log_df: DataFrame | None = None,
) -> DataFrame:
    """Build click histories for the users in a feature table, including each user's split.

    Train and val users get all but their last click in `train_log_df`; test users get all clicks in `test_log_df`.
    The logs are filtered to these users before sorting, and their context columns are never read.
    """
    users_df = with_join_hint(
        checkpoint(features_df.select(USER_COL, SPLIT_COL).distinct())
    )
    is_test = col(SPLIT_COL) == "test"
    log_df = train_log_df.join(users_df, USER_COL).where(~is_test)
    if test_log_df is not None:
        log_df = log_df.unionByName(test_log_df.join(users_df, USER_COL).where(is_test))
    log_df = stored(log_df.select(*CLICK_KEYS)).withColumns(
        dict.fromkeys(CONTEXT_COLS, lit(None).cast("int"))
    )
    clicks_df = order_clicks(log_df).join(users_df, USER_COL)
    return build_history(clicks_df, keep_last=is_test).select(
        USER_COL, SPLIT_COL, ARTICLE_COL, "click_no", "history_length"
    )


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table of `feature_name`, `feature_value`, `vocab_index` and `vocab_size`. Nulls are treated as 0."""

    table: DataFrame
    numbering: IndexOffsets

    @classmethod
    def of_all_splits(
        cls,
        features_df: DataFrame,
        histories_df: DataFrame,
        feature_cols: Sequence[str] = (USER_COL, *SPARSE_COLS),
    ) -> "Vocabulary":
        """Build a vocabulary from the feature values and history articles of all splits."""
        return cls._numbered(
            _extract_feature_values(features_df, histories_df, feature_cols),
            ALL_SPLITS_OFFSETS,
        )

    @classmethod
    def of_train(
        cls,
        features_df: DataFrame,
        histories_df: DataFrame,
        feature_cols: Sequence[str] = SPARSE_COLS,
    ) -> "Vocabulary":
        """Build a vocabulary from the train split only. Article 0 is excluded because 0 is also the padding ID."""
        is_train = col(SPLIT_COL) == "train"
        values_df = _extract_feature_values(
            features_df.where(is_train), histories_df.where(is_train), feature_cols
        )
        is_padding = (col("feature_name") == ARTICLE_COL) & (
            col("feature_value") == PADDING_ID
        )
        return cls._numbered(values_df.where(~is_padding), TRAIN_ONLY_OFFSETS)

    @classmethod
    def _numbered(cls, values_df: DataFrame, offsets: IndexOffsets) -> "Vocabulary":
        feature_groups = Groups.of(
            checkpoint(values_df.distinct()), ["feature_name"], ["feature_value"]
        )
        offset = when(
            col("feature_name") == ARTICLE_COL, offsets.first_article
        ).otherwise(offsets.first_other)
        vocab_df = feature_groups.number("place", size="n_values").rows.select(
            *_VOCAB_KEY_COLUMNS,
            (offset + col("place")).alias("vocab_index"),
            (offset + col("n_values")).alias("vocab_size"),
        )
        return cls(checkpoint(vocab_df), offsets)

    def sizes(self) -> DataFrame:
        """Return each feature's cardinality and required embedding table size."""
        return self.table.groupBy("feature_name").agg(
            count("*").alias("n_values"), F.max("vocab_size").alias("vocab_size")
        )

    @cached_property
    def _value_counts(self) -> dict[str, int]:
        return {row.feature_name: row.n_values for row in self.sizes().collect()}

    def _with_index(self, df: DataFrame, feature_col: str, name: str) -> DataFrame:
        """Add the index of `feature_col` as column `name`, null for out-of-vocabulary values."""
        vocab_df = self.table.where(col("feature_name") == feature_col).select(
            "feature_value", "vocab_index"
        )
        lookup_df = with_join_hint(
            vocab_df.toDF("_value", name), n_rows=self._value_counts.get(feature_col, 0)
        )
        keyed_df = df.withColumn("_value", fill_null(col(feature_col).cast("long"), 0))
        return keyed_df.join(lookup_df, "_value", "left").drop("_value")

    def encode(
        self, features_df: DataFrame, feature_cols: Sequence[str] = SPARSE_COLS
    ) -> DataFrame:
        """Add `sparse_ids`, an array of the vocabulary indexes of `feature_cols` in order."""
        indexed_df = features_df
        for name in feature_cols:
            indexed_df = self._with_index(indexed_df, name, f"_index_{name}")
        indexes = [
            fill_null(f"_index_{name}", self.numbering.unknown(name))
            for name in feature_cols
        ]
        return indexed_df.select(
            *features_df.columns, array(*indexes).alias("sparse_ids")
        )

    def encode_clicks(self, histories_df: DataFrame) -> DataFrame:
        """Add `article_index` to each history click. Article 0 maps to padding if it is not in the vocabulary."""
        fallback_index = when(col(ARTICLE_COL) == PADDING_ID, PADDING_ID).otherwise(
            self.numbering.unknown(ARTICLE_COL)
        )
        indexed_df = self._with_index(histories_df, ARTICLE_COL, "article_index")
        return indexed_df.withColumn(
            "article_index", coalesce("article_index", fallback_index)
        )

    def unknown_rates(
        self,
        features_df: DataFrame,
        histories_df: DataFrame,
        feature_cols: Sequence[str] = SPARSE_COLS,
    ) -> DataFrame:
        """Compute out-of-vocabulary rates per split for each ID column and for the feature rows' `history`."""
        counts_df = (
            unpivot_features(features_df, feature_cols, "long")
            .fillna(0)
            .groupBy(SPLIT_COL, *_VOCAB_KEY_COLUMNS)
            .count()
        )
        column_counts_df = counts_df.join(
            self.table, _VOCAB_KEY_COLUMNS, "left"
        ).select(
            SPLIT_COL,
            "feature_name",
            col("count").alias("n_values"),
            when(col("vocab_index").isNull(), col("count")).alias("n_unknown"),
        )
        clicks_df = self._with_index(
            histories_df.where(col(ARTICLE_COL) != PADDING_ID), ARTICLE_COL, "index"
        )
        user_counts_df = clicks_df.groupBy(USER_COL).agg(
            count("*").alias("entries"), count("index").alias("known")
        )
        history_counts_df = (
            compute_list_sizes(features_df)
            .join(user_counts_df, USER_COL, "left")
            .select(
                SPLIT_COL,
                lit("history").alias("feature_name"),
                (col("n_rows") * col("entries")).alias("n_values"),
                (col("n_rows") * (col("entries") - col("known"))).alias("n_unknown"),
            )
        )
        n_values, n_unknown = (
            zeroifnull(F.sum(name)) for name in ("n_values", "n_unknown")
        )
        return (
            column_counts_df.unionByName(history_counts_df)
            .groupBy(SPLIT_COL, "feature_name")
            .agg(
                n_values.alias("n_values"),
                n_unknown.alias("n_unknown"),
                zeroifnull(try_divide(n_unknown, n_values)).alias("unknown_rate"),
            )
        )


def _extract_feature_values(
    features_df: DataFrame, histories_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    history_articles_df = histories_df.select(
        lit(ARTICLE_COL).alias("feature_name"), col(ARTICLE_COL).alias("feature_value")
    )
    return (
        unpivot_features(features_df, feature_cols, "long")
        .fillna(0)
        .select(*_VOCAB_KEY_COLUMNS)
        .unionByName(history_articles_df)
    )


def with_history_ids(
    df: DataFrame,
    histories_df: DataFrame,
    index_col: Column | str,
    latest: bool,
    name: str = "history_ids",
    length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Add the user's history to each row as an array of `length` values of `index_col`, oldest first.

    If `latest` is true, keep the most recent clicks and left-pad; otherwise keep the earliest and right-pad.
    Arrays are built once per user and padded only after the join.
    """
    sequences_df = (
        truncate_history(histories_df, length, latest)
        .groupBy(USER_COL)
        .agg(collect_ordered_list(index_col, "click_no").alias(name))
    )
    joined_df = df.join(
        with_join_hint(checkpoint(sequences_df), length), USER_COL, "left"
    )
    return joined_df.withColumn(name, pad_array(name, length, in_front=latest))
