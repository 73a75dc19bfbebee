"""Feature table storage. Each sampling variant is isolated under its own table name."""

from pyspark.sql import DataFrame

from nextread.columns import FEATURE_COLS, SPLITS
from nextread.operators.joins import union_tables
from nextread.options import require_option
from nextread.sources.store import TableStore

VARIANTS = ("baseline", "hard_negatives", "full_user", "holdout")


def feature_table_name(variant: str) -> str:
    """Return the feature table name for a sampling variant."""
    require_option(variant, VARIANTS, "variant")
    return "rank_features" if variant == "baseline" else f"rank_features_{variant}"


def read_features(store: TableStore, variant: str = "baseline") -> DataFrame:
    """Read all splits of a variant, whether stored as a single table or as one table per split.

    Features missing from any split are dropped, since a model needs them for both training and inference.
    """
    name = feature_table_name(variant)
    if store.has(name):
        return store.read(name)
    variant_store = store.under(name)
    split_dfs = [
        variant_store.read(split)
        for split in SPLITS
        if split == "train" or variant_store.has(split)
    ]
    return union_tables(split_dfs).drop(
        *[
            column
            for column in FEATURE_COLS
            if any(column not in df.columns for df in split_dfs)
        ]
    )
