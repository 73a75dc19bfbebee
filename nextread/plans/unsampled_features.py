"""Unsampled feature tables built from alternative recall candidates or article embeddings."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nextread.columns import (
    ARTICLE_COL,
    FEATURE_COLS,
    USER_ARTICLE_KEYS,
    SIMILARITY_COLS,
)
from nextread.operators.features.cosines import pair_products
from nextread.operators.features.pairs import (
    with_recent_click_features,
    with_user_and_article_features,
)
from nextread.operators.features.profiles import article_heat, user_profiles
from nextread.operators.labels import label_candidates
from nextread.operators.recall.sequence_vectors import train_article_vectors
from nextread.options import require_option
from nextread.plans.workspace import Workspace, hide_last_clicks, stored_vectors
from nextread.session import checkpoint, run_concurrently
from nextread.sources.raw import RawInputs
from nextread.sources.recall_lists import PATH_NAMES, RecallLists
from nextread.sources.store import TableStore


def run_path_features(
    raw: RawInputs, workspace: Workspace, path_name: str, n_recent: int = 1
) -> DataFrame:
    """Build features for one recall path's stored offline candidates using each user's last `n_recent` clicks.

    Each combination of path and click count is written to its own table, `path_features/<path_name>_<n_recent>`.
    """
    require_option(path_name, PATH_NAMES, "recall path")
    if n_recent < 1:
        raise ValueError(f"Features need at least one recent click, not {n_recent}")
    store = workspace.stage("offline")

    def add_pair_features(labeled: DataFrame, history: DataFrame) -> DataFrame:
        return with_recent_click_features(
            labeled, history, raw.articles, stored_vectors(raw, workspace), n_recent
        )

    return store.build(
        f"path_features/{path_name}_{n_recent}",
        lambda: _build_candidate_features(
            raw, workspace, RecallLists(store).read(path_name), add_pair_features
        ),
    )


def stored_sequence_vectors(raw: RawInputs, workspace: Workspace) -> DataFrame:
    """Return skip-gram article embeddings, trained on the offline click histories once per workspace."""

    def train_vectors() -> DataFrame:
        return train_article_vectors(hide_last_clicks(raw, workspace).history)

    return workspace.outputs.build("article_vectors", train_vectors)


def run_sequence_vector_features(
    raw: RawInputs, workspace: Workspace, recall_store: TableStore | None = None
) -> DataFrame:
    """Write `sequence_vector_features`, using skip-gram dot products instead of content embedding similarities."""
    store = workspace.stage("offline")

    def add_pair_features(labeled: DataFrame, history: DataFrame) -> DataFrame:
        vectors = stored_sequence_vectors(raw, workspace).select(
            col(ARTICLE_COL).alias("article_id"), "embedding"
        )
        return with_recent_click_features(
            labeled, history, raw.articles, vectors, similarity=pair_products
        )

    return store.build(
        "sequence_vector_features",
        lambda: _build_candidate_features(
            raw,
            workspace,
            (recall_store or store).read("recall_candidates"),
            add_pair_features,
        ),
    )


def _build_candidate_features(
    raw: RawInputs,
    workspace: Workspace,
    candidates: DataFrame,
    add_pair_features: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Label the candidates and add pair, user and article features.

    The user profile and article popularity tables are shared with the offline feature stage and written if missing.
    """
    store = workspace.stage("offline")
    click_split = hide_last_clicks(raw, workspace)
    labeled = checkpoint(label_candidates(candidates, click_split.targets))
    pairs, profiles, popularity = run_concurrently(
        workspace.spark,
        [
            lambda: add_pair_features(labeled, click_split.history),
            lambda: store.build(
                "user_profile",
                lambda: user_profiles(
                    click_split.history, raw.articles, click_split.time_span
                ),
            ),
            lambda: store.build(
                "article_heat",
                lambda: article_heat(
                    click_split.history, raw.articles, click_split.time_span
                ),
            ),
        ],
    )
    features = with_user_and_article_features(pairs, profiles, raw.articles, popularity)
    pair_feature_cols = pairs.drop(*labeled.columns).columns
    return features.select(
        *USER_ARTICLE_KEYS,
        "label",
        *pair_feature_cols,
        *[name for name in FEATURE_COLS if name not in SIMILARITY_COLS],
    )
