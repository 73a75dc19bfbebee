"""Queries that compute user, article and user-article features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextread.columns import (
    ACTIVITY_COLS,
    ARTICLE_COL,
    CONTEXT_COLS,
    FEATURE_COLS,
    USER_ARTICLE_KEYS,
    SPLIT_COL,
    USER_COL,
)
from nextread.operators.features import profiles
from nextread.operators.features.pairs import (
    with_recent_click_features,
    with_user_and_article_features,
)
from nextread.operators.joins import with_join_hint, union_named_tables
from nextread.operators.labels import label_candidates
from nextread.operators.recall.sequence_vectors import SkipGramConfig
from nextread.operators.sampling import bucket_contents
from nextread.operators.sequences import truncate_history
from nextread.plans.features import KEPT_ROWS, run_features
from nextread.plans.unsampled_features import (
    run_path_features,
    run_sequence_vector_features,
    stored_sequence_vectors,
)
from nextread.plans.workspace import Workspace, hide_last_clicks
from nextread.queries.dataset import Dataset
from nextread.session import checkpoint, run_concurrently
from nextread.sources.feature_tables import feature_table_name
from nextread.sources.recall_lists import PATH_NAMES, RecallLists


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity features for each user."""
    dataset = Dataset(spark, data_dir)
    return profiles.user_activity(
        dataset.history(), dataset.articles, dataset.time_span()
    )


def article_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute popularity features for each article."""
    dataset = Dataset(spark, data_dir)
    return profiles.article_heat(
        dataset.history(), dataset.articles, dataset.time_span()
    )


def user_device_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent value of each click context column per user."""
    return profiles.device_modes(Dataset(spark, data_dir).history())


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one profile per user, including the categories of all clicks in their history."""
    dataset = Dataset(spark, data_dir)
    history = checkpoint(dataset.history())
    user_profiles = profiles.user_profiles(
        history, dataset.articles, dataset.time_span()
    )
    profiles_with_categories = profiles.with_category_lists(
        user_profiles, history, dataset.articles
    )
    columns = [
        USER_COL,
        *ACTIVITY_COLS,
        *CONTEXT_COLS,
        "user_time_hob1",
        "user_time_hob2",
        "cate_list",
        "words_hbo",
    ]
    return Workspace.scratch(spark).work.write(
        "user_profile", profiles_with_categories.select(*columns)
    )


def recent_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features comparing each stored candidate with the user's last three clicked articles."""
    dataset = Dataset(spark, data_dir)
    history, vectors = run_concurrently(spark, [dataset.saved_history, dataset.vectors])
    return with_recent_click_features(
        dataset.candidates.select(*USER_ARTICLE_KEYS),
        history,
        dataset.articles,
        vectors,
        n_recent=3,
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature set for every stored candidate whose user has a target click, without sampling."""
    dataset = Dataset(spark, data_dir)
    history, vectors, time_span, labeled = run_concurrently(
        spark,
        [
            lambda: checkpoint(dataset.history()),
            dataset.vectors,
            dataset.time_span,
            lambda: checkpoint(label_candidates(dataset.candidates, dataset.targets())),
        ],
    )
    pairs, user_profiles, popularity = run_concurrently(
        spark,
        [
            lambda: with_recent_click_features(
                labeled, history, dataset.articles, vectors
            ),
            lambda: profiles.user_profiles(history, dataset.articles, time_span),
            lambda: profiles.article_heat(history, dataset.articles, time_span),
        ],
    )
    return with_user_and_article_features(
        pairs, user_profiles, dataset.articles, popularity
    ).select(*USER_ARTICLE_KEYS, "label", *FEATURE_COLS)


def feature_recall_path_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one feature table per stored recall path using each user's last three clicks; return their union."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark)
    RecallLists(workspace.stage("offline")).write(dataset.paths, PATH_NAMES)
    first_job, *remaining_jobs = (
        partial(run_path_features, dataset, workspace, name, n_recent=3)
        for name in PATH_NAMES
    )
    # Run the first job on its own because it writes the histories, profiles and vectors shared by all paths.
    tables = [first_job(), *run_concurrently(spark, remaining_jobs)]
    return union_named_tables(dict(zip(PATH_NAMES, tables)), "path_name").select(
        "path_name", *tables[0].columns
    )


def feature_sequence_vector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write skip-gram embedding features; return the main ones with the candidate and latest-click embeddings."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark)
    features = run_sequence_vector_features(dataset, workspace, dataset.tables)
    latest_clicks = truncate_history(
        hide_last_clicks(dataset, workspace).history, 1, latest=True
    )
    vectors = with_join_hint(
        stored_sequence_vectors(dataset, workspace).select(ARTICLE_COL, "embedding"),
        SkipGramConfig.size,
    )
    recent_vectors = checkpoint(
        latest_clicks.join(vectors, ARTICLE_COL).select(
            USER_COL, ARTICLE_COL, "embedding"
        )
    )
    return (
        features.join(
            vectors.toDF(ARTICLE_COL, "candidate_vector"), ARTICLE_COL, "left"
        )
        .join(
            with_join_hint(recent_vectors, SkipGramConfig.size).toDF(
                USER_COL, "recent_article_id", "recent_vector"
            ),
            USER_COL,
        )
        .select(
            *USER_ARTICLE_KEYS,
            "label",
            "score",
            "recall_rank",
            "recent_article_id",
            col("candidate_vector").isNotNull().alias("has_vector"),
            "sim0",
            "time_diff0",
            "word_diff0",
            "active_level",
            "article_hot_level",
            "is_cat_hab",
            "candidate_vector",
            "recent_vector",
        )
    )


def _run_feature_stage(
    workspace: Workspace, data_dir: str, mode: str, variant: str
) -> DataFrame:
    dataset = Dataset(workspace.spark, data_dir)
    return run_features(dataset, workspace, mode, variant, recalled=dataset.tables)


def drop_sampled_negatives(df: DataFrame) -> DataFrame:
    """Drop training negatives, leaving only the rows that don't depend on the sampling seed."""
    return df.where((col(SPLIT_COL) != "train") | (col("label") == 1))


def feature_offline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the offline feature stage; return validation rows and training positives."""
    return drop_sampled_negatives(
        _run_feature_stage(Workspace.scratch(spark), data_dir, "offline", "baseline")
    )


def feature_online_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the online feature stage; return test rows and training positives."""
    return drop_sampled_negatives(
        _run_feature_stage(Workspace.scratch(spark), data_dir, "online", "baseline")
    )


def feature_hard_negative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the variant with up to 63 hard negatives per user; return a per-bucket summary of the training sample."""
    workspace = Workspace.scratch(spark)
    variant = "hard_negatives"
    _run_feature_stage(workspace, data_dir, "offline", variant)
    sampled_candidates = (
        workspace.stage("offline").under(feature_table_name(variant)).read(KEPT_ROWS)
    )
    return bucket_contents(sampled_candidates.where(col(SPLIT_COL) == "train"))


def feature_full_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the variant that keeps users with no recalled target; return their training rows and all training positives."""
    features = _run_feature_stage(
        Workspace.scratch(spark), data_dir, "offline", "full_user"
    )
    deterministic_rows = features.where(
        (col(SPLIT_COL) == "train")
        & ((col("label") == 1) | (col("is_hit_context") == 0))
    )
    return deterministic_rows.select(
        *USER_ARTICLE_KEYS, "is_hit_context", "label", "sampled_rows", *FEATURE_COLS
    )


def feature_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the variant with per-user and per-article negative sampling; return validation rows and training positives."""
    return drop_sampled_negatives(
        _run_feature_stage(Workspace.scratch(spark), data_dir, "offline", "holdout")
    ).select(
        *USER_ARTICLE_KEYS,
        SPLIT_COL,
        "label",
        "score",
        "sim0",
        "time_diff0",
        "word_diff0",
        "click_size",
        "user_time_hob1",
        "user_time_hob2",
        "words_hbo",
        "is_cat_hab",
    )
