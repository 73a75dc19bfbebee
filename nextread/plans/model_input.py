"""Framework-agnostic model input tables with encoded ids, scaled numeric features and padded histories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, coalesce, col, lit, when

from nextread.columns import (
    ARTICLE_COL,
    CATALOG_COLS,
    CONTEXT_COLS,
    DENSE_COLS,
    USER_ARTICLE_KEYS,
    SPARSE_COLS,
    SPLIT_COL,
    SPLITS,
    USER_COL,
    require_columns,
)
from nextread.functions.arrays import explode_records
from nextread.functions.numeric import clean_probability, fill_null
from nextread.operators.catalog import build_catalog, pack_vectors, filter_valid_vectors
from nextread.operators.features.audit import data_quality_report
from nextread.operators.features.pairs import RANK_SCORE_DENSE, with_rank_score_features
from nextread.operators.features.profiles import device_modes
from nextread.operators.features.reduction import (
    PCA_COMPONENTS,
    fit_svd,
    missing_vector_report,
    compute_principal_components,
    get_svd_columns,
    with_svd_features,
)
from nextread.operators.features.vocabulary import (
    PADDING_ID,
    Vocabulary,
    build_split_histories,
    with_history_ids,
)
from nextread.operators.joins import with_join_hint, union_tables
from nextread.operators.labels import get_user_splits_and_targets
from nextread.operators.scaling import Range, compute_column_ranges, scale_by_ranges
from nextread.options import require_option
from nextread.plans.features import kept_candidates
from nextread.plans.workspace import Workspace, hide_last_clicks, stored_vectors
from nextread.session import checkpoint, run_concurrently
from nextread.sources.feature_tables import read_features
from nextread.sources.raw import RawInputs
from nextread.sources.store import TableStore

LIGHT_DENSE = ("score", "recall_rank", "created_at_ts", "words_count")
LIGHT_SPARSE = (USER_COL, *SPARSE_COLS)
VOCABULARY_SCOPES = {"train": Vocabulary.of_train, "all": Vocabulary.of_all_splits}


def run_model_input(
    raw: RawInputs,
    source: TableStore,
    target: TableStore,
    variant: str = "baseline",
    rank_scores: bool = False,
    content: bool = False,
    vocabulary_scope: str = "train",
) -> DataFrame:
    """Encode a variant's feature tables, fitting scaling ranges on train only, and return the rows of all splits.

    `rank_scores` adds the rank and per-user score features. `content` adds the candidate's raw and scaled SVD
    components, and fails if too few vectors are valid. `vocabulary_scope` indexes ids over `train` or `all` splits.

    Writes one table per split, plus `vocabulary`, `vocabulary_sizes`, `scaling_ranges` and `unknown_rates`. Also
    writes `added_feature_health` when features are added, and `missing_vectors` when `content` is set.
    """
    build_vocabulary = VOCABULARY_SCOPES[
        require_option(vocabulary_scope, VOCABULARY_SCOPES, "vocabulary scope")
    ]
    features, sparse_cols, dense_cols, svd_cols, reports = (
        read_features(source, variant),
        SPARSE_COLS,
        DENSE_COLS,
        (),
        {},
    )
    require_columns(
        features,
        [*USER_ARTICLE_KEYS, SPLIT_COL, "label", *SPARSE_COLS, *DENSE_COLS],
        f"The {variant} feature table",
    )
    if rank_scores:
        features = checkpoint(with_rank_score_features(features))
        sparse_cols, dense_cols = (*SPARSE_COLS, "rank_bucket"), (
            *DENSE_COLS,
            *RANK_SCORE_DENSE,
        )
    if content:
        vectors = filter_valid_vectors(checkpoint(pack_vectors(raw.wide_vectors)))
        projection, svd_cols = fit_svd(vectors), get_svd_columns()
        features = checkpoint(
            with_svd_features(features, checkpoint(projection.apply(vectors)))
        )
        reports["missing_vectors"] = missing_vector_report(features, projection)
    if added_cols := (*dense_cols[len(DENSE_COLS) :], *svd_cols):
        reports["added_feature_health"] = data_quality_report(features, added_cols)

    histories = checkpoint(build_split_histories(features, raw.train_log, raw.test_log))
    vocabulary = build_vocabulary(features, histories, sparse_cols)
    ranges = compute_column_ranges(
        features.where(col(SPLIT_COL) == "train"), (*dense_cols, *svd_cols)
    )
    numeric_arrays = {
        "dense_values": _scaled_dense_array({name: ranges[name] for name in dense_cols})
    }
    if content:
        scaled_svd = _scaled_dense_array({name: ranges[name] for name in svd_cols})
        numeric_arrays |= {"svd_components": array(*svd_cols), "svd_values": scaled_svd}
    model_input = _build_input_rows(
        features,
        vocabulary.encode(features, sparse_cols),
        vocabulary.encode_clicks(histories),
        numeric_arrays,
    )
    output_tables = target.write_all(
        {split: model_input.where(col(SPLIT_COL) == split) for split in SPLITS}
        | reports
        | {
            "vocabulary": vocabulary.table,
            "vocabulary_sizes": vocabulary.sizes(),
            "scaling_ranges": _build_range_table(target, ranges),
            "unknown_rates": vocabulary.unknown_rates(features, histories, sparse_cols),
        }
    )
    return union_tables(output_tables[: len(SPLITS)])


def _build_input_rows(
    features: DataFrame,
    encoded: DataFrame,
    clicks: DataFrame,
    numeric_arrays: dict[str, Column],
) -> DataFrame:
    hit_users = checkpoint(
        features.where(col("label") == 1)
        .select(USER_COL, lit(True).alias("is_hit"))
        .distinct()
    )
    history_id = when(col(ARTICLE_COL) == PADDING_ID, PADDING_ID).otherwise(
        col("article_index")
    )
    return with_history_ids(
        encoded.join(with_join_hint(hit_users), USER_COL, "left"),
        clicks,
        history_id,
        latest=True,
    ).select(
        col(USER_COL).alias("query_id"),
        ARTICLE_COL,
        SPLIT_COL,
        when(col(SPLIT_COL) != "test", col("label")).alias("label"),
        fill_null("is_hit", False).alias("is_hit"),
        "sparse_ids",
        *[values.alias(name) for name, values in numeric_arrays.items()],
        "history_ids",
        clean_probability(
            "sample_prob" if "sample_prob" in features.columns else lit(1.0)
        )
        .cast("float")
        .alias("sample_prob"),
    )


def run_light_input(
    raw: RawInputs, workspace: Workspace, recall_store: TableStore | None = None
) -> DataFrame:
    """Build train and val inputs directly from offline candidates, without engineered features.

    Each row has the candidate's raw attributes and PCA-reduced embedding, plus the user's most frequent context values
    and earliest clicks. `history_ids` index into the stored `vector_lookup` table, whose row 0 is all zeros.
    """
    store = get_light_input_store(workspace)
    splits = ("train", "val")
    if not all(store.has(split) for split in splits):
        model_input = _build_light_input_rows(
            raw, workspace, recall_store or workspace.stage("offline")
        )
        store.write_all(
            {split: model_input.where(col(SPLIT_COL) == split) for split in splits}
        )
    return union_tables(store.read(split) for split in splits)


def get_light_input_store(workspace: Workspace) -> TableStore:
    """Return the table store that `run_light_input` writes to."""
    return workspace.stage("offline").under("light_input")


def _build_light_input_rows(
    raw: RawInputs, workspace: Workspace, recall_store: TableStore
) -> DataFrame:
    store = get_light_input_store(workspace)
    holdout = hide_last_clicks(raw, workspace)
    zero_vector = array_repeat(lit(0.0).cast("float"), PCA_COMPONENTS)

    def build_vector_lookup() -> DataFrame:
        pca_vectors = compute_principal_components(stored_vectors(raw, workspace))
        padding = workspace.spark.range(1).select(
            col("id").alias("article_index"), zero_vector.alias("components")
        )
        articles = pca_vectors.select(
            "article_index", col("components").cast("array<float>"), "article_id"
        )
        return union_tables(
            [articles.withColumnRenamed("article_id", ARTICLE_COL), padding]
        )

    def build_candidates_and_history() -> tuple[DataFrame, DataFrame]:
        users = checkpoint(
            get_user_splits_and_targets(
                holdout.targets, recall_store.read("rank_user_split")
            )
        )
        history = holdout.history.join(with_join_hint(users), USER_COL, "left_semi")
        candidates = (
            kept_candidates(recall_store.read("recall_candidates"), users)
            .join(with_join_hint(build_catalog(raw.articles)), ARTICLE_COL, "left")
            .join(with_join_hint(checkpoint(device_modes(history))), USER_COL, "left")
        )
        return (
            checkpoint(
                candidates.select(
                    *USER_ARTICLE_KEYS,
                    SPLIT_COL,
                    "label",
                    "score",
                    "recall_rank",
                    *CATALOG_COLS,
                    *CONTEXT_COLS,
                )
            ),
            history,
        )

    lookup, (candidates, history) = run_concurrently(
        workspace.spark,
        [
            lambda: store.build("vector_lookup", build_vector_lookup),
            build_candidates_and_history,
        ],
    )
    vocabulary = Vocabulary.of_all_splits(candidates, history, LIGHT_SPARSE)
    store.write("vocabulary", vocabulary.table)

    filled_cols = {f"{name}_filled": fill_null(name, 0) for name in LIGHT_DENSE}
    ranges = compute_column_ranges(
        candidates.where(col(SPLIT_COL) == "train").withColumns(filled_cols),
        list(filled_cols),
    )
    indexed_history = history.join(
        with_join_hint(lookup.drop("components")), ARTICLE_COL, "left"
    )
    encoded = vocabulary.encode(candidates, LIGHT_SPARSE).withColumns(filled_cols)
    return (
        with_history_ids(
            encoded,
            indexed_history,
            fill_null("article_index", PADDING_ID),
            latest=False,
        )
        .join(
            with_join_hint(lookup.drop("article_index"), PCA_COMPONENTS),
            ARTICLE_COL,
            "left",
        )
        .select(
            *candidates.columns,
            "history_ids",
            _scaled_dense_array(ranges).alias("dense_values"),
            coalesce("components", zero_vector).alias("candidate_emb"),
            "sparse_ids",
        )
    )


def _scaled_dense_array(ranges: dict[str, Range]) -> Column:
    return array(
        *[fill_null(value, 0.0) for value in scale_by_ranges(ranges).values()]
    ).cast("array<float>")


def _build_range_table(store: TableStore, ranges: dict[str, Range]) -> DataFrame:
    return store.spark.range(1).select(
        explode_records(
            {
                "feature_name": name,
                "min_value": lit(low).cast("double"),
                "max_value": lit(high).cast("double"),
            }
            for name, (low, high) in ranges.items()
        )
    )
