"""Queries that audit a feature table and prepare it for model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, col, lit, zeroifnull

from nextread.columns import (
    ARTICLE_COL,
    DENSE_COLS,
    USER_ARTICLE_KEYS,
    SPLIT_COL,
    USER_COL,
)
from nextread.operators.features import audit, reduction
from nextread.operators.features.batches import assign_user_batches
from nextread.operators.features.pairs import with_rank_score_features
from nextread.operators.features.vocabulary import (
    Vocabulary,
    build_split_histories,
    with_history_ids,
)
from nextread.operators.scaling import compute_column_ranges, scale_by_ranges
from nextread.plans.model_input import run_light_input, run_model_input
from nextread.plans.workspace import Workspace
from nextread.queries.dataset import Dataset
from nextread.queries.features import drop_sampled_negatives
from nextread.session import checkpoint
from nextread.sources.store import TableStore


def rank_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank transforms, per-user normalized scores and log-scaled differences for each feature row."""
    features = Dataset(spark, data_dir).features
    return with_rank_score_features(features).drop(
        *set(features.columns) - set(USER_ARTICLE_KEYS)
    )


def feature_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and non-finite counts, range, mean and standard deviation for each dense feature per split."""
    return audit.data_quality_report(Dataset(spark, data_dir).features)


def feature_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each dense feature per split."""
    return audit.compute_approximate_quartiles(Dataset(spark, data_dir).features)


def feature_quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of each dense feature per split."""
    return audit.compute_exact_quartiles(Dataset(spark, data_dir).features)


def scale_dense_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the dense features of all splits using ranges from the training split."""
    dataset = Dataset(spark, data_dir)
    scaled = dataset.features.withColumns(
        scale_by_ranges(compute_column_ranges(dataset.train_features, DENSE_COLS))
    )
    return scaled.select(*USER_ARTICLE_KEYS, SPLIT_COL, *DENSE_COLS)


def article_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 16 SVD components per article, and write the enriched feature table and a missing-vector report."""
    dataset = Dataset(spark, data_dir)
    store = TableStore.scratch(spark)
    vectors = dataset.vectors()
    projection = reduction.fit_svd(vectors)
    reduced_vectors = checkpoint(projection.apply(vectors))
    features = store.write(
        "rank_features_svd",
        reduction.with_svd_features(dataset.features, reduced_vectors),
    )
    store.write("svd_report", reduction.missing_vector_report(features, projection))

    article_row_counts = features.groupBy(col(ARTICLE_COL).alias("article_id")).count()
    return reduced_vectors.join(article_row_counts, "article_id", "full").select(
        "article_id",
        col("components").isNotNull().alias("has_vector"),
        zeroifnull("count").alias("feature_rows"),
        coalesce("components", array_repeat(lit(0.0), reduction.SVD_COMPONENTS)).alias(
            "components"
        ),
    )


def article_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each article's content embedding onto 64 principal components."""
    return reduction.compute_principal_components(Dataset(spark, data_dir).vectors())


def vocab_all_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous indexes to the ids and categorical values from all splits."""
    dataset = Dataset(spark, data_dir)
    return Vocabulary.of_all_splits(
        dataset.features,
        build_split_histories(dataset.features, dataset.train_log, dataset.test_log),
    ).table


def _build_train_vocabulary(dataset: Dataset) -> Vocabulary:
    return Vocabulary.of_train(
        dataset.features,
        build_split_histories(dataset.train_features, dataset.train_log),
    )


def vocab_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous indexes to the ids and categorical values from the training split."""
    return _build_train_vocabulary(Dataset(spark, data_dir)).table


def vocab_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding table size of each sparse feature, based on the training vocabulary."""
    return _build_train_vocabulary(Dataset(spark, data_dir)).sizes()


def encode_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each user's history as the latest 50 (left-padded) and earliest 50 (right-padded) article indexes."""
    dataset = Dataset(spark, data_dir)
    histories = dataset.feature_histories()
    encoded_clicks = Vocabulary.of_train(
        dataset.features, histories, [ARTICLE_COL]
    ).encode_clicks(histories)
    history_lengths = histories.where(col("click_no") == 0).select(
        USER_COL, col("history_length").cast("int")
    )
    users = (
        dataset.features.select(USER_COL, SPLIT_COL)
        .distinct()
        .join(history_lengths, USER_COL, "left")
        .fillna(0)
    )
    users = with_history_ids(
        users, encoded_clicks, "article_index", latest=True, name="recent_right"
    )
    return with_history_ids(
        users, encoded_clicks, "article_index", latest=False, name="earliest_left"
    )


def vocab_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train/validation vocabulary overlap for user ids and each sparse feature."""
    return audit.compute_vocabulary_overlap(Dataset(spark, data_dir).features)


def oov_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-split out-of-vocabulary rates for ids and history entries, using the training vocabulary."""
    dataset = Dataset(spark, data_dir)
    histories = dataset.feature_histories()
    return Vocabulary.of_train(dataset.features, histories).unknown_rates(
        dataset.features, histories
    )


def pack_query_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a training batch of at most 256 rows."""
    return assign_user_batches(Dataset(spark, data_dir).features)


def model_input_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return model inputs built from the baseline features."""
    dataset = Dataset(spark, data_dir)
    return run_model_input(dataset, dataset.tables, TableStore.scratch(spark))


def model_input_extended_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return model inputs with added rank, score and content features, indexing ids over all splits."""
    dataset = Dataset(spark, data_dir)
    output_store = TableStore.scratch(spark)
    return run_model_input(
        dataset,
        dataset.tables,
        output_store,
        rank_scores=True,
        content=True,
        vocabulary_scope="all",
    )


def light_model_input_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write model inputs directly from the stored candidates; return validation rows and training positives."""
    dataset = Dataset(spark, data_dir)
    return drop_sampled_negatives(
        run_light_input(dataset, Workspace.scratch(spark), dataset.tables)
    ).drop("sparse_ids")
