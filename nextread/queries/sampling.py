"""Queries that label candidates, sample negatives and validate the samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextread.columns import USER_ARTICLE_KEYS, SPLIT_COL
from nextread.operators import labels, sampling
from nextread.queries.dataset import Dataset
from nextread.session import checkpoint
from nextread.sources.store import TableStore


def label_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank and label the stored candidates for train, validation and test users."""
    dataset = Dataset(spark, folder)
    users = labels.get_user_splits_and_targets(
        dataset.targets(), dataset.user_split, dataset.test_log
    )
    labeled = labels.label_candidates(dataset.candidates, users)
    return labeled.select(
        *USER_ARTICLE_KEYS, SPLIT_COL, "score", "recall_rank", "label", "has_positive"
    )


def labeled_candidate_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the labeled candidates into per-user arrays for listwise training."""
    return labels.collect_labeled_lists(label_candidates(spark, folder))


def hit_miss_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count recall hit and miss users per split before sampling, giving an upper bound on ranker performance."""
    return labels.compute_class_balance(label_candidates(spark, folder))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize user counts, list sizes and positives for each split of the feature table."""
    return labels.compute_class_balance(Dataset(spark, folder).features)


def query_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count feature rows and positives per user, giving the query group sizes for listwise training."""
    return labels.compute_list_sizes(Dataset(spark, folder).features)


def sample_negatives_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to 12 negatives per user, persist the sample, and return one row per user and bucket."""
    dataset = Dataset(spark, folder)
    sampled = sampling.sample_by_bucket(
        labels.label_candidates(dataset.candidates, dataset.targets())
    )
    buckets = sampling.bucket_contents(
        TableStore.scratch(spark).write("kept_rows", sampled)
    )
    return buckets.withColumnRenamed("neg_bucket", "bucket_name").drop("sample_prob")


def sample_negatives_two_way(spark: SparkSession, folder: str) -> DataFrame:
    """Return all labeled candidates with per-user and per-article sampling flags, and persist the sampled rows."""
    dataset = Dataset(spark, folder)
    flagged = checkpoint(
        sampling.sample_two_way(
            labels.label_candidates(dataset.candidates, dataset.targets())
        )
    )
    TableStore.scratch(spark).write(
        "kept_rows",
        flagged.where("is_kept").select(
            *USER_ARTICLE_KEYS, "score", "recall_rank", "label"
        ),
    )
    return flagged.select(
        *USER_ARTICLE_KEYS,
        "label",
        "user_quota",
        "article_quota",
        "by_user",
        "by_article",
        "is_kept"
    )


def validate_sampling_metadata(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Return training rows with an invalid sampling probability or bucket; in strict mode, raise if any exist."""
    train_features = Dataset(spark, folder).train_features
    if strict:
        sampling.require_valid_metadata(train_features)
    return sampling.metadata_violations(train_features)


def sampling_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the sampled training rows by bucket."""
    return sampling.sampling_diagnostics(Dataset(spark, folder).train_features)


def negative_depth_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the recall rank distributions of train and validation negatives to show sampling bias."""
    return sampling.negative_depths(
        Dataset(spark, folder).features.where(col(SPLIT_COL) != "test"), [SPLIT_COL]
    )
