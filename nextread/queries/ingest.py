"""Queries that load, validate and persist the raw data."""

from pyspark.sql import DataFrame, SparkSession

from nextread.operators import catalog
from nextread.operators.clicks import merge_logs
from nextread.operators.joins import union_named_tables
from nextread.queries.dataset import Dataset
from nextread.sources import deliveries
from nextread.sources.narrowing import downcast_integers
from nextread.sources.store import TableStore


def ingest_click_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid CSV lines as clicks, quarantine malformed ones, and return every line with its parse status."""
    raw_lines = TableStore(spark, folder).read("click_csv_lines")
    return deliveries.ingest_lines(raw_lines, TableStore.scratch(spark)).drop(
        "line_text"
    )


def merge_click_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the incoming CSV batch into the stored training clicks and return the updated table."""
    dataset = Dataset(spark, folder)
    store = TableStore.scratch(spark)
    deliveries.init_click_table(dataset.train_log, store)
    return deliveries.merge_delivery(
        deliveries.parse_lines(dataset.tables.read("click_csv_lines")), store
    )


def load_clicks_online(spark: SparkSession, folder: str) -> DataFrame:
    """Union and deduplicate the train and test click logs."""
    dataset = Dataset(spark, folder)
    return merge_logs(dataset.train_log, dataset.test_log)


def load_article_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Build and persist one L2-normalized embedding per article."""
    packed_vectors = catalog.pack_vectors(Dataset(spark, folder).wide_vectors)
    return TableStore.scratch(spark).build(
        "unit_vectors", lambda: catalog.normalize_vectors(packed_vectors)
    )


def article_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the article catalog with min-max scaled publication times."""
    return catalog.build_article_attributes(Dataset(spark, folder).articles).select(
        "click_article_id",
        "category_id",
        "words_count",
        "created_at_ts",
        "created_scaled",
    )


def narrow_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Downcast and persist the train log and catalog, and report the smallest integer type for each column."""
    source = TableStore(spark, folder)
    downcast_results = {
        name: downcast_integers(source.read(name))
        for name in ("train_click_log", "articles")
    }
    TableStore.scratch(spark).write_all(
        {name: df for name, (df, _) in downcast_results.items()}
    )
    reports = union_named_tables(
        {name: report for name, (_, report) in downcast_results.items()}, "table_name"
    )
    return reports.select(
        "table_name", "column_name", "min_value", "max_value", "narrow_type"
    )


def log_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicates, single-click users and unmatched articles for each click log."""
    dataset = Dataset(spark, folder)
    return catalog.log_coverage(
        dataset.train_log, dataset.test_log, dataset.articles, dataset.wide_vectors
    )
