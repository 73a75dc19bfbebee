"""Schemas and readers for the four raw inputs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from nextread.columns import CLICK_KEYS, CONTEXT_COLS, require_columns
from nextread.operators.catalog import get_vector_columns
from nextread.sources.store import TableStore

CLICK_LOG_SCHEMA = StructType(
    [StructField(name, LongType()) for name in CLICK_KEYS]
    + [StructField(name, IntegerType()) for name in CONTEXT_COLS]
)
ARTICLES_SCHEMA = StructType(
    [
        StructField("article_id", LongType()),
        StructField("category_id", LongType()),
        StructField("created_at_ts", LongType()),
        StructField("words_count", IntegerType()),
    ]
)

# Accept non-finite values as written by Python tools. Spark still parses NaN and Infinity.
_NON_FINITE_CSV_OPTIONS = {
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or folder, failing on any header or value that does not match the schema."""
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_NON_FINITE_CSV_OPTIONS,
    )


def read_vector_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide-format embedding CSV, taking the dimensions from its header without inferring types."""
    header = spark.read.csv(path, header=True)
    require_columns(header, ["article_id"], "The vector table")
    column_types = {"article_id": LongType()} | dict.fromkeys(
        get_vector_columns(header.columns), FloatType()
    )
    fields = [
        StructField(name, column_types.get(name, StringType()))
        for name in header.columns
    ]
    return read_csv(spark, path, StructType(fields))


@dataclass(frozen=True)
class RawInputs:
    """Reader for a folder containing `train_click_log`, a test log, `articles` and `articles_emb`.

    Each input is read from `<name>.csv` unless a Parquet table of that name exists. Inputs are loaded lazily,
    so an offline run needs no test log. CSV files that jobs scan several times are parsed only once.
    """

    spark: SparkSession
    folder: str
    test_log_name: str = "test_click_log"

    @cached_property
    def train_log(self) -> DataFrame:
        return self._table("train_click_log", CLICK_LOG_SCHEMA)

    @cached_property
    def test_log(self) -> DataFrame:
        return self._table(self.test_log_name, CLICK_LOG_SCHEMA)

    @cached_property
    def articles(self) -> DataFrame:
        return self._table("articles", ARTICLES_SCHEMA)

    @cached_property
    def wide_vectors(self) -> DataFrame:
        if self.tables.has("articles_emb"):
            return self.tables.read("articles_emb")
        return read_vector_csv(self.spark, f"{self.folder}/articles_emb.csv")

    @property
    def tables(self) -> TableStore:
        """The store for Parquet tables in the input folder."""
        return TableStore(self.spark, self.folder)

    def _table(self, name: str, schema: StructType) -> DataFrame:
        if self.tables.has(name):
            return self.tables.read(name)
        return TableStore.scratch(self.spark).write(
            name, read_csv(self.spark, f"{self.folder}/{name}.csv", schema)
        )
