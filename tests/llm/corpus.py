"""Synthetic documents and brute-force reference implementations shared across tests."""

import random
import re
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "a",
    "12 345",
    "   two  spaces ",
    "nul\0byte",
    "▁mark▁ ▁",
    "<s></s><unk><0x41>",
    "<|endoftext|> x<|startoftext|>",
    "İSTANBUL ΟΔΟΣ J̌ é ́",
    "no\xa0break  \x85\x1c end.",
    "東京は晴れ。🧬🧬 \U0010ffff",
    "it's 'tis don't, won't.'s",
    "a" * 5000,
    " " * 777 + "x",
    "word " * 30_000,
]

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "id",
    "label",
    "group",
    "print",
    "salt",
    "size",
    "key",
    "score",
    "kept",
    "n_tokens",
    "ids",
    "found",
    "copies",
    "rank",
    "group_size",
    "digest",
    "repeat",
    "col",
)


def documents(spark: SparkSession, texts: list, **columns: list) -> DataFrame:
    """Create a documents DataFrame with extra columns to test name collisions. Ids start at 0 unless provided."""
    n = len(texts)
    base_columns = {
        "doc_id": pa.array(columns.get("doc_id", range(n)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(columns.get("lang", [None] * n), pa.string()),
        "source": pa.array(columns.get("source", [None] * n), pa.string()),
    }
    return spark.createDataFrame(
        pa.table(
            base_columns
            | {
                name: pa.array([name] * n, pa.string())
                for name in CONFLICTING_COLUMN_NAMES
            }
        )
    )


def make_edge_case_documents(spark: SparkSession) -> tuple[DataFrame, list[tuple]]:
    """Return `EDGE_CASE_TEXTS`, a duplicate row, and null and extreme ids as a DataFrame and `(id, text or "")` pairs."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, "said twice"),
        (100, "said twice"),
        (None, "no id"),
    ]
    rows += [(-(2**63), "lowest id"), (2**63 - 1, "highest id")]
    df = documents(
        spark, [text for _, text in rows], doc_id=[doc_id for doc_id, _ in rows]
    )
    return df, [(doc_id, text or "") for doc_id, text in rows]


def sorted_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as tuples, sorted by `repr` for null-safe ordering."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def connected_component_labels(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def expected_near_duplicate_clusters(texts: list) -> list[int]:
    """Return each text's near-duplicate cluster label, based on all-pairs Jaccard similarity."""
    shingle_sets = [
        (index, shingle_set)
        for index, shingle_set in enumerate(map(shingles, texts))
        if shingle_set
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if 100 * len(a & b) >= 75 * len(a | b)
    ]
    return connected_component_labels(len(texts), edges)
