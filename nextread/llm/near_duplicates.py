"""Near-duplicate detection using b-bit MinHash.

1. Compute a packed signature and LSH band keys per document in one pass, then collapse exact duplicates.
2. Compare the signatures of documents that share a band to form candidate clusters.
3. In oversized clusters, such as pages from one template, prune documents with too many unique shingles.
4. Shuffle only the remaining candidates' texts to verify matches on the full shingle sets.

No step materializes candidate pairs (see `linking`). Matching near-duplicates take linear time regardless of their
number. Only documents just below the threshold that cannot be pruned are compared with all others in their buckets.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    first,
    floor,
    greatest,
    lit,
)

from nextread.functions.matrices import to_list_array
from nextread.llm.linking import Linker
from nextread.llm.minhash import MinHash
from nextread.llm.skew import salted_join
from nextread.llm.texts import map_texts, valid_utf8_text, row_as_struct
from nextread.operators.joins import with_join_hint
from nextread.session import checkpoint
from nextread.sources.store import TableStore

TILE_DOCUMENTS = 4096

# A document's weight in a tile increases by one per this many bytes of text.
_BYTES_PER_WEIGHT = 1024
_SKETCH_SCHEMA = "struct<n_shingles: long, n_bytes: long, digest: binary, signature: binary, buckets: array<long>>"


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` per row.

    Rows with a null id, null text or no words never match and are always kept. Duplicate rows get the same result.
    `tile_documents` only controls the amount of work per task.
    """
    store = TableStore.scratch(documents.sparkSession)
    sketch = map_texts(
        documents, lambda: partial(_compute_sketches, minhash), _SKETCH_SCHEMA
    ).alias("sketch")
    sketches = store.write(
        "sketches", documents.select("doc_id", sketch).select("doc_id", "sketch.*")
    )
    is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    unique_sketches = store.write(
        "distinct",
        sketches.where(is_eligible)
        .groupBy("digest")
        .agg(
            F.min("doc_id").cast("long").alias("id"),
            count("*").alias("group_size"),
            *[
                first(name).alias(name)
                for name in ("n_shingles", "n_bytes", "signature", "buckets")
            ],
        ),
    )
    n_rows = sketches.count()

    signatures = unique_sketches.select("id", col("signature").alias("payload"))
    clusters = Linker(signatures, minhash.screen, tile_documents).components(
        _group_by_band(unique_sketches), n_rows * minhash.bands
    )
    texts = documents.select(
        col("doc_id").alias("id"), valid_utf8_text().cast("binary").alias("payload")
    )
    candidates = _prune_isolated_members(
        _group_by_cluster(unique_sketches, clusters), documents, minhash, tile_documents
    )
    components = Linker(texts, minhash.confirm, tile_documents).components(
        candidates, n_rows
    )

    labelled = unique_sketches.join(with_join_hint(components), "id", "left")
    labelled = labelled.where(col("label").isNotNull() | (col("group_size") > 1))
    labels = checkpoint(
        labelled.select("digest", "group_size", coalesce("label", "id").alias("label"))
    )
    joined = salted_join(
        sketches.where(is_eligible), labels, "digest", n_rows, "doc_id", "left"
    )
    component = coalesce("label", "doc_id")
    return joined.unionByName(
        sketches.where(~is_eligible), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Deduplicate with `find_near_duplicates`, keeping the rows with the smallest id in each component."""
    duplicate_ids = checkpoint(
        find_near_duplicates(documents, minhash).where(~col("kept")).select("doc_id")
    )
    return (
        documents.select(row_as_struct(), "doc_id")
        .join(with_join_hint(duplicate_ids), "doc_id", "left_anti")
        .select("row.*")
    )


def _compute_sketches(minhash: MinHash, texts: pa.Array) -> pa.StructArray:
    texts = texts.cast(pa.binary()).tolist()
    shingle_sets = [minhash.shingle_hashes(text) for text in texts]
    min_hashes = np.array([minhash.minima(hashes) for hashes in shingle_sets])
    return pa.record_batch(
        {
            "n_shingles": [len(hashes) for hashes in shingle_sets],
            "n_bytes": [len(text) for text in texts],
            "digest": [hashlib.sha256(text.lower()).digest() for text in texts],
            "signature": minhash.signatures(min_hashes),
            "buckets": to_list_array(minhash.buckets(min_hashes)),
        }
    ).to_struct_array()


def _group_by_band(unique_sketches: DataFrame) -> DataFrame:
    members = unique_sketches.select("id", explode("buckets").alias("group"))
    return members.withColumns({"weight": lit(1), "buckets": array("group")})


def _group_by_cluster(unique_sketches: DataFrame, clusters: DataFrame) -> DataFrame:
    members = clusters.union(clusters.select("label", "label").distinct()).toDF(
        "id", "group"
    )
    weight = 1 + floor(col("n_bytes") / _BYTES_PER_WEIGHT)
    members = with_join_hint(members, n_rows=2 * clusters.count())
    members = unique_sketches.join(members, "id").withColumn("weight", weight)
    return checkpoint(members.select("group", "id", "weight", "buckets", "n_shingles"))


def _prune_isolated_members(
    members: DataFrame, documents: DataFrame, minhash: MinHash, tile_documents: int
) -> DataFrame:
    """Prune members that provably have no match from clusters larger than a tile, in linear time.

    A document can only share shingles that occur elsewhere in its cluster. Assuming it shares all of them with the
    cluster's smallest set gives an upper bound on its Jaccard similarity. If that bound is below the threshold, the
    document needs no comparisons.
    """
    clusters = members.groupBy("group").agg(
        F.sum("weight").alias("total"), F.min("n_shingles").alias("smallest")
    )
    large_clusters = checkpoint(clusters.where(col("total") > tile_documents))
    if not (n_large_clusters := large_clusters.count()):
        return members

    def hash_shingles(texts: pa.Array) -> pa.ListArray:
        shingle_sets = [
            minhash.shingle_hashes(text).view(np.int64)
            for text in texts.cast(pa.binary()).tolist()
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    large_cluster_members = checkpoint(
        members.drop("buckets").join(
            with_join_hint(large_clusters, n_rows=n_large_clusters), "group"
        )
    )
    hashes = map_texts(documents, lambda: hash_shingles, "array<long>")
    unique_shingle_counts = (
        documents.select(col("doc_id").alias("id"), "text")
        .join(with_join_hint(large_cluster_members.select("id", "group")), "id")
        .select("group", "id", explode_outer(hashes).alias("shingle"))
        .groupBy("group", "shingle")
        .agg(F.min("id").alias("id"), F.max("id").alias("last_id"))
        .where(col("id") == col("last_id"))
        .groupBy("id")
        .count()
    )
    max_overlap = col("n_shingles") - col("count")
    min_union = col("count") + greatest("smallest", max_overlap)
    isolated = large_cluster_members.join(unique_shingle_counts, "id").where(
        100 * max_overlap < minhash.min_percent * min_union
    )
    return checkpoint(members.join(isolated.select("id"), "id", "left_anti"))
