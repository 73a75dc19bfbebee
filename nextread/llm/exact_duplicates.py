"""Exact deduplication via a tree merge of sorted digest runs, using only DataFrame functions.

Documents are hash-partitioned by id across 2^b nodes, each of which sorts its digests into a run. In each round,
nodes whose ids differ only in a few bits exchange runs as in a binomial tree: each node splits its run on that many
additional digest bits and merges the segments it receives. A node therefore covers more documents but a narrower
digest range after every round, so run length stays stable and duplicates collapse to one entry per run.

At every level, adjacent entries are treated as duplicates only if their SHA-256, byte length and a second,
independent hash all match. Merging duplicates keeps the minimum rank and sums the counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    conv,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from nextread.llm.skew import salted_join
from nextread.llm.texts import text_or_empty, row_as_struct
from nextread.operators.joins import with_join_hint
from nextread.options import require_option
from nextread.session import checkpoint

KEEP_STRATEGIES = ("smallest", "largest")
RUN_LENGTH = 4096
BITS_PER_EXCHANGE = 4

_PREFIX_BITS = 56

# Size of an id plus its fingerprint, in numeric values. Used to choose the join hint.
_KEY_VALUES = 11


def find_exact_duplicates(documents: DataFrame, keep: str = "largest") -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Texts are compared by their bytes, with null treated as empty. `keep` selects the id to retain in each duplicate
    group: "smallest" or "largest". Repeated rows are all counted and get the same result. A null id is retained only
    if its group has no non-null id.
    """
    return _group_by_fingerprint(documents, keep).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("print.digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame, keep: str = "largest") -> DataFrame:
    """Return the row that `find_exact_duplicates` keeps for each distinct text, once even if that row is repeated.

    Texts are shuffled only if the set of duplicate keys is too large to broadcast.
    """
    key = struct("doc_id", "print").alias("key")
    duplicates = (
        _group_by_fingerprint(documents, keep)
        .where(col("group_size") > 1)
        .groupBy(key, "kept")
        .count()
    )
    drop_keys = checkpoint(
        duplicates.where(~col("kept") | (col("count") > 1)).drop("count")
    )
    rows = _compute_fingerprints(documents, row_as_struct()).select(key, "row")
    deduped = rows.join(with_join_hint(drop_keys, _KEY_VALUES), "key", "left_anti")
    if not (repeated := drop_keys.where("kept")).isEmpty():
        deduped = deduped.union(
            rows.join(
                with_join_hint(repeated, _KEY_VALUES), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def merge_runs(
    entries: DataFrame, n_entries: int, run_length: int = RUN_LENGTH
) -> DataFrame:
    """Aggregate (`print`, `rank`) rows into one sorted run per `node`, with one entry per fingerprint.

    Each `run` is an array of (`prefix`, `print`, `rank`, `count`) with up to roughly `run_length` entries. Nodes are
    ordered by digest range.
    """
    node_bits = (max(n_entries - 1, 0) // run_length).bit_length()
    leaf_node = pmod(xxhash64("rank"), lit(2**node_bits)).alias("node")
    counts = entries.groupBy(leaf_node, "print").agg(
        F.min("rank").alias("rank"), F.count("*").alias("count")
    )
    prefix = conv(F.hex(substring("print.digest", 1, _PREFIX_BITS // 8)), 16, 10).cast(
        "long"
    )
    entry = struct(prefix.alias("prefix"), "print", "rank", "count")
    runs = counts.groupBy("node").agg(sort_array(collect_list(entry)).alias("run"))
    for bit_offset in range(0, node_bits, BITS_PER_EXCHANGE):
        runs = _merge(
            _exchange_runs(
                runs,
                node_bits,
                bit_offset,
                min(BITS_PER_EXCHANGE, node_bits - bit_offset),
            )
        )
    return runs


def _compute_fingerprints(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    text = text_or_empty()
    fields = {
        "digest": unhex(sha2(text, 256)),
        "n_bytes": octet_length(text),
        "witness": xxhash64(text),
    }
    fingerprint = struct(*[field.alias(name) for name, field in fields.items()])
    return documents.select("doc_id", fingerprint.alias("print"), *extra_cols)


def _group_by_fingerprint(documents: DataFrame, keep: str) -> DataFrame:
    """Return `doc_id`, `print`, `keep_id`, `group_size` and `kept` for every row."""
    # Bitwise NOT reverses the id order without overflow and is its own inverse.
    rank_fn = (
        bitwise_not
        if require_option(keep, KEEP_STRATEGIES, "keep") == "largest"
        else col
    )
    fingerprints = checkpoint(_compute_fingerprints(documents))
    n_rows = fingerprints.count()
    runs = merge_runs(
        fingerprints.select("print", rank_fn("doc_id").alias("rank")), n_rows
    )
    duplicates = runs.select(inline("run")).where(col("count") > 1)
    groups = checkpoint(
        duplicates.select(
            "print", rank_fn("rank").alias("keep_id"), col("count").alias("group_size")
        )
    )
    keep_id = coalesce("keep_id", "doc_id")
    return salted_join(
        fingerprints, groups, "print", n_rows, "doc_id", "left"
    ).withColumns(
        {
            "keep_id": keep_id,
            "group_size": coalesce("group_size", lit(1)),
            "kept": keep_id.eqNullSafe(col("doc_id")),
        }
    )


def _exchange_runs(
    runs: DataFrame, node_bits: int, bit_offset: int, n_bits: int
) -> DataFrame:
    """Split runs on the next `n_bits` of the digest and assign each segment to a target node.

    The target id is the source id shifted left, with its top bits dropped and the digest bits appended.
    """

    def get_segment(digit: Column) -> Column:
        shift = _PREFIX_BITS - bit_offset - n_bits
        return F.filter(
            "run", lambda entry: shiftright(entry["prefix"], shift) % 2**n_bits == digit
        )

    segments = transform(sequence(lit(0), lit(2**n_bits - 1)), get_segment)
    target_node = shiftleft("node", n_bits) % 2**node_bits + col("digit")
    exploded = runs.select(
        "node", posexplode_outer(segments).alias("digit", "run")
    ).where(size("run") > 0)
    return exploded.select(target_node.alias("node"), "run")


def _merge(segments: DataFrame) -> DataFrame:
    """Merge each node's segments and combine adjacent duplicates. Spark's array sort merges the presorted runs."""
    merged = col("merged")

    def combine(start: Column, stop: Column) -> Column:
        def accumulate(acc: Column, index: Column) -> Column:
            rank = least(acc["rank"], merged[index]["rank"])
            count = acc["count"] + merged[index]["count"]
            return acc.withField("rank", rank).withField("count", count)

        return aggregate(
            sequence(start, stop - 1),
            merged[start].withField("count", lit(0).cast("long")),
            accumulate,
        )

    def is_boundary(index: Column) -> Column:
        return ~get(merged, index)["print"].eqNullSafe(get(merged, index - 1)["print"])

    n_unique = size("edges") - 1
    return (
        segments.groupBy("node")
        .agg(sort_array(flatten(collect_list("run"))).alias("merged"))
        .withColumn("edges", F.filter(sequence(lit(0), size(merged)), is_boundary))
        .select(
            "node",
            zip_with(
                F.slice("edges", 1, n_unique), F.slice("edges", 2, n_unique), combine
            ).alias("run"),
        )
    )
