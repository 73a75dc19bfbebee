"""Connected components over an edge list DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    when,
)

from nextread.operators.joins import with_join_hint
from nextread.sources.store import TableStore


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`id`, `label`) edges, return each `id` with the minimum id in its component as its `label`.

    The minimum id itself has no output row. Each iteration applies pointer jumping: a node's edge to its parent
    (its smallest neighbour) is redirected to its grandparent, and its other edges are moved to the parent. This
    repeats until every component is a star graph.
    """
    store = TableStore.scratch(edges.sparkSession)
    edges = store.write("links", _canonicalize_edges(edges, col("id"), col("label")))
    while True:
        endpoints = edges.select(
            stack(lit(2), "id", "label", "label", lit(None)).alias("id", "below")
        )
        is_unconverged = (count("*") > 1).alias("is_unsettled")
        nodes = endpoints.groupBy("id").agg(
            F.min("below").alias("parent"), is_unconverged
        )
        nodes = store.write("parents", nodes.where(col("parent").isNotNull()))
        n_nodes, n_unconverged = nodes.agg(count("*"), count_if("is_unsettled")).first()
        if not n_unconverged:
            return edges
        parents = with_join_hint(nodes.select("id", "parent"), n_rows=n_nodes)
        joined_edges = edges.join(parents, "id").join(
            parents.toDF("label", "beyond"), "label", "left"
        )
        src = when(col("label") == col("parent"), col("id")).otherwise(col("parent"))
        edges = store.write(
            "links", _canonicalize_edges(joined_edges, src, coalesce("beyond", "label"))
        )


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Drop self-loops, orient each edge from the larger id to the smaller, and deduplicate."""
    valid_edges = edges.where(src != dst)
    return valid_edges.select(
        greatest(src, dst).alias("id"), least(src, dst).alias("label")
    ).distinct()
