"""Connected components: distributed on Spark for graphs of any size, and in memory for graphs that fit in a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shoptrail.operators.skew import Lookup
from shoptrail.sources.scratch import store


def connected_components(
    input_edges: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Return (node, root) for each non-root node of a two-column edge list. A component's root is its smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the graph is a star forest,
    which takes a logarithmic number of steps even on a chain. The neighbors of a high-degree node are
    never collected: its minimum neighbor is computed by partial aggregation and joined back. Each step
    is materialized in ``scratch_dir``.
    """
    edges = store(_canonicalize_edges(input_edges), scratch_dir)
    while not _is_star_forest(edges):
        large_star = _build_min_neighbor_lookup(edges, "root", scratch_dir).join(
            edges, "left"
        )
        edges = store(
            _canonicalize_edges(large_star.select("node", coalesce("least", "root"))),
            scratch_dir,
        )
        small_star = _build_min_neighbor_lookup(edges, "node", scratch_dir).join(edges)
        source_node = when(col("root") == col("least"), col("node")).otherwise(
            col("root")
        )
        edges = store(
            _canonicalize_edges(small_star.select(source_node, "least")), scratch_dir
        )
    return edges


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each (left, right) pair in place.

    On entry and on return, ``roots`` maps each node to the smallest node in its component.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from its larger node to its smaller node, and deduplicate."""
    edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    return edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    ).distinct()


def _build_min_neighbor_lookup(
    edges: DataFrame, join_key: str, scratch_dir: str | None
) -> Lookup:
    return Lookup(
        store(
            edges.groupBy("node").agg(F.min("root")).toDF(join_key, "least"),
            scratch_dir,
        ),
        join_key,
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()
