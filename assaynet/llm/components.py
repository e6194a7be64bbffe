"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join on node ids, so skew from high-degree nodes is handled by
map-side aggregation and adaptive query execution. Even a long chain converges in a logarithmic
number of iterations.
"""

from __future__ import annotations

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

from assaynet.llm.frames import Materialiser


def connected_components(pairs: DataFrame, materialiser: Materialiser) -> DataFrame:
    """Map each ``id`` in an edge list of two integer columns to its component's minimum id.

    That minimum id, the ``root``, has no row of its own.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        greatest(*node_cols).alias("id"), least(*node_cols).alias("root")
    )
    edges = materialiser(edges.filter("id != root").distinct())
    while not _is_star_forest(edges):
        edges = materialiser(_small_star(_large_star(edges)))
    return edges


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node of each node's component, given in-memory edge endpoints."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("id").alias(key_col)).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return joined.select("id", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_id = when(col("root") == col("lowest"), col("id")).otherwise(col("root"))
    joined = edges.join(_min_neighbours(edges, "id"), "id")
    return joined.select(source_id.alias("id"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "id")).alias("is_higher", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_higher").alias("is_higher"), count("*").alias("n")
    )
    return nodes.filter("is_higher = 1 AND n > 1").count() == 0
