"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.skew import salted_join
from reelrank.runtime import SKEWED_KEY_ROWS, materialize

_EDGES_PER_TASK = 100_000


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Replace one task's ``2 x n`` edge array with an edge from each node to the smallest node in its component."""
    nodes, (src, dst) = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots_differ := (src := roots[src]) != (dst := roots[dst])).any():
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node of the materialized ``a, b`` edges.

    A component's root is its smallest node. In each iteration, every node takes its smallest
    neighbour as parent. Edges to a parent are redirected to the grandparent, and all other edges to
    the parents of their endpoints (Liu and Tarjan, 2019). The edge count never grows, and long
    chains halve in each iteration. Minima are aggregated before the shuffle and the joins are
    salted, so the hub of a huge component does not cause a skewed task.
    """
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    edges = input_edges.filter(F.col("a") != F.col("b")).select(
        *endpoints, F.lit(True).alias("moved")
    )
    while (
        stats := edges.agg(
            F.max("moved").alias("moved"), F.count("*").alias("size")
        ).first()
    )["moved"]:
        num_partitions = math.ceil(stats["size"] / _EDGES_PER_TASK)
        skewed_keys = (
            None if stats["size"] > SKEWED_KEY_ROWS.of(input_edges.sparkSession) else []
        )
        parents = materialize(
            edges.groupBy("node")
            .agg(F.min("root").alias("parent"))
            .coalesce(num_partitions)
        )
        pairs = salted_join(edges.drop("moved"), parents, "node", heavy=skewed_keys)
        pairs = salted_join(
            pairs, parents.toDF("root", "above"), "root", "left", skewed_keys
        )

        is_parent_edge = F.col("root") == F.col("parent")
        a = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        b = F.coalesce("above", "root")
        pairs = pairs.filter(a != b).select(
            a.alias("a"),
            b.alias("b"),
            (~is_parent_edge | F.isnotnull("above")).alias("moved"),
        )
        edges = materialize(
            pairs.groupBy(*endpoints)
            .agg(F.max("moved").alias("moved"))
            .coalesce(num_partitions)
        )
    return edges.drop("moved")
