"""Connected components of a graph given as an edge list.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): alternating
large-star and small-star steps turn every component into a star around its minimum node within a
few iterations, and neither step collects a node's neighbours in a single task.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from perilscope.runtime import broadcast_if_small, materialize

# Number of Arrow batches of edges that a task merges at a time.
BATCHES_PER_MERGE = 50
# More edges per task means more local merging and fewer iterations.
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component` ID and component `size`.

    A component is identified by its minimum node. Self-loops are ignored.
    """
    stars = _contract_to_stars(_orient_edges(edges.toDF("one", "other")), rewire=False)
    sizes = materialize(stars.groupBy("low").agg(expr("count(*) + 1 AS size")))
    leaves = stars.join(broadcast_if_small(sizes), "low").selectExpr(
        "high AS node", "low AS component", "size"
    )
    return leaves.unionByName(
        sizes.selectExpr("low AS node", "low AS component", "size")
    )


def _contract_to_stars(edges: DataFrame, rewire: bool = True) -> DataFrame:
    """Connect every non-root node directly to its component's root, the minimum node.

    Leaves whose only edge leads to a lower node are pruned and take their neighbour's root at the
    end. After the first pruning, the graph is often small enough to merge without the large-star
    and small-star steps.
    """
    edges = materialize(_contract_within_partitions(edges))
    non_star_nodes = materialize(_non_star_nodes(edges))
    if non_star_nodes.isEmpty():
        return edges
    non_star_nodes = broadcast_if_small(non_star_nodes)
    core_edges = edges.join(non_star_nodes, "high", "left_semi")
    core_stars = _contract_to_stars(
        _small_star(materialize(_large_star(core_edges)))
        if rewire
        else core_edges.distinct()
    )
    roots = broadcast_if_small(core_stars.toDF("low", "root"))
    leaves = edges.join(non_star_nodes, "high", "left_anti").join(roots, "low", "left")
    return materialize(
        core_stars.unionByName(leaves.selectExpr("high", "coalesce(root, low) AS low"))
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient each (`one`, `other`) edge from `high` to `low`, dropping self-loops and duplicates."""
    oriented_edges = edges.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    return oriented_edges.where("high != low").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return broadcast_if_small(materialize(min_neighbours))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of that node and its neighbours."""
    joined = edges.join(_min_neighbours(edges), expr("node = low"), "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum among them."""
    joined = edges.join(_min_neighbours(edges), expr("node = high"))
    return _orient_edges(
        joined.selectExpr("IF(low = lowest, high, low) AS one", "lowest AS other")
    )


def _non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are the `high` endpoint of an edge and have a degree above one."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (high, links_down)"
    )
    nodes = endpoints.groupBy("high").agg(
        expr("bool_or(links_down) AND count(*) > 1 AS tangled")
    )
    return nodes.where("tangled").select("high")


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars with a local union-find, to save iterations."""
    batches_per_merge = BATCHES_PER_MERGE

    def merge_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, batches_per_merge)):
            nodes, endpoints = np.unique(
                pd.concat(chunk).to_numpy(), return_inverse=True
            )
            endpoints = endpoints.reshape(-1, 2)
            root = np.arange(len(nodes))
            while len(endpoints):
                np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
                while (root != root[root]).any():
                    root = root[root]
                endpoints = root[endpoints]
                endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
            is_leaf = root != np.arange(len(nodes))
            yield pd.DataFrame({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})

    edges = materialize(edges)
    return edges.coalesce(
        max(1, math.ceil(edges.count() / EDGES_PER_TASK))
    ).mapInPandas(merge_batches, edges.schema)
