"""Iterative graph algorithms: connected components and linked-list traversal.

Both converge in a number of iterations logarithmic in the longest path, and checkpoint every
iteration so that losing an executor only recomputes the current one.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode_outer, expr

from supplymart.operators.shuffles import skew_safe_join
from supplymart.workspace import checkpoint

# Per-task memory limits. They affect how work is distributed, never the results.
BATCHES_PER_COLLAPSE = 100
MAX_LINKS_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge (``a``, ``b``) with the minimum node id of its ``component``.

    Each iteration contracts the subgraph within each partition, then applies the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until
    every component is a star centred on its minimum node.
    """
    edges = checkpoint(
        edges.filter("a <> b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
    )
    # Larger partitions converge in fewer iterations, so use as few as the per-task limit allows.
    num_partitions = max(1, math.ceil(edges.count() / MAX_LINKS_PER_TASK))
    while True:
        edges = checkpoint(_contract_within_partitions(edges.coalesce(num_partitions)))
        if _is_star_forest(edges):
            return edges.distinct().toDF("node", "component")
        edges = _small_star(_large_star(edges)).distinct()


def traverse_chains(
    links: DataFrame, max_links_per_task: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Return the ``node`` values reachable from the start of each ``chain``.

    ``links`` has one row per node: ``chain``, a ``node`` id that is unique across chains, ``is_start``
    and ``successor`` (null for a terminal node). Traversal also stops on a cycle. Chains that fit in
    one task are traversed in memory; longer ones use distributed pointer doubling.
    ``links`` is read several times, so callers should checkpoint it first.
    """
    links = links.select("chain", "node", "is_start", "successor")
    long_chains = (
        links.groupBy("chain")
        .count()
        .filter(col("count") > max_links_per_task)
        .select("chain")
    )
    if long_chains.isEmpty():
        return _traverse_locally(links)
    short_chain_links, long_chain_links = (
        skew_safe_join(links, long_chains, "chain", how)
        for how in ("left_anti", "left_semi")
    )
    return _traverse_locally(short_chain_links).unionByName(
        _traverse_by_pointer_doubling(long_chain_links)
    )


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    batch_limit = BATCHES_PER_COLLAPSE

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batch_limit)):
            table = pa.Table.from_batches(chunk)
            endpoints = np.concatenate(
                [table["high"].to_numpy(), table["low"].to_numpy()]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            high, low = np.split(node_indices, 2)
            root = np.arange(len(nodes))
            while (root[high] != root[low]).any():
                # Union-find: link each edge's larger root to the smaller one, then compress paths.
                np.minimum.at(
                    root,
                    np.maximum(root[high], root[low]),
                    np.minimum(root[high], root[low]),
                )
                while (root[root] != root).any():
                    root = root[root]
            is_leaf = nodes[root] != nodes
            yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[root][is_leaf]})

    return edges.mapInArrow(contract_partition, "high bigint, low bigint")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy(col("high").alias("node"))
        .agg(F.min("low").alias("lowest"))
        .toDF("low", "lowest")
    )
    return skew_safe_join(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return skew_safe_join(edges, min_neighbours, "high").selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node maps to exactly one centre, with each centre mapping to itself."""
    node_centres = edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS centre"
    )
    return (
        node_centres.groupBy("node")
        .agg(expr("min(centre) < max(centre) AS torn"))
        .filter("torn")
        .isEmpty()
    )


def _traverse_locally(links: DataFrame) -> DataFrame:
    @arrow_udf("array<bigint>")
    def traverse(start_nodes: pa.Array, successor_maps: pa.Array) -> pa.Array:
        paths = []
        for node, successors in zip(start_nodes.to_pylist(), successor_maps):
            unvisited, visited = dict(successors.as_py()), []
            while node in unvisited:
                visited.append(node)
                node = unvisited.pop(node)
            paths.append(visited)
        return pa.array(paths, pa.list_(pa.int64()))

    chains = links.groupBy("chain").agg(
        expr("max(IF(is_start, node, NULL)) AS start"),
        expr("map_from_entries(collect_list(struct(node, successor))) AS successors"),
    )
    return chains.select(
        explode_outer(traverse("start", "successors")).alias("node")
    ).filter("node IS NOT NULL")


def _traverse_by_pointer_doubling(links: DataFrame) -> DataFrame:
    """Find reachable nodes by pointer doubling.

    After k iterations, ``jump`` points 2^k steps ahead and the first 2^k nodes are marked ``reached``.
    """
    state = links.selectExpr("node", "successor AS jump", "is_start AS reached")
    previous_count = -1
    while (reached_count := state.filter("reached").count()) > previous_count:
        previous_count = reached_count
        jump_targets = (
            state.filter("reached AND jump IS NOT NULL")
            .selectExpr("jump AS node", "true AS landed")
            .distinct()
        )
        next_jumps = state.selectExpr("node AS jump", "jump AS further")
        doubled = skew_safe_join(
            state.join(jump_targets, "node", "left"), next_jumps, "jump", "left"
        )
        state = checkpoint(
            doubled.selectExpr(
                "node", "further AS jump", "reached OR landed IS NOT NULL AS reached"
            )
        )
    return state.filter("reached").select("node")
