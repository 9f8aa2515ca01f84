"""Compute the connected components of a graph of any size and shape by iterative contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import kernels
from cartlens.sources.files import ScratchDir

# Maximum number of edges to process in a single task (about one second of work).
MAX_TASK_EDGES = 200_000

_SALT_BUCKETS = 256


def _with_leader(
    directed_edges: DataFrame, node_col: str, neighbour_col: str, seed: int
) -> DataFrame:
    """Add ``<node_col>_leader``, the id with the lowest hash among the node and its neighbours.

    High-degree nodes can cause skew, so the edges are salted. The leader is chosen from one
    candidate per salt bucket and joined back with the salt as part of the join key.
    """
    salted_edges = directed_edges.withColumn(
        "salt", F.pmod(F.xxhash64(neighbour_col), F.lit(_SALT_BUCKETS))
    )
    candidates = [
        F.expr(f"struct(xxhash64({seed}, {name}) AS draw, {name} AS id)")
        for name in (node_col, neighbour_col)
    ]
    leaders = (
        salted_edges.groupBy(node_col, "salt")
        .agg(F.min(F.least(*candidates)).alias("best"))
        .select(
            node_col,
            "salt",
            F.min("best")
            .over(Window.partitionBy(node_col))["id"]
            .alias(f"{node_col}_leader"),
        )
    )
    return salted_edges.join(leaders, [node_col, "salt"]).drop("salt")


def _contract(
    edges: DataFrame, seed: int, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Merge every node into its leader and return the node-to-leader mapping and the remaining edges."""
    directed_edges = edges.union(edges.select("b", "a"))
    edges_with_leader = scratch.stage(_with_leader(directed_edges, "a", "b", seed))
    leader_mapping = edges_with_leader.select(
        F.col("a").alias("node"), F.col("a_leader").alias("leader")
    ).distinct()
    remaining_edges = (
        _with_leader(edges_with_leader, "b", "a", seed)
        .filter(F.col("a_leader") < F.col("b_leader"))
        .select(F.col("a_leader").alias("a"), F.col("b_leader").alias("b"))
        .distinct()
    )
    return leader_mapping, scratch.stage(remaining_edges)


def connected_components(
    edges: DataFrame, scratch: ScratchDir, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (string columns ``a``, ``b``) with its ``component``.

    Each iteration rehashes the nodes with a new seed and shrinks the graph by a constant factor in
    expectation, so the iteration count is logarithmic even for long chains (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). Once at most ``max_task_edges`` edges
    remain, they are processed in a single task. The result reads from ``scratch``.
    """
    edges = scratch.stage(edges.select("a", "b"))
    leader_mappings: list[DataFrame] = []
    while edges.count() > max_task_edges:
        leader_mapping, edges = _contract(edges, len(leader_mappings), scratch)
        leader_mappings.append(leader_mapping)

    labels = edges.repartition(1).mapInArrow(
        kernels.label_components, "node string, component string"
    )
    for leader_mapping in reversed(leader_mappings):
        # Stage the labels so both join sides are plain shuffles and skewed partitions can be split.
        leader_labels = scratch.stage(labels).withColumnRenamed("node", "leader")
        labels = leader_mapping.join(leader_labels, "leader", "left").select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels
