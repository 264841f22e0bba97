"""Connected components of arbitrarily large graphs, computed by iterative graph contraction."""

from __future__ import annotations

from itertools import count
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.operators.joins import LookupTable, lookup_join
from spendreach.operators.tiles import bucket_count, hash_bucket
from spendreach.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
    return nodes, nodes[roots]


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in ``edges`` (two ``long`` columns) to a representative of its ``component``.

    In each iteration, tasks reduce evenly sized edge buckets to star graphs, every node is assigned
    to its lowest-ranked centre, and only edges between different centres are kept. Nodes are
    re-ranked every iteration, so even a long chain shrinks by a steady fraction. The edges of a
    high-degree node are spread across tasks to avoid skew.
    """
    assignments = []
    for iteration in count():
        edges = materialize(edges.toDF("node", "centre").distinct())
        n_tasks = bucket_count(edges.count(), edges_per_task)
        rank_mask = Random(iteration).getrandbits(63)
        star_edges = _reduce_to_stars(edges, n_tasks, rank_mask)
        if n_tasks == 1:
            break
        star_edges = materialize(star_edges)
        min_centre = F.min_by("centre", F.col("centre").bitwiseXOR(rank_mask))
        assignments.append(
            materialize(star_edges.groupBy("node").agg(min_centre.alias("component")))
        )
        edges = _contract_edges(star_edges, LookupTable(assignments[-1]))

    components = star_edges.toDF("node", "component")
    for centres in reversed(assignments):
        joined = lookup_join(
            centres, components.toDF("component", "later"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components


def _reduce_to_stars(edges: DataFrame, n_tasks: int, rank_mask: int) -> DataFrame:
    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        nodes, centres = find_local_components(
            *(bucket[name].to_numpy() ^ rank_mask for name in ("node", "centre"))
        )
        return pa.table({"node": nodes ^ rank_mask, "centre": centres ^ rank_mask})

    buckets = edges.withColumn("task", hash_bucket(n_tasks, "node", "centre")).groupBy(
        "task"
    )
    return buckets.applyInArrow(reduce_bucket, "node long, centre long")


def _contract_edges(edges: DataFrame, centres: LookupTable) -> DataFrame:
    src_mapped = (
        centres.join_to(edges, "node").select("component", "centre").toDF("one", "node")
    )
    contracted = centres.join_to(src_mapped, "node").filter(
        F.col("one") != F.col("component")
    )
    return contracted.select(
        F.greatest("one", "component"), F.least("one", "component")
    )
