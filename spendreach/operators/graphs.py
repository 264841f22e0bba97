"""Iterative graph algorithms for award hierarchies and families of similar vehicles.

Each iteration is checkpointed to the shared scratch directory, which truncates the lineage and
limits recomputation after an executor failure to the current iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.functions.money import sum_counts, total
from spendreach.functions.text import is_present
from spendreach.operators.joins import LookupTable
from spendreach.operators.overlap import jaccard_similarities
from spendreach.schema import AWARD_ID, CONTRACT, CONTRACT_ID, PARENT_ID
from spendreach.sources.scratch import materialize

# Number of BFS levels between checkpoints that compact the visited ids into a single table.
_LEVELS_PER_CHECKPOINT = 16


def indirect_vehicle_spend(actions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate action counts and obligations by vehicle and shortest-path depth from its ids.

    At ``depth`` 0 an action's parent is a listed id; at depth 1 its parent is an award under such
    an id; and so on. An action is counted once per vehicle, even with cycles or multiple parents.
    """
    child_actions = actions.filter(is_present(PARENT_ID))
    spend = materialize(
        child_actions.groupBy(PARENT_ID).agg(
            F.count("*").alias("actions"), total().alias("dollars")
        )
    )
    # Most awards are leaf nodes with nothing to traverse, so prune them before the search.
    parents = spend.select(F.col(PARENT_ID).alias(AWARD_ID))
    edges = (
        child_actions.select(PARENT_ID, AWARD_ID)
        .distinct()
        .join(parents, AWARD_ID, "left_semi")
    )
    return (
        _compute_bfs_depths(
            vehicles.withColumnRenamed(CONTRACT_ID, PARENT_ID), materialize(edges)
        )
        .join(spend, PARENT_ID)
        .groupBy(CONTRACT, "depth")
        .agg(
            sum_counts("actions").alias("row_count"),
            total("dollars").alias("obligations"),
        )
    )


def _compute_bfs_depths(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from all vehicle ids at once, until the frontier is empty."""
    visited = frontier = materialize(roots.withColumn("depth", F.lit(0)))
    for depth in count(1):
        outgoing_edges = LookupTable(frontier, is_stored=True).join_to(edges, PARENT_ID)
        children = outgoing_edges.select(CONTRACT, F.col(AWARD_ID).alias(PARENT_ID))
        unvisited = children.distinct().join(
            visited, [CONTRACT, PARENT_ID], "left_anti"
        )
        frontier = materialize(unvisited.withColumn("depth", F.lit(depth)))
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)
        if depth % _LEVELS_PER_CHECKPOINT == 0:
            visited = materialize(visited)
    return visited


def vehicle_families(footprints: DataFrame) -> DataFrame:
    """Group vehicles into families: the connected components of the nearest-neighbor graph.

    A family is named by its minimum label. A vehicle that shares no pairs forms its own family.
    """
    contract, other = F.col(CONTRACT), F.col("other")
    sort_key = F.struct((-F.col("similarity")).alias("distance"), other)
    edges = materialize(
        jaccard_similarities(materialize(footprints))
        .groupBy(CONTRACT)
        .agg(F.min(F.when(other != contract, sort_key))["other"].alias("nearest"))
    )
    components = _assign_roots(edges)
    families = components.groupBy("root").agg(
        F.min(CONTRACT).alias("family"), F.count("*").alias("family_size")
    )
    return components.join(families, "root").select(
        CONTRACT, "nearest", "family", "family_size"
    )


def _assign_roots(edges: DataFrame) -> DataFrame:
    """Add a ``root`` shared by all vehicles connected by ``nearest`` edges, using pointer jumping.

    Similarity is symmetric and ties are broken by label, so every path ends in two mutual nearest
    neighbors. The one with the smaller label is the root. Each iteration replaces a vehicle's
    pointer with its target's pointer, which halves the longest path.
    """
    contract = F.col(CONTRACT)
    nearest = F.col("nearest")
    is_root = nearest.isNull() | ((F.col("back") == contract) & (contract < nearest))
    pointers = edges.join(edges.toDF("nearest", "back"), "nearest", "left").select(
        contract, nearest, F.when(is_root, contract).otherwise(nearest).alias("root")
    )
    while True:
        targets = pointers.select(CONTRACT, "root").toDF("root", "next")
        jumped = materialize(pointers.join(targets, "root"))
        pointers = jumped.select(contract, nearest, F.col("next").alias("root"))
        if jumped.filter(F.col("next") != F.col("root")).isEmpty():
            return pointers
