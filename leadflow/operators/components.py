"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
converges in a roughly logarithmic number of iterations even for long chains, never increases the
edge count, and never collects a whole component in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.dedupe import aggregate_by
from leadflow.operators.joins import lookup, match
from leadflow.scratch import materialize


def cluster_by_shared_keys(
    members: DataFrame,
    member_keys: DataFrame,
    id_col: str,
    keys: Sequence[str],
    max_key_frequency: int | None = None,
) -> DataFrame:
    """Cluster ``members`` that are transitively linked by shared keys.

    Adds ``cluster`` (the smallest member ID in the cluster) and ``cluster_size``.

    ``member_keys`` has one row per member and key. Members that share a key are linked only to the
    smallest ID among them, which creates one edge per member instead of one per pair. Keys shared by
    more than ``max_key_frequency`` members are ignored.
    """
    shared_keys = aggregate_by(
        member_keys, keys, low=F.min(id_col), holders=F.count("*")
    ).filter("holders > 1")
    if max_key_frequency is not None:
        shared_keys = shared_keys.filter(F.col("holders") <= max_key_frequency)
    edges = (
        match(member_keys, shared_keys, keys)
        .select(F.col(id_col).alias("high"), "low")
        .filter("high != low")
    )
    components = connected_components(edges).toDF(id_col, "cluster")
    sizes = components.groupBy("cluster").agg((F.count("*") + 1).alias("cluster_size"))
    clustered = lookup(members, components, id_col).withColumn(
        "cluster", F.coalesce("cluster", id_col)
    )
    return lookup(clustered, sizes, "cluster").na.fill(1, ["cluster_size"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``high`` to its component's minimum node, given edges ``(high, low)`` with ``high > low``."""
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return (
        lookup(edges, min_neighbours, "low")
        .select("high", F.coalesce("least", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return lookup(edges, _min_neighbours(edges), "high").select(
        new_high.alias("high"), F.col("least").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter("is_high = 1 AND edges > 1").isEmpty()
