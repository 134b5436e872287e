"""Distributed connected components using repeated graph contraction."""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from fadeout.llm.batches import add_package_to_worker_path
from fadeout.llm.corpus import materialize_and_release_shuffle
from fadeout.operators.joins import join_lookup

LINKS_PER_TASK = 1_000_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def connected_components(
    edges_df: DataFrame, links_per_task: int = LINKS_PER_TASK, _depth: int = 0
) -> DataFrame:
    """Map each ``node`` connected to another node to a representative of its ``component``.

    Edges are pairs of longs ``a`` and ``b``. They are repartitioned evenly across all cores, at
    most ``links_per_task`` per task, so high-degree nodes do not cause skew. Each task picks a
    leader for every local component, and each node is assigned its minimum-rank leader. The
    contracted graph of leaders is solved recursively with only as many tasks as it needs. Ranks
    are rehashed each round, so even a path graph takes only a logarithmic number of rounds.
    """
    add_package_to_worker_path()
    canonical_df = edges_df.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    edges_df = materialize_and_release_shuffle(canonical_df.distinct())
    min_partitions = (
        1 if _depth else edges_df.sparkSession.sparkContext.defaultParallelism
    )
    num_partitions = max(min_partitions, math.ceil(edges_df.count() / links_per_task))
    local_components_df = edges_df.repartition(num_partitions).mapInArrow(
        functools.partial(_find_local_components, seed=_depth),
        "node long, component long, rank long",
    )
    if num_partitions == 1:
        return local_components_df.drop("rank")

    leaders_df = materialize_and_release_shuffle(
        local_components_df.groupBy("node").agg(
            min_by("component", "rank").alias("leader")
        )
    )
    for endpoint in ("a", "b"):
        with_leader_df = join_lookup(
            edges_df, leaders_df.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges_df = with_leader_df.withColumn(endpoint, col("leader")).drop("leader")
    leader_components_df = connected_components(edges_df, links_per_task, _depth + 1)
    joined_df = join_lookup(
        leaders_df, leader_components_df.withColumnRenamed("node", "leader"), ["leader"]
    )
    return joined_df.select("node", coalesce("component", "leader").alias("component"))


def min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node id for each node from 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        endpoints = np.r_[edges["a"].to_numpy(), edges["b"].to_numpy()]
        # Each hashing step is invertible, so no two nodes share a rank.
        hashes = (endpoints.view(np.uint64) + np.uint64(seed)) * _HASH_MULTIPLIER
        hashes = ((hashes ^ hashes >> 32) * _HASH_MULTIPLIER).view(np.int64)
        ranks, first_indices, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = min_reachable_nodes(len(ranks), *np.split(local_ids, 2))
        yield pa.record_batch(
            {"node": nodes, "component": nodes[roots], "rank": ranks[roots]}
        )
