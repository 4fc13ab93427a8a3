"""Subtree sums over a forest, computed by centroid decomposition.

Within a component of a rooted tree, the nodes whose subtrees hold more than half of the component
form a path from its root, called the spine. The deepest spine node is the centroid. Every spine
node's subtree contains the centroid's subtree, so that subtree's sum is added to each of them.
Removing the centroid leaves components of at most half the size, which are processed recursively.
Regardless of tree depth or skew, each node belongs to at most log2(n) + 1 successive components.

Large components are split with joins and aggregations. Those that fit in one task are solved there.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.rows import ColumnBatch, map_batched_groups
from newslens.operators.ordering import with_running_total
from newslens.operators.skew import HotKeys
from newslens.session import get_shuffle_partitions
from newslens.sources.scratch import materialize

# A task handles components up to the average node count per partition, clamped to these bounds.
MIN_TASK_NODES, MAX_TASK_NODES = 2**10, 2**18
# Broadcast per-component tables when there are at most this many large components.
MAX_BROADCAST_COMPONENTS = 2**19


def subtree_totals(
    nodes: DataFrame, paths: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Return each `node` with the sum of each integer column in `values` over its subtree.

    `paths` holds downward paths from the roots that together cover the forest, as rows of
    (path, depth, node, parent, component), where `component` identifies the tree. `nodes` holds one
    such row per node, plus its `values`; that row's path owns the node. Both inputs are scanned
    multiple times.
    """
    nodes_per_partition = nodes.count() // get_shuffle_partitions(nodes.sparkSession)
    n_steps = paths.count()
    size_limit = min(max(nodes_per_partition, MIN_TASK_NODES), MAX_TASK_NODES)
    owned_df = nodes
    steps = None
    small_dfs = []
    partial_sum_dfs = []
    while True:
        sizes_df = owned_df.groupBy("component").agg(F.count("*").alias("size"))
        large_df = materialize(sizes_df.filter(F.col("size") > size_limit), n_steps)
        n_large = large_df.count()
        per_component = (
            F.broadcast if n_large <= MAX_BROADCAST_COMPONENTS else lambda df: df
        )
        large_df = per_component(large_df)
        remaining_df = owned_df.select("component", "node", "parent", *values)
        small_dfs.append(
            remaining_df.join(large_df, "component", "left_anti")
            if n_large
            else remaining_df
        )
        if not n_large:
            break
        if steps is None:
            long_paths = HotKeys.of(paths, ["path"])
            owners_df = nodes.join(large_df, "component").select(
                "path", "depth", *values
            )
            steps = (
                paths.join(large_df, "component", "left_semi")
                .join(owners_df.withColumn("owns", F.lit(1)), ["path", "depth"], "left")
                .fillna(0, "owns")
            )
            steps = materialize(steps, n_steps)
        with_size_df = steps.join(large_df, "component")
        steps, partial_sums_df = _split(
            with_size_df, values, long_paths, per_component, steps.count()
        )
        owned_df = steps.filter("owns = 1")
        partial_sum_dfs.append(partial_sums_df)

    def compute_local_totals(rows: pa.Table) -> ColumnBatch:
        parents = pc.index_in(rows["parent"], rows["node"].combine_chunks()).fill_null(
            -1
        )
        node_values = np.column_stack([rows[name].to_numpy() for name in values])
        totals = centroid_subtree_totals(parents.to_numpy(), node_values)
        return {"node": rows["node"], **dict(zip(values, totals.T))}

    schema = nodes.select("node", *values).schema.toNullable()
    partial_sum_dfs.append(
        map_batched_groups(
            reduce(DataFrame.union, small_dfs),
            "component",
            compute_local_totals,
            schema,
        )
    )
    return (
        reduce(DataFrame.union, partial_sum_dfs)
        .groupBy("node")
        .agg(*_sum_aggregates(values))
    )


def _sum_aggregates(values: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in values]


def _split(
    steps: DataFrame,
    values: Sequence[str],
    long_paths: HotKeys,
    per_component: Callable[[DataFrame], DataFrame],
    n_steps: int,
) -> tuple[DataFrame, DataFrame]:
    """Remove each component's centroid. Return the remaining steps and per-node partial sums.

    `per_component` applies an optional broadcast hint to a DataFrame with one row per component.
    """
    path_keys = ["component", "path"]
    deepest_first = [F.desc("depth")]
    # Each descendant of a node is owned by a path through it, so the counts sum to its subtree size.
    counts_df = with_running_total(
        steps, "under", F.col("owns"), path_keys, deepest_first, long_paths
    )
    sizes_df = counts_df.groupBy("component", "size", "node", "depth").agg(
        F.sum("under").alias("under")
    )
    spines_df = materialize(sizes_df.filter("2 * under > size"), n_steps)
    centroids_df = spines_df.groupBy("component").agg(
        F.max_by("node", "depth").alias("centroid"),
        F.max("depth").alias("centroid_depth"),
    )

    with_centroid_df = steps.join(per_component(centroids_df), "component")
    branches_df = with_centroid_df.filter("parent = centroid").select(
        *path_keys, F.col("node").alias("branch")
    )
    branch = F.when(F.col("depth") > F.col("centroid_depth"), F.col("branch"))
    with_branch_df = HotKeys(path_keys, long_paths.is_hot).join(
        with_centroid_df, branches_df, "left"
    )
    with_branch_df = materialize(with_branch_df.withColumn("branch", branch), n_steps)

    subtree_df = with_branch_df.filter(
        "owns = 1 and (node = centroid or branch is not null)"
    )
    totals_df = subtree_df.groupBy("component").agg(*_sum_aggregates(values))
    partial_sums_df = spines_df.join(per_component(totals_df), "component")
    remaining_df = with_branch_df.filter("node != centroid").withColumn(
        "component", F.coalesce("branch", "component")
    )
    return remaining_df.select(*steps.drop("size").columns), partial_sums_df.select(
        "node", *values
    )


def centroid_subtree_totals(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the rows of `values` over each node's subtree. Roots have parent -1.

    Each iteration splits all components at once, one decomposition level at a time.
    """
    totals = np.zeros_like(values)
    active_nodes = np.arange(len(parents))
    while len(active_nodes):
        sizes = _subtree_sizes(parents)
        roots = _find_roots(parents)
        on_spine = 2 * sizes > sizes[roots]
        is_centroid = on_spine.copy()
        is_centroid[parents[on_spine & (parents >= 0)]] = False
        in_centroid_subtree = is_centroid[
            _find_roots(np.where(is_centroid, -1, parents))
        ]
        centroid_sums = np.zeros_like(values)
        np.add.at(
            centroid_sums, roots[in_centroid_subtree], values[in_centroid_subtree]
        )
        totals[active_nodes[on_spine]] += centroid_sums[roots[on_spine]]

        keep_mask = ~is_centroid
        new_indices = np.append(np.where(keep_mask, np.cumsum(keep_mask) - 1, -1), -1)
        parents = new_indices[parents[keep_mask]]
        values = values[keep_mask]
        active_nodes = active_nodes[keep_mask]
    return totals


def _subtree_sizes(parents: np.ndarray) -> np.ndarray:
    sizes = np.ones(len(parents))
    ancestors = parents.copy()
    while len(active := np.flatnonzero(ancestors >= 0)):
        sizes += np.bincount(ancestors[active], sizes[active], len(sizes))
        ancestors[active] = ancestors[ancestors[active]]
    return sizes


def _find_roots(parents: np.ndarray) -> np.ndarray:
    roots = np.where(parents < 0, np.arange(len(parents)), parents)
    while not np.array_equal(next_roots := roots[roots], roots):
        roots = next_roots
    return roots
