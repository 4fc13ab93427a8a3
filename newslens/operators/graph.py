"""Connected components and PageRank as iterative joins, truncating lineage on each iteration."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.operators.skew import join_skewed
from newslens.sources.scratch import materialize, release

DAMPING_FACTOR = 0.85
MAX_ITERATIONS = 30
# Nodes with a higher out-degree have their edges salted across several tasks ("lanes").
EDGES_PER_LANE = 50_000
_STEPS_PER_ITERATION = 6


def connected_components(edges_df: DataFrame, rows: int | None = None) -> DataFrame:
    """Return (node, component) for each integer node in the undirected `edges_df` (a, b).

    Each iteration contracts every node into its neighbour with the lowest priority value, until
    no edges remain. The first iteration uses the node ID as the priority, which resolves stars
    and cliques immediately. Later iterations use random priorities, which shrink any graph,
    including long chains, by a constant factor on average.
    See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).

    All joins are between materialized tables, so adaptive query execution can split the skewed
    partitions of high-degree nodes. `rows` is the row count of the step that produces the edges,
    if known; see `materialize`.
    """
    edges_df = materialize(edges_df.select("a", "b"), rows)
    edge_count = edges_df.count()
    parent_dfs, initial_edge_count = [], edge_count
    while edge_count or not parent_dfs:
        parent_dfs.append(
            materialize(_choose_parents(edges_df, seed=len(parent_dfs)), edge_count)
        )
        edges_df, previous_edges_df = (
            materialize(_contract_edges(edges_df, parent_dfs[-1]), edge_count),
            edges_df,
        )
        release(previous_edges_df)
        edge_count = edges_df.count()
    components_df = parent_dfs[-1].toDF("node", "component")
    for parents_df in reversed(parent_dfs[:-1]):
        labelled_df = parents_df.join(
            components_df.withColumnRenamed("node", "parent"), "parent", "left"
        )
        components_df = labelled_df.select(
            "node", F.coalesce("component", "parent").alias("component")
        )
    components_df = materialize(components_df, initial_edge_count)
    release(edges_df, *parent_dfs)
    return components_df


def _choose_parents(edges_df: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(seed)) if seed else F.col(node_col)

    candidate_parent = F.when(priority("a") <= priority("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), candidate_parent.alias("parent")
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("parent", priority("parent")).alias("parent")
    )


def _contract_edges(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges_df = edges_df.join(
            parents_df.toDF(endpoint, f"parent_{endpoint}"), endpoint
        )
    parent_cols = "parent_a", "parent_b"
    cross_edges_df = edges_df.filter(F.col(parent_cols[0]) != F.col(parent_cols[1]))
    return cross_edges_df.select(
        F.least(*parent_cols).alias("a"), F.greatest(*parent_cols).alias("b")
    ).distinct()


def pagerank(
    edges_df: DataFrame,
    damping: float = DAMPING_FACTOR,
    tolerance: float = 1e-3,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return (node, rank) for the weighted `edges_df` (origin, target, weight), within `tolerance`.

    Dangling nodes distribute their rank uniformly. This only rescales the ranks, so they are
    proportional to a sum of residuals (the `wave_*` columns): the first is 1 for every node, and
    each subsequent one is the previous residual damped and propagated along the edges. If no
    node's residual exceeds e, no rank has a relative error above e, which gives an exact stopping
    criterion. Raises `RuntimeError` if it does not converge within `max_passes` iterations.
    """
    transitions_df = materialize(_build_transitions(edges_df, damping))
    residual_cols = [f"wave_{step}" for step in range(_STEPS_PER_ITERATION + 1)]
    state_df = transitions_df.filter("is_own").select(
        "node", "lanes", F.lit(0.0).alias("rank"), F.lit(1.0).alias(residual_cols[0])
    )
    materialized_dfs = []
    for _ in range(max_passes):
        for residual_col in residual_cols[1:]:
            state_df = _propagate_residual(state_df, transitions_df, residual_col)
        state_df = materialize(state_df)
        release(*materialized_dfs)
        materialized_dfs = [state_df]
        residual_weights, max_residual = _fit_residual_weights(state_df, residual_cols)
        rank_weights = 1 - np.cumsum(residual_weights)
        rank = F.col("rank") + _weighted_sum(residual_cols, rank_weights)
        residual = _weighted_sum(residual_cols, residual_weights).alias(
            residual_cols[0]
        )
        state_df = state_df.select("node", "lanes", rank.alias("rank"), residual)
        # Normalisation can double the error; the extra 0.1 is a margin for the second-order term.
        if max_residual <= tolerance / 2.1:
            normalised_rank = F.col("rank") / state_df.agg(F.sum("rank")).scalar()
            release(transitions_df)
            return state_df.select("node", normalised_rank.alias("rank"))
    raise RuntimeError(f"PageRank is not within {tolerance} after {max_passes} passes")


def _weighted_sum(columns: list[str], weights: np.ndarray) -> Column:
    return sum(
        (F.col(name) * float(weight) for name, weight in zip(columns, weights)),
        F.lit(0.0),
    )


def _fit_residual_weights(
    state_df: DataFrame, residual_cols: list[str]
) -> tuple[np.ndarray, float]:
    """Return residual weights summing to 1, and the largest absolute residual they leave at a node.

    Keeping only the last residual always converges. A least-squares combination (reduced rank
    extrapolation) usually needs half as many steps, and is used whenever its L1 norm is smaller.
    """
    inner_products = [
        F.expr(f"coalesce(sum({a} * {b}), 0)")
        for a in residual_cols
        for b in residual_cols
    ]
    gram = np.array(state_df.agg(*inner_products).first()).reshape(
        len(residual_cols), -1
    )
    scale = np.sqrt(gram.diagonal())
    candidates = [np.eye(len(residual_cols))[-1]]
    if scale.all():
        solution = (
            np.linalg.lstsq(gram / np.outer(scale, scale), 1 / scale, rcond=1e-12)[0]
            / scale
        )
        candidates.append(solution / solution.sum())
    abs_residuals = [
        F.abs(_weighted_sum(residual_cols, weights)) for weights in candidates
    ]
    norms = state_df.agg(
        *(F.struct(F.sum(residual), F.max(residual)) for residual in abs_residuals)
    ).first()
    best_index = min(range(len(candidates)), key=lambda i: norms[i][0] or 0.0)
    return candidates[best_index], norms[best_index][1] or 0.0


def _build_transitions(edges_df: DataFrame, damping: float) -> DataFrame:
    """Return each edge's damped transition probability, plus a self-loop per node for its state."""
    num_salts = F.ceil(F.count("*") / EDGES_PER_LANE).alias("lanes")
    out_weights_df = edges_df.groupBy("origin").agg(
        F.sum("weight").alias("outgoing"), num_salts
    )
    transitions_df = join_skewed(edges_df, out_weights_df, ["origin"]).select(
        F.col("origin").alias("node"),
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
        F.lit(False).alias("is_own"),
        F.pmod(F.xxhash64("target"), "lanes").alias("lane"),
        "lanes",
    )
    nodes_df = edges_df.select(
        F.explode(F.array("origin", "target")).alias("origin")
    ).distinct()
    self_loops_df = nodes_df.join(out_weights_df, "origin", "left").select(
        "origin",
        "origin",
        F.lit(0.0),
        F.lit(True),
        F.lit(0),
        F.coalesce("lanes", F.lit(1)),
    )
    return transitions_df.union(self_loops_df)


def _propagate_residual(
    state_df: DataFrame, transitions_df: DataFrame, name: str
) -> DataFrame:
    """Propagate the last column of `state_df` along the edges and append the result as `name`."""
    retained_cols = (
        F.expr(f"sum(if(is_own, {column}, 0))").alias(column)
        for column in state_df.columns[1:]
    )
    next_residual = F.sum(F.col("share") * F.col(state_df.columns[-1])).alias(name)
    replicated_df = state_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    joined_df = transitions_df.drop("lanes").join(replicated_df, ["node", "lane"])
    return joined_df.groupBy(F.col("target").alias("node")).agg(
        *retained_cols, next_residual
    )
