"""Compute success probabilities for many absorbing Markov chains at once.

Chains are given as transition counts ``(chain, node, target, moves, successes)``. A null target
exits the chain, and ``successes`` counts the successful exits. An exit must be reachable from
every node, which holds when the counts come from completed walks.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlytics.operators.skew import join_lookup
from flowlytics.storage import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE_KEYS = ["chain", "node"]
_SOLUTION_SCHEMA = "chain string, node string, probability double"


def compute_success_probabilities(
    moves: DataFrame, max_nodes_per_task: int = 3000
) -> DataFrame:
    """Return one row per chain and node, with its ``visits`` and exact success ``probability``.

    A chain of up to ``max_nodes_per_task`` nodes is solved as a linear system in a single task.
    Larger chains are first reduced to that size by distributed node elimination, and the
    probabilities of the eliminated nodes are recovered by back substitution.
    """
    moves = remaining = materialize(moves)
    rounds = []
    while not (
        large_chains := _find_large_chains(remaining, max_nodes_per_task)
    ).isEmpty():
        # Self-loops don't affect absorption probabilities.
        remaining = remaining.where(~F.col("node").eqNullSafe(F.col("target")))
        candidates = join_lookup(remaining, large_chains, ["chain"], "semi")
        eliminated = materialize(
            candidates.join(
                _select_independent_nodes(candidates, len(rounds)), _NODE_KEYS
            )
        )
        remaining = materialize(_eliminate_nodes(remaining, eliminated))
        rounds.append(eliminated)

    solved = remaining.groupBy("chain").applyInPandas(_solve_chain, _SOLUTION_SCHEMA)
    for eliminated in reversed(rounds):
        solved = materialize(solved.union(_back_substitute(eliminated, solved)))
    return (
        moves.groupBy(*_NODE_KEYS)
        .agg(F.sum("moves").alias("visits"))
        .join(solved, _NODE_KEYS)
    )


def _solve_chain(moves: pd.DataFrame) -> pd.DataFrame:
    """Solve ``visits * p - counts @ p = successes`` for nodes that can reach a successful exit."""
    nodes = moves.groupby(["chain", "node"], as_index=False)[
        ["moves", "successes"]
    ].sum()
    get_indices = pd.Index(nodes["node"]).get_indexer
    internal = moves.dropna(subset="target")
    counts = np.zeros((len(nodes), len(nodes)))
    counts[get_indices(internal["node"]), get_indices(internal["target"])] = internal[
        "moves"
    ]

    can_succeed = frontier = nodes["successes"].to_numpy() > 0
    while frontier.any():
        frontier = counts[:, frontier].any(axis=1) & ~can_succeed
        can_succeed = can_succeed | frontier

    coefficients = (np.diag(nodes["moves"]) - counts)[np.ix_(can_succeed, can_succeed)]
    probability = np.zeros(len(nodes))
    probability[can_succeed] = np.linalg.solve(
        coefficients, nodes["successes"].to_numpy()[can_succeed]
    )
    return nodes[["chain", "node"]].assign(probability=probability.clip(0, 1))


def _find_large_chains(moves: DataFrame, max_nodes: int) -> DataFrame:
    sizes = moves.groupBy("chain").agg(F.count_distinct("node").alias("nodes"))
    return sizes.where(F.col("nodes") > max_nodes)


def _select_independent_nodes(moves: DataFrame, seed: int) -> DataFrame:
    """Select the nodes with a lower degree than all their neighbours, breaking ties at random.

    They form an independent set, so all can be eliminated at once. Low degree minimises fill-in.
    """
    edges = moves.select("chain", "node", "target")
    edges = edges.union(edges.select("chain", "target", "node")).dropna(subset="node")
    rank = F.struct(F.count("target"), F.xxhash64(F.lit(seed), "node"))
    ranks = edges.groupBy(*_NODE_KEYS).agg(rank).toDF("chain", "target", "rank")
    neighbour_ranks = join_lookup(edges, ranks, ["chain", "target"]).groupBy(
        *_NODE_KEYS
    )
    is_local_min = F.coalesce(rank < F.min("rank"), F.lit(True))
    return (
        neighbour_ranks.agg(is_local_min.alias("is_least"))
        .where("is_least")
        .select(*_NODE_KEYS)
    )


def _eliminate_nodes(moves: DataFrame, eliminated: DataFrame) -> DataFrame:
    """Redistribute transitions into each eliminated node proportionally over its outgoing ones."""
    total = F.sum("moves").over(Window.partitionBy(*_NODE_KEYS))
    outgoing = eliminated.select(
        "chain", "node", "target", F.col("moves") / total, F.col("successes") / total
    ).toDF("chain", "target", "next", "share", "success_share")
    remaining = moves.join(eliminated.select(*_NODE_KEYS), _NODE_KEYS, "anti")
    target = F.when(F.col("share").isNull(), F.col("target")).otherwise(F.col("next"))
    rerouted = F.coalesce(F.col("moves") * F.col("share"), "moves")
    successes = F.coalesce(F.col("moves") * F.col("success_share"), "successes")
    return (
        join_lookup(remaining, outgoing, ["chain", "target"])
        .groupBy(*_NODE_KEYS, target.alias("target"))
        .agg(F.sum(rerouted).alias("moves"), F.sum(successes).alias("successes"))
    )


def _back_substitute(moves: DataFrame, solved: DataFrame) -> DataFrame:
    joined = join_lookup(
        moves, solved.toDF("chain", "target", "ahead"), ["chain", "target"]
    )
    expected_successes = F.coalesce(F.col("moves") * F.col("ahead"), "successes")
    return joined.groupBy(*_NODE_KEYS).agg(
        (F.sum(expected_successes) / F.sum("moves")).alias("probability")
    )
