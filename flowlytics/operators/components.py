"""Connected components by randomised contraction.

In each round, every node merges into the node with the lowest hash among itself and its neighbours.
This removes a constant fraction of the nodes regardless of graph shape, so even a long path takes
a logarithmic number of rounds and the total cost is a small multiple of the first round's. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).

This alone would only halve a star graph, so every other round each leaf merges into its neighbour.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlytics.operators.skew import get_hot_key_threshold, join_salted
from flowlytics.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return the ``component`` of each ``node`` connected to another node.

    Each component is identified by one of its nodes.
    """
    edges = _symmetrize_edges(links)
    rounds: list[_ContractionRound] = []
    while edge_count := edges.count():
        merges = _compute_merges(edges, seed=len(rounds))
        rounds.append(
            _ContractionRound(
                merges, is_small=edge_count <= get_hot_key_threshold(links.sparkSession)
            )
        )
        edges = _symmetrize_edges(rounds[-1].rename(rounds[-1].rename(edges, "a"), "b"))

    # Resolve labels in reverse order so each join is only as large as the graph in that round.
    resolved = (
        rounds.pop()
        if rounds
        else _ContractionRound(edges.toDF("node", "component"), is_small=True)
    )
    for previous in reversed(rounds):
        resolved = _ContractionRound(
            resolved.rename(previous.merges, "component"), previous.is_small
        )
    return resolved.merges


@dataclass(frozen=True)
class _ContractionRound:
    """One round's ``(node, component)`` mapping and whether it is small enough to broadcast."""

    merges: DataFrame
    is_small: bool

    def rename(self, pairs: DataFrame, column: str) -> DataFrame:
        """Relabel the nodes in one of the two columns of ``pairs`` with their merge targets."""
        mapping = self.merges.toDF(column, "merged")
        if self.is_small:
            joined = pairs.join(F.broadcast(mapping), column, "left")
        else:
            [other_column] = pairs.drop(column).columns
            joined = join_salted(
                pairs, mapping, [column], "left", split_left_by=other_column
            )
        return joined.withColumn(column, F.coalesce("merged", column)).select(
            *pairs.columns
        )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    edges = links.where(F.col("a") != F.col("b")).select(F.inline(directions))
    return materialize(edges.distinct())


def _compute_merges(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    target = F.min(F.least(*ranked_endpoints))["node"]
    if seed % 2 == 0:
        target = F.when(F.count("*") == 1, F.min("b")).otherwise(target)
    return materialize(
        edges.groupBy(F.col("a").alias("node")).agg(target.alias("component"))
    )
