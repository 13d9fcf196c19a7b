"""Column expressions for a run's path, an array of ``(node, time)`` visits in stored order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlytics.functions.arrays import zip_with_next


def route(path: Column) -> Column:
    """Return the visited nodes in order, keeping duplicates and dropping nulls."""
    return F.array_compact(path["node"])


def visited_nodes(path: Column) -> Column:
    """Return the distinct nodes in a path."""
    return F.array_distinct(route(path))


def last_node(path: Column) -> Column:
    """Return the last node in a path, or null if the path is empty."""
    return F.try_element_at(path["node"], F.lit(-1))


def retried_nodes(path: Column) -> Column:
    """Return the nodes that recur two visits later, with one entry per retry.

    This pattern indicates an unrecognized answer: question, error message, same question.
    """
    pairs = zip_with_next(path["node"], distance=2)
    return F.filter(pairs, lambda pair: pair["this"] == pair["following"])["this"]


def count_retries(node: Column, retries: Column) -> Column:
    """Count the occurrences of ``node`` in its run's ``retried_nodes``."""
    return F.size(retries) - F.size(F.array_remove(retries, node))
