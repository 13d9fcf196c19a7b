"""Helpers for array columns, map columns and higher-order functions."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array(values: Iterable[str]) -> Column:
    """Return an array literal typed as ``array<string>``, even when empty."""
    return F.lit(list(values)).cast("array<string>")


def size_or_zero(collection: Column | str) -> Column:
    """Return the size of an array or map, or 0 if it is null."""
    return F.greatest(F.size(collection), F.lit(0))


def zip_with_next(items: Column, distance: int = 1) -> Column:
    """Pair each element (``this``) with the one ``distance`` positions later (``following``).

    ``following`` is null past the end of the array.
    """
    shifted = F.slice(items, distance + 1, size_or_zero(items))
    return F.arrays_zip(items.alias("this"), shifted.alias("following"))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` once even if ``func`` reuses it."""
    return F.get(F.transform(F.array(expr), lambda x: func(x)), 0)
