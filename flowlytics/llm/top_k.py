"""Exact search for the greatest inner products, by aggregation without random access.

Each dimension of a block of candidates is a sorted list. All lists are read in step from both ends,
since weights have either sign. What has been read gives every candidate a lower and an upper bound
on its score. Those whose upper bound falls short of the k-th lower bound are dropped, and a query
stops once no outsider is left. See Fagin, Lotem and Naor, "Optimal aggregation algorithms for
middleware" (2001).

Every block of queries meets every block of candidates in a task of its own, and the winners of the
blocks are then merged. The queries of a block share their reads, so bounds are matrix products.
"""

from collections.abc import Iterator
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlytics.llm.frames import deduplicate_by_key

_QUERY_BATCH_SIZE = 32


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, embedding)`` as ``(vec_id, vector)``, each component x as ``floor(scale * x)``.

    The whole numbers are kept as doubles, which hold them exactly at any size. Rows take no part if
    their id or vector is null, or if a component is null or not finite. Of rows that share an id,
    the one with the greatest vector counts.
    """

    def whole(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**52, F.floor(scaled)).otherwise(scaled)

    # NaN counts as greater than infinity.
    is_finite = F.forall("embedding", lambda component: F.abs(component) < inf)
    usable = vectors.where(is_finite).select("vec_id", "embedding")
    unique = deduplicate_by_key(usable, "vec_id", greatest="embedding")
    vector = F.transform("embedding", whole).alias("vector")
    return unique.select(F.col("vec_id").cast("long"), vector)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    candidate_block: int = 4096,
    query_block: int = 16384,
) -> DataFrame:
    """Each query's ``k`` best ``(query_id, rank, vec_id, score)``; all of them if there are fewer.

    Both tables come from ``quantize``. A query isn't matched with the candidate of its own id, ties
    go to the smaller id, and a shorter vector counts as padded with zeros. The block sizes bound a
    task's memory and don't affect the result. Without queries or candidates there are no rows. The
    job fails if a score that is to be returned doesn't fit in 64 bits.
    """
    query_blocks = max(ceil(queries.count() / query_block), 1)
    candidate_blocks = max(ceil(candidates.count() / candidate_block), 1)

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        return _block_top_k(asked, offered, k + 1)

    asked = _group_by_block_pair(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    offered = _group_by_block_pair(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    best = Window.partitionBy("query_id").orderBy(
        F.desc("overflow"), F.desc("score"), "vec_id"
    )
    too_large = F.format_string(
        "The score of vectors %s and %s overflows", "query_id", "vec_id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(too_large)
    )
    return (
        asked.cogroup(offered)
        .applyInArrow(search, "query_id long, vec_id long, score long, overflow long")
        .where(F.col("query_id") != F.col("vec_id"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", score.alias("score"))
    )


class SortedLists:
    """An ascending list per dimension, read from both ends towards the middle."""

    def __init__(self, vectors: np.ndarray):
        self.owners = np.argsort(vectors.T, axis=1)
        self.values = np.take_along_axis(vectors.T, self.owners, axis=1)
        self.length = len(vectors)

    def readings(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Read half of each list, and then three quarters of the rest, again and again.

        Gives the depth from either end, and by candidate and dimension the sum and the difference
        of the greatest and the least value that it can have. An unread value lies between the last
        two that were read.
        """
        known = np.zeros_like(self.values)
        is_unread = np.ones(self.values.shape, bool)
        read, depth = 0, ceil(self.length / 4)
        while 2 * read < self.length:
            for new in (
                slice(read, depth),
                slice(self.length - depth, self.length - read),
            ):
                np.put_along_axis(
                    known, self.owners[:, new], self.values[:, new], axis=1
                )
                np.put_along_axis(is_unread, self.owners[:, new], False, axis=1)
            low = self.values[:, depth - 1]
            high = self.values[:, -depth]
            yield depth, np.where(is_unread.T, high + low, 2 * known.T), is_unread.T * (
                high - low
            )
            read = depth
            depth = depth + ceil((self.length - 2 * depth) * 3 / 8)

    def values_of(self, wanted: np.ndarray) -> np.ndarray:
        """Pass through the lists and pick up the entries of the sorted ``wanted`` candidates."""
        lists, depths = np.nonzero(np.isin(self.owners, wanted))
        found = np.zeros((len(wanted), len(self.values)), self.values.dtype)
        rows = np.searchsorted(wanted, self.owners[lists, depths])
        found[rows, lists] = self.values[lists, depths]
        return found


def threshold_top_k(
    lists: SortedLists, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each query's ``k`` best candidates in no order, and the depth at which it could stop.

    ``weights`` has a row per query. A few queries at a time share the candidates still in play.
    """
    # With these in the scores' lowest places, no two are equal and the earlier candidate wins.
    tie_breaks = np.arange(lists.length)[::-1]
    weights = weights * lists.length
    winners = np.zeros((len(weights), k), np.intp)
    depths = np.zeros(len(weights), np.intp)
    groups = np.array_split(
        np.arange(len(weights)), ceil(len(weights) / _QUERY_BATCH_SIZE)
    )
    uncertain = [(asking, np.arange(lists.length)) for asking in groups]
    for depth, doubled_centres, spreads in lists.readings():
        searches, uncertain = uncertain, []
        for asking, in_play in searches:
            rows = in_play if len(in_play) < lists.length else slice(None)
            estimates = weights[asking] @ doubled_centres[rows].T + tie_breaks[rows]
            margins = abs(weights[asking]) @ spreads[rows].T
            bar = np.partition(estimates - margins, -k, axis=1)[:, [-k]]
            can_win = estimates + margins >= bar
            is_certain = can_win.sum(axis=1) == k
            winners[asking[is_certain]] = in_play[
                can_win[is_certain].nonzero()[1]
            ].reshape(-1, k)
            depths[asking[is_certain]] = depth
            if not is_certain.all():
                uncertain.append(
                    (asking[~is_certain], in_play[can_win[~is_certain].any(axis=0)])
                )
        if not uncertain:
            break
    return winners, depths


def _group_by_block_pair(
    rows: DataFrame, own: str, own_count: int, other: str, other_count: int
):
    """The rows grouped by tile: in one block of their own kind, with every block of the other."""
    return rows.select(
        "vec_id",
        "vector",
        F.pmod(F.hash("vec_id"), F.lit(own_count)).alias(own),
        F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other),
    ).groupBy("query_block", "candidate_block")


def _block_top_k(asked: pa.Table, offered: pa.Table, k: int) -> pa.Table:
    """A block's winners. ``overflow`` is the sign of what a score has beyond 64 bits."""
    if not len(asked) or not len(offered):
        return pa.table(
            [np.empty(0, np.int64)] * 4, ["query_id", "vec_id", "score", "overflow"]
        )
    offered, k = offered.sort_by("vec_id"), min(k, len(offered))
    matrix = _to_exact_matrix(
        pa.concat_arrays(asked["vector"].chunks + offered["vector"].chunks)
    )
    weights = matrix[: len(asked)]
    lists = SortedLists(matrix[len(asked) :])

    winners, _ = threshold_top_k(lists, weights, k)
    wanted = np.unique(winners)
    values = lists.values_of(wanted)
    scores = [
        (weights * values[np.searchsorted(wanted, one)]).sum(axis=1)
        for one in winners.T
    ]
    exact = np.concatenate(scores)
    fitting = np.clip(exact, -(2**63), 2**63 - 1)
    return pa.table(
        {
            "query_id": np.tile(asked["vec_id"].to_numpy(), k),
            "vec_id": offered["vec_id"].to_numpy()[winners.T.ravel()],
            "score": fitting.astype(np.int64),
            "overflow": np.sign(exact - fitting).astype(np.int64),
        }
    )


def _to_exact_matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors as rows: of doubles if those hold every bound exactly, else of big integers."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    greatest_bound = 4 * (int(np.abs(matrix).max()) ** 2 + 1) * matrix.size
    return matrix if greatest_bound < 2**53 else np.frompyfunc(int, 1, 1)(matrix)
