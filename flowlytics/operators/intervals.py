"""Point-in-interval range join over overlapping intervals, without a per-key cross join.

Each key's instants and interval endpoints are sorted into one sequence and split into small cells.
An interval that covers an instant either has an endpoint in the instant's cell, where a lookup
within that cell finds it, or spans the whole cell. Spans are indexed by aligned blocks of
1, 2, 4, ... cells, as in a segment tree, so each interval and each cell maps to only a logarithmic
number of blocks. No step is sensitive to key skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlytics.functions.dates import NEVER
from flowlytics.operators.ordering import with_lag_lead
from flowlytics.operators.skew import join_null_safe

# At equal timestamps, starts sort before instants and ends after, so both bounds are inclusive.
_OPENS, _INSTANT, _CLOSES = 0, 1, 2


def join_latest_covering_interval(
    instants: DataFrame, intervals: DataFrame, key: str, cell_size: int = 64
) -> DataFrame:
    """Join each instant to the latest-starting interval that covers it and has the same ``key``.

    ``instants`` has ``id``, ``key`` and ``time``. ``intervals`` has ``id``, ``key``, ``start``,
    ``end`` (null while open) and ``label``; ties on start go to the highest id. The result has
    ``id``, ``key``, ``interval_id`` and ``label``; the last two are null if no interval matches.
    """
    events = _instant_events(instants, key).unionByName(
        _interval_events(intervals, key), allowMissingColumns=True
    )
    numbered = with_lag_lead(events, [key], ["at", "kind", "id"], earlier={})
    cell_events = numbered.withColumn("cell", F.floor(F.col("place") / cell_size))

    cell_intervals = F.collect_list("interval").over(Window.partitionBy("cell", key))
    covering = F.filter(
        "nearby",
        lambda interval: F.col("at").between(interval["start"], interval["end"]),
    )
    local_matches = (
        cell_events.withColumn("nearby", cell_intervals)
        .where(F.col("kind") == _INSTANT)
        .select("id", key, "cell", F.array_max(covering).alias("local"))
    )
    latest = F.greatest("local", "spanning")
    # Null-safe joins push down no null filter, so all branches can reuse the same events shuffle.
    return join_null_safe(
        local_matches,
        _latest_spanning_intervals(cell_events, key),
        [key, "cell"],
        "left",
    ).select(
        "id", key, latest["id"].alias("interval_id"), latest["label"].alias("label")
    )


def _instant_events(instants: DataFrame, key: str) -> DataFrame:
    event_time = F.unix_micros("time").alias("at")
    return instants.select("id", key, event_time, F.lit(_INSTANT).alias("kind"))


def _interval_events(intervals: DataFrame, key: str) -> DataFrame:
    start = F.unix_micros("start")
    end = F.coalesce(F.unix_micros("end"), F.lit(NEVER))
    interval = F.struct(start.alias("start"), "id", end.alias("end"), "label")
    endpoints = F.create_map(F.lit(_OPENS), start, F.lit(_CLOSES), end)
    return intervals.where(F.col(key).isNotNull() & (start <= end)).select(
        "id", key, F.explode(endpoints).alias("kind", "at"), interval.alias("interval")
    )


def _latest_spanning_intervals(cell_events: DataFrame, key: str) -> DataFrame:
    """For each key and cell, return the latest-starting interval that spans the whole cell."""
    spans = (
        cell_events.where(F.col("kind") != _INSTANT)
        .groupBy(key, "interval")
        .agg((F.min("cell") + 1).alias("from_cell"), F.max("cell").alias("until_cell"))
        .where(F.col("from_cell") < F.col("until_cell"))
        .withColumn(
            "width", F.explode(_powers_of_two(F.col("until_cell") - F.col("from_cell")))
        )
    )
    # The first and last full blocks of each width together cover the span.
    first_block = F.ceil(F.col("from_cell") / F.col("width"))
    last_block = F.floor(F.col("until_cell") / F.col("width")) - 1
    blocks = (
        spans.where(first_block <= last_block)
        .select(
            key,
            "width",
            F.explode(F.array(first_block, last_block)).alias("block"),
            "interval",
        )
        .groupBy(key, "width", "block")
        .agg(F.max("interval").alias("interval"))
    )
    # No span includes cell 0, so a block wider than a cell's index can't contain that cell.
    cells = (
        cell_events.where(F.isnull("interval") & (F.col("cell") > 0))
        .select(key, "cell")
        .distinct()
    )
    ancestors = cells.withColumn(
        "width", F.explode(_powers_of_two(F.col("cell")))
    ).withColumn("block", F.floor(F.col("cell") / F.col("width")))
    # The widest blocks are hot keys; the rebalance hint lets Spark split the skewed partitions.
    matches = join_null_safe(
        ancestors, blocks.hint("rebalance"), [key, "width", "block"]
    )
    return matches.groupBy(key, "cell").agg(F.max("interval").alias("spanning"))


def _powers_of_two(limit: Column) -> Column:
    """Return the powers of two up to and including ``limit``, which must be positive."""
    exponents = F.sequence(F.lit(0), F.length(F.bin(limit)) - 1)
    return F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("long"))
