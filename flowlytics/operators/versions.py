"""Deduplicate records and select their latest versions.

Spark plans ``row_number() = 1`` as a window group limit on both sides of the shuffle. Each task
emits a single row per key, so even a record with millions of duplicates doesn't cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlytics.operators.screening import split_by_bloom_filter
from flowlytics.operators.skew import is_small


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row for each key in the given order."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def first_in_place(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate like ``first_per_key``, optimized for wide rows with mostly unique keys.

    Keys are counted first so that rows with a unique key can bypass the shuffle.
    """
    if is_small(rows):
        return first_per_key(rows, keys, *order)
    duplicate_keys = rows.groupBy(*keys).count().where(F.col("count") > 1)
    candidates, unique_rows = split_by_bloom_filter(rows, duplicate_keys, keys)
    return unique_rows.unionByName(first_per_key(candidates, keys, *order))


def latest_runs(
    runs: DataFrame, *columns: Column | str, in_place: bool = False
) -> DataFrame:
    """Deduplicate runs, keeping the latest version of each.

    Pass ``columns`` to project them before the shuffle, which then carries only those, ``id`` and
    ``modified_on``. They may include ``flow_uuid`` and ``contact_uuid``. With ``in_place``, runs
    with a single row bypass the shuffle, which is worthwhile unless a window operation follows.
    """
    if columns:
        uuid_cols = {
            "flow_uuid": F.col("flow.uuid"),
            "contact_uuid": F.col("contact.uuid"),
        }
        runs = runs.withColumns(uuid_cols).select("id", "modified_on", *columns)
    return (first_in_place if in_place else first_per_key)(
        runs, ["id"], F.desc("modified_on")
    )


def get_latest_runs_for_flow(runs: DataFrame, flow_uuid: str | None) -> DataFrame:
    """Return the runs whose latest version belongs to the flow, or no rows if the flow is None.

    Paths and answers are shuffled for that flow only. Rows from other flows contribute just ``id``
    and ``modified_on``, to detect runs that a newer version has moved to another flow.
    """
    in_flow = F.col("flow.uuid") == F.lit(flow_uuid)
    other_flow_runs = runs.where(~in_flow | F.col("flow.uuid").isNull())
    other_flow_latest = other_flow_runs.groupBy("id").agg(
        F.max("modified_on").alias("_elsewhere_on")
    )
    is_latest = F.col("_elsewhere_on").isNull() | (
        F.col("_elsewhere_on") < F.col("modified_on")
    )
    candidates = latest_runs(runs.where(in_flow))
    return (
        candidates.join(other_flow_latest, "id", "left")
        .where(is_latest)
        .drop("_elsewhere_on")
    )


def deduplicate_versions(runs: DataFrame) -> DataFrame:
    """Return one row per run version, deduplicating on ``id`` and ``modified_on``."""
    return first_in_place(runs, ["id", "modified_on"], "id")


def distinct_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate messages, optionally projecting to ``id`` and ``columns``, e.g. ``contact_uuid``."""
    if not columns:
        return first_in_place(messages, ["id"], "id")
    messages = messages.withColumn("contact_uuid", F.col("contact.uuid")).select(
        "id", *columns
    )
    return first_per_key(messages, ["id"], "id")


def high_water_mark(rows: DataFrame, timestamp_col: str) -> Column | None:
    """Return the maximum timestamp as a literal for predicate pushdown, or None if there is none."""
    micros = rows.agg(F.unix_micros(F.max(timestamp_col))).first()[0]
    return None if micros is None else F.timestamp_micros(F.lit(micros))
