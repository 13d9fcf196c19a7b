"""Streaming jobs for messages, which may be duplicated or arrive weeks late.

Late data is never dropped. Each job tracks processed ids in a table partitioned by creation week,
so a micro-batch reads only the matching partitions and merges new messages into the stored results.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.dates import HOUR, period_number
from flowlytics.functions.messages import has_failed, is_outgoing
from flowlytics.operators.lookups import contacts_in_groups
from flowlytics.operators.sessions import sessionize, compute_session_changes
from flowlytics.operators.versions import distinct_messages
from flowlytics.programme import MONITORED_GROUPS
from flowlytics.session import run_concurrently
from flowlytics.sinks.batch_tables import (
    PARTITION_COLUMN,
    AggregateTable,
    UpsertTable,
    week_partition,
)
from flowlytics.sources.schemas import BOOLEAN, LONG, DOUBLE, STRING, TIMESTAMP, record
from flowlytics.sources.tables import read_table, stream_table
from flowlytics.storage import cached, materialize, output_folder
from flowlytics.streaming.runner import await_streams, start_stream

_FAILURE_COUNTS_SCHEMA = record(
    contact_uuid=STRING,
    phone=STRING,
    failures=LONG,
    first_failed_on=TIMESTAMP,
    last_failed_on=TIMESTAMP,
    last_message_id=LONG,
    is_monitored=BOOLEAN,
)
_HOURLY_DELIVERY_SCHEMA = record(
    channel_uuid=STRING,
    hour_start=TIMESTAMP,
    outgoing=LONG,
    failed=LONG,
    failure_rate=DOUBLE,
    part=LONG,
)
_SESSION_SCHEMA = record(
    contact_uuid=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    messages=LONG,
    incoming=LONG,
    part=LONG,
)


def stream_failed_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    groups: Sequence[str] = MONITORED_GROUPS,
    every: str | None = None,
) -> DataFrame:
    """Maintain a running count of failed messages for each contact in the monitored groups.

    Each micro-batch appends only its partial aggregates. Group membership is read once at startup.
    ``failure_tallies`` also covers unmonitored contacts, since they may join a monitored group later.
    """
    output_root = output_folder(spark, out_dir)
    latest_failure = F.max(F.struct("last_failed_on", "last_message_id"))
    failure_aggs = [
        F.sum("failures").alias("failures"),
        F.min("first_failed_on").alias("first_failed_on"),
        *(
            latest_failure[name].alias(name)
            for name in ("last_failed_on", "last_message_id")
        ),
    ]
    contact_aggs = [
        F.max_by(name, "batch").alias(name) for name in ("phone", "is_monitored")
    ]
    path = f"{output_root}/failure_tallies"
    table = AggregateTable(
        spark,
        path,
        _FAILURE_COUNTS_SCHEMA,
        ["contact_uuid"],
        totals=failure_aggs + contact_aggs,
    )
    members = contacts_in_groups(read_table(spark, data_dir, "contacts"), groups)
    cohort = materialize(members.select("uuid", "phone"))

    def update_counts(failures: DataFrame, batch_id: int) -> None:
        counts = (
            failures.select("contact_uuid", F.lit(1), "created_on", "created_on", "id")
            .toDF(
                *(
                    name
                    for name in _FAILURE_COUNTS_SCHEMA.names
                    if name not in ("phone", "is_monitored")
                )
            )
            .groupBy("contact_uuid")
            .agg(*failure_aggs)
            .join(cohort, F.col("contact_uuid") == F.col("uuid"), "left")
        )
        table.upsert(
            counts.withColumn("is_monitored", F.isnotnull("uuid")).drop("uuid"),
            batch_id,
        )

    _stream_new_messages(
        spark,
        data_dir,
        has_failed(),
        update_counts,
        output_root,
        "failure_tallies",
        every,
    )
    return table.current().where("is_monitored").drop("is_monitored")


def stream_hourly_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Track hourly delivery failure rates per channel to help detect outages."""
    output_root = output_folder(spark, out_dir)
    keys = ["channel_uuid", "hour_start", PARTITION_COLUMN]
    table = UpsertTable(
        spark, f"{output_root}/hourly_delivery", _HOURLY_DELIVERY_SCHEMA, keys
    )

    def update_counts(messages: DataFrame, batch_id: int) -> None:
        increments = messages.select(
            "channel_uuid",
            F.timestamp_seconds(period_number("created_on", HOUR) * HOUR).alias(
                "hour_start"
            ),
            F.lit(1).alias("outgoing"),
            F.when(has_failed(), 1).otherwise(0).alias("failed"),
            PARTITION_COLUMN,
        )
        hourly_counts = (
            table.current(before=batch_id, about=increments.select(*keys))
            .unionByName(increments, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(F.sum("outgoing").alias("outgoing"), F.sum("failed").alias("failed"))
        )
        table.upsert(
            hourly_counts.withColumn(
                "failure_rate", F.col("failed") / F.col("outgoing")
            ),
            batch_id,
        )

    _stream_new_messages(
        spark,
        data_dir,
        is_outgoing(),
        update_counts,
        output_root,
        "hourly_delivery",
        every,
    )
    return table.current().drop(PARTITION_COLUMN)


def stream_message_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap_minutes: int = 30,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each contact's messages using an inactivity gap of ``gap_minutes``.

    Each micro-batch is merged with the stored sessions for the same contacts and weeks, so a late
    message can bridge two sessions. ``sessions`` has one row for each week a session spans. A
    session that was merged into another remains as a tombstone with a message count of zero.
    """
    output_root = output_folder(spark, out_dir)
    keys = ["contact_uuid", "session_start", PARTITION_COLUMN]
    sessions = UpsertTable(spark, f"{output_root}/sessions", _SESSION_SCHEMA, keys)
    gap_seconds = gap_minutes * 60

    def explode_weeks(margin_seconds: int) -> Column:
        start = F.timestamp_seconds(F.unix_seconds("session_start") - margin_seconds)
        end = F.timestamp_seconds(F.unix_seconds("session_end") + margin_seconds)
        return F.explode(F.sequence(week_partition(start), week_partition(end))).alias(
            PARTITION_COLUMN
        )

    def update_sessions(messages: DataFrame, batch_id: int) -> None:
        new_sessions = sessionize(messages, gap_seconds)
        stored = sessions.current(
            before=batch_id,
            about=new_sessions.select("contact_uuid", explode_weeks(gap_seconds)),
        )
        changes = compute_session_changes(
            stored.where("messages > 0").drop(PARTITION_COLUMN).distinct(),
            new_sessions,
            gap_seconds,
        )
        sessions.upsert(changes.select("*", explode_weeks(0)), batch_id)

    has_contact = F.col("contact.uuid").isNotNull()
    _stream_new_messages(
        spark, data_dir, has_contact, update_sessions, output_root, "sessions", every
    )
    is_first_week = F.col(PARTITION_COLUMN) == week_partition("session_start")
    return (
        sessions.current()
        .where(is_first_week & (F.col("messages") > 0))
        .drop(PARTITION_COLUMN)
    )


def _stream_new_messages(
    spark: SparkSession,
    data_dir: str,
    predicate: Column,
    process_batch: Callable[[DataFrame, int], None],
    output_root: str,
    name: str,
    every: str | None,
) -> None:
    """Pass messages matching ``predicate`` to ``process_batch``, deduplicated across batches.

    The message text is dropped and a week partition column is added.
    """
    seen_table = UpsertTable(
        spark, f"{output_root}/{name}_seen", record(id=LONG, part=LONG), ["id"]
    )

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(distinct_messages(messages)) as deduplicated:
            seen_ids = seen_table.current(
                before=batch_id, about=deduplicated.select("id", PARTITION_COLUMN)
            )
            unseen = (
                cached(deduplicated.join(seen_ids, "id", "anti"))
                if batch_id
                else nullcontext(deduplicated)
            )
            with unseen as new_messages:
                mark_seen = partial(
                    seen_table.upsert,
                    new_messages.select("id", PARTITION_COLUMN),
                    batch_id,
                )
                run_concurrently(
                    spark, mark_seen, partial(process_batch, new_messages, batch_id)
                )

    uuid_columns = (
        F.col(f"{ref}.uuid").alias(f"{ref}_uuid") for ref in ("contact", "channel")
    )
    columns = (
        "id",
        "created_on",
        "direction",
        "status",
        *uuid_columns,
        week_partition("created_on"),
    )
    message_stream = (
        stream_table(spark, data_dir, "messages").where(predicate).select(*columns)
    )
    await_streams(
        start_stream(
            message_stream, write_batch, f"{output_root}/checkpoints/{name}", every
        )
    )
