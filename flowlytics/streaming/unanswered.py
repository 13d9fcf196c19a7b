"""Streaming detection of delivered messages (prompts) that get no reply before their deadline.

Messages are bucketed into periods the length of the reply window. A prompt's window covers the rest
of its own period and the start of the next, so only the last reply in its period and the first in
the next matter. This avoids joining prompts to individual replies, however many a contact sends.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.dates import HOUR, MICROS_PER_SECOND, period_number
from flowlytics.functions.messages import is_incoming, is_outgoing
from flowlytics.operators.skew import join_salted
from flowlytics.sinks.batch_tables import PARTITION_COLUMN, BatchTable, UpsertTable
from flowlytics.sources.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, record
from flowlytics.sources.tables import stream_table
from flowlytics.storage import cached, output_folder
from flowlytics.streaming.runner import await_streams, start_stream

_PERIOD_KEYS = ["contact_uuid", "period"]
_REPLIES_SCHEMA = record(
    contact_uuid=STRING,
    period=LONG,
    first_reply=TIMESTAMP,
    last_reply=TIMESTAMP,
    part=LONG,
)
_PROMPT_SCHEMA = record(
    id=LONG,
    contact_uuid=STRING,
    created_on=TIMESTAMP,
    period=LONG,
    answered=BOOLEAN,
    part=LONG,
)


def stream_unanswered_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    hours: int = 24,
    every: str | None = None,
) -> DataFrame:
    """Incrementally flag delivered messages that got no reply within ``hours``.

    ``open_prompts`` tracks unanswered prompts, and a late-arriving reply can still mark one as
    answered. Each micro-batch reprocesses only the contacts and periods its messages can affect.
    Returns the open prompts whose deadline is earlier than the latest event time seen.
    """
    output_dir = output_folder(spark, out_dir)
    replies_table = UpsertTable(
        spark, f"{output_dir}/reply_periods", _REPLIES_SCHEMA, _PERIOD_KEYS
    )
    prompts_table = UpsertTable(
        spark, f"{output_dir}/open_prompts", _PROMPT_SCHEMA, ["id"]
    )
    event_time_table = BatchTable(
        spark, f"{output_dir}/message_clock", record(created_on=TIMESTAMP)
    )
    deadline = F.timestamp_micros(
        F.unix_micros("created_on") + hours * HOUR * MICROS_PER_SECOND
    )
    week_partition = {PARTITION_COLUMN: F.floor(F.col("period") * hours / (7 * 24))}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            event_times_df = batch_df.select("created_on").union(
                event_time_table.newest(before=batch_id)
            )
            event_time_table.write(
                event_times_df.agg(F.max("created_on").alias("created_on")), batch_id
            )

            nearby_periods = F.explode(
                F.sequence(F.col("period") - 1, F.col("period") + 1)
            )
            relevant_df = batch_df.where("is_reply OR is_prompt")
            affected_keys_df = relevant_df.select(
                "contact_uuid", nearby_periods.alias("period")
            ).withColumns(week_partition)

            stored_bounds_df = replies_table.current(
                before=batch_id, about=affected_keys_df
            )
            merged_bounds_df = _merge_reply_bounds(
                batch_df.where("is_reply"), stored_bounds_df
            )
            replies_table.upsert(merged_bounds_df.withColumns(week_partition), batch_id)

            open_prompts_df = prompts_table.current(
                before=batch_id, about=affected_keys_df
            ).where(~F.col("answered"))
            changes_df = _get_prompt_changes(
                batch_df.where("is_prompt"),
                open_prompts_df,
                replies_table.current(about=affected_keys_df),
                deadline,
            )
            prompts_table.upsert(changes_df.withColumns(week_partition), batch_id)

    has_contact = F.col("contact.uuid").isNotNull()
    messages_df = stream_table(spark, data_dir, "messages").select(
        "id",
        F.col("contact.uuid").alias("contact_uuid"),
        "created_on",
        period_number("created_on", hours * HOUR).alias("period"),
        (has_contact & is_incoming()).alias("is_reply"),
        (has_contact & is_outgoing() & (F.col("status") == "delivered")).alias(
            "is_prompt"
        ),
    )
    await_streams(
        start_stream(
            messages_df, write_batch, f"{output_dir}/checkpoints/open_prompts", every
        )
    )
    return (
        prompts_table.current()
        .where(~F.col("answered") & (deadline < event_time_table.newest().scalar()))
        .select("id", "contact_uuid", "created_on", deadline.alias("deadline"))
    )


def _merge_reply_bounds(
    new_replies_df: DataFrame, stored_bounds_df: DataFrame
) -> DataFrame:
    """Return the updated first and last reply times for each contact and period with new replies."""
    reply_time = F.col("created_on")
    return (
        new_replies_df.groupBy(*_PERIOD_KEYS)
        .agg(F.min(reply_time).alias("first_new"), F.max(reply_time).alias("last_new"))
        .join(stored_bounds_df, _PERIOD_KEYS, "left")
        .select(
            *_PERIOD_KEYS,
            F.least("first_reply", "first_new").alias("first_reply"),
            F.greatest("last_reply", "last_new").alias("last_reply"),
        )
    )


def _get_prompt_changes(
    new_prompts_df: DataFrame,
    open_prompts_df: DataFrame,
    reply_bounds_df: DataFrame,
    deadline: Column,
) -> DataFrame:
    """Return new prompts that are unanswered and stored open prompts that are now answered."""
    prompt_columns = ["id", "contact_uuid", "created_on", "period"]
    candidates_df = (
        new_prompts_df.select(*prompt_columns, F.lit(False).alias("is_stored"))
        .union(open_prompts_df.select(*prompt_columns, F.lit(True)))
        .groupBy(*prompt_columns)
        .agg(F.bool_or("is_stored").alias("is_stored"))
    )
    next_period_replies_df = reply_bounds_df.withColumn(
        "period", F.col("period") - 1
    ).drop("last_reply")
    reply_lookup_df = (
        reply_bounds_df.drop("first_reply")
        .unionByName(next_period_replies_df, allowMissingColumns=True)
        .groupBy(*_PERIOD_KEYS)
        .agg(
            F.max("last_reply").alias("last_own"),
            F.min("first_reply").alias("first_next"),
        )
    )
    is_answered = (F.col("last_own") > F.col("created_on")) | (
        F.col("first_next") <= deadline
    )
    return (
        join_salted(
            candidates_df, reply_lookup_df, _PERIOD_KEYS, "left", split_left_by="id"
        )
        .withColumn("answered", is_answered.eqNullSafe(True))
        .where(F.col("answered") == F.col("is_stored"))
        .select(*prompt_columns, "answered")
    )
