"""Message analytics: delivery failures, reply latency and run attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.dates import HOUR, local_month, seconds_between
from flowlytics.functions.messages import (
    has_failed,
    is_incoming,
    is_outgoing,
    has_final_status,
)
from flowlytics.operators.intervals import join_latest_covering_interval
from flowlytics.operators.membership import group_names
from flowlytics.operators.ordering import with_lag_lead
from flowlytics.operators.skew import join_salted
from flowlytics.operators.versions import distinct_messages, latest_runs
from flowlytics.sources.tables import read_table


def monthly_failures_by_group(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Count outgoing and failed messages per contact group and local month.

    Messages are pre-aggregated per contact and month before exploding the contact's groups.
    """
    outgoing = distinct_messages(
        messages.where(is_outgoing()),
        "contact_uuid",
        local_month("created_on").alias("local_month"),
        has_failed().alias("failed"),
    )
    contact_counts = outgoing.groupBy("contact_uuid", "local_month").agg(
        F.count("*").alias("outgoing"), F.count_if("failed").alias("failed")
    )
    members = contacts.select(
        F.col("uuid").alias("contact_uuid"), group_names().alias("groups")
    )
    return (
        contact_counts.join(members, "contact_uuid")
        .withColumn("group_name", F.explode("groups"))
        .groupBy("group_name", "local_month")
        .agg(
            F.sum("outgoing").alias("outgoing"),
            F.sum("failed").alias("failed"),
            F.count_if(F.col("failed") > 0).alias("failed_contacts"),
        )
        .withColumn("failure_rate", F.col("failed") / F.col("outgoing"))
    )


def delivery_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly delivery failure rate of every contact group."""
    contacts = read_table(spark, data_dir, "contacts")
    return monthly_failures_by_group(read_table(spark, data_dir, "messages"), contacts)


def failure_streaks(messages: DataFrame, at_least: int) -> DataFrame:
    """Return contacts with ``at_least`` or more failures since the last successful send.

    Messages that are still queued, or have no status, neither extend nor end a streak.
    """
    finalized = messages.where(has_final_status() & F.col("contact.uuid").isNotNull())
    sort_key = F.struct("created_on", "id")
    last_successes = (
        finalized.where(~has_failed())
        .groupBy(F.col("contact.uuid").alias("contact_uuid"))
        .agg(F.max(sort_key).alias("success"))
    )
    failures = distinct_messages(
        finalized.where(has_failed()), "contact_uuid", "created_on"
    )
    return (
        join_salted(
            failures, last_successes, ["contact_uuid"], "left", split_left_by="id"
        )
        .where(F.col("success").isNull() | (sort_key > F.col("success")))
        .groupBy("contact_uuid")
        .agg(
            F.count("*").alias("streak"),
            F.min("created_on").alias("failing_since"),
            F.max("success.created_on").alias("last_success_on"),
        )
        .where(F.col("streak") >= at_least)
    )


def unreachable_contacts(
    spark: SparkSession, data_dir: str, *, at_least: int = 3
) -> DataFrame:
    """Find contacts whose last ``at_least`` outgoing messages all failed."""
    return failure_streaks(read_table(spark, data_dir, "messages"), at_least)


def replies_with_prompts(messages: DataFrame) -> DataFrame:
    """Pair each incoming message with the latest preceding outgoing message that didn't fail."""
    is_reply_or_prompt = is_incoming() | (is_outgoing() & ~has_failed())
    conversation_messages = distinct_messages(
        messages.where(is_reply_or_prompt & F.col("contact.uuid").isNotNull()),
        "contact_uuid",
        "created_on",
        is_outgoing().alias("is_prompt"),
    )
    paired = with_lag_lead(
        conversation_messages,
        keys=["contact_uuid"],
        order=["created_on", "id"],
        earlier={
            "prompt": F.when(F.col("is_prompt"), F.struct("id", "created_on")),
            "follows_prompt": F.col("is_prompt"),
        },
    )
    return paired.where(~F.col("is_prompt")).select(
        "id",
        "contact_uuid",
        F.col("prompt.id").alias("prompt_id"),
        seconds_between("prompt.created_on", "created_on").alias("latency_seconds"),
        F.when(F.col("prompt").isNotNull(), F.col("follows_prompt")).alias(
            "first_reply"
        ),
    )


def reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every incoming message with its preceding prompt and compute the reply latency."""
    return replies_with_prompts(read_table(spark, data_dir, "messages"))


def outcomes_by_broadcast(messages: DataFrame, hours: int) -> DataFrame:
    """Count messages, failures and replies within ``hours`` for each message broadcast.

    A reply is attributed only to the latest preceding message, so it counts for one broadcast only.
    """
    is_timely = F.col("first_reply") & (F.col("latency_seconds") <= hours * HOUR)
    replies = (
        replies_with_prompts(messages)
        .where(is_timely)
        .select("prompt_id", "latency_seconds")
    )
    broadcast_messages = distinct_messages(
        messages.where(is_outgoing() & F.col("broadcast").isNotNull()),
        "broadcast",
        "created_on",
        has_failed().alias("failed"),
    )
    return (
        broadcast_messages.join(
            replies.withColumnRenamed("prompt_id", "id"), "id", "left"
        )
        .groupBy("broadcast")
        .agg(
            F.min("created_on").alias("started_on"),
            F.count("*").alias("messages"),
            F.count_if("failed").alias("failed"),
            F.count("latency_seconds").alias("answered"),
            F.avg("latency_seconds").alias("mean_seconds"),
        )
    )


def broadcast_outcomes(
    spark: SparkSession, data_dir: str, *, hours: int = 24
) -> DataFrame:
    """Report how many messages in each broadcast failed and how many were answered in time."""
    return outcomes_by_broadcast(read_table(spark, data_dir, "messages"), hours)


def attribute_to_runs(messages: DataFrame, run_versions: DataFrame) -> DataFrame:
    """Join each message to its contact's latest run that was open at the time, if any."""
    message_times = distinct_messages(
        messages, "contact_uuid", F.col("created_on").alias("time")
    )
    run_intervals = latest_runs(
        run_versions,
        "contact_uuid",
        F.col("created_on").alias("start"),
        F.col("exited_on").alias("end"),
        F.col("flow.uuid").alias("label"),
    )
    attributed = join_latest_covering_interval(
        message_times, run_intervals, "contact_uuid"
    )
    return attributed.withColumnsRenamed(
        {"interval_id": "run_id", "label": "flow_uuid"}
    )


def messages_to_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute every message to the run that its contact was in at the time."""
    run_versions = read_table(spark, data_dir, "flow_runs")
    return attribute_to_runs(read_table(spark, data_dir, "messages"), run_versions)
