"""Contact analytics: engagement, retention and identity resolution.

Runs and messages are pre-aggregated to a few rows per contact before any join, so the high-volume
test contact does not cause join skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlytics.functions.dates import local_day, local_month
from flowlytics.functions.messages import has_failed, is_incoming, is_outgoing
from flowlytics.functions.phones import phone_urn
from flowlytics.functions.text import is_non_empty
from flowlytics.operators.components import connected_components
from flowlytics.operators.skew import join_salted
from flowlytics.operators.versions import distinct_messages, latest_runs
from flowlytics.sources.tables import read_table
from flowlytics.storage import materialize

RUN_COUNTS = ("runs", "responded_runs", "completed_runs")
MESSAGE_COUNTS = ("messages_in", "messages_out", "messages_failed")


def engagement_by_contact(
    contacts: DataFrame, run_versions: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return one row per contact with run counts, message counts and the last reply time."""
    is_completed = (F.col("exit_type") == "completed").alias("completed")
    runs = latest_runs(run_versions, "contact_uuid", "responded", is_completed)
    run_counts = runs.groupBy("contact_uuid").agg(
        F.count("*").alias("runs"),
        F.count_if("responded").alias("responded_runs"),
        F.count_if("completed").alias("completed_runs"),
    )
    message_counts = (
        _classify_messages(messages)
        .groupBy("contact_uuid")
        .agg(
            *(F.count_if(name).alias(name) for name in MESSAGE_COUNTS),
            F.max(F.when(F.col("messages_in"), F.col("created_on"))).alias(
                "last_reply_on"
            ),
        )
    )
    return (
        contacts.select(F.col("uuid").alias("contact_uuid"))
        .join(run_counts, "contact_uuid", "left")
        .join(message_counts, "contact_uuid", "left")
        .fillna(0, [*RUN_COUNTS, *MESSAGE_COUNTS])
    )


def contact_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement metrics for each contact from their runs and messages."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("contacts", "flow_runs", "messages")
    )
    return engagement_by_contact(*tables)


def activity_by_day(
    contacts: DataFrame, run_versions: DataFrame, messages: DataFrame
) -> DataFrame:
    """Count new records and 7-day active contacts for each local day that has new records."""
    day = local_day("created_on").alias("local_day")
    runs = latest_runs(run_versions, "created_on").select(
        day, F.lit(True).alias("runs_started")
    )
    events = (
        contacts.select(day, F.lit(True).alias("new_contacts"))
        .unionByName(runs, allowMissingColumns=True)
        .unionByName(
            _classify_messages(messages).select(day, *MESSAGE_COUNTS),
            allowMissingColumns=True,
        )
    )
    metrics = ("new_contacts", "runs_started", *MESSAGE_COUNTS)
    daily = events.groupBy("local_day").agg(
        *(F.count_if(name).alias(name) for name in metrics)
    )
    active_counts = active_contacts(messages, days=7).withColumnRenamed(
        "active", "active_7d"
    )
    return daily.join(active_counts, "local_day", "left").fillna(0, "active_7d")


def active_contacts(messages: DataFrame, days: int) -> DataFrame:
    """Return the exact distinct sender count per local day over a trailing window of ``days``.

    Each day with an incoming message starts an active interval that lasts until the contact's next
    such day, capped at ``days``. A contact's intervals don't overlap, so they can be summed, unlike
    daily distinct counts.
    """
    contact_days = (
        messages.where(is_incoming() & F.col("contact.uuid").isNotNull())
        .select("contact.uuid", local_day("created_on").alias("day"))
        .distinct()
    )
    next_day = F.lead("day").over(Window.partitionBy("uuid").orderBy("day"))
    intervals = contact_days.withColumn(
        "length", F.least(F.datediff(next_day, "day"), F.lit(days))
    )
    return (
        intervals.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
        )
        .groupBy(F.date_add("day", F.col("offset")).alias("local_day"))
        .agg(F.count("*").alias("active"))
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily metrics: new contacts, runs, messages, failures and weekly active contacts."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("contacts", "flow_runs", "messages")
    )
    return activity_by_day(*tables)


def retention_by_cohort(contacts: DataFrame, run_versions: DataFrame) -> DataFrame:
    """Compute responding contacts and retention by enrolment month and months since enrolment."""
    month = local_month("created_on")
    cohorts = contacts.select(
        F.col("uuid").alias("contact_uuid"), month.alias("cohort_month")
    )
    runs = latest_runs(run_versions, "contact_uuid", "responded", month.alias("month"))
    active_months = runs.where("responded").select("contact_uuid", "month").distinct()
    years_since = F.year("month") - F.year("cohort_month")
    months_since = 12 * years_since + F.month("month") - F.month("cohort_month")
    active_counts = (
        active_months.join(cohorts, "contact_uuid")
        .where(months_since >= 0)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    retention = F.col("active") / F.col("cohort_size")
    return active_counts.join(cohort_sizes, "cohort_month").withColumn(
        "retention", retention
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many contacts in each monthly enrolment cohort respond in each later month."""
    run_versions = read_table(spark, data_dir, "flow_runs")
    return retention_by_cohort(read_table(spark, data_dir, "contacts"), run_versions)


def shared_address_clusters(contacts: DataFrame) -> DataFrame:
    """Cluster contacts by shared address and return each with its cluster's minimum uuid and size.

    Contacts that share an address are linked to its minimum uuid, which avoids all-pairs edges.
    """
    phone_urns = F.array(phone_urn("phone"))
    address = F.explode(
        F.coalesce(F.array_union("urns", phone_urns), phone_urns)
    ).alias("address")
    addresses = contacts.select("uuid", address).where(is_non_empty("address"))
    shared = (
        addresses.groupBy("address")
        .agg(F.min("uuid").alias("hub"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    edges = join_salted(addresses, shared, ["address"], split_left_by="uuid").select(
        "uuid", "hub"
    )

    components = materialize(
        connected_components(edges.toDF("a", "b")).toDF("uuid", "component")
    )
    clusters = components.groupBy("component").agg(
        F.min("uuid").alias("cluster_uuid"), F.count("*").alias("cluster_size")
    )
    clustered = join_salted(components, clusters, ["component"], split_left_by="uuid")
    return contacts.join(clustered, "uuid", "left").select(
        "uuid",
        F.coalesce("cluster_uuid", "uuid").alias("cluster_uuid"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts who may be the same person or household, based on shared phones or URNs."""
    return shared_address_clusters(read_table(spark, data_dir, "contacts"))


def _classify_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add a boolean flag for each metric in ``MESSAGE_COUNTS``."""
    return distinct_messages(
        messages,
        "contact_uuid",
        "created_on",
        is_incoming().alias("messages_in"),
        is_outgoing().alias("messages_out"),
        (is_outgoing() & has_failed()).alias("messages_failed"),
    )
