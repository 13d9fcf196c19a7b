"""Run-level analytics: version history and unanswered runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.arrays import size_or_zero
from flowlytics.functions.paths import last_node
from flowlytics.operators.ordering import with_lag_lead
from flowlytics.operators.versions import first_per_key, latest_runs
from flowlytics.sinks.outbox import FLOW_TARGET_KEYS, assign_batches, job_outbox
from flowlytics.sources.tables import read_table


def version_intervals(run_versions: DataFrame) -> DataFrame:
    """Return each run version with its number, validity interval and count of new node visits."""
    visit_count = size_or_zero("path").alias("visits")
    copy_count = F.count("*").alias("copies")
    deduplicated = run_versions.groupBy(
        "id", "modified_on", "exit_type", visit_count
    ).agg(copy_count)
    history = with_lag_lead(
        deduplicated,
        keys=["id"],
        order=["modified_on"],
        earlier={"visits_before": F.col("visits")},
        later={"valid_to": F.col("modified_on")},
    )
    return history.select(
        "id",
        "modified_on",
        F.col("place").cast("int").alias("version_no"),
        "valid_to",
        "copies",
        "exit_type",
        "visits",
        (F.col("visits") - F.coalesce("visits_before", F.lit(0))).alias("new_visits"),
    )


def run_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from run snapshots, with one validity interval per version."""
    return version_intervals(read_table(spark, data_dir, "flow_runs"))


def unanswered_runs(run_versions: DataFrame) -> DataFrame:
    """Return runs whose latest version has no response, with the last node visited."""
    runs = latest_runs(
        run_versions,
        "flow_uuid",
        F.col("flow.name").alias("flow_name"),
        "contact_uuid",
        "created_on",
        "exit_type",
        last_node(F.col("path")).alias("last_node"),
        "responded",
    )
    return runs.where(~F.col("responded")).drop("modified_on", "responded")


def unresponded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs that the contact never answered, with the last node visited."""
    return unanswered_runs(read_table(spark, data_dir, "flow_runs"))


def find_restart_candidates(run_versions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return (flow, contact) pairs whose latest run expired without a response.

    Blocked and stopped contacts are excluded.
    """
    key_cols = ["flow_uuid", "contact_uuid"]
    expired_unanswered = ~F.col("responded") & (F.col("exit_type") == "expired")
    runs = latest_runs(
        run_versions, *key_cols, "created_on", expired_unanswered.alias("lapsed")
    ).dropna(subset=key_cols)
    last_runs = first_per_key(runs, key_cols, F.desc("created_on"), F.desc("id"))
    eligible_contacts = contacts.where(~F.col("blocked") & ~F.col("stopped"))
    return (
        last_runs.where("lapsed")
        .join(
            eligible_contacts.select(F.col("uuid").alias("contact_uuid")),
            "contact_uuid",
            "semi",
        )
        .select(*key_cols, F.col("id").alias("run_id"))
    )


def restart_unresponsive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prepare batched restarts for contacts whose latest run of a flow expired unanswered."""
    run_versions = read_table(spark, data_dir, "flow_runs")
    restarts = find_restart_candidates(
        run_versions, read_table(spark, data_dir, "contacts")
    )
    batched = assign_batches(restarts, FLOW_TARGET_KEYS)
    job_outbox(spark, out_dir, "restart_unresponsive").start_flows(batched)
    return batched.select(*restarts.columns, "batch_no")
