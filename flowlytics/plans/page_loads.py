"""Load landed API pages into tables. Invalid records go to ``quarantine`` with a reason."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.arrays import size_or_zero
from flowlytics.operators.flatten import flat_columns, flatten, select_wide
from flowlytics.operators.flatten_json import flatten_pages
from flowlytics.operators.versions import first_in_place
from flowlytics.sinks.files import replace_csv, replace_parquet, safe_folder_name
from flowlytics.sinks.step_log import StepLog
from flowlytics.sources.pages import (
    typed_record_decoder,
    quarantined,
    read_entries,
    read_pages,
    select_valid_records,
)
from flowlytics.sources.schemas import (
    CONTACT_SCHEMA,
    GROUP_SCHEMA,
    MESSAGE_SCHEMA,
    RUN_SCHEMA,
)
from flowlytics.sources.tables import ContactSnapshots, read_table
from flowlytics.storage import materialize, output_folder


def scan_run_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lines: str | None = None,
) -> DataFrame:
    """Load landed JSON runs into one typed, nested table.

    Reads the pages, or the JSON Lines files at ``lines``, and overwrites ``loaded_runs.parquet``.
    A run requires an integer id; any other unparseable value becomes null.
    Returns a summary row per loaded record.
    """
    folder = output_folder(spark, out_dir)
    entries = read_entries(
        spark, data_dir, "runs", typed_record_decoder(RUN_SCHEMA, ["id"]), lines
    )
    records = _quarantine_invalid(entries, f"{folder}/quarantine/runs")
    return replace_parquet(records, f"{folder}/loaded_runs.parquet").select(
        "page_id",
        "position",
        "id",
        F.col("flow.uuid").alias("flow_uuid"),
        F.col("contact.uuid").alias("contact_uuid"),
        "responded",
        "created_on",
        "modified_on",
        "exit_type",
        size_or_zero("path").alias("visits"),
        size_or_zero("values").alias("answers"),
    )


def log_run_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lines: str | None = None,
) -> DataFrame:
    """Append to the step log directly from landed JSON runs.

    A run requires ``id`` and ``modified_on``, which identifies its version. Reloading the same
    pages is idempotent. Returns the logged steps of each run's latest version.
    """
    folder = output_folder(spark, out_dir)
    entries = read_entries(
        spark,
        data_dir,
        "runs",
        typed_record_decoder(RUN_SCHEMA, ["id", "modified_on"]),
        lines,
    )
    records = _quarantine_invalid(entries, f"{folder}/quarantine/logged_runs")
    versions = deduplicate_by_arrival(records, ["id", "modified_on"])
    log = StepLog(spark, folder)
    log.extend(versions, read_table(spark, data_dir, "flow_definitions"))
    return log.current()


def scan_message_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lines: str | None = None,
) -> DataFrame:
    """Load landed JSON messages into a typed table, keeping the last downloaded record per id.

    A message's status changes between downloads, while the messages table holds one row per id.
    Overwrites ``loaded_messages.parquet``, which has that table's schema, and returns it flattened.
    """
    folder = output_folder(spark, out_dir)
    decoder = typed_record_decoder(
        MESSAGE_SCHEMA, ["id", "contact", "direction", "created_on"]
    )
    entries = read_entries(spark, data_dir, "messages", decoder, lines)
    records = _quarantine_invalid(entries, f"{folder}/quarantine/messages")
    messages = deduplicate_by_arrival(records, ["id"]).select(*MESSAGE_SCHEMA.names)
    return flatten(replace_parquet(messages, f"{folder}/loaded_messages.parquet"))


def export_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the group catalogue from the landed pages, keeping the latest record per group.

    Overwrites ``groups.csv``. ``count`` is reported by the server and may be stale.
    """
    folder = output_folder(spark, out_dir)
    entries = read_entries(
        spark, data_dir, "groups", typed_record_decoder(GROUP_SCHEMA, ["uuid"])
    )
    records = _quarantine_invalid(entries, f"{folder}/quarantine/groups")
    groups = deduplicate_by_arrival(records, ["uuid"])
    return replace_csv(groups.select(*GROUP_SCHEMA.names), f"{folder}/groups.csv")


def merge_contact_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly landed contact records into the stored contacts and publish a new snapshot.

    Merging the same pages again gives the same snapshot. Returns each contact's ``outcome``.
    """
    folder = output_folder(spark, out_dir)
    decoder = typed_record_decoder(CONTACT_SCHEMA, ["uuid", "modified_on"])
    entries = read_entries(spark, data_dir, "contacts", decoder)
    records = _quarantine_invalid(entries, f"{folder}/quarantine/contacts")
    snapshots = ContactSnapshots(spark, data_dir, folder)
    return snapshots.publish(upsert_contacts(snapshots.newest(), records)).select(
        "uuid",
        "name",
        "phone",
        F.get("urns", 0).alias("first_urn"),
        size_or_zero("groups").alias("group_count"),
        "modified_on",
        "outcome",
    )


def deduplicate_by_arrival(
    records: DataFrame, keys: Sequence[str], *order_by: Column
) -> DataFrame:
    """Keep the first record per key according to ``order_by``, breaking ties by latest arrival.

    Records with a null ``page_id`` count as the earliest arrivals.
    """
    return first_in_place(
        records, keys, *order_by, F.desc("page_id"), F.desc("position")
    )


def upsert_contacts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each contact's most recently modified version, marked 'inserted', 'updated' or 'kept'.

    Ties go to the latest arrival, with incoming records taking precedence over existing ones. A
    placeholder contact (created by a field update, with no uuid yet) is replaced by an incoming
    record with its urn. ``page_id`` is the version's source page, or null for an existing version.
    """
    contact_struct = F.struct(*CONTACT_SCHEMA.names)
    latest = deduplicate_by_arrival(incoming, ["uuid"], F.desc("modified_on"))
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new.modified_on") >= F.col("old.modified_on"), "updated")
        .otherwise("kept")
    )
    incoming_urns = incoming.select(F.explode("urns").alias("urn")).distinct()
    placeholders = existing.where(F.col("uuid").isNull())
    unmatched_placeholders = placeholders.join(
        incoming_urns, F.get("urns", 0) == F.col("urn"), "anti"
    )
    return (
        existing.dropna(subset="uuid")
        .select("uuid", contact_struct.alias("old"))
        .join(
            latest.select("uuid", "page_id", contact_struct.alias("new")),
            "uuid",
            "full",
        )
        .withColumn(
            "winner", F.when(outcome == "kept", F.col("old")).otherwise(F.col("new"))
        )
        .withColumn("page_id", F.when(outcome != "kept", F.col("page_id")))
        .select("winner.*", outcome.alias("outcome"), "page_id")
        .unionByName(
            unmatched_placeholders.withColumn("outcome", F.lit("kept")),
            allowMissingColumns=True,
        )
    )


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten arbitrarily nested landed records into name-value rows, without a schema."""
    records = flatten_pages(read_pages(spark, data_dir))
    return records.select(
        "page_id", "position", F.explode("cells").alias("column_name", "cell")
    )


def export_page_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    endpoint: str = "messages",
) -> DataFrame:
    """Export an endpoint's landed records as a wide table, inferring the columns from their keys.

    Unlike the typed loads, this preserves keys that the server has added. Overwrites
    ``endpoints/<endpoint>.csv``, which has a row per record and a string column per flattened key.
    """
    records = materialize(flatten_pages(read_pages(spark, data_dir, endpoint)))
    columns = flat_columns(records.select("cells"))
    lineage_columns = {
        f"landed_{name}": F.col(name) for name in ("page_id", "position")
    }
    data_columns = {
        name.removeprefix("cells_"): column for name, column in columns.items()
    }
    wide = select_wide(records, lineage_columns | data_columns)
    return replace_csv(
        wide,
        f"{output_folder(spark, out_dir)}/endpoints/{safe_folder_name(endpoint)}.csv",
    )


def _quarantine_invalid(entries: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse entries once, write invalid ones to ``quarantine_path`` and return the valid ones."""
    decoded = materialize(entries)
    replace_parquet(quarantined(decoded), quarantine_path)
    return select_valid_records(decoded)
