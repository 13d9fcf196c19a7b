"""Jobs that turn staff change requests into server requests or compute the resulting state.

Requests are deduplicated by urn and target before they are joined to the contacts, so a frequently
requested urn does not skew the join.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.text import is_non_empty
from flowlytics.operators.lookups import (
    resolve_flow_names,
    mark_known_urns,
    match_by_urn,
)
from flowlytics.operators.membership import apply_actions, explode_memberships
from flowlytics.operators.patches import apply_changes, get_latest_changes
from flowlytics.operators.skew import join_lookup
from flowlytics.operators.versions import first_per_key
from flowlytics.session import run_concurrently
from flowlytics.sinks.files import replace_parquet
from flowlytics.sinks.outbox import (
    FLOW_TARGET_KEYS,
    GROUP_TARGET_KEYS,
    count_contacts_per_group,
    assign_batches,
    job_outbox,
)
from flowlytics.sources.tables import ContactSnapshots, read_table
from flowlytics.storage import output_folder


def resolve_by_urn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the contacts whose first urn matches, keeping unmatched requests.

    Null strings are returned as '' for spreadsheet export.
    """
    requests = read_table(spark, data_dir, "change_requests")
    matched = match_by_urn(
        requests, read_table(spark, data_dir, "contacts"), "request_id"
    )
    return matched.select(
        "request_id", "contact_uuid", "urn", "action", "target"
    ).fillna("")


def group_actions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch group additions and removals into server requests of at most 100 contacts.

    Only the latest request per contact and group is kept, so the outbox can be sent in any order.
    """
    contacts = read_table(spark, data_dir, "contacts")
    requests = _read_change_requests(spark, data_dir, "add", "remove")
    outbox = job_outbox(spark, out_dir, "group_actions")

    def write_requests() -> DataFrame:
        batched = assign_batches(
            _latest_group_requests(requests, contacts),
            GROUP_TARGET_KEYS,
            ["request_id"],
        )
        outbox.store("report", count_contacts_per_group(outbox.change_groups(batched)))
        return batched

    write_unresolved = partial(
        outbox.set_aside, mark_known_urns(requests, contacts), _unresolved_reason()
    )
    batched, _ = run_concurrently(spark, write_requests, write_unresolved)
    return batched.select("group_name", "contact_uuid", "action", "batch_no")


def flow_starts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch flow starts into server requests of at most 100 contacts.

    Flow names are looked up in the stored catalogue, falling back to the server's. Requests are
    deduplicated so that each contact is started once per flow.
    """
    contacts = read_table(spark, data_dir, "contacts")
    flows = resolve_flow_names(read_table(spark, data_dir, "flows")).where(
        is_non_empty("flow_name")
    )
    flow_lookup = flows.withColumnRenamed("flow_name", "target")
    requests = join_lookup(
        _read_change_requests(spark, data_dir, "start"), flow_lookup, ["target"]
    )
    outbox = job_outbox(spark, out_dir, "flow_starts")

    def write_requests() -> DataFrame:
        grouped = requests.dropna(subset="flow_uuid").groupBy("urn", "flow_uuid")
        earliest_requests = grouped.agg(F.min("request_id").alias("request_id"))
        starts = match_by_urn(earliest_requests, contacts).dropna(subset="contact_uuid")
        batched = assign_batches(starts, FLOW_TARGET_KEYS, ["request_id"])
        outbox.start_flows(batched)
        return batched

    reason = F.coalesce(
        _unresolved_reason(), F.when(F.col("flow_uuid").isNull(), "unknown flow")
    )
    write_unresolved = partial(
        outbox.set_aside, mark_known_urns(requests, contacts), reason
    )
    batched, _ = run_concurrently(spark, write_requests, write_unresolved)
    restart = F.lit(True).alias("restart_participants")
    return batched.select("flow_uuid", "contact_uuid", "batch_no", restart)


def apply_field_patches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the requested field values into the contacts by urn, and publish a new snapshot.

    The snapshot is published atomically, and the previous one stays readable. Returns one row per
    contact and non-null field after the upsert.
    """
    changes = (
        _read_change_requests(spark, data_dir, "set")
        .where(is_non_empty("urn") & is_non_empty("target") & is_non_empty("new_value"))
        .select("request_id", "urn", "target", "new_value")
        .toDF("row_id", "urn", "field_key", "field_value")
    )
    snapshots = ContactSnapshots(spark, data_dir, output_folder(spark, out_dir))
    patched = snapshots.publish(
        apply_changes(snapshots.newest(), get_latest_changes(changes))
    )

    exploded_fields = patched.select(
        "uuid",
        F.when(F.col("uuid").isNull(), F.get("urns", 0)).alias("new_urn"),
        (F.size("fields") - F.col("patched")).alias("untouched"),
        F.posexplode("fields").alias("at", "field_key", "field_value"),
    )
    return exploded_fields.dropna(subset="field_value").select(
        F.col("uuid").alias("contact_uuid"),
        "new_urn",
        "field_key",
        "field_value",
        (F.col("at") >= F.col("untouched")).alias("patched"),
    )


def apply_group_actions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute group memberships after applying all requested additions and removals.

    Overwrites ``memberships.parquet``. ``is_new`` flags memberships that weren't stored before.
    """
    folder = output_folder(spark, out_dir)
    contacts = read_table(spark, data_dir, "contacts")
    requests = _read_change_requests(spark, data_dir, "add", "remove")
    memberships = apply_actions(
        explode_memberships(contacts), _latest_group_requests(requests, contacts)
    )
    outbox = job_outbox(spark, folder, "apply_group_actions")
    written, _ = run_concurrently(
        spark,
        partial(replace_parquet, memberships, f"{folder}/memberships.parquet"),
        partial(
            outbox.set_aside, mark_known_urns(requests, contacts), _unresolved_reason()
        ),
    )
    return written


def _read_change_requests(
    spark: SparkSession, data_dir: str, *actions: str
) -> DataFrame:
    return read_table(spark, data_dir, "change_requests").where(
        F.col("action").isin(*actions)
    )


def _latest_group_requests(requests: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the latest request per contact and group.

    Deduplicating by urn and group is sufficient because a contact has only one first urn.
    """
    group_requests = requests.where(is_non_empty("target")).withColumnRenamed(
        "target", "group_name"
    )
    latest = first_per_key(group_requests, ["urn", "group_name"], F.desc("request_id"))
    matched = match_by_urn(latest, contacts).dropna(subset="contact_uuid")
    return matched.select("contact_uuid", "group_name", "action", "request_id")


def _unresolved_reason() -> Column:
    return F.when(~F.col("is_known"), "unknown contact").when(
        ~is_non_empty("target"), "no target"
    )
