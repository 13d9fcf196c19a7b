"""Diff contact snapshots and reconcile change requests against the later snapshot.

``download`` is a directory with the later ``contacts``. If omitted, ``contacts_later`` is read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.text import is_non_empty
from flowlytics.operators.membership import group_names
from flowlytics.operators.skew import join_lookup, join_salted
from flowlytics.operators.versions import first_per_key
from flowlytics.sources.tables import read_download, read_later_contacts, read_table

ATTRIBUTES = ("name", "language", "phone", "blocked", "stopped")


def diff_contact_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame
) -> DataFrame:
    """Return one row per contact and changed attribute, URN, group or field.

    Both versions of a contact are joined into one row, so only changed properties are exploded.
    """
    is_created = F.isnull("old")
    is_deleted = F.isnull("new")
    change_type = (
        F.when(is_created, "created").when(is_deleted, "deleted").otherwise("changed")
    )
    before, after = (F.coalesce(side, F.array()) for side in ("old", "new"))
    diffs = F.create_map(
        F.lit("old"),
        F.array_except(before, after),
        F.lit("new"),
        F.array_except(after, before),
    )
    value_cols = (
        F.max(F.when(F.col("side") == side, F.col("value"))).alias(f"{side}_value")
        for side in ("old", "new")
    )
    return (
        old_snapshot.select("uuid", _contact_properties().alias("old"))
        .join(
            new_snapshot.select("uuid", _contact_properties().alias("new")),
            "uuid",
            "full",
        )
        .select(
            "uuid",
            change_type.alias("outcome"),
            F.explode(diffs).alias("side", "facts"),
        )
        .select(
            F.col("uuid").alias("contact_uuid"), "outcome", "side", F.inline("facts")
        )
        .groupBy("contact_uuid", "kind", "item")
        .agg(*value_cols, F.max("outcome").alias("outcome"))
    )


def contact_snapshot_changes(
    spark: SparkSession, data_dir: str, *, download: str | None = None
) -> DataFrame:
    """Build a change log of the contacts created, deleted or updated between two snapshots."""
    new_snapshot = read_later_contacts(spark, data_dir, download)
    return diff_contact_snapshots(read_download(spark, data_dir), new_snapshot)


def find_unapplied_requests(requests: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the latest field and group requests not applied to ``contacts``, with the ``problem``.

    Field requests match on any of a contact's URNs, and group requests only on the first. Requests
    are deduplicated to the latest per URN and target before they are joined to contacts.
    """
    action, target = F.col("action"), F.col("target")
    is_field = (action == "set") & is_non_empty("new_value")
    valid = requests.where(is_non_empty("urn") & is_non_empty("target"))
    updates = valid.where(is_field | action.isin("add", "remove")).withColumn(
        "is_field", is_field
    )
    latest = first_per_key(updates, ["urn", "is_field", "target"], F.desc("request_id"))

    all_urns = F.array_distinct("urns")
    first_urn = F.slice("urns", 1, 1)
    urns_by_request_type = F.create_map(F.lit(True), all_urns, F.lit(False), first_urn)
    contact_urns = (
        contacts.select(
            "uuid", F.explode(urns_by_request_type).alias("is_field", "urns")
        )
        .select("uuid", "is_field", F.explode("urns").alias("urn"))
        .where(is_non_empty("urn"))
    )
    matched = join_salted(
        latest, contact_urns, ["urn", "is_field"], "left", split_right_by="uuid"
    )
    effective_requests = first_per_key(
        matched.withColumn("unknown_urn", F.when(F.isnull("uuid"), F.col("urn"))),
        ["uuid", "unknown_urn", "is_field", "target"],
        F.desc("request_id"),
    )

    actual_value = F.when(F.col("is_field"), F.try_element_at("fields", target))
    is_member = F.array_contains("group_names", target).eqNullSafe(True)
    problem = (
        F.when(F.isnull("uuid"), "no_contact")
        .when(
            F.col("is_field") & ~actual_value.eqNullSafe(F.col("new_value")),
            "field_differs",
        )
        .when((action == "add") & ~is_member, "not_added")
        .when((action == "remove") & is_member, "not_removed")
    )
    contact_state = contacts.select(
        "uuid", "fields", group_names().alias("group_names")
    )
    return (
        join_lookup(effective_requests, contact_state, ["uuid"])
        .select(
            "request_id",
            F.col("uuid").alias("contact_uuid"),
            "urn",
            "action",
            "target",
            "new_value",
            actual_value.alias("found_value"),
            problem.alias("problem"),
        )
        .dropna(subset="problem")
    )


def unapplied_changes(
    spark: SparkSession, data_dir: str, *, download: str | None = None
) -> DataFrame:
    """List the field and group requests that are not reflected in a later contacts snapshot."""
    requests = read_table(spark, data_dir, "change_requests")
    return find_unapplied_requests(
        requests, read_later_contacts(spark, data_dir, download)
    )


def _contact_properties() -> Column:
    """Build a contact's array of ``(kind, item, value)`` structs, omitting null items or values."""

    def to_struct(kind: str, item: Column, value: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), item.alias("item"), value.alias("value")
        )

    attrs = (
        to_struct("attribute", F.lit(name), F.col(name).cast("string"))
        for name in ATTRIBUTES
    )
    property_arrays = (
        F.array(*attrs),
        F.transform("urns", lambda urn: to_struct("urn", urn, F.lit("true"))),
        F.transform(
            "groups.name", lambda name: to_struct("group", name, F.lit("true"))
        ),
        F.transform(
            F.map_entries("fields"), lambda kv: to_struct("field", kv.key, kv.value)
        ),
    )
    properties = F.flatten(F.array_compact(F.array(*property_arrays)))
    return F.filter(
        properties, lambda prop: prop["item"].isNotNull() & prop["value"].isNotNull()
    )
