"""Reconcile the requests in a series of uploads against a contacts download.

An *exploded request* is ``(upload_no, action, recipient, target, value, superseded)``. For the
'set' action, the recipient is a urn and the target is a field key. For 'add', 'remove' and 'start',
the recipient is a contact uuid and the target is a group name or flow uuid.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlytics.functions.text import empty_if_null
from flowlytics.operators.membership import group_names
from flowlytics.operators.skew import join_lookup
from flowlytics.operators.versions import first_per_key
from flowlytics.programme import STAMP_FIELD

_REQUEST_KEYS = ["upload_no", "action", "recipient", "target"]
_RECIPIENT_KEYS = ["is_field", "recipient"]


def explode_requests(
    fields: DataFrame, groups: DataFrame, flows: DataFrame
) -> DataFrame:
    """Explode the stored requests of numbered uploads into one row per recipient and target.

    Within an upload, the last row to set a field takes precedence. A request is ``superseded`` if
    a later upload has the same recipient, target and action; 'add' and 'remove' count as one action.
    """
    field_changes = fields.select("upload_no", "urn", "row_id", F.explode("fields"))
    latest_changes = first_per_key(
        field_changes, ["upload_no", "urn", "key"], F.desc("row_id"), F.desc("value")
    )
    contact_uuid = F.explode("contacts")
    null_value = F.lit(None)
    action_type = F.when(F.col("action") == "remove", "add").otherwise(F.col("action"))
    # Each window partition has at most one row per upload.
    last_upload = F.max("upload_no").over(
        Window.partitionBy("recipient", "target", action_type)
    )
    return (
        latest_changes.select("upload_no", F.lit("set"), "urn", "key", "value")
        .union(
            groups.select("upload_no", "action", contact_uuid, "group_name", null_value)
        )
        .union(
            flows.select(
                "upload_no", F.lit("start"), contact_uuid, "flow_uuid", null_value
            )
        )
        .toDF(*_REQUEST_KEYS, "value")
        .withColumn("superseded", F.col("upload_no") < last_upload)
    )


def reconcile_requests(requests: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add each exploded request's ``state``, based on contacts downloaded after it was sent.

    The state is 'superseded' for superseded requests and the date stamp, which aren't checked;
    'no_contact' if no contact matches the recipient; 'sent' for a flow start, which isn't recorded
    on the contact; and otherwise 'applied' or 'failed'. A field counts as applied only if every
    contact with the urn has the requested value.

    Contacts and their values are aggregated before the join to the requests, so a urn shared by
    many contacts doesn't cause join fan-out.
    """
    action = F.col("action")
    expected = requests.withColumns(
        {"is_field": action == "set", "shown": empty_if_null("value")}
    )
    matched_contacts = join_lookup(
        _index_contacts_by_recipient(contacts),
        expected.select(*_RECIPIENT_KEYS).distinct(),
        _RECIPIENT_KEYS,
        "semi",
    )
    contact_counts = matched_contacts.groupBy(*_RECIPIENT_KEYS).agg(
        F.count("*").alias("holders")
    )
    value_keys = [*_RECIPIENT_KEYS, "target", "shown"]
    actual = matched_contacts.select(
        *_RECIPIENT_KEYS, F.inline("facts").alias("target", "shown")
    )
    value_counts = actual.groupBy(*value_keys).agg(F.count("*").alias("showing"))

    all_contacts_match = F.col("showing").eqNullSafe(F.col("holders"))
    state = (
        F.when(F.col("superseded"), "superseded")
        .when(F.col("is_field") & (F.col("target") == STAMP_FIELD), "superseded")
        .when(F.isnull("holders"), "no_contact")
        .when(action == "start", "sent")
        .when(all_contacts_match == (action == "remove"), "failed")
        .otherwise("applied")
    )
    joined = expected.join(contact_counts, _RECIPIENT_KEYS, "left").join(
        value_counts, value_keys, "left"
    )
    return joined.select(*_REQUEST_KEYS, "value", state.alias("state"))


def request_outcomes(reconciled: DataFrame) -> DataFrame:
    """Return each request's ``state``, rolling up field updates to one row per upload and urn.

    A rolled-up update has a null target, fails if any field failed, and lists its ``failed_fields``.
    """
    is_field = F.col("action") == "set"
    state = F.col("state")
    failed_fields = F.sort_array(
        F.collect_list(F.when(is_field & (state == "failed"), F.col("key")))
    )
    # A urn can have both 'applied' and 'failed' fields; max picks 'failed' because it sorts last.
    overall_state = F.coalesce(
        F.max(F.nullif(state, F.lit("superseded"))), F.lit("superseded")
    )
    return (
        reconciled.withColumns(
            {"key": F.col("target"), "target": F.when(~is_field, F.col("target"))}
        )
        .groupBy(*_REQUEST_KEYS)
        .agg(
            overall_state.alias("state"),
            F.when(F.size(failed_fields) > 0, F.array_join(failed_fields, ",")).alias(
                "failed_fields"
            ),
        )
    )


def _index_contacts_by_recipient(contacts: DataFrame) -> DataFrame:
    """Key each contact's fields by each of its urns, and its group memberships by its uuid."""
    memberships = F.transform(group_names(), lambda name: F.struct(name, F.lit("")))
    urns = F.explode(F.array_distinct("urns"))
    return (
        contacts.select(F.lit(True), urns, F.map_entries("fields"))
        .union(contacts.select(F.lit(False), "uuid", memberships))
        .toDF(*_RECIPIENT_KEYS, "facts")
    )
