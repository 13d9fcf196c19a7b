"""Build contact field patches and apply them to a snapshot.

A *patch* is a row ``(row_id, urn, fields)``. A *change* is a single field of a patch: ``(row_id,
urn, field_key, field_value)``. When changes conflict, the highest ``row_id`` takes precedence.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlytics.functions.arrays import size_or_zero
from flowlytics.functions.phones import PHONE_SCHEME, strip_prefix
from flowlytics.functions.text import quoted_column, is_non_empty, null_if_empty
from flowlytics.operators.skew import filter_to_keys, join_salted
from flowlytics.operators.versions import first_per_key
from flowlytics.programme import STAMP_FIELD

# Either column names that match their field keys, or a mapping from column name to field key.
FieldColumns = Sequence[str] | Mapping[str, str]

# Join key prefixes that prevent collisions between uuids and urns.
_KNOWN_BY_UUID, _KNOWN_BY_URN = "=", "@"


def field_keys(fields: FieldColumns) -> dict[str, str]:
    """Return a validated mapping from column name to field key."""
    keys = (
        dict(fields) if isinstance(fields, Mapping) else {name: name for name in fields}
    )
    if not keys or len(set(keys.values())) < len(keys):
        raise ValueError(
            f"Give at least one column, and each its own field key: {keys}"
        )
    return keys


def patch_stamp(fields: FieldColumns, stamp: Column) -> Column:
    """Return ``stamp`` if the row sets any field, otherwise null so an empty patch stays empty."""
    first_value = F.coalesce(*(null_if_empty(quoted_column(name)) for name in fields))
    return F.when(first_value.isNotNull(), stamp)


def build_field_patches(
    df: DataFrame, fields: FieldColumns, stamp: Column | None = None
) -> DataFrame:
    """Build a patch per row that sets any field. Empty values are skipped and never clear a field."""
    field_cols = {key: quoted_column(name) for name, key in field_keys(fields).items()}
    if stamp is not None:
        field_cols[STAMP_FIELD] = patch_stamp(fields, stamp)
    field_map = F.map_from_arrays(
        F.lit(list(field_cols)), F.array(*field_cols.values())
    )
    non_empty_fields = F.map_filter(field_map, lambda _, value: is_non_empty(value))
    return df.select("row_id", "urn", non_empty_fields.alias("fields")).where(
        F.size("fields") > 0
    )


def explode_patches(patches: DataFrame) -> DataFrame:
    """Explode patches into one change per field, dropping patches without a urn."""
    return patches.where(is_non_empty("urn")).select(
        "row_id", "urn", F.explode("fields").alias("field_key", "field_value")
    )


def get_latest_changes(changes: DataFrame, key_col: str = "urn") -> DataFrame:
    """Return the latest change for each ``key_col`` value and field."""
    return first_per_key(
        changes, [key_col, "field_key"], F.desc("row_id"), F.desc("field_value")
    )


def collect_patches(latest_changes: DataFrame, key_col: str = "urn") -> DataFrame:
    """Aggregate ``get_latest_changes`` output (one value per field) into a patch per ``key_col``."""
    entries = F.sort_array(F.collect_list(F.struct("field_key", "field_value")))
    return latest_changes.groupBy(key_col).agg(
        F.max("row_id").alias("row_id"), F.map_from_entries(entries).alias("fields")
    )


def apply_changes(contacts: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_changes`` into the contacts snapshot.

    Patched fields come last in a contact's map, and ``patched`` holds their count.
    A change applies to every contact with its urn. An unmatched urn creates a new contact.
    Only the server assigns uuids, so a new contact has none until the next download and is
    identified by its urn.
    """
    keyed_contacts = contacts.withColumn(
        "owner", _contact_key(F.col("uuid"), F.get("urns", 0))
    )
    contact_urns = keyed_contacts.select(
        "owner", F.explode(F.array_distinct("urns")).alias("urn")
    )
    matched_urns = filter_to_keys(
        contact_urns.where(is_non_empty("urn")), latest_changes, "urn"
    )
    joined = join_salted(
        latest_changes, matched_urns, ["urn"], "left", split_right_by="owner"
    )
    keyed_changes = joined.withColumn(
        "owner", F.coalesce("owner", _contact_key(F.lit(None), F.col("urn")))
    )
    patches = collect_patches(get_latest_changes(keyed_changes, "owner"), "owner")

    unchanged_fields = F.map_filter(
        "fields", lambda key, _: ~F.map_contains_key("patch", key)
    )
    merged_fields = F.when(
        F.col("patch").isNotNull(), F.map_concat(unchanged_fields, "patch")
    )
    new_urn = strip_prefix(F.col("owner"), _KNOWN_BY_URN)
    is_new = new_urn.isNotNull()
    return (
        keyed_contacts.join(
            patches.select("owner", F.col("fields").alias("patch")), "owner", "full"
        )
        .withColumns(
            {
                "fields": F.coalesce(merged_fields, "patch", "fields"),
                "urns": F.coalesce("urns", F.when(is_new, F.array(new_urn))),
                "phone": F.coalesce("phone", strip_prefix(new_urn, PHONE_SCHEME)),
                "blocked": F.coalesce("blocked", F.when(is_new, False)),
                "stopped": F.coalesce("stopped", F.when(is_new, False)),
            }
        )
        .select(*contacts.columns, size_or_zero("patch").alias("patched"))
    )


def _contact_key(uuid: Column, urn: Column) -> Column:
    return F.coalesce(
        F.concat(F.lit(_KNOWN_BY_UUID), uuid), F.concat(F.lit(_KNOWN_BY_URN), urn)
    )
