"""Derive contact field updates and group membership changes from rosters.

An *upload* has one row per roster row, clinic arm and matched contact: ``row_id``, ``urn``,
``contact_uuid``, the fields to set (null if empty), their date stamp and the list of ``groups``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlytics import programme
from flowlytics.functions.arrays import string_array
from flowlytics.functions.dates import without_date_remarks
from flowlytics.functions.phones import normalize_phone, phone_urn
from flowlytics.functions.text import null_if_empty
from flowlytics.operators.lookups import attach_arms, match_by_phone
from flowlytics.operators.membership import MEMBERSHIP_KEYS, eligible_groups
from flowlytics.operators.patches import (
    FieldColumns,
    explode_patches,
    build_field_patches,
    patch_stamp,
    get_latest_changes,
)
from flowlytics.operators.skew import filter_to_keys


def build_roster_upload(
    roster: DataFrame,
    contacts: DataFrame,
    fields: FieldColumns,
    groups: Sequence[str],
    stamp: Column,
) -> DataFrame:
    """Build the upload for any roster with a ``row_id`` and a manually entered ``phone``."""
    normalized_roster = roster.withColumn("phone", normalize_phone("phone"))
    roster_contacts = filter_to_keys(
        contacts.select("uuid", "phone"), normalized_roster, "phone"
    )
    return match_by_phone(normalized_roster, roster_contacts, "row_id").select(
        "row_id",
        phone_urn("phone").alias("urn"),
        "contact_uuid",
        *(null_if_empty(name).alias(name) for name in fields),
        patch_stamp(fields, stamp).alias(programme.STAMP_FIELD),
        eligible_groups(groups).alias("groups"),
    )


def build_enrolment_upload(
    roster: DataFrame, clinics: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Build the upload for the enrolment roster, stamping each row with its own entry date."""
    return build_roster_upload(
        attach_arms(clear_date_remarks(roster), clinics),
        contacts,
        programme.ENROLMENT_FIELDS,
        programme.ENROLMENT_GROUPS,
        F.col("date"),
    )


def build_arm_upload(
    roster: DataFrame, clinics: DataFrame, contacts: DataFrame, day: str
) -> DataFrame:
    """Build the upload for the roster that assigns contacts a clinic, file number and study arm."""
    with_arms = attach_arms(roster, clinics)
    return build_roster_upload(
        with_arms, contacts, programme.ARM_FIELDS, programme.ARM_GROUPS, F.lit(day)
    )


def build_recovery_upload(
    roster: DataFrame, contacts: DataFrame, day: str
) -> DataFrame:
    """Build the upload for the roster of contacts who dropped out of their groups."""
    return build_roster_upload(
        roster,
        contacts,
        programme.RECOVERY_FIELDS,
        programme.RECOVERY_GROUPS,
        F.lit(day),
    )


def clear_date_remarks(roster: DataFrame) -> DataFrame:
    """Clear the due and appointment dates where staff entered a remark instead of a date."""
    return roster.withColumns(
        {name: without_date_remarks(F.col(name)) for name in programme.DATE_FIELDS}
    )


def with_group_names(upload: DataFrame) -> DataFrame:
    """Replace the ``groups`` array with a comma-separated ``group_names`` string."""
    return upload.withColumn("group_names", F.array_join("groups", ",")).drop("groups")


def get_field_changes(upload: DataFrame, fields: FieldColumns) -> DataFrame:
    """Return the latest change for each urn and field that the upload sets."""
    return get_latest_changes(
        explode_patches(
            build_field_patches(upload, fields, F.col(programme.STAMP_FIELD))
        )
    )


def get_group_additions(upload: DataFrame) -> DataFrame:
    """Return one 'add' per matched contact and group, with the first ``row_id`` requesting it."""
    return (
        upload.dropna(subset="contact_uuid")
        .withColumn("group_name", F.explode("groups"))
        .groupBy(*MEMBERSHIP_KEYS)
        .agg(F.min("row_id").alias("row_id"))
        .withColumn("action", F.lit("add"))
    )


def match_migration_roster(roster: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return each migration roster row with its ``phone`` and every matching ``contact_uuid``."""
    phones = roster.select("row_id", _migration_phone().alias("phone"))
    return match_by_phone(phones, contacts, "row_id")


def build_cohort(matches: DataFrame) -> DataFrame:
    """Return the distinct matched contacts, each with its first ``row_id``."""
    matched_contacts = matches.dropna(subset="contact_uuid")
    return matched_contacts.groupBy("contact_uuid").agg(F.min("row_id").alias("row_id"))


def build_group_actions(cohort: DataFrame, moves: Mapping[str, str]) -> DataFrame:
    """Return one row per contact and entry of ``moves``, which maps ``group_name`` to ``action``."""
    if not set(moves.values()) <= {"add", "remove"}:
        raise ValueError(
            f"Each group's action must be 'add' or 'remove': {dict(moves)}"
        )
    actions = F.map_from_arrays(string_array(moves), string_array(moves.values()))
    return cohort.select("*", F.explode(actions).alias("group_name", "action"))


def resolve_group_actions(
    rosters: DataFrame, clinics: DataFrame, day: str
) -> DataFrame:
    """Resolve the final ``action`` per ``phone`` and ``group_name`` across all four rosters.

    Only the migration removes contacts, and it runs last, so a removal overrides any addition.
    """
    sheet = F.col("sheet")
    is_enrolment = (sheet == "enrol") & (F.col("date") == day)
    is_migration = sheet == "migrate"

    def migration_groups(action: str) -> Column:
        return F.lit(
            [
                name
                for name, group_action in programme.MIGRATION_GROUP_ACTIONS.items()
                if group_action == action
            ]
        )

    groups_to_add = (
        F.when(is_enrolment, eligible_groups(programme.ENROLMENT_GROUPS))
        .when(sheet == "arms", eligible_groups(programme.ARM_GROUPS))
        .when(sheet == "recover", eligible_groups(programme.RECOVERY_GROUPS))
        .when(is_migration, migration_groups("add"))
    )
    groups_to_remove = F.when(is_migration, migration_groups("remove"))
    groups_by_action = F.create_map(
        F.lit(True), groups_to_add, F.lit(False), groups_to_remove
    )
    phone = F.when(is_migration, _migration_phone()).otherwise(normalize_phone("phone"))
    return (
        attach_arms(rosters, clinics)
        .select(
            phone.alias("phone"),
            F.explode(groups_by_action).alias("is_added", "groups"),
        )
        .select("phone", "is_added", F.explode("groups").alias("group_name"))
        .groupBy("phone", "group_name")
        .agg(F.when(F.bool_and("is_added"), "add").otherwise("remove").alias("action"))
    )


def _migration_phone() -> Column:
    """Normalize a migration roster phone number, which already includes its country code."""
    return normalize_phone("phone", prefix="+")
