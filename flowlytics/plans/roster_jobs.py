"""Convert manually entered rosters into API requests.

Each job reads its sheet from the ingested rosters, or a given ``worksheet``, and adds one upload to
the outbox. Rerunning with the same rows and options adds nothing unless a new ``label`` is given.

Rows that match no contact are written to the outbox as ``unresolved``. Their field update creates
the contact, and ``complete_enrolments`` adds its groups after a subsequent download.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics import programme
from flowlytics.functions.dates import parse_day_argument
from flowlytics.operators import rosters
from flowlytics.operators.lookups import find_flow_uuid
from flowlytics.operators.membership import MEMBERSHIP_KEYS, filter_effective_actions
from flowlytics.operators.patches import FieldColumns, apply_changes
from flowlytics.session import run_concurrently
from flowlytics.sinks.outbox import (
    GROUP_TARGET_KEYS,
    Outbox,
    assign_batches,
    job_outbox,
)
from flowlytics.sinks.uploads import UploadLog, publish_cohort, publish_upload
from flowlytics.sources.sheets import Worksheet, read_clinics, read_roster
from flowlytics.sources.tables import ContactSnapshots, read_table
from flowlytics.storage import materialize, output_folder


def enrol_roster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: str = programme.ENROLMENT_DAY,
    worksheet: Worksheet | None = None,
    label: str | None = None,
    clinic_file: str | None = None,
) -> DataFrame:
    """Enrol the participants entered on ``day``: set nine fields and add them to up to six groups.

    Also publishes a contacts snapshot with the fields applied. Returns the changes for each row.
    """
    folder = output_folder(spark, out_dir)
    job_name = f"enrol_roster_{parse_day_argument(day)}"
    snapshots = ContactSnapshots(spark, data_dir, folder)
    roster = read_roster(spark, data_dir, "enrol", worksheet).where(
        F.col("date") == day
    )
    clinics = read_clinics(spark, data_dir, clinic_file)
    upload = materialize(
        rosters.build_enrolment_upload(roster, clinics, snapshots.newest())
    )
    write_upload = partial(
        _publish_and_apply, upload, programme.ENROLMENT_FIELDS, snapshots
    )
    UploadLog(spark, folder).submit(job_name, upload, write_upload, label=label)
    return rosters.with_group_names(upload)


def assign_arms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: str = programme.ENROLMENT_DAY,
    worksheet: Worksheet | None = None,
    label: str | None = None,
    clinic_file: str | None = None,
) -> DataFrame:
    """Set each participant's clinic, file number and study arm, and add them to the arm's group.

    Also publishes a contacts snapshot with the fields applied. ``day`` is the date stamp.
    """
    folder = output_folder(spark, out_dir)
    job_name = f"assign_arms_{parse_day_argument(day)}"
    snapshots = ContactSnapshots(spark, data_dir, folder)
    roster = read_roster(spark, data_dir, "arms", worksheet)
    clinics = read_clinics(spark, data_dir, clinic_file)
    upload = materialize(
        rosters.build_arm_upload(roster, clinics, snapshots.newest(), day)
    )
    write_upload = partial(_publish_and_apply, upload, programme.ARM_FIELDS, snapshots)
    UploadLog(spark, folder).submit(job_name, upload, write_upload, label=label)
    return upload.withColumn("group_name", F.get("groups", 0)).drop("groups")


def recover_contacts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: str = programme.ENROLMENT_DAY,
    worksheet: Worksheet | None = None,
    label: str | None = None,
) -> DataFrame:
    """Restore four fields and the status groups of contacts who were lost to follow-up.

    ``day`` is the date stamp. Returns the changes for each row.
    """
    folder = output_folder(spark, out_dir)
    job_name = f"recover_contacts_{parse_day_argument(day)}"
    contacts = read_table(spark, data_dir, "contacts")
    roster = read_roster(spark, data_dir, "recover", worksheet)
    upload = materialize(rosters.build_recovery_upload(roster, contacts, day))
    changes = rosters.get_field_changes(upload, programme.RECOVERY_FIELDS)
    write_upload = partial(publish_upload, upload, changes)
    UploadLog(spark, folder).submit(job_name, upload, write_upload, label=label)
    return rosters.with_group_names(upload)


def migrate_cohort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    worksheet: Worksheet | None = None,
    label: str | None = None,
    flow_name: str = programme.INCENTIVE_FLOW,
    moves: Mapping[str, str] = programme.MIGRATION_GROUP_ACTIONS,
) -> DataFrame:
    """Move a cohort to the third study arm: start a flow, add to one group and remove from three.

    ``moves`` maps each group to 'add' or 'remove'. If the flow is unknown, the groups still change
    but the cohort is recorded as unresolved. Returns one row per contact and action, with its
    request's batch number.
    """
    roster = read_roster(spark, data_dir, "migrate", worksheet)
    matched = rosters.match_migration_roster(
        roster, read_table(spark, data_dir, "contacts")
    )
    flow_uuids = [find_flow_uuid(read_table(spark, data_dir, "flows"), flow_name)]
    upload_log = UploadLog(spark, output_folder(spark, out_dir))
    return publish_cohort(
        matched, moves, flow_uuids, upload_log, "migrate_cohort", label
    )


def roster_jobs_membership(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: str = programme.ENROLMENT_DAY,
) -> DataFrame:
    """Combine the group actions of the four roster jobs into one upload of net changes.

    The migration is applied last and overrides additions made by the other three jobs.
    """
    roster_rows = read_table(spark, data_dir, "roster_rows")
    actions_by_phone = rosters.resolve_group_actions(
        roster_rows, read_clinics(spark, data_dir), day
    )
    changes = filter_effective_actions(
        read_table(spark, data_dir, "contacts"), actions_by_phone
    )
    batched = assign_batches(changes, GROUP_TARGET_KEYS)
    job_outbox(spark, out_dir, "roster_jobs_membership").change_groups(batched)
    return batched.select(*MEMBERSHIP_KEYS, "action")


def _publish_and_apply(
    upload: DataFrame, fields: FieldColumns, snapshots: ContactSnapshots, outbox: Outbox
) -> None:
    changes = materialize(rosters.get_field_changes(upload, fields))
    run_concurrently(
        upload.sparkSession,
        lambda: publish_upload(upload, changes, outbox),
        lambda: snapshots.publish(apply_changes(snapshots.newest(), changes)),
    )
