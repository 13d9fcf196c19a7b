"""Complete the enrolment of people who weren't contacts yet when their roster was uploaded.

The server creates these contacts from their field update, but the uuid required for a group request
is only available in a later download.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.phones import PHONE_SCHEME, strip_prefix
from flowlytics.functions.text import is_non_empty
from flowlytics.operators.lookups import match_by_phone
from flowlytics.operators.membership import MEMBERSHIP_KEYS
from flowlytics.operators.rosters import build_arm_upload, build_enrolment_upload
from flowlytics.programme import ENROLMENT_DAY
from flowlytics.sinks.batch_tables import BatchTable
from flowlytics.sinks.outbox import GROUP_TARGET_KEYS, Outbox, assign_batches
from flowlytics.sinks.uploads import UploadLog
from flowlytics.sources.schemas import LONG, STRING, STRING_ARRAY, record
from flowlytics.sources.sheets import read_clinics, read_roster
from flowlytics.sources.tables import read_later_contacts, read_table
from flowlytics.storage import materialize, output_folder

_PENDING_COLUMNS = ["row_id", "urn", "group_name"]
_ATTEMPT_SCHEMA = record(
    row_id=LONG, urn=STRING, group_name=STRING, contact_uuid=STRING
)
_UPLOAD_SCHEMA = record(
    row_id=LONG, urn=STRING, contact_uuid=STRING, groups=STRING_ARRAY
)
_ROSTER_JOBS = ("enrol_roster", "assign_arms")


def complete_enrolments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    download: str | None = None,
) -> DataFrame:
    """Queue group additions for pending enrolments that have a uuid in a new contacts download.

    Pending enrolments are the enrolment and arm roster rows that match no contact, plus those the
    roster jobs recorded as unresolved in ``out_dir``. They are matched against the contacts in the
    ``download`` folder (default: ``contacts_later``); unmatched rows stay pending for the next
    call. No request is queued twice for a row. Returns the additions that this call queued.
    """
    folder = output_folder(spark, out_dir)
    attempts = BatchTable(spark, f"{folder}/pending_enrolments", _ATTEMPT_SCHEMA)
    resolved = attempts.read().dropna(subset="contact_uuid")
    pending = materialize(
        _read_unmatched_enrolments(spark, data_dir, folder)
        .union(attempts.newest().select(*_PENDING_COLUMNS))
        .distinct()
        .join(resolved, _PENDING_COLUMNS, "anti")
        .withColumn("phone", strip_prefix(F.col("urn"), PHONE_SCHEME))
    )
    later_contacts = read_later_contacts(spark, data_dir, download)
    attempts.write(match_by_phone(pending, later_contacts, "row_id"))

    # Write an outbox batch under each attempt's number, backfilling any an interrupted run missed.
    outbox_path = f"{folder}/outbox/complete_enrolments"
    written_batches = BatchTable(
        spark, f"{outbox_path}/group_requests", record()
    ).batches()
    queued_additions = []
    for batch in attempts.batches()[len(written_batches) :]:
        matched = attempts.read([batch]).dropna(subset="contact_uuid")
        additions = matched.groupBy(*MEMBERSHIP_KEYS).agg(
            F.min("row_id").alias("row_id")
        )
        batched = assign_batches(
            additions.withColumn("action", F.lit("add")), GROUP_TARGET_KEYS, ["row_id"]
        )
        Outbox(outbox_path, batch).change_groups(batched)
        queued_additions.append(
            batched.select("group_name", "contact_uuid", "row_id", "batch_no")
        )
    return reduce(lambda acc, df: acc.union(df), queued_additions)


def _read_unmatched_enrolments(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    """Return one ``(row_id, urn, group_name)`` per group for rows with a urn but no contact."""
    contacts = read_table(spark, data_dir, "contacts")
    clinics = read_clinics(spark, data_dir)
    dated_roster = read_roster(spark, data_dir, "enrol").where(is_non_empty("date"))
    uploads = [
        build_enrolment_upload(dated_roster, clinics, contacts),
        build_arm_upload(
            read_roster(spark, data_dir, "arms"), clinics, contacts, ENROLMENT_DAY
        ),
        UploadLog(spark, folder).read("unresolved", _UPLOAD_SCHEMA, _ROSTER_JOBS),
        BatchTable(
            spark, f"{folder}/outbox/stream_enrolment/unresolved", _UPLOAD_SCHEMA
        ).read(),
    ]
    aligned_uploads = (upload.select(*_UPLOAD_SCHEMA.names) for upload in uploads)
    return (
        reduce(lambda acc, df: acc.union(df), aligned_uploads)
        .where(F.isnotnull("urn") & F.isnull("contact_uuid"))
        .select("row_id", "urn", F.explode("groups").alias("group_name"))
    )
