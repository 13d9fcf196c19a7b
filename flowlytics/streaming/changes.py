"""Streaming jobs for staff-entered roster rows and change requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.text import is_non_empty
from flowlytics.operators.rosters import (
    build_enrolment_upload,
    get_field_changes,
    with_group_names,
)
from flowlytics.programme import ENROLMENT_FIELDS, STAMP_FIELD
from flowlytics.sinks.batch_tables import BatchTable, UpsertTable
from flowlytics.sinks.outbox import Outbox
from flowlytics.sinks.uploads import publish_upload
from flowlytics.sources.schemas import LONG, STRING, STRING_ARRAY, record
from flowlytics.sources.sheets import read_clinics
from flowlytics.sources.tables import read_table, stream_table
from flowlytics.storage import output_folder
from flowlytics.streaming.runner import await_streams, start_stream

_ENROLLED_SCHEMA = record(
    row_id=LONG,
    **dict.fromkeys(("urn", "contact_uuid", *ENROLMENT_FIELDS, STAMP_FIELD), STRING),
    groups=STRING_ARRAY,
)


def stream_enrolment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Enrol people as their roster rows arrive, instead of in daily batches.

    Each micro-batch is joined to the current contacts and clinics, and its requests and unresolved
    rows are written to the outbox. Returns the enrolment results for all rows processed so far.
    """
    output_root = output_folder(spark, out_dir)
    enrolled = BatchTable(spark, f"{output_root}/enrolled", _ENROLLED_SCHEMA)

    def write_batch(roster: DataFrame, batch_id: int) -> None:
        contacts = read_table(spark, data_dir, "contacts")
        enrolled.write(
            build_enrolment_upload(roster, read_clinics(spark, data_dir), contacts),
            batch_id,
        )
        outbox = Outbox(f"{output_root}/outbox/stream_enrolment", batch_id)
        upload = enrolled.read([batch_id])
        publish_upload(upload, get_field_changes(upload, ENROLMENT_FIELDS), outbox)

    roster_stream = stream_table(spark, data_dir, "roster_rows")
    enrolment_stream = roster_stream.where(
        (F.col("sheet") == "enrol") & is_non_empty("date")
    )
    await_streams(
        start_stream(
            enrolment_stream, write_batch, f"{output_root}/checkpoints/enrolled", every
        )
    )
    return with_group_names(enrolled.read())


def stream_contact_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Compact incoming change requests into an outbox, keeping the latest per urn, kind and target.

    Add and remove requests for the same group supersede each other. Invalid requests are written
    to ``quarantine/change_requests`` with the rejection reason.
    """
    output_root = output_folder(spark, out_dir)
    requests = stream_table(spark, data_dir, "change_requests").withColumn(
        "reason", _invalid_reason()
    )
    invalid = requests.where(F.col("reason").isNotNull())
    latest_request = F.max(F.struct("request_id", "action", "new_value"))
    compacted = (
        requests.where(F.col("reason").isNull())
        .groupBy("urn", _request_kind().alias("kind"), "target")
        .agg(latest_request.alias("last"), F.count("*").alias("requests"))
        .select("urn", "kind", "target", "last.*", "requests")
    )

    keys = ["urn", "kind", "target"]
    pending = UpsertTable(
        spark, f"{output_root}/outbox/pending_changes", compacted.schema, keys
    )
    quarantine = BatchTable(
        spark, f"{output_root}/quarantine/change_requests", invalid.schema
    )
    await_streams(
        start_stream(
            compacted,
            pending.upsert,
            f"{output_root}/checkpoints/pending_changes",
            every,
        ),
        start_stream(
            invalid,
            quarantine.write,
            f"{output_root}/checkpoints/invalid_changes",
            every,
        ),
    )
    return pending.current()


def _request_kind() -> Column:
    action = F.col("action")
    return (
        F.when(action == "set", "field")
        .when(action.isin("add", "remove"), "group")
        .when(action == "start", "flow")
    )


def _invalid_reason() -> Column:
    return (
        F.when(~is_non_empty("urn"), "no urn")
        .when(~is_non_empty("target"), "no target")
        .when(_request_kind().isNull(), "unknown action")
        .when((F.col("action") == "set") & ~is_non_empty("new_value"), "no value")
    )
