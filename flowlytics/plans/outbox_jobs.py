"""Jobs that queue a day's uploads, track delivery and reconcile them with the next download."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.operators.deliveries import (
    RESPONSE_SCHEMA,
    RetryPolicy,
    delivery_states,
)
from flowlytics.operators.digests import table_digest
from flowlytics.operators.patches import FieldColumns, collect_patches
from flowlytics.operators.requests import reconcile_requests, request_outcomes
from flowlytics.plans import roster_jobs
from flowlytics.plans.user_files import update_fields_from_csv
from flowlytics.programme import AGE_FIELDS, ENROLMENT_DAY
from flowlytics.session import run_concurrently
from flowlytics.sinks.batch_tables import BatchTable
from flowlytics.sinks.files import replace_parquet
from flowlytics.sinks.outbox import GROUP_TARGET_KEYS, Outbox, assign_batches
from flowlytics.sinks.uploads import UploadLog
from flowlytics.sources.schemas import INT, STRING, record
from flowlytics.sources.sheets import Worksheet
from flowlytics.sources.tables import read_later_contacts
from flowlytics.storage import materialize, output_folder

_OUTCOME_SCHEMA = record(
    upload_no=INT,
    action=STRING,
    recipient=STRING,
    target=STRING,
    state=STRING,
    failed_fields=STRING,
)


def accumulate_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: str = ENROLMENT_DAY,
    enrol: Sequence[Worksheet] = (),
    arms: Sequence[Worksheet] = (),
    recover: Sequence[Worksheet] = (),
    migrate: Sequence[Worksheet] = (),
    update: Sequence[Worksheet] = (),
    fields: FieldColumns = AGE_FIELDS,
    label: str | None = None,
) -> DataFrame:
    """Process a day's rosters and files into one outbox, preserving each upload's requests.

    Each worksheet becomes one upload of its job, in parameter order; ``update`` takes files of
    ``fields``. If none is given, the five landed sheets are uploaded. Uploads already accepted
    under the same ``label`` are skipped, so an interrupted call can be resumed by rerunning it.

    Returns all outbox requests, one row per upload, action, recipient and target. ``superseded``
    flags those overridden by a later upload.
    """
    folder = output_folder(spark, out_dir)
    if not (enrol or arms or recover or migrate or update):
        enrol = arms = recover = migrate = update = [None]
    for job, sheets in (
        (partial(roster_jobs.enrol_roster, day=day), enrol),
        (partial(roster_jobs.assign_arms, day=day), arms),
        (partial(roster_jobs.recover_contacts, day=day), recover),
        (roster_jobs.migrate_cohort, migrate),
    ):
        for sheet in sheets:
            job(spark, data_dir, folder, worksheet=sheet, label=label)
    for file in update:
        update_fields_from_csv(
            spark, data_dir, folder, file=file, fields=fields, label=label
        )
    return UploadLog(spark, folder).requests()


def track_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    responses: str | DataFrame | None = None,
    now: datetime | None = None,
    max_attempts: int = RetryPolicy.max_attempts,
    first_wait: int = RetryPolicy.first_wait,
) -> DataFrame:
    """Record the server's responses and list the requests that are due to be posted.

    A sender posts all of ``outbox/due`` under ``out_dir`` (default: ``data_dir``) in any order.
    It logs each attempt as a JSON line with ``request_id``, ``answered_on`` and an optional HTTP
    ``status``, then passes that log as ``responses`` to get the next list. Attempts are
    deduplicated and stored in ``outbox/responses``. A log with a malformed line is rejected,
    because missing a successful response would cause the request to be posted twice.

    Returns the state of every uploaded request; see ``delivery_states`` for definitions.
    """
    folder = out_dir or data_dir
    retry_policy = RetryPolicy(max_attempts, first_wait)
    response_log = BatchTable(spark, f"{folder}/outbox/responses", RESPONSE_SCHEMA)
    if isinstance(responses, str):
        responses = spark.read.options(mode="FAILFAST", timeZone="UTC").json(
            responses, RESPONSE_SCHEMA
        )
    if responses is not None:
        typed_responses = responses.select(
            *(F.col(field.name).cast(field.dataType) for field in RESPONSE_SCHEMA)
        )
        new_responses = materialize(typed_responses.subtract(response_log.read()))
        if not new_responses.where(
            F.isnull("request_id") | F.isnull("answered_on")
        ).isEmpty():
            raise ValueError("Every response needs its request_id and answered_on.")
        if not new_responses.isEmpty():
            response_log.write(new_responses)

    queue = UploadLog(spark, folder).queue()
    states = materialize(
        delivery_states(
            queue, response_log.read(), now or datetime.now(UTC), retry_policy
        )
    )
    due_requests = states.where(F.col("state") == "due").select(
        "request_id", "table", "payload"
    )
    replace_parquet(due_requests, f"{folder}/outbox/due")
    return states.drop("recipients", "table", "payload")


def settle_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    download: str | None = None,
) -> DataFrame:
    """Record the outcome of every uploaded request, and requeue the failed ones.

    Assumes the uploads in ``out_dir`` (default: ``data_dir``) were sent before the contacts in the
    ``download`` folder (default: ``contacts_later``) were fetched. Writes their ``states`` to
    ``outbox/settlements``, with retries for only the failed field and group changes. A request is
    retried at most once per download.

    Returns the request states; see ``reconcile_requests`` for definitions.
    """
    folder = out_dir or data_dir
    uploads = UploadLog(spark, folder)
    contacts = read_later_contacts(spark, data_dir, download)
    path = f"{folder}/outbox/settlements"
    receipts = BatchTable(
        spark, f"{path}/receipts", record(download=STRING, uploads=INT)
    )
    states = BatchTable(spark, f"{path}/states", _OUTCOME_SCHEMA)

    digest = table_digest(contacts)
    upload_count = uploads.count()
    previous_receipts = receipts.read_numbered(receipts.batches()).where(
        F.col("download") == digest
    )
    reconciled_count, batch = previous_receipts.agg(
        F.max("uploads"), F.max("batch")
    ).first()
    if reconciled_count != upload_count:
        batch = len(receipts.batches())
        reconciled = materialize(reconcile_requests(uploads.requests(), contacts))
        failed = reconciled.where(
            (F.col("state") == "failed")
            & (F.col("upload_no") > (reconciled_count or 0))
        )
        run_concurrently(
            spark,
            partial(states.write, request_outcomes(reconciled), batch),
            partial(_retry_fields, failed, Outbox(path, batch)),
            partial(_retry_groups, failed, Outbox(path, batch)),
        )
        receipts.write_row(download=digest, uploads=upload_count)
    return states.read([batch])


def _retry_fields(failed: DataFrame, outbox: Outbox) -> None:
    changes = failed.where(F.col("action") == "set").selectExpr(
        "upload_no AS row_id",
        "recipient AS urn",
        "target AS field_key",
        "value AS field_value",
    )
    outbox.update_fields(
        collect_patches(changes.withColumn("row_id", F.col("row_id").cast("long")))
    )


def _retry_groups(failed: DataFrame, outbox: Outbox) -> None:
    changes = failed.where(F.col("action") != "set").selectExpr(
        "upload_no", "action", "recipient AS contact_uuid", "target AS group_name"
    )
    outbox.change_groups(assign_batches(changes, GROUP_TARGET_KEYS, ["upload_no"]))
