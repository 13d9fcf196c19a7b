"""An append-only outbox for roster and user file uploads.

Each upload is keyed by a digest of its rows and parameters, stored in
``outbox/JOB/TABLE/upload=...``, and committed once its numbered receipt is written. Uploads never
overwrite each other, resubmitting one is a no-op, and an interrupted one is rewritten on retry.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from flowlytics.functions.arrays import string_array
from flowlytics.functions.text import is_non_empty
from flowlytics.operators.digests import table_digest
from flowlytics.operators.patches import collect_patches
from flowlytics.operators.requests import explode_requests
from flowlytics.operators.rosters import (
    build_cohort,
    get_group_additions,
    build_group_actions,
)
from flowlytics.operators.skew import join_lookup
from flowlytics.session import run_concurrently
from flowlytics.sinks.batch_tables import BatchTable, empty_dataframe
from flowlytics.sinks.outbox import (
    GROUP_TARGET_KEYS,
    Outbox,
    count_contacts_per_group,
    assign_batches,
)
from flowlytics.sources.schemas import INT, LONG, STRING, STRING_ARRAY, record
from flowlytics.storage import exists, materialize

logger = logging.getLogger(__name__)

# Schemas of an upload's request tables, in send order.
_REQUEST_SCHEMAS = {
    "field_requests": record(row_id=LONG, urn=STRING, fields=MapType(STRING, STRING)),
    "group_requests": record(
        batch_no=LONG, group_name=STRING, action=STRING, contacts=STRING_ARRAY
    ),
    "flow_requests": record(batch_no=LONG, flow_uuid=STRING, contacts=STRING_ARRAY),
}


class UploadLog:
    """The log of committed uploads in ``out_dir``, numbered from 1. Allows one writer at a time."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self._spark = spark
        self._folder = f"{out_dir}/outbox"
        self._receipts = BatchTable(
            spark, f"{self._folder}/uploads", record(job=STRING, upload=STRING)
        )

    def submit(
        self,
        job: str,
        df: DataFrame,
        write_fn: Callable[[Outbox], object],
        **parameters: object,
    ) -> Outbox:
        """Call ``write_fn`` to populate this upload's outbox, unless it is already committed.

        An upload is identified by ``job``, ``parameters`` and the rows of ``df``. ``contact_uuid``
        is excluded so that the digest stays stable after a new contacts download.
        """
        if "contact_uuid" in df.columns:
            df = df.drop("contact_uuid").distinct()
        digest = table_digest(df, job, parameters)
        outbox = Outbox(f"{self._folder}/{job}", upload=digest)
        if self._receipts.read().where(F.col("upload") == digest).isEmpty():
            write_fn(outbox)
            self._receipts.write_row(job=job, upload=digest)
        else:
            logger.warning(
                "This upload of %s is in the outbox already, and adds nothing.", job
            )
        return outbox

    def count(self) -> int:
        """Return the number of committed uploads."""
        return len(self._receipts.batches())

    def read(
        self, table: str, schema: StructType, job_prefixes: tuple[str, ...] = ("",)
    ) -> DataFrame:
        """Read ``table`` across uploads whose job matches ``job_prefixes``, adding ``upload_no``."""
        receipts = self._receipts.read_numbered(self._receipts.batches())
        paths = [
            Outbox(f"{self._folder}/{job}", upload=digest).path(table)
            for job, digest, _ in receipts.collect()
            if job.startswith(job_prefixes)
        ]
        if not (
            existing_paths := [path for path in paths if exists(self._spark, path)]
        ):
            return empty_dataframe(
                self._spark, StructType([*record(upload_no=INT), *schema])
            )
        df = self._spark.read.schema(schema).parquet(
            *existing_paths, recursiveFileLookup=True
        )
        digest = F.regexp_extract("_metadata.file_path", r"/upload=(\w+)/[^/]+$", 1)
        joined_df = join_lookup(df.withColumn("upload", digest), receipts, ["upload"])
        return joined_df.select(
            (F.col("batch") + 1).cast("int").alias("upload_no"), *schema.names
        )

    def requests(self) -> DataFrame:
        """Return the requests from all uploads, flattened by ``explode_requests``."""
        readers = (
            partial(self.read, table, schema)
            for table, schema in _REQUEST_SCHEMAS.items()
        )
        return explode_requests(*run_concurrently(self._spark, *readers))

    def payloads(self, after_upload_no: int = 0) -> DataFrame:
        """Return the request payloads of uploads later than ``after_upload_no``, in send order.

        Each row has the ``upload_no``, the ``table`` that determines the endpoint, and the ``payload``.
        """
        table_order = F.array_position(string_array(_REQUEST_SCHEMAS), F.col("table"))
        return (
            self.queue()
            .where(F.col("upload_no") > after_upload_no)
            .orderBy("upload_no", table_order, "place", "payload")
            .select("upload_no", "table", "payload")
        )

    def queue(self) -> DataFrame:
        """Return one row per ``payload`` to post, with a stable ``request_id`` and its ``recipients``.

        The ``target`` of the ``action`` is a URN, a group or a flow. ``place`` is the row ID of a
        field update, or the batch number of a group or flow request.
        """

        def read_requests(table: str, *exprs: str) -> DataFrame:
            df = self.read(
                table, StructType([*_REQUEST_SCHEMAS[table], *record(payload=STRING)])
            )
            return df.selectExpr("upload_no", *exprs, "payload").withColumn(
                "table", F.lit(table)
            )

        key_cols = ["upload_no", "action", "place", "target"]
        return (
            read_requests("field_requests", "'set'", "row_id", "urn", "array(urn)")
            .union(
                read_requests(
                    "group_requests", "action", "batch_no", "group_name", "contacts"
                )
            )
            .union(
                read_requests(
                    "flow_requests", "'start'", "batch_no", "flow_uuid", "contacts"
                )
            )
            .toDF(*key_cols, "recipients", "payload", "table")
            .select(F.md5(F.concat_ws("/", *key_cols)).alias("request_id"), "*")
        )


def publish_upload(upload: DataFrame, changes: DataFrame, outbox: Outbox) -> None:
    """Write the row-specific requests for a roster upload and its ``get_field_changes`` output.

    The outbox receives one field update per URN, the batched group additions, the unresolved rows,
    and a report counting the rows to update and the contacts per group.
    """

    def write_group_requests_and_report() -> None:
        batched_df = assign_batches(
            get_group_additions(upload), GROUP_TARGET_KEYS, ["row_id"]
        )
        group_counts_df = count_contacts_per_group(outbox.change_groups(batched_df))
        row_count_df = upload.select(
            F.lit("update"), F.lit("rows"), F.count_distinct("row_id")
        )
        outbox.store("report", group_counts_df.union(row_count_df))

    run_concurrently(
        upload.sparkSession,
        write_group_requests_and_report,
        lambda: outbox.update_fields(collect_patches(changes)),
        lambda: outbox.set_aside(upload, _unmatched_reason("urn")),
    )


def publish_cohort(
    matched_df: DataFrame,
    moves: Mapping[str, str],
    flow_uuids: Sequence[str | None],
    upload_log: UploadLog,
    job: str,
    label: str | None,
) -> DataFrame:
    """Submit the same group changes and flow starts for every ``(row_id, phone, contact_uuid)`` row.

    A None in ``flow_uuids`` marks an unknown flow: the other requests are still written, and all
    rows are quarantined. Returns one ``(action, target, contact_uuid, batch_no)`` row per contact
    and action.
    """
    matched_df = materialize(matched_df)
    cohort = assign_batches(build_cohort(matched_df), target=[], order=["row_id"])
    group_actions = build_group_actions(cohort, moves)
    known_flows = sorted({uuid for uuid in flow_uuids if uuid is not None})
    flow_starts = cohort.withColumn("flow_uuid", F.explode(string_array(known_flows)))
    flow_error = F.when(F.lit(None in flow_uuids), "unknown flow")

    def write_outbox(outbox: Outbox) -> None:
        run_concurrently(
            matched_df.sparkSession,
            lambda: outbox.change_groups(group_actions),
            lambda: outbox.start_flows(flow_starts),
            lambda: outbox.set_aside(
                matched_df, F.coalesce(_unmatched_reason("phone"), flow_error)
            ),
        )

    upload_log.submit(
        job, matched_df, write_outbox, moves=dict(moves), flows=known_flows, label=label
    )
    return group_actions.select(
        "action", F.col("group_name").alias("target"), "contact_uuid", "batch_no"
    ).union(flow_starts.select(F.lit("start"), "flow_uuid", "contact_uuid", "batch_no"))


def _unmatched_reason(address_col: str) -> Column:
    is_unmatched = F.col("contact_uuid").isNull()
    return F.when(~is_non_empty(address_col), "no phone").when(
        is_unmatched, "unknown contact"
    )
