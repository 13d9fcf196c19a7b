"""Outboxes: tables of pending server requests, each row with its JSON ``payload``.

Jobs never call the server directly. A separate sender posts the payloads within the server's rate
limit, so a retried Spark task can't send duplicate requests.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.operators.ordering import number_rows
from flowlytics.programme import REQUEST_BATCH_SIZE
from flowlytics.sinks.batch_tables import BatchTable
from flowlytics.sinks.files import replace_parquet
from flowlytics.storage import output_folder

GROUP_TARGET_KEYS = ("group_name", "action")
FLOW_TARGET_KEYS = ("flow_uuid",)


def assign_batches(
    contacts: DataFrame,
    target: Sequence[str],
    order: Sequence[str] = (),
    batch_size: int = REQUEST_BATCH_SIZE,
) -> DataFrame:
    """Add ``batch_no``, splitting each target's contacts into consecutive batches of ``batch_size``.

    Contacts are sorted by ``order`` and then ``contact_uuid``; ``place`` is the resulting row number.
    """
    numbered_df = number_rows(contacts, target, [*order, "contact_uuid"], "place")
    return numbered_df.withColumn(
        "batch_no", F.floor((F.col("place") - 1) / batch_size)
    )


@dataclass(frozen=True)
class Outbox:
    """The output tables of one job: its requests, unresolved rows and report.

    A stream appends one ``batch`` at a time to the tables in ``folder``, and an ``upload`` adds a
    partition keyed by its digest. A full-refresh job recomputes its output, so it overwrites them.
    """

    folder: str
    batch: int | None = None
    upload: str | None = None

    def update_fields(self, patches: DataFrame) -> DataFrame:
        """Write one request per ``(row_id, urn, fields)`` row, to be sent in ``row_id`` order."""
        payload = F.to_json(F.struct(F.array("urn").alias("urns"), "fields"))
        requests = patches.select("row_id", "urn", "fields", payload.alias("payload"))
        return self.store("field_requests", requests)

    def change_groups(self, batched_df: DataFrame) -> DataFrame:
        """Write one request per batch of contacts to add to or remove from a group."""
        payload = F.to_json(
            F.struct("contacts", "action", F.col("group_name").alias("group"))
        )
        requests = _collect_contact_lists(batched_df, GROUP_TARGET_KEYS).withColumn(
            "payload", payload
        )
        return self.store("group_requests", requests)

    def start_flows(self, batched_df: DataFrame) -> DataFrame:
        """Write one flow start request per batch of contacts, restarting previous participants."""
        restart = F.lit(True).alias("restart_participants")
        payload = F.to_json(F.struct("flow_uuid", "contacts", restart))
        requests = _collect_contact_lists(batched_df, FLOW_TARGET_KEYS).withColumn(
            "payload", payload
        )
        return self.store("flow_requests", requests)

    def set_aside(self, df: DataFrame, reason: Column) -> DataFrame:
        """Quarantine rows with a non-null ``reason`` for manual review."""
        return self.store(
            "unresolved", df.withColumn("reason", reason).dropna(subset="reason")
        )

    def store(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the given table and return the written rows."""
        if self.batch is None:
            return replace_parquet(df, self.path(table_name))
        table = BatchTable(df.sparkSession, self.path(table_name), df.schema)
        return table.read([table.write(df, self.batch)])

    def path(self, table_name: str) -> str:
        """Return the path of the table, or of this upload's partition within it."""
        return f"{self.folder}/{table_name}" + (
            f"/upload={self.upload}" if self.upload else ""
        )


def job_outbox(spark: SparkSession, out_dir: str | None, job: str) -> Outbox:
    """Return a batch job's outbox. Each job has its own, so none overwrites another's requests."""
    return Outbox(f"{output_folder(spark, out_dir)}/outbox/{job}")


def count_contacts_per_group(group_requests: DataFrame) -> DataFrame:
    """Count contacts added to or removed from each group as ``(measure, subject, n)`` report rows."""
    return group_requests.groupBy(
        F.col("action").alias("measure"), F.col("group_name").alias("subject")
    ).agg(F.sum(F.size("contacts")).alias("n"))


def _collect_contact_lists(batched_df: DataFrame, target: Sequence[str]) -> DataFrame:
    sorted_contacts = F.sort_array(F.collect_list(F.struct("place", "contact_uuid")))
    return batched_df.groupBy(*target, "batch_no").agg(
        sorted_contacts["contact_uuid"].alias("contacts")
    )
