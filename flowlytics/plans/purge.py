"""Propagate contact deletions from the server to the stored history."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.text import is_non_empty
from flowlytics.operators.screening import bloom_semi_join, bloom_anti_join
from flowlytics.session import run_concurrently
from flowlytics.sinks.files import replace_parquet
from flowlytics.sinks.step_log import StepLog
from flowlytics.sources.tables import read_download, read_later_contacts, read_table
from flowlytics.storage import is_same_path, materialize, output_folder


def purge_deleted_contacts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    download: str | None = None,
) -> DataFrame:
    """Rewrite the runs, messages and change requests, excluding those of deleted contacts.

    A contact counts as deleted if its uuid is missing from the ``download`` folder (default:
    ``contacts_later``). A request is removed if its urn belonged to a deleted contact and no
    current contact has it. The three tables are written to ``out_dir`` under their original names.
    ``purge_receipt.parquet`` is written last as a completion marker; rerun the purge if it is
    missing. The source tables in ``data_dir`` are left for their owner to delete.

    Returns the receipt: per table, the 'erased' row count by uuid or urn, and the 'kept' row count.
    """
    folder = output_folder(spark, out_dir)
    if is_same_path(spark, folder, data_dir):
        raise ValueError(
            "Write the purged tables to another folder than the one they come from."
        )
    later_contacts = read_later_contacts(spark, data_dir, download)
    deleted = read_download(spark, data_dir).join(later_contacts, "uuid", "anti")
    deleted = materialize(deleted.select("uuid", "urns"))
    deleted_uuids = deleted.select(F.col("uuid").alias("subject"))
    deleted_urns = materialize(
        _distinct_urns(deleted).join(_distinct_urns(later_contacts), "subject", "anti")
    )

    def purge_table(table: str, key_column: str, deleted_keys: DataFrame) -> DataFrame:
        df = read_table(spark, data_dir, table)
        keyed = df.withColumn("subject", F.col(key_column))
        retained = bloom_anti_join(keyed, deleted_keys, ["subject"]).select(*df.columns)
        written = replace_parquet(retained, f"{folder}/{table}.parquet")
        erased_counts = (
            bloom_semi_join(keyed, deleted_keys, ["subject"]).groupBy("subject").count()
        )
        return erased_counts.select(
            F.lit(table), "subject", F.lit("erased"), "count"
        ).union(written.select(F.lit(table), F.lit(None), F.lit("kept"), F.count("*")))

    table_counts = run_concurrently(
        spark,
        partial(purge_table, "flow_runs", "contact.uuid", deleted_uuids),
        partial(purge_table, "messages", "contact.uuid", deleted_uuids),
        partial(purge_table, "change_requests", "urn", deleted_urns),
    )
    all_counts = reduce(lambda acc, df: acc.union(df), table_counts)
    receipt = all_counts.toDF("dataset", "subject", "outcome", "row_count")
    return replace_parquet(receipt, f"{folder}/purge_receipt.parquet")


def purge_step_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    download: str | None = None,
) -> DataFrame:
    """Remove deleted contacts' steps from the step log, and exclude them from future loads.

    The log is in ``out_dir`` (default: ``data_dir``), and deleted contacts are identified as in
    ``purge_deleted_contacts``. The purge also compacts the log, and ``refresh_changed_days`` then
    rewrites the days that lost runs. The old files stay in ``_retired`` for their owner to delete.

    Returns ``steps_erased`` and ``steps_left`` for each day in the original log. ``steps_left`` is
    counted by reading the log back after the purge.
    """
    later_contacts = read_later_contacts(spark, data_dir, download)
    deleted = read_download(spark, data_dir).join(later_contacts, "uuid", "anti")
    log = StepLog(spark, out_dir or data_dir)
    days = materialize(log.rows_per_day().drop("count"))
    erased_counts = log.erase(deleted.select(F.col("uuid").alias("contact_uuid")))
    return (
        days.join(
            erased_counts.withColumnRenamed("count", "steps_erased"),
            days.columns,
            "left",
        )
        .join(
            log.rows_per_day().withColumnRenamed("count", "steps_left"),
            days.columns,
            "left",
        )
        .fillna(0)
    )


def _distinct_urns(contacts: DataFrame) -> DataFrame:
    urns = contacts.select(F.explode("urns").alias("subject"))
    return urns.where(is_non_empty("subject")).distinct()
