"""Streaming jobs for flow runs. Versions of a run may arrive out of order and arbitrarily late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.operators.versions import deduplicate_versions, latest_runs
from flowlytics.sinks.batch_tables import (
    PARTITION_COLUMN,
    BatchTable,
    UpsertTable,
    id_partition,
)
from flowlytics.sinks.step_log import StepLog
from flowlytics.sources.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, record
from flowlytics.sources.tables import read_table, stream_table
from flowlytics.storage import cached, output_folder
from flowlytics.streaming.runner import await_streams, start_stream

_STATUS_SCHEMA = record(
    modified_on=TIMESTAMP, flow_uuid=STRING, state=STRING, responded=BOOLEAN
)
_RUN_STATUS_SCHEMA = record(id=LONG, status=_STATUS_SCHEMA, part=LONG)
_COUNTS_SCHEMA = record(flow_uuid=STRING, state=STRING, runs=LONG, responded=LONG)


def ingest_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    compact_after: int | None = None,
) -> DataFrame:
    """Incrementally ingest runs into the step log, resuming from the last checkpoint.

    The stream is stateless and never drops late data: new versions are appended, and the returned
    view shows the latest version of each run. Flow definitions are reloaded for every micro-batch.
    If ``compact_after`` is set, the log is compacted each time that many batches have been appended.
    """
    output_root = output_folder(spark, out_dir)
    step_log = StepLog(spark, output_root)

    def write_batch(versions: DataFrame, _: int) -> None:
        step_log.extend(
            deduplicate_versions(versions),
            read_table(spark, data_dir, "flow_definitions"),
        )
        if compact_after and step_log.batches_since_compaction() >= compact_after:
            step_log.compact()

    run_stream = stream_table(spark, data_dir, "flow_runs")
    await_streams(
        start_stream(
            run_stream, write_batch, f"{output_root}/checkpoints/step_log", every
        )
    )
    return step_log.current()


def stream_flow_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain run counts per flow and state as runs transition from open to finished.

    ``run_status`` stores the last counted status of each run. Each micro-batch adjusts the counts
    for changed runs only and writes the updated totals to ``flow_status``.
    """
    output_root = output_folder(spark, out_dir)
    statuses = UpsertTable(
        spark, f"{output_root}/run_status", _RUN_STATUS_SCHEMA, ["id"]
    )
    counts = BatchTable(spark, f"{output_root}/flow_status", _COUNTS_SCHEMA)

    def write_batch(versions: DataFrame, batch_id: int) -> None:
        status = F.struct(*_STATUS_SCHEMA.names).alias("status")
        incoming = latest_runs(versions).select("id", status, id_partition("id"))
        stored = statuses.current(
            before=batch_id, about=versions.select("id", id_partition("id"))
        )
        previous = stored.drop(PARTITION_COLUMN).toDF("id", "old")
        is_newer = F.col("old").isNull() | (
            F.col("status.modified_on") > F.col("old.modified_on")
        )
        with cached(
            incoming.join(previous, "id", "left").where(is_newer)
        ) as changed_runs:
            statuses.upsert(changed_runs.drop("old"), batch_id)
            counts.write(
                _apply_count_deltas(counts.newest(before=batch_id), changed_runs),
                batch_id,
            )

    run_stream = stream_table(spark, data_dir, "flow_runs").select(
        "id",
        "modified_on",
        F.col("flow.uuid").alias("flow_uuid"),
        F.coalesce("exit_type", F.lit("open")).alias("state"),
        "responded",
    )
    await_streams(
        start_stream(
            run_stream, write_batch, f"{output_root}/checkpoints/flow_status", every
        )
    )
    return counts.newest()


def _apply_count_deltas(counts: DataFrame, changed_runs: DataFrame) -> DataFrame:
    def build_deltas(status_column: str, sign: int) -> DataFrame:
        return changed_runs.dropna(subset=status_column).select(
            f"{status_column}.flow_uuid",
            f"{status_column}.state",
            F.lit(sign),
            F.when(F.col(f"{status_column}.responded"), sign).otherwise(0),
        )

    return (
        counts.union(build_deltas("status", 1))
        .union(build_deltas("old", -1))
        .groupBy("flow_uuid", "state")
        .agg(F.sum("runs").alias("runs"), F.sum("responded").alias("responded"))
        .where(F.col("runs") > 0)
    )
