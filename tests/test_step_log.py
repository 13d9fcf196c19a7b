"""Tests for step log reads and compaction, including interruptions at each stage."""

import pyarrow.parquet as pq
import pytest
from flowlytics.plans.step_loads import compact_step_log
from flowlytics.session import temporary_settings
from flowlytics.sources.tables import BATCH_BYTES_SETTING, read_table
from flowlytics.streaming.runs import ingest_runs
from tests.support import (
    make_arrow_table,
    at,
    collect_sorted_rows,
    make_run,
)

SECONDS_PER_DAY = 86_400

# Partitions: 6 May is fully superseded, 7 May spans two batches, 8 May contains a stale version
# and 9 May needs no compaction.
BATCHES = [
    [(1, "ABC", 0), (2, "A", 1), (4, "AB", 2), (5, "A", 2), (6, "A", 3)],
    [(1, "B", 1), (3, "", 1), (4, "C", 4)],
]
EXPECTED_CURRENT_STEPS = [(1, "B"), (2, "A"), (3, None), (4, "C"), (5, "A"), (6, "A")]


def list_file_sets(out) -> list[tuple]:
    partition_dirs = out.glob("step_log/*/modified_date=*")
    return sorted((int(path.name[-2:]), path.parent.name) for path in partition_dirs)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stream_compacts_log_during_ingestion(spark, tmp_path, out):
    (tmp_path / "flow_runs.parquet").mkdir()
    for day in range(3):
        runs_table = make_arrow_table(
            "flow_runs", [make_run(1, modified_on=at(day * SECONDS_PER_DAY))]
        )
        pq.write_table(runs_table, tmp_path / "flow_runs.parquet" / f"{day}.parquet")
    pq.write_table(
        make_arrow_table("flow_definitions", []), tmp_path / "flow_definitions.parquet"
    )

    with temporary_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        steps_df = ingest_runs(spark, str(tmp_path), str(out), compact_after=2)
    assert collect_sorted_rows(steps_df, "modified_on") == [
        (at(2 * SECONDS_PER_DAY),)
    ] and list_file_sets(out) == [(8, "batch=2")]


def test_compaction_is_noop_when_log_is_missing(spark, out):
    assert (
        collect_sorted_rows(compact_step_log(spark, str(out))) == []
        and not out.exists()
    )
