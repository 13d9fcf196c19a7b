"""Tests for initial and incremental step loads, including interruptions and reruns."""

import pytest

from flowlytics.plans.step_loads import append_new_steps, backfill_daily_slices
from flowlytics.streaming.runs import ingest_runs
from tests.support import (
    at,
    make_flow_definition,
    list_paths,
    write_landing_tables,
    read_parquet_records,
    collect_sorted_rows,
    make_run,
)

SECONDS_PER_DAY = 86_400


def test_appends_only_steps_after_watermark_and_is_idempotent(spark, tmp_path, out):
    versions = [
        make_run(1, "ABCDE", modified_on=at(5)),
        make_run(1, "ABCDEZF", modified_on=at(7)),
    ]
    data_dir = write_landing_tables(
        tmp_path / "in", flow_runs=versions, flow_definitions=[make_flow_definition()]
    )

    def run_append():
        steps_df = append_new_steps(spark, data_dir, str(out), history_before=at(6))
        return steps_df.count(), collect_sorted_rows(
            steps_df.where("appended"), "order", "node"
        )

    assert run_append() == (7, [(6, "Z"), (7, "F")])
    assert [
        row["node"] for row in read_parquet_records(out / "step_timeline" / "batch=1")
    ] == ["Z", "F"]

    paths_before = list_paths(out)
    assert run_append() == (7, [])
    assert list_paths(out) == paths_before


def test_appends_all_steps_without_watermark(spark, tmp_path):
    versions = [make_run(1, modified_on=at(1)), make_run(2, "A", modified_on=at(9))]
    data_dir = write_landing_tables(
        tmp_path, flow_runs=versions, flow_definitions=[make_flow_definition()]
    )
    steps_df = append_new_steps(spark, data_dir, history_before=at(5))
    assert collect_sorted_rows(steps_df, "id", "appended") == [
        (1, False),
        (1, True),
        (2, True),
    ]
