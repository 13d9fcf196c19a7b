"""Tests for physical plan properties that determine job scalability."""

import re

import pytest

from flowlytics.analytics import answers, contacts, delivery, flows, quality
from flowlytics.functions.dates import in_time_range
from flowlytics.operators.steps import expand_steps
from flowlytics.operators.versions import latest_runs
from flowlytics.plans.step_exports import step_durations
from flowlytics.session import temporary_settings
from flowlytics.sources.pages import typed_record_decoder, read_entries
from flowlytics.sources.schemas import RUN_SCHEMA
from flowlytics.sources.tables import read_table
from tests.support import at


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def runs(spark, sample_dir):
    return read_table(spark, sample_dir, "flow_runs")


@pytest.fixture
def definitions(spark, sample_dir):
    return read_table(spark, sample_dir, "flow_definitions")


def test_step_durations_shuffles_runs_once(spark, sample_dir, plan_of):
    plan = plan_of(step_durations(spark, sample_dir))
    assert len(re.findall(r"hashpartitioning\(id", plan)) == 1
    assert "SortMergeJoin" not in plan


def test_latest_runs_partially_deduplicates_before_shuffle(runs, plan_of):
    assert "row_number(), 1, Partial" in plan_of(latest_runs(runs))


def test_time_range_filter_is_pushed_down_to_scan(runs, definitions, plan_of):
    recent_runs_df = latest_runs(runs.where(in_time_range("modified_on", at(0), None)))
    assert "GreaterThanOrEqual(modified_on" in plan_of(
        expand_steps(recent_runs_df, definitions)
    )


@pytest.mark.parametrize(
    ("job", "tables"), [(answers.latest_answers, 1), (delivery.messages_to_runs, 2)]
)
def test_reused_tables_are_scanned_once(spark, sample_dir, job, tables):
    result_df = job(spark, sample_dir)
    result_df.toArrow()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == tables


def test_contact_engagement_prunes_unused_columns(spark, sample_dir, plan_of):
    read_schemas = re.findall(
        "ReadSchema: .*", plan_of(contacts.contact_engagement(spark, sample_dir))
    )
    assert len(read_schemas) == 3
    assert not re.search("text|path|values|name", " ".join(read_schemas))


def test_expand_steps_uses_aqe_skew_join_when_definitions_are_not_broadcast(
    spark, runs, definitions, plan_of
):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with temporary_settings(spark, settings):
        steps_df = expand_steps(latest_runs(runs), definitions)
        steps_df.toArrow()
        assert "skew=true" in plan_of(steps_df)


@pytest.mark.parametrize(
    "job",
    [
        flows.flow_funnel,
        flows.open_runs_daily,
        flows.flow_reachability,
        answers.latest_answers,
        contacts.daily_activity,
        delivery.messages_to_runs,
        quality.field_quality,
    ],
)
def test_analytics_jobs_avoid_python_udfs_and_use_only_equi_joins(
    spark, sample_dir, plan_of, job
):
    assert not re.search("Python|Cartesian|NestedLoop", plan_of(job(spark, sample_dir)))


def test_pages_are_parsed_once_and_only_parse_failures_reach_python_udf(
    spark, sample_dir, plan_of
):
    drift_plan = plan_of(quality.page_schema_drift(spark, sample_dir))
    load_plan = plan_of(
        read_entries(
            spark, sample_dir, "runs", typed_record_decoder(RUN_SCHEMA, ["id"])
        )
    )
    for plan in (drift_plan, load_plan):
        assert not re.search("BatchEvalPython|Cartesian|NestedLoop", plan)
        assert plan.count("from_json(StructField(objects") == plan.count("rescue(") == 1
        assert re.search(
            r"rescue\(CASE WHEN isnull\(parsed#\d+\) THEN cast\(body", plan
        )
