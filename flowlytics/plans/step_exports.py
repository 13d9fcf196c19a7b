"""Step-level exports of flow runs: the programme's main dataset and its variants."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.dates import in_time_range
from flowlytics.operators.definitions import get_action_nodes
from flowlytics.operators.lookups import STORED_ONLY, find_flow_uuid
from flowlytics.operators.ordering import number_rows
from flowlytics.operators.skew import is_small
from flowlytics.operators.steps import (
    FREE_TEXT_COLUMNS,
    expand_steps,
    build_ordered_steps,
    with_sanitized_text,
    with_durations,
    with_prompts,
)
from flowlytics.operators.versions import latest_runs, get_latest_runs_for_flow
from flowlytics.programme import INCENTIVE_FLOW, LANGUAGE
from flowlytics.sinks.files import replace_csv, safe_folder_name
from flowlytics.sources.tables import read_table
from flowlytics.storage import output_folder

logger = logging.getLogger(__name__)

ENROLMENT_MONTH = (datetime(2016, 5, 1, tzinfo=UTC), datetime(2016, 6, 1, tzinfo=UTC))


def run_steps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    language: str = LANGUAGE,
    keep_unknown: bool = False,
) -> DataFrame:
    """Export every run as ordered steps with prompt, answer and mistake count.

    Overwrites ``steps.csv``. Uses only the latest version of each run.
    """
    steps = expand_steps(
        *_read_runs_and_definitions(spark, data_dir), language, keep_unknown
    )
    return replace_csv(steps, f"{output_folder(spark, out_dir)}/steps.csv")


def export_runs_window(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    after: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Export the steps of the runs modified in a time window.

    Overwrites ``steps.csv``. Uses each run's latest version with ``after <= modified_on < before``.
    Omit a bound to leave that end of the window unbounded.
    """
    versions = read_table(spark, data_dir, "flow_runs")
    runs = latest_runs(versions.where(in_time_range("modified_on", after, before)))
    steps = expand_steps(runs, read_table(spark, data_dir, "flow_definitions"))
    return replace_csv(steps, f"{output_folder(spark, out_dir)}/steps.csv")


def export_enrolment_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the steps of the runs modified in the month of the enrolment drive."""
    after, before = ENROLMENT_MONTH
    return export_runs_window(spark, data_dir, out_dir, after=after, before=before)


def export_timed_steps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every step with the time to the next step and the total run duration, in seconds.

    Overwrites ``timed_steps.csv``, which has the columns of ``steps.csv`` plus the two durations.
    """
    runs, definitions = _read_runs_and_definitions(spark, data_dir, in_place=False)
    timed_steps = with_durations(build_ordered_steps(runs, definitions))
    steps = with_prompts(
        timed_steps, get_action_nodes(definitions), "step_time", "run_time"
    )
    return replace_csv(steps, f"{output_folder(spark, out_dir)}/timed_steps.csv")


def export_flow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    flow_name: str = INCENTIVE_FLOW,
    after: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Export the steps of the named flow as a separate dataset.

    Overwrites ``flow_steps/<name>.csv``. The name is resolved to a UUID in the stored catalogue, so
    runs that predate a rename are included. For an unknown name, logs a warning and writes nothing.
    """
    flow_uuid = find_flow_uuid(
        read_table(spark, data_dir, "flows"), flow_name, STORED_ONLY
    )
    versions = read_table(spark, data_dir, "flow_runs")
    versions_in_window = versions.where(in_time_range("modified_on", after, before))
    definitions = read_table(spark, data_dir, "flow_definitions")
    steps = expand_steps(
        get_latest_runs_for_flow(versions_in_window, flow_uuid), definitions
    )
    if flow_uuid is None:
        logger.warning("No stored flow is named %r; nothing was exported.", flow_name)
        return steps
    folder = output_folder(spark, out_dir)
    return replace_csv(steps, f"{folder}/flow_steps/{safe_folder_name(flow_name)}.csv")


def printable_steps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the steps in plain ASCII, for tools that can't read Unicode or quoted text.

    Overwrites ``printable_steps.csv`` and returns each step's key and sanitized columns.
    """
    runs, definitions = _read_runs_and_definitions(spark, data_dir)
    steps = with_sanitized_text(
        build_ordered_steps(runs, definitions), get_action_nodes(definitions)
    )
    exported_steps = replace_csv(
        steps, f"{output_folder(spark, out_dir)}/printable_steps.csv"
    )
    return exported_steps.select("id", "node", "order", *FREE_TEXT_COLUMNS)


def sort_by_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all steps sorted by time and return their nulls-first and nulls-last positions.

    Overwrites ``steps_by_time.csv``. Null times come first when its files are read in name order.
    """
    runs, definitions = _read_runs_and_definitions(spark, data_dir)
    nodes = get_action_nodes(definitions)
    sort_keys = ["time", "id", "node"]
    if is_small(nodes):
        # A broadcast join preserves row order, so the prompts can be joined after the sort.
        numbered_steps = number_rows(
            build_ordered_steps(runs, definitions), [], sort_keys, "place"
        )
        steps = with_prompts(numbered_steps, F.broadcast(nodes))
    else:
        numbered_steps = number_rows(
            expand_steps(runs, definitions), [], sort_keys, "place"
        )
        steps = numbered_steps.drop("place")
    replace_csv(steps, f"{output_folder(spark, out_dir)}/steps_by_time.csv")

    has_null_time = F.col("time").isNull()
    null_count, non_null_count = numbered_steps.agg(
        F.count_if(has_null_time), F.count("time")
    ).first()
    position_nulls_last = F.col("place") + F.when(
        has_null_time, non_null_count
    ).otherwise(-null_count)
    return numbered_steps.select(
        "id",
        "node",
        "time",
        F.col("place").alias("position_nulls_first"),
        position_nulls_last.alias("position_nulls_last"),
    )


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step with the time to the next step and the total run duration, in seconds."""
    steps = build_ordered_steps(
        *_read_runs_and_definitions(spark, data_dir, in_place=False)
    )
    return with_durations(steps).select(
        "id", "node", "order", "time", "step_time", "run_time"
    )


def flow_nodes(
    spark: SparkSession, data_dir: str, *, language: str = LANGUAGE
) -> DataFrame:
    """List each flow's action nodes with their type and their prompt in the given language."""
    return get_action_nodes(read_table(spark, data_dir, "flow_definitions"), language)


def _read_runs_and_definitions(
    spark: SparkSession, data_dir: str, in_place: bool = True
) -> tuple[DataFrame, DataFrame]:
    runs = latest_runs(read_table(spark, data_dir, "flow_runs"), in_place=in_place)
    return runs, read_table(spark, data_dir, "flow_definitions")
