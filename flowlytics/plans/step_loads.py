"""Jobs that maintain stored steps: historical backfill, incremental appends and compaction."""

import logging
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.dates import (
    DAY,
    MICROS_PER_SECOND,
    as_utc,
    in_time_range,
    timestamp_literal,
    micros_between,
)
from flowlytics.operators.definitions import get_action_nodes
from flowlytics.operators.skew import join_lookup
from flowlytics.operators.steps import is_first_row, build_ordered_steps, with_prompts
from flowlytics.operators.versions import (
    deduplicate_versions,
    high_water_mark,
    latest_runs,
)
from flowlytics.programme import HISTORY_ANCHOR
from flowlytics.sinks.batch_tables import BatchTable
from flowlytics.sinks.step_log import StepLog
from flowlytics.sources.schemas import STEP_SCHEMA
from flowlytics.sources.tables import read_table
from flowlytics.storage import materialize, output_folder

logger = logging.getLogger(__name__)


class DailySlices:
    """Consecutive 24-hour time slices, numbered from 0 starting at ``anchor``.

    The head slice (-1) covers everything before the anchor. The tail slice contains ``as_of`` and
    has no upper bound.
    """

    HEAD = -1

    def __init__(self, anchor: datetime, as_of: datetime):
        self._anchor = as_utc(anchor)
        self._tail = max((as_utc(as_of) - self._anchor).days, 0)

    def number(self, time_col: str) -> Column:
        """Return the slice number for the timestamp in ``time_col``."""
        elapsed_micros = micros_between(timestamp_literal(self._anchor), time_col)
        days = (
            elapsed_micros - F.pmod(elapsed_micros, F.lit(DAY * MICROS_PER_SECOND))
        ) / (DAY * MICROS_PER_SECOND)
        return F.least(
            F.greatest(days.cast("int"), F.lit(self.HEAD)), F.lit(self._tail)
        )

    def start(self, slice_no: Column) -> Column:
        """Return the inclusive start of a slice, or null for the head slice."""
        return F.when(slice_no > self.HEAD, self._days_after_anchor(slice_no))

    def end(self, slice_no: Column) -> Column:
        """Return the exclusive end of a slice, or null for the tail slice."""
        return F.when(slice_no < self._tail, self._days_after_anchor(slice_no + 1))

    def within(self, time_col: str, first_slice: int, last_slice: int) -> Column:
        """Build a pushdown-friendly predicate on ``time_col`` for an inclusive range of slices."""
        after = (
            self._anchor + timedelta(days=first_slice)
            if first_slice > self.HEAD
            else None
        )
        before = (
            self._anchor + timedelta(days=last_slice + 1)
            if last_slice < self._tail
            else None
        )
        return in_time_range(time_col, after, before)

    def _days_after_anchor(self, days: Column) -> Column:
        return F.timestamp_micros(
            F.unix_micros(timestamp_literal(self._anchor))
            + days * (DAY * MICROS_PER_SECOND)
        )


def backfill_daily_slices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    anchor: datetime = HISTORY_ANCHOR,
    as_of: datetime = datetime(2016, 6, 15, tzinfo=UTC),
    rows_per_commit: int = 500_000_000,
) -> DataFrame:
    """Backfill the full run history into the step log in 24-hour slices, resuming if interrupted.

    Each run version is loaded once. Consecutive slices are committed in batches of about
    ``rows_per_commit`` input rows, which limits the work lost to an interruption. Returns the
    stored version and step counts for each slice.
    """
    slices = DailySlices(anchor, as_of)
    slice_no = slices.number("modified_on").alias("slice_no")
    runs = read_table(spark, data_dir, "flow_runs")
    definitions = read_table(spark, data_dir, "flow_definitions")
    step_log = StepLog(spark, output_folder(spark, out_dir))

    rows_per_slice = dict(runs.groupBy(slice_no).count().collect())
    for first_slice, last_slice in _plan_commit_ranges(rows_per_slice, rows_per_commit):
        batch_runs = runs.where(slices.within("modified_on", first_slice, last_slice))
        step_log.extend(deduplicate_versions(batch_runs), definitions)
        logger.info("Slices %d to %d are stored.", first_slice, last_slice)

    steps_by_slice = step_log.all_versions().groupBy(slice_no)
    return steps_by_slice.agg(
        F.count_if(is_first_row()).alias("versions"), F.count("*").alias("step_rows")
    ).select(
        "slice_no",
        slices.start(F.col("slice_no")).alias("slice_start"),
        slices.end(F.col("slice_no")).alias("slice_end"),
        "versions",
        "step_rows",
    )


def compact_step_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the step log's batches into one file set per day and drop superseded steps.

    Uses the log in ``out_dir``, which defaults to ``data_dir``. The current view stays unchanged
    throughout, already compacted days are skipped, and an interrupted compaction can be rerun to
    completion. Returns all stored steps, each with its day's row count before compaction.
    """
    step_log = StepLog(spark, out_dir or data_dir)
    # Broadcast explicitly: this has one row per day, but Spark would estimate it to be as large
    # as the steps it was aggregated from.
    counts_before = F.broadcast(
        materialize(step_log.rows_per_day().toDF("modified_date", "day_rows_before"))
    )
    logger.info("Compacted %d days.", len(step_log.compact()))
    steps = step_log.all_versions()
    return join_lookup(steps, counts_before, ["modified_date"]).select(
        *steps.columns, "day_rows_before"
    )


def append_new_steps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    history_before: datetime = datetime(2016, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Append the steps that are newer than the stored timeline's high-water mark.

    Unlike the step log, ``step_timeline`` never revises a run, so earlier extracts stay valid. If
    it doesn't exist, it is seeded with the runs modified before ``history_before``. Returns the
    full timeline, with ``appended`` true for steps added by this call, excluding the initial load.
    """
    versions = read_table(spark, data_dir, "flow_runs")
    definitions = read_table(spark, data_dir, "flow_definitions")
    timeline = BatchTable(
        spark, f"{output_folder(spark, out_dir)}/step_timeline", STEP_SCHEMA
    )

    def build_steps(predicate: Column) -> DataFrame:
        return build_ordered_steps(latest_runs(versions.where(predicate)), definitions)

    nodes = get_action_nodes(definitions)
    is_history = in_time_range("modified_on", None, history_before)
    history_batch_ids = timeline.batches() or [
        timeline.write(with_prompts(build_steps(is_history), nodes))
    ]
    # Batches are in time order, so the newest one with a non-null time has the high-water mark.
    watermarks = (
        high_water_mark(timeline.read([batch_id]), "time")
        for batch_id in reversed(history_batch_ids)
    )
    watermark = next((value for value in watermarks if value is not None), None)
    if watermark is None:
        new_steps = materialize(build_steps(F.lit(True)))
    else:
        new_steps = materialize(
            build_steps(F.col("modified_on") >= watermark).where(
                F.col("time") > watermark
            )
        )

    if new_steps.isEmpty():
        logger.info("No step is later than the stored ones.")
    else:
        sort_keys = [F.asc_nulls_last("time"), "id", "node"]
        timeline.write(with_prompts(new_steps, nodes).orderBy(*sort_keys))
    stored_steps = timeline.read_numbered(timeline.batches())
    return stored_steps.withColumn(
        "appended", F.col("batch") > history_batch_ids[-1]
    ).drop("batch")


def _plan_commit_ranges(
    rows_per_slice: Mapping[int, int], rows_per_commit: int
) -> Iterator[tuple[int, int]]:
    """Yield inclusive slice ranges of at least ``rows_per_commit`` rows, then any remainder."""
    pending_slices, row_count = [], 0
    for slice_no in sorted(rows_per_slice):
        pending_slices.append(slice_no)
        row_count += rows_per_slice[slice_no]
        if row_count >= rows_per_commit:
            yield pending_slices[0], pending_slices[-1]
            pending_slices, row_count = [], 0
    if pending_slices:
        yield pending_slices[0], pending_slices[-1]
