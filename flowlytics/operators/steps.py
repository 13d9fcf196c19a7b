"""Flatten nested runs into ordered, annotated steps.

Each run contains its own path and answers, so its steps are computed with array functions before
being exploded. This avoids shuffling the runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlytics.functions import paths
from flowlytics.functions.arrays import size_or_zero, zip_with_next
from flowlytics.functions.dates import NEVER, micros_between, seconds_between
from flowlytics.functions.text import (
    STEP_NOISE_CHARS,
    empty_if_null,
    scrub_text,
    to_printable_ascii,
)
from flowlytics.operators.definitions import get_action_nodes, get_defined_flows
from flowlytics.operators.skew import join_lookup
from flowlytics.programme import LANGUAGE
from flowlytics.sources.schemas import STEP_SCHEMA

UNKNOWN_FLOW = "unknown flow"
FREE_TEXT_COLUMNS = ("flow_name", "contact_name", "label", "category", "value", "text")

_RUN_COLUMNS = STEP_SCHEMA.names[: STEP_SCHEMA.names.index("node")]
_NESTED_RUN_COLUMNS = ("flow.uuid", "flow.name", "contact.uuid", "contact.name")

# Kinds of node event, in sort order.
_ANSWER, _VISIT, _RETRY = 0, 1, 2


def expand_steps(
    runs: DataFrame,
    definitions: DataFrame,
    language: str = LANGUAGE,
    keep_unknown: bool = False,
) -> DataFrame:
    """Return one row per run and distinct visited node, using the step log schema.

    An answered node has origin 'values' and includes the answer, its time and the number of
    mistakes before it. Any other node has origin 'steps' and includes its first visit time and the
    flow's action at that node. If the flow has no definition, those nodes are dropped, or labelled
    'unknown flow' with ``keep_unknown``. A run without steps keeps one row with null step columns.
    """
    steps = build_ordered_steps(runs, definitions, keep_unknown)
    return with_prompts(steps, get_action_nodes(definitions, language))


def build_ordered_steps(
    runs: DataFrame, definitions: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Build the rows of ``expand_steps``, with ``is_defined`` but without ``type`` and ``text``.

    A run's answers, visits and retries are combined into one event array, sorted by node and kind.
    One pass finds the start offset of each (node, kind) group, and a second merges the groups into
    steps. The cost per run is that of a sort, regardless of how many distinct nodes it has.
    """
    node = F.col("node")
    events = F.col("sightings")
    offsets = F.col("starts")
    flows = get_defined_flows(definitions).withColumn("is_defined", F.lit(True))
    flat_runs = runs.select(
        "*",
        *(F.col(name).alias(name.replace(".", "_")) for name in _NESTED_RUN_COLUMNS),
    )
    keep_unanswered = F.col("is_defined") | F.lit(keep_unknown)

    def is_group_start(index: Column) -> Column:
        current = F.get(events, index)
        previous = F.get(events, index - 1)
        is_same_group = (current["kind"] == previous["kind"]) & (
            current["node"] == previous["node"]
        )
        return ~is_same_group.eqNullSafe(True)

    def build_step(start: Column, group_index: Column) -> Column:
        """Build a step at a visited node's first event, else null. Sorts by time (nulls last), node."""
        first_event = F.get(events, start)
        visits_start, retries_start, end = (
            F.get(offsets, group_index + i) for i in (1, 2, 3)
        )

        def is_same_node(index: Column) -> Column:
            return F.get(events, index)["node"].eqNullSafe(first_event["node"])

        def build_struct(
            micros: Column, answer_index: Column, mistakes: Column
        ) -> Column:
            fields = {
                "micros": micros,
                "node": first_event["node"],
                "answer_at": answer_index,
            }
            return F.struct(
                *(field.alias(name) for name, field in fields.items()), mistakes
            )

        mistakes = (
            F.when(is_same_node(retries_start), end - retries_start)
            .otherwise(0)
            .alias("mistakes")
        )
        answered_at = _micros_nulls_last(
            F.get("answers", first_event["rank"])["value"]["time"]
        )
        answer_step = F.when(
            is_same_node(visits_start),
            build_struct(answered_at, first_event["rank"], mistakes),
        )
        visit_step = F.when(
            keep_unanswered,
            build_struct(first_event["rank"], F.lit(None), F.lit(0).alias("mistakes")),
        )
        step = F.when(first_event["kind"] == _ANSWER, answer_step).otherwise(visit_step)
        return F.when(first_event["node"].isNotNull() & ~is_same_node(start - 1), step)

    is_step = node.isNotNull()
    is_answer = F.isnotnull("answer_at")
    return (
        join_lookup(flat_runs, flows, ["flow_uuid"])
        .withColumn(
            "answers", F.coalesce(F.reverse(F.map_entries("values")), F.array())
        )
        .withColumn("sightings", _sorted_node_events(F.col("answers"), F.col("path")))
        .withColumn(
            "starts",
            F.filter(F.sequence(F.lit(0), size_or_zero(events)), is_group_start),
        )
        .withColumn(
            "steps", F.sort_array(F.array_compact(F.transform(offsets, build_step)))
        )
        .select(
            *_RUN_COLUMNS,
            "is_defined",
            "answers",
            F.posexplode_outer("steps").alias("at", "step"),
        )
        .select(
            "*", "step.*", F.get("answers", F.col("step.answer_at")).alias("answer")
        )
        .select(
            *_RUN_COLUMNS,
            "is_defined",
            "node",
            F.timestamp_micros(F.nullif("micros", F.lit(NEVER))).alias("time"),
            F.when(is_answer, "values").when(is_step, "steps").alias("origin"),
            F.when(is_answer, F.col("answer.key")).when(is_step, "0").alias("label"),
            "answer.value.category",
            F.when(is_step, empty_if_null("answer.value.value")).alias("value"),
            "mistakes",
            (F.col("at") + 1).alias("order"),
        )
    )


def with_prompts(steps: DataFrame, nodes: DataFrame, *extra_cols: str) -> DataFrame:
    """Enrich ``build_ordered_steps`` output with ``type`` and ``text`` from the action ``nodes``."""

    def prompt_column(name: str) -> Column:
        value = F.when(F.col("is_defined"), F.col(name)).otherwise(UNKNOWN_FLOW)
        return F.when(F.col("origin") == "steps", value)

    return (
        join_lookup(steps, nodes, ["flow_uuid", "node"])
        .withColumns({"type": prompt_column("type"), "text": prompt_column("text")})
        .select(*STEP_SCHEMA.names, *extra_cols)
    )


def get_node_transitions(runs: DataFrame, mark_repeats: bool = False) -> DataFrame:
    """Return one row per run and visit, with ``from_node``, ``to_node`` and the elapsed ``micros``.

    ``micros`` is null for the last visit, when a timestamp is missing, or when it would be negative.
    ``mark_repeats`` adds ``is_repeat``, which is false for exactly one transition per run and node
    pair. This allows counting runs without a distinct count of their ids.
    """

    def build_transition(visit_pair: Column) -> Column:
        micros = micros_between(
            visit_pair["this"]["time"], visit_pair["following"]["time"]
        )
        return F.struct(
            visit_pair["this"]["node"].alias("from_node"),
            visit_pair["following"]["node"].alias("to_node"),
            F.when(micros >= 0, micros).alias("micros"),
        )

    def matches_next(field: str) -> Column:
        return F.col(f"this.{field}").eqNullSafe(F.col(f"following.{field}"))

    other_cols = [name for name in runs.columns if name != "path"]
    transitions = F.transform(zip_with_next(F.col("path")), build_transition)
    if not mark_repeats:
        return runs.select(*other_cols, F.inline(transitions))
    is_repeat = (
        F.isnotnull("following") & matches_next("from_node") & matches_next("to_node")
    )
    return (
        runs.select(*other_cols, F.sort_array(transitions).alias("moves"))
        .select(*other_cols, F.inline(zip_with_next(F.col("moves"))))
        .select(*other_cols, "this.*", is_repeat.alias("is_repeat"))
    )


def is_first_row() -> Column:
    """Return a predicate that is true for exactly one row of each expanded run version."""
    return F.col("order").isNull() | (F.col("order") == 1)


def with_durations(steps: DataFrame) -> DataFrame:
    """Add ``step_time`` (seconds to the next step) and ``run_time`` (from first step to last).

    Each window partition holds only one run's distinct nodes, which came from a single input row.
    """
    run_window = Window.partitionBy("id").orderBy("order")
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start_time = F.min("time").over(full_run_window)
    end_time = F.max("time").over(full_run_window)
    return steps.withColumns(
        {
            "step_time": seconds_between("time", F.lead("time").over(run_window)),
            "run_time": seconds_between(start_time, end_time),
        }
    )


def with_sanitized_text(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Apply ``with_prompts``, sanitizing free text to printable ASCII without quotes or separators.

    Prompts make up most of the text, so they are sanitized once per node rather than once per step.
    """

    def sanitize(name: str) -> Column:
        return to_printable_ascii(scrub_text(name, STEP_NOISE_CHARS))

    clean_steps = steps.withColumns(
        {n: sanitize(n) for n in FREE_TEXT_COLUMNS if n != "text"}
    )
    return with_prompts(clean_steps, nodes.withColumn("text", sanitize("text"))).fillna(
        "", "text"
    )


def _sorted_node_events(answers: Column, path: Column) -> Column:
    """Return sorted ``(node, kind, rank)`` events. Answers rank by array index, visits by time."""

    def build_event(node: Column, kind: int, rank: Column) -> Column:
        columns = (
            node.alias("node"),
            F.lit(kind).alias("kind"),
            rank.cast("long").alias("rank"),
        )
        return F.struct(*columns)

    answer_events = F.transform(
        answers,
        lambda answer, index: build_event(answer["value"]["node"], _ANSWER, index),
    )
    visit_events = F.transform(
        path,
        lambda visit: build_event(
            visit["node"], _VISIT, _micros_nulls_last(visit["time"])
        ),
    )
    retry_events = F.transform(
        paths.retried_nodes(path), lambda node: build_event(node, _RETRY, F.lit(0))
    )
    return F.sort_array(F.concat(answer_events, visit_events, retry_events))


def _micros_nulls_last(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds, replacing null with a sentinel that sorts last."""
    return F.coalesce(F.unix_micros(timestamp), F.lit(NEVER))
