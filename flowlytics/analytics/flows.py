"""Flow analytics: completion, funnels, node transitions, durations and drop-off.

Runs are aggregated before any window function is applied, so a window partition holds one row per
node, route or day of a flow rather than one per run.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlytics.functions import paths
from flowlytics.functions.arrays import zip_with_next
from flowlytics.functions.dates import (
    MICROS_PER_SECOND,
    local_day,
    micros_between,
    parse_day_argument,
)
from flowlytics.operators.absorption import compute_success_probabilities
from flowlytics.operators.definitions import compute_node_depths
from flowlytics.operators.ordering import exact_medians
from flowlytics.operators.skew import join_null_safe
from flowlytics.operators.steps import get_node_transitions
from flowlytics.operators.versions import latest_runs
from flowlytics.sources.tables import read_table

EXIT_TYPES = ("completed", "interrupted", "expired")


def outcomes_by_flow(run_versions: DataFrame) -> DataFrame:
    """Return each flow's latest name, run counts by outcome and exact median completion time."""
    is_completed = F.col("exit_type") == "completed"
    runs = latest_runs(
        run_versions,
        "flow_uuid",
        "contact_uuid",
        "responded",
        "exit_type",
        F.col("flow.name").alias("flow_name"),
        F.when(is_completed, micros_between("created_on", "exited_on")).alias("micros"),
    )
    counts = runs.groupBy("flow_uuid").agg(
        F.max_by("flow_name", F.struct("modified_on", "id")).alias("flow_name"),
        F.count("*").alias("runs"),
        F.count_distinct("contact_uuid").alias("contacts"),
        F.count_if("responded").alias("responded"),
        *(
            F.count_if(F.col("exit_type") == exit_type).alias(exit_type)
            for exit_type in EXIT_TYPES
        ),
        F.count_if(F.col("exit_type").isNull()).alias("still_open"),
    )
    medians = exact_medians(runs, ["flow_uuid"], "micros", tie_break="id")
    return join_null_safe(counts, medians, ["flow_uuid"], "left").select(
        *counts.columns,
        (F.col("completed") / F.col("runs")).alias("completion_rate"),
        (F.col("median") / MICROS_PER_SECOND).alias("median_seconds"),
    )


def flow_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many runs of each flow were answered, completed, interrupted or expired."""
    return outcomes_by_flow(read_table(spark, data_dir, "flow_runs"))


def funnel(run_versions: DataFrame) -> DataFrame:
    """Count the runs that reached each node of a flow and the runs abandoned at that node."""
    path = F.col("path")
    is_abandoned = F.col("exit_type").isin("expired", "interrupted")
    runs = latest_runs(
        run_versions,
        "flow_uuid",
        paths.visited_nodes(path).alias("nodes"),
        F.when(is_abandoned, paths.last_node(path)).alias("abandoned_at"),
    )
    visits = runs.select("*", F.posexplode_outer("nodes").alias("at", "node"))
    counts = visits.groupBy("flow_uuid", "node").agg(
        F.count("*").alias("reached"),
        F.count_if(F.col("node") == F.col("abandoned_at")).alias("abandoned"),
        F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("began_here"),
    )
    # A run with an empty path explodes to a null node, so it still counts towards the flow total.
    total_runs = F.sum("began_here").over(Window.partitionBy("flow_uuid"))
    return counts.select(
        "flow_uuid",
        "node",
        "reached",
        (F.col("reached") / total_runs).alias("reach_share"),
        "abandoned",
        (F.col("abandoned") / F.col("reached")).alias("abandon_rate"),
    ).dropna(subset="node")


def flow_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where contacts abandon each flow."""
    return funnel(read_table(spark, data_dir, "flow_runs"))


def transitions(run_versions: DataFrame) -> DataFrame:
    """Compute the transition count, share and mean duration per flow and consecutive node pair."""
    counts = (
        get_node_transitions(
            latest_runs(run_versions, "flow_uuid", "path"), mark_repeats=True
        )
        .dropna(subset=["from_node", "to_node"])
        .groupBy("flow_uuid", "from_node", "to_node")
        .agg(
            F.count("*").alias("moves"),
            F.count_if(~F.col("is_repeat")).alias("runs"),
            F.avg("micros").alias("micros"),
        )
    )
    node_total = F.sum("moves").over(Window.partitionBy("flow_uuid", "from_node"))
    return counts.withColumns(
        {
            "share": F.col("moves") / node_total,
            "mean_seconds": F.col("micros") / MICROS_PER_SECOND,
        }
    ).drop("micros")


def node_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transition counts and durations between consecutive nodes of each flow."""
    return transitions(read_table(spark, data_dir, "flow_runs"))


def most_common_paths(run_versions: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most frequent full routes of each flow, as nodes joined by '>'."""
    nodes = paths.route(F.col("path")).alias("nodes")
    routes = (
        latest_runs(run_versions, "flow_uuid", "exit_type", nodes)
        .where(F.size("nodes") > 0)
        .groupBy("flow_uuid", F.array_join("nodes", ">").alias("route"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("exit_type") == "completed").alias("completed"),
        )
    )
    # Spark also applies the window limit before the shuffle, so tasks emit only their top routes.
    rank = F.row_number().over(
        Window.partitionBy("flow_uuid").orderBy(F.desc("runs"), "route")
    )
    ranked = routes.select(
        "flow_uuid", rank.alias("route_rank"), "route", "runs", "completed"
    )
    return ranked.where(F.col("route_rank") <= count)


def top_paths(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Report the most common routes through each flow."""
    return most_common_paths(read_table(spark, data_dir, "flow_runs"), count)


def open_runs_by_day(
    run_versions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count each flow's open runs at the start of each local day in the date range.

    The count is a cumulative sum of deltas: +1 on the first day that starts with a run open and -1
    on the next that doesn't. Each run therefore produces two rows regardless of its duration.
    """

    def ceil_to_local_day(timestamp_col: str) -> Column:
        previous_microsecond = F.timestamp_micros(F.unix_micros(timestamp_col) - 1)
        return F.date_add(local_day(previous_microsecond), 1)

    runs = latest_runs(
        run_versions,
        "flow_uuid",
        F.greatest(ceil_to_local_day("created_on"), F.lit(first_day)).alias("opens"),
        F.least(ceil_to_local_day("exited_on"), F.date_add(F.lit(last_day), 1)).alias(
            "closes"
        ),
    )
    run_deltas = F.create_map("opens", F.lit(1), "closes", F.lit(-1))
    daily_deltas = (
        runs.where(F.col("opens") < F.col("closes"))
        .select("flow_uuid", F.explode(run_deltas).alias("day", "change"))
        .groupBy("flow_uuid", "day")
        .agg(F.sum("change").alias("change"))
    )
    window = Window.partitionBy("flow_uuid").orderBy("day")
    intervals = daily_deltas.withColumns(
        {"open_runs": F.sum("change").over(window), "until": F.lead("day").over(window)}
    )
    days = F.sequence(F.unix_date("day"), F.unix_date("until") - 1)
    return (
        intervals.where(F.col("open_runs") > 0)
        .select("flow_uuid", F.explode(days).alias("local_day"), "open_runs")
        .withColumn("local_day", F.date_from_unix_date("local_day"))
    )


def open_runs_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = "01/01/2016",
    last_day: str = "30/06/2016",
) -> DataFrame:
    """Count each flow's runs that were still open at the start of every local day."""
    date_range = parse_day_argument(first_day), parse_day_argument(last_day)
    return open_runs_by_day(read_table(spark, data_dir, "flow_runs"), *date_range)


def node_coverage(run_versions: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return each defined node's depth from the entry node and the number of runs visiting it."""
    runs = latest_runs(
        run_versions, "flow_uuid", paths.visited_nodes(F.col("path")).alias("nodes")
    )
    visits = runs.select("flow_uuid", F.explode("nodes").alias("node"))
    counts = visits.groupBy("flow_uuid", "node").agg(F.count("*").alias("runs"))
    return (
        compute_node_depths(definitions)
        .join(counts, ["flow_uuid", "node"], "left")
        .fillna(0, "runs")
    )


def flow_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flow's definition with its runs to find unreachable or unvisited nodes."""
    definitions = read_table(spark, data_dir, "flow_definitions")
    return node_coverage(read_table(spark, data_dir, "flow_runs"), definitions)


def markov_transitions(run_versions: DataFrame) -> DataFrame:
    """Build one Markov chain per flow from finished runs, for ``compute_success_probabilities``."""
    runs = latest_runs(
        run_versions,
        F.col("flow.uuid").alias("chain"),
        "exit_type",
        paths.route(F.col("path")).alias("route"),
    )
    steps = runs.dropna(subset=["chain", "exit_type"]).select(
        "chain",
        "exit_type",
        F.inline(zip_with_next(F.col("route"))).alias("node", "target"),
    )
    is_success = F.col("target").isNull() & (F.col("exit_type") == "completed")
    return steps.groupBy("chain", "node", "target").agg(
        F.count("*").alias("moves"), F.count_if(is_success).alias("successes")
    )


def completion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a contact at each node goes on to complete the flow."""
    transition_counts = markov_transitions(read_table(spark, data_dir, "flow_runs"))
    return compute_success_probabilities(transition_counts).withColumnRenamed(
        "chain", "flow_uuid"
    )
