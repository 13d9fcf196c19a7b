"""Answer analytics. An answer is an entry in a run's ``values`` map, keyed by question label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlytics.functions.paths import count_retries, retried_nodes, route
from flowlytics.operators.lookups import STORED_ONLY, find_flow_uuid
from flowlytics.operators.versions import latest_runs, get_latest_runs_for_flow
from flowlytics.programme import INCENTIVE_FLOW
from flowlytics.sinks.files import replace_csv, safe_folder_name
from flowlytics.sources.tables import read_table
from flowlytics.storage import output_folder

INCENTIVE_QUESTIONS = ("acepta", "operador", "trato", "comentario")


def explode_answers(run_versions: DataFrame, *run_columns: str) -> DataFrame:
    """Return one row per answer in each run's latest version, including nodes not on the path."""
    runs = latest_runs(run_versions, *run_columns, "values")
    entries = runs.select(
        "id", *run_columns, F.explode("values").alias("label", "answer")
    )
    return entries.select("id", *run_columns, "label", "answer.*")


def retries_by_question(run_versions: DataFrame) -> DataFrame:
    """Aggregate retries per flow and answered node, and rank each flow's nodes by total retries."""
    path = F.col("path")
    runs = latest_runs(
        run_versions,
        "flow_uuid",
        F.array_intersect(F.map_values("values")["node"], route(path)).alias(
            "answered"
        ),
        retried_nodes(path).alias("retried"),
    )
    retry_stats = (
        runs.withColumn("node", F.explode("answered"))
        .withColumn("mistakes", count_retries(F.col("node"), F.col("retried")))
        .groupBy("flow_uuid", "node")
        .agg(
            F.count("*").alias("answered"),
            F.count_if(F.col("mistakes") > 0).alias("with_mistakes"),
            F.sum("mistakes").alias("total_mistakes"),
            F.max("mistakes").alias("max_mistakes"),
            F.avg("mistakes").alias("mean_mistakes"),
        )
    )
    rank_window = Window.partitionBy("flow_uuid").orderBy(
        F.desc("total_mistakes"), "node"
    )
    return retry_stats.withColumn("difficulty_rank", F.row_number().over(rank_window))


def question_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each flow's questions by how often contacts had to answer again."""
    return retries_by_question(read_table(spark, data_dir, "flow_runs"))


def category_shares(run_versions: DataFrame) -> DataFrame:
    """Count answers and contacts per flow, label and category, with the share of each question."""
    counts = (
        explode_answers(run_versions, "flow_uuid", "contact_uuid")
        .groupBy("flow_uuid", "label", "category")
        .agg(
            F.count("*").alias("answers"),
            F.count_distinct("contact_uuid").alias("contacts"),
        )
    )
    question_total = F.sum("answers").over(Window.partitionBy("flow_uuid", "label"))
    return counts.withColumn("share", F.col("answers") / question_total)


def answer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate the count and share of each answer category for every question."""
    return category_shares(read_table(spark, data_dir, "flow_runs"))


def answer_panel(run_versions: DataFrame) -> DataFrame:
    """Return the latest answer, previous category and answer count per contact and label."""
    key_cols = ["contact_uuid", "label"]
    answers = explode_answers(run_versions, "contact_uuid").dropna(
        subset="contact_uuid"
    )
    # Spark also applies the window limit before the shuffle, so tasks emit at most 2 rows per key.
    window = Window.partitionBy(*key_cols).orderBy(
        F.desc_nulls_last("time"), F.desc("id")
    )
    last_two = answers.withColumn("age", F.row_number().over(window)).where(
        F.col("age") <= 2
    )
    latest = (
        last_two.withColumn("previous_category", F.lead("category").over(window))
        .where(F.col("age") == 1)
        .withColumnsRenamed({"id": "run_id", "time": "answered_on"})
        .select(
            *key_cols, "run_id", "value", "category", "answered_on", "previous_category"
        )
    )
    return latest.join(
        answers.groupBy(*key_cols).agg(F.count("*").alias("answers")), key_cols
    )


def latest_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's most recent answer to every question, across all flows."""
    return answer_panel(read_table(spark, data_dir, "flow_runs"))


def pivot_answers(runs: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return one row per run, with ``<label>_value`` and ``<label>_category`` for each label."""
    answer_cols = (
        F.try_element_at("values", F.lit(label))[field].alias(f"{label}_{field}")
        for label in labels
        for field in ("value", "category")
    )
    contact_uuid = F.col("contact.uuid").alias("contact_uuid")
    return runs.select("id", contact_uuid, "created_on", "exit_type", *answer_cols)


def flow_results_wide(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    flow_name: str = INCENTIVE_FLOW,
    labels: Sequence[str] = INCENTIVE_QUESTIONS,
) -> DataFrame:
    """Export one flow's answers in wide format: one row per run and two columns per question.

    Overwrites ``flow_results/<name>.csv``.
    """
    flow_uuid = find_flow_uuid(
        read_table(spark, data_dir, "flows"), flow_name, STORED_ONLY
    )
    runs = get_latest_runs_for_flow(read_table(spark, data_dir, "flow_runs"), flow_uuid)
    path = f"{output_folder(spark, out_dir)}/flow_results/{safe_folder_name(flow_name)}.csv"
    return replace_csv(pivot_answers(runs, labels), path)
