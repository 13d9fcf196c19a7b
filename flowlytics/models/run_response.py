"""Predict whether a contact will respond to a flow."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.dates import HOUR, timestamp_literal, period_number
from flowlytics.models.logistic import fit_logistic_regression, smoothed_log_odds
from flowlytics.operators.skew import join_lookup, join_salted
from flowlytics.operators.versions import latest_runs
from flowlytics.programme import ARM_GROUPS, TRAINING_CUTOFF
from flowlytics.sources.tables import read_table
from flowlytics.storage import materialize

_HOURS_PER_BUCKET = 3


def predict_response_probabilities(
    run_versions: DataFrame, contacts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the response ``probability`` for each run created at or after ``cutoff``.

    The model is trained on runs created and last modified before the cutoff. Its features are the
    flow's response rate, the contact's response history relative to the rates of the flows they
    received, their study arm and the time of day.
    """
    created_before_cutoff = F.col("created_on") < timestamp_literal(cutoff)
    is_training = created_before_cutoff & (
        F.col("modified_on") < timestamp_literal(cutoff)
    )
    latest = latest_runs(
        run_versions, "flow_uuid", "contact_uuid", "responded", "created_on"
    )
    runs = _with_flow_rates(latest.withColumn("is_training", is_training))

    time_bucket = F.pmod(
        period_number("created_on", _HOURS_PER_BUCKET * HOUR),
        F.lit(24 // _HOURS_PER_BUCKET),
    )
    flags = {
        **{
            f"band_{bucket}": time_bucket == bucket
            for bucket in range(24 // _HOURS_PER_BUCKET)
        },
        **{
            f"in_{group}": F.array_contains("arm_groups", group) for group in ARM_GROUPS
        },
    }
    features = ["flow_odds", "contact_lean", *flags]
    examples = materialize(
        _with_contact_features(materialize(runs), contacts)
        .withColumns(
            {name: flag.eqNullSafe(True).cast("int") for name, flag in flags.items()}
        )
        .select("id", "created_on", "responded", "is_training", *features)
    )
    probability = fit_logistic_regression(
        examples.where("is_training"), features, "responded"
    )
    return examples.where(~created_before_cutoff).select(
        "id", "responded", probability.alias("probability")
    )


def predict_run_response(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict whether a contact will respond to a flow, to help target reminders."""
    contacts = read_table(spark, data_dir, "contacts")
    return predict_response_probabilities(
        read_table(spark, data_dir, "flow_runs"), contacts, cutoff
    )


def _with_flow_rates(runs: DataFrame) -> DataFrame:
    by_flow = runs.where("is_training").groupBy("flow_uuid")
    log_odds = by_flow.agg(
        smoothed_log_odds(F.count_if("responded"), F.count("*"), 0.5, 4).alias(
            "flow_odds"
        )
    )
    return join_lookup(runs, log_odds, ["flow_uuid"]).fillna(0.0, "flow_odds")


def _with_contact_features(runs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add ``contact_lean`` and ``arm_groups``.

    Each training run is excluded from its own contact's history to avoid target leakage.
    """
    expected_rate = 1 / (1 + F.exp(-F.col("flow_odds")))
    terms = {
        "surprise": F.col("responded").cast("int") - expected_rate,
        "evidence": expected_rate * (1 - expected_rate),
    }
    # Cast to decimal so the sums are deterministic regardless of row order.
    runs_with_terms = runs.withColumns(
        {
            name: F.when(F.col("is_training"), term).otherwise(0).cast("decimal(7,6)")
            for name, term in terms.items()
        }
    )
    arm_groups = F.array_intersect("groups.name", F.lit(list(ARM_GROUPS))).alias(
        "arm_groups"
    )
    arms = contacts.select(F.col("uuid").alias("contact_uuid"), arm_groups)
    contact_totals = (
        runs_with_terms.groupBy("contact_uuid")
        .agg(*(F.sum(name).alias(f"all_{name}") for name in terms))
        .join(arms, "contact_uuid", "left")
    )
    residual_sum, variance_sum = (
        (F.col(f"all_{name}") - F.col(name)).cast("double") for name in terms
    )
    joined = join_salted(
        runs_with_terms, contact_totals, ["contact_uuid"], "left", split_left_by="id"
    )
    return joined.withColumn(
        "contact_lean", F.coalesce(residual_sum / (variance_sum + 1), F.lit(0.0))
    )
