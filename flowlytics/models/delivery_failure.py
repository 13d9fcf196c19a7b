"""Predict which outgoing messages will fail."""

from datetime import datetime
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from flowlytics.functions.dates import timestamp_literal, period_number
from flowlytics.functions.messages import has_failed, has_final_status
from flowlytics.models.logistic import fit_logistic_regression, smoothed_log_odds
from flowlytics.operators.skew import join_lookup
from flowlytics.operators.versions import distinct_messages
from flowlytics.programme import TRAINING_CUTOFF
from flowlytics.sources.tables import read_table
from flowlytics.storage import materialize

# History is aggregated into 15-minute slots, and a message's features use only earlier slots. This
# prevents target leakage and limits even the busiest contact to 96 rows of history per day.
_SLOT_SECONDS = 900
_SLOTS_PER_HOUR = 4

# The failure rate assumed for a contact or channel with no history.
_PRIOR_FAILURE_RATE = 0.1


def predict_failure_probabilities(messages: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict failure ``probability`` for outgoing messages with a final status from ``cutoff`` on.

    The model is trained on earlier messages. The features are the all-time and recent failure rates
    of the contact's phone line and of the channel, which capture unreachable phones and outages.
    """
    finalized = materialize(
        distinct_messages(
            messages.where(has_final_status()),
            "contact_uuid",
            F.col("channel.uuid").alias("channel_uuid"),
            period_number("created_on", _SLOT_SECONDS).alias("slot"),
            has_failed().alias("failed"),
            (F.col("created_on") < timestamp_literal(cutoff)).alias("is_training"),
        )
    )
    contact_window = Window.partitionBy("contact_uuid").orderBy("slot")
    channel_window = Window.partitionBy("channel_uuid").orderBy("slot")
    contact_lookbacks = {
        "line_ever": contact_window.rowsBetween(Window.unboundedPreceding, -1),
        "line_lately": contact_window.rowsBetween(-3, -1),
    }
    channel_lookbacks = {
        "channel_ever": channel_window.rowsBetween(Window.unboundedPreceding, -1),
        "channel_lately": channel_window.rangeBetween(-10 * _SLOTS_PER_HOUR, -1),
    }
    feature_cols = [*contact_lookbacks, *channel_lookbacks]
    examples = finalized
    for key, lookbacks in (
        ("channel_uuid", channel_lookbacks),
        ("contact_uuid", contact_lookbacks),
    ):
        examples = join_lookup(
            examples,
            _historical_failure_features(finalized, key, lookbacks),
            [key, "slot"],
        )
    examples = materialize(
        examples.select("id", "failed", "is_training", *feature_cols).fillna(0.0)
    )

    probability = fit_logistic_regression(
        examples.where("is_training"), feature_cols, "failed"
    )
    holdout = examples.where(~F.col("is_training"))
    return holdout.select("id", "failed", probability.alias("probability"))


def predict_delivery_failure(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict which outgoing messages will fail, based on contact and channel delivery history."""
    return predict_failure_probabilities(
        read_table(spark, data_dir, "messages"), cutoff
    )


def _historical_failure_features(
    messages: DataFrame, key: str, lookbacks: dict[str, WindowSpec]
) -> DataFrame:
    """Return each lookback window's failure log-odds minus the prior log-odds, per key and slot."""

    def compute_log_odds_ratio(window: WindowSpec) -> Column:
        log_odds = smoothed_log_odds(
            F.sum("failures").over(window),
            F.sum("sent").over(window),
            _PRIOR_FAILURE_RATE,
            2,
        )
        return log_odds - log(_PRIOR_FAILURE_RATE / (1 - _PRIOR_FAILURE_RATE))

    by_slot = messages.dropna(subset=key).groupBy(key, "slot")
    counts = by_slot.agg(
        F.count("*").alias("sent"), F.count_if("failed").alias("failures")
    )
    return counts.select(
        key,
        "slot",
        *(
            compute_log_odds_ratio(window).alias(name)
            for name, window in lookbacks.items()
        )
    )
