"""Sessionize each contact's messages, starting a new session after more than ``gap`` idle seconds.

Messages are pre-aggregated into *partial sessions*, one per contact and tumbling window of ``gap``
seconds, within which a session can't time out. With a 30-minute gap, even the test line has at most
48 per day, so a window over a contact's partial sessions is bounded by time, not message volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlytics.functions.dates import MICROS_PER_SECOND, micros_between, period_number
from flowlytics.functions.messages import is_incoming


def sessionize(messages: DataFrame, gap: int) -> DataFrame:
    """Aggregate deduplicated messages into partial sessions, using the session schema."""
    return (
        messages.groupBy(
            "contact_uuid", period_number("created_on", gap).alias("period")
        )
        .agg(
            F.min("created_on").alias("session_start"),
            F.max("created_on").alias("session_end"),
            F.count("*").alias("messages"),
            F.count_if(is_incoming()).alias("incoming"),
        )
        .drop("period")
    )


def compute_session_changes(
    existing_sessions: DataFrame, partial_sessions: DataFrame, gap: int
) -> DataFrame:
    """Return the sessions created or extended by new ``partial_sessions``.

    Rows are keyed by contact and ``session_start``. An existing session that was merged into an
    earlier one is returned with a message count of zero.
    """
    is_new = F.col("is_new")
    combined = existing_sessions.withColumn("is_new", F.lit(False)).unionByName(
        partial_sessions.withColumn("is_new", F.lit(True))
    )
    contact_window = Window.partitionBy("contact_uuid").orderBy(
        "session_start", "is_new"
    )
    max_previous_end = F.max("session_end").over(
        contact_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        micros_between(max_previous_end, "session_start") <= gap * MICROS_PER_SECOND
    )
    session_window = Window.partitionBy("contact_uuid", "session")

    def session_total(name: str) -> Column:
        return F.when(F.col("opens"), F.sum(name).over(session_window)).otherwise(0)

    return (
        combined.withColumn("opens", ~is_within_gap.eqNullSafe(True))
        .withColumn("session", F.count_if("opens").over(contact_window))
        .withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "messages": session_total("messages"),
                "incoming": session_total("incoming"),
                "has_grown": F.bool_or(is_new).over(session_window),
            }
        )
        .where(F.col("has_grown") & (F.col("opens") | ~is_new))
        .select(*existing_sessions.columns)
    )
