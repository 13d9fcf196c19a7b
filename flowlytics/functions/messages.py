"""Predicates on a message's ``direction`` and ``status`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlytics.programme import FAILURE_STATUSES, SUCCESS_STATUSES


def is_incoming() -> Column:
    """Check whether the message was sent by the contact."""
    return F.col("direction") == "in"


def is_outgoing() -> Column:
    """Check whether the message was sent by the programme."""
    return F.col("direction") == "out"


def has_failed() -> Column:
    """Check whether delivery failed. Returns false rather than null for an unknown status."""
    return F.col("status").isNotNull() & F.col("status").isin(*FAILURE_STATUSES)


def has_final_status() -> Column:
    """Check whether the message is outgoing and has a success or failure status."""
    return is_outgoing() & F.col("status").isin(*FAILURE_STATUSES, *SUCCESS_STATUSES)
