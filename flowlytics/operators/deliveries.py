"""Track the delivery state of queued requests and determine which are ready to send or retry.

A retry must not be applied after a later change, or it would restore a stale field value or undo
a removal. The requests for one urn, or for one contact and group or flow, therefore form a FIFO
queue, and a request is due only when it is the first pending one in all of its queues. As a
result, due requests never conflict and can be posted in any order.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlytics.functions.dates import DAY, MICROS_PER_SECOND, timestamp_literal
from flowlytics.sources.schemas import INT, STRING, TIMESTAMP, record

# One row per attempt to post a request. The status is null if the server never responded.
RESPONSE_SCHEMA = record(request_id=STRING, answered_on=TIMESTAMP, status=INT)

# HTTP client errors not caused by the request itself: unauthorized, timeout, too many requests.
_RETRYABLE_STATUS_CODES = (401, 408, 429)


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff that starts at ``first_wait`` seconds and doubles, capped at one day."""

    max_attempts: int = 5
    first_wait: int = 60

    def __post_init__(self):
        if self.max_attempts < 1 or self.first_wait < 0:
            raise ValueError("Allow at least one attempt, and no negative wait.")


def delivery_states(
    queue: DataFrame, responses: DataFrame, now: datetime, policy: RetryPolicy
) -> DataFrame:
    """Add ``attempts``, ``last_status``, ``retry_on`` and ``state`` to ``Uploads.queue``.

    ``responses`` must be deduplicated. A request's terminal state is 'delivered' if any attempt
    succeeded, 'rejected' if the last one returned a non-retryable client error, or 'given_up' once
    it reaches the attempt limit. A pending request is 'waiting' until ``retry_on``, then 'held'
    while an earlier pending request shares a FIFO queue with it, and then 'due'. Among attempts
    with the same timestamp, the one with the highest status counts as the last.

    Each FIFO queue is aggregated to its head before joining, so a hot urn doesn't cause skew.
    """
    status = F.col("last.status")
    attempts = F.coalesce("attempts", F.lit(0))
    attempt_stats = responses.groupBy("request_id").agg(
        F.count("*").alias("attempts"),
        F.bool_or(F.col("status").between(200, 299)).alias("succeeded"),
        F.max(F.struct("answered_on", "status")).alias("last"),
    )
    terminal_state = (
        F.when(F.col("succeeded"), "delivered")
        .when(
            status.between(400, 499) & ~status.isin(*_RETRYABLE_STATUS_CODES),
            "rejected",
        )
        .when(attempts >= policy.max_attempts, "given_up")
    )
    requests = queue.join(attempt_stats, "request_id", "left").withColumn(
        "closed_as", terminal_state
    )

    is_pending = F.isnull("closed_as")
    backoff = (
        F.least(policy.first_wait * F.pow(2.0, attempts - 1), F.lit(DAY)).cast("long")
        * MICROS_PER_SECOND
    )
    retry_on = F.when(
        is_pending, F.timestamp_micros(F.unix_micros("last.answered_on") + backoff)
    )
    state = (
        F.when(~is_pending, F.col("closed_as"))
        .when(retry_on > timestamp_literal(now), "waiting")
        .when(F.col("lanes_led") == F.size(F.array_distinct("recipients")), "due")
        .otherwise("held")
    )
    return requests.join(
        _count_queue_heads(requests.where(is_pending)), "request_id", "left"
    ).select(
        *queue.columns,
        attempts.alias("attempts"),
        status.alias("last_status"),
        retry_on.alias("retry_on"),
        state.alias("state"),
    )


def _count_queue_heads(requests: DataFrame) -> DataFrame:
    head_request_id = F.min(F.struct("upload_no", "place", "request_id"))["request_id"]
    return (
        requests.withColumn("recipient", F.explode("recipients"))
        .groupBy("table", "target", "recipient")
        .agg(head_request_id.alias("request_id"))
        .groupBy("request_id")
        .agg(F.count("*").alias("lanes_led"))
    )
