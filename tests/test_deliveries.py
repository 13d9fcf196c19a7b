"""Tests for outbox delivery to an unreliable server. All requests and responses are synthetic."""

import json
import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from flowlytics.operators.deliveries import (
    RESPONSE_SCHEMA,
    RetryPolicy,
    delivery_states,
)
from flowlytics.plain_sql import plain_sql
from flowlytics.plans.outbox_jobs import track_deliveries
from flowlytics.plans.user_files import update_fields_from_csv
from tests.support import at, list_paths, read_parquet_records, collect_sorted_rows

TABLE_BY_ACTION = {
    "set": "fields",
    "add": "groups",
    "remove": "groups",
    "start": "flows",
}


def make_request(
    request_id: str,
    upload_no: int,
    action: str,
    target: str,
    recipients,
    position: int = 0,
):
    return {
        "request_id": request_id,
        "upload_no": upload_no,
        "action": action,
        "place": position,
        "target": target,
        "recipients": list(recipients),
        "table": TABLE_BY_ACTION[action],
    }


def make_responses_table(attempts) -> pa.Table:
    rows = [
        {"request_id": request_id, "answered_on": at(seconds), "status": status}
        for request_id, seconds, status in attempts
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(RESPONSE_SCHEMA))


def get_delivery_states_at(spark, seconds: int, queue: pa.Table, responses: pa.Table):
    dfs = map(spark.createDataFrame, (queue, responses))
    return delivery_states(*dfs, at(seconds), RetryPolicy())


def test_derives_delivery_state_from_attempt_history(spark):
    cases = {
        "a": ([], "due", None),
        "b": ([201, 500], "delivered", None),
        "c": ([503, 400], "rejected", None),
        "d": ([500] * 5, "given_up", None),
        "e": ([None], "due", 60),
        "f": ([400, 429], "due", 121),
        "g": ([503, 401, 408], "waiting", 242),
    }
    queue = pa.Table.from_pylist(
        [make_request(name, 1, "set", name, name) for name in cases]
    )
    attempts = [
        (name, *attempt)
        for name, (statuses, *_) in cases.items()
        for attempt in enumerate(statuses)
    ]
    states_df = get_delivery_states_at(
        spark, 121, queue, make_responses_table([*attempts, ("unknown", 0, 200)])
    )
    assert collect_sorted_rows(
        states_df, "request_id", "attempts", "state", "retry_on"
    ) == [
        (name, len(statuses), state, at(retry_seconds))
        for name, (statuses, state, retry_seconds) in cases.items()
    ]


def test_random_queue_matches_reference_sql_and_due_requests_share_no_ordering_key(
    spark,
):
    rng = random.Random(1)
    requests = []
    attempts = set()
    for position in range(400):
        request_args = (
            rng.choice(list(TABLE_BY_ACTION)),
            rng.choice("xyz"),
            rng.choices("aaaabcdefghijk", k=2),
        )
        requests.append(
            make_request(str(position), rng.randint(1, 3), *request_args, position)
        )
        for status in rng.choices(
            [200, 400, 429, None, *range(500, 505)], k=rng.randrange(7)
        ):
            attempts.add((str(position), rng.randrange(3), status))
    queue = pa.Table.from_pylist(requests)
    responses = make_responses_table(attempts)
    with duckdb.connect() as conn:
        conn.register("queue", queue)
        conn.register("responses", responses)
        conn.register("clock", pa.table({"now": [at(121)]}))
        expected = pa.table(conn.sql(plain_sql("delivery_states")))

    states = get_delivery_states_at(spark, 121, queue, responses).toArrow()
    assert len(states["state"].unique()) == 6
    assert collect_sorted_rows(
        states.select(expected.column_names)
    ) == collect_sorted_rows(expected)
    due_requests = [row for row in states.to_pylist() if row["state"] == "due"]
    ordering_keys = [
        (row["table"], row["target"], recipient)
        for row in due_requests
        for recipient in set(row["recipients"])
    ]
    assert len(ordering_keys) == len(set(ordering_keys))


def test_retries_preserve_update_order_and_responses_are_deduplicated(
    spark, tmp_path, out
):
    def log_and_get_due_ages(seconds: int, **status_by_age: int) -> list[str]:
        """Log a response status for each given age and return the ages due to be posted next."""
        for age, status in status_by_age.items():
            responses.append(
                {
                    "request_id": request_ids[age],
                    "answered_on": str(at(seconds)),
                    "status": status,
                }
            )
        log_path.write_text("\n".join(map(json.dumps, responses)))
        track_deliveries(spark, str(out), responses=str(log_path), now=at(seconds))
        due_requests = read_parquet_records(out / "outbox" / "due")
        due_ids_by_age = {
            json.loads(row["payload"])["fields"]["rp_age"]: row["request_id"]
            for row in due_requests
        }
        request_ids.update(due_ids_by_age)
        return sorted(due_ids_by_age)

    log_path = tmp_path / "log.json"
    responses = []
    request_ids = {}
    rows = [(1, "tel:1", "old"), (2, "tel:1", "new"), (3, "tel:2", "other")]
    updates_df = spark.createDataFrame(rows, "row_id long, phone string, age string")
    update_fields_from_csv(spark, "unused", str(out), file=updates_df)

    assert log_and_get_due_ages(0) == ["old", "other"]
    assert log_and_get_due_ages(1, old=503, other=200) == []
    assert log_and_get_due_ages(61) == ["old"]
    assert log_and_get_due_ages(62, old=200) == ["new"]
    assert len(read_parquet_records(out / "outbox" / "responses")) == 3


@pytest.mark.parametrize(
    ("line", "complaint"),
    [('{"request_id": "a", "sta', "FAILED_READ"), ("{}", "request_id")],
)
def test_rejects_malformed_log_without_writing_output(
    spark, tmp_path, out, line, complaint
):
    (tmp_path / "log.json").write_text(line)
    with pytest.raises(Exception, match=complaint):
        track_deliveries(spark, str(out), responses=str(tmp_path / "log.json"))
    assert not list_paths(out)


def test_empty_outbox_has_no_due_requests(spark, out):
    assert collect_sorted_rows(track_deliveries(spark, str(out))) == []
    assert read_parquet_records(out / "outbox" / "due") == []
