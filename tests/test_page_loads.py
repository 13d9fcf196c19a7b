"""Tests for loading raw API pages into tables and datasets. All records and pages are synthetic."""

import json

import pytest

from flowlytics.analytics.quality import page_schema_drift
from flowlytics.plans import page_loads
from flowlytics.plans.refresh import refresh_from_pages
from flowlytics.streaming.pages import read_endpoint_records, stream_page_ingest
from tests.support import (
    at,
    contact,
    make_flow_definition,
    write_landing_tables,
    message,
    make_page,
    read_parquet_records,
    collect_sorted_rows,
    make_run,
)


def time(seconds: int) -> str:
    return at(seconds).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def make_raw_run(
    id: int, path: str, modified_seconds: int = 60, **extra_fields
) -> dict:
    steps = [{"node": node, "time": time(second)} for second, node in enumerate(path)]
    return dict(
        id=id,
        flow={"uuid": "known"},
        modified_on=time(modified_seconds),
        path=steps,
        **extra_fields,
    )


def make_raw_message(id: int, status: str, **overrides) -> dict:
    defaults = {"contact": {"uuid": "ana"}, "direction": "out", "created_on": time(0)}
    return {"id": id, "status": status, **defaults, **overrides}


def make_nested_json(depth: int, leaf: str = '"]}\\"["') -> str:
    return '{"k":[' * (depth // 2) + leaf + "]}" * (depth // 2)


@pytest.mark.parametrize("depth", [1100, 20_000])
def test_loads_all_rows_from_page_with_deeply_nested_record(spark, tmp_path, depth):
    def make_body(nested_json: str) -> str:
        return f'{{"results": [{{"id": 1, "deep": {nested_json}, "exit_type": "x"}}, {{"id": 2}}]}}'

    malformed = [
        make_nested_json(depth, "1,"),
        make_nested_json(depth, "NaN"),
        make_nested_json(depth)[:-1],
        make_nested_json(depth) + "}",
    ]
    pages = [
        make_page(page_id, "runs", make_body(nested_json))
        for page_id, nested_json in enumerate([make_nested_json(depth), *malformed])
    ]
    data_dir = write_landing_tables(tmp_path, api_pages=pages)

    runs_df = page_loads.scan_run_pages(spark, data_dir)
    assert collect_sorted_rows(runs_df, "page_id", "id", "exit_type") == [
        (0, 1, "x"),
        (0, 2, None),
    ]
    assert collect_sorted_rows(page_loads.flatten_nested(spark, data_dir)) == [
        (0, 0, "deep" + "_k_0" * (depth // 2), ']}"['),
        (0, 0, "exit_type", "x"),
        (0, 0, "id", "1"),
        (0, 1, "id", "2"),
    ]
    assert page_schema_drift(spark, data_dir).count() == 3


@pytest.mark.parametrize(
    ("key", "value", "kind"),
    [
        ("n", "7" * 1200, "number"),
        ("k" * 60_000, "1.50", "number"),
        ("ñ", make_nested_json(1100), "object"),
    ],
    ids=["long number", "long key", "deep value"],
)
def test_fully_loads_page_exceeding_spark_json_parser_limits(
    spark, tmp_path, out, key, value, kind
):
    answers_json = '"values":{"z":{"value":"s\\ud83d"},"a":null}'
    oversized_record = (
        f'{{"id":1,"uuid":"a","{key}":{value},{answers_json},"responded":true}}'
    )
    body = f'{{"results": [{oversized_record}, {{"id": 2, "uuid": "b"}}]}}'
    data_dir = write_landing_tables(
        tmp_path / "in",
        api_pages=[make_page(1, "runs", body), make_page(2, "groups", body)],
    )
    (tmp_path / "lines").write_text(oversized_record, encoding="utf-8")

    runs_df = page_loads.scan_run_pages(spark, data_dir)
    assert collect_sorted_rows(runs_df, "id", "responded", "answers") == [
        (1, True, 2),
        (2, None, 0),
    ]
    assert (
        page_loads.scan_run_pages(
            spark, "unused", lines=str(tmp_path / "lines")
        ).count()
        == 1
    )
    assert collect_sorted_rows(page_loads.export_groups(spark, data_dir), "uuid") == [
        ("a",),
        ("b",),
    ]
    drift_rows = collect_sorted_rows(
        page_schema_drift(spark, data_dir), "record_key", "json_type", "share"
    )
    assert (key, kind, 0.5) in drift_rows
    stream_page_ingest(spark, data_dir, str(out))
    assert ("1", oversized_record) in collect_sorted_rows(
        read_endpoint_records(spark, str(out), "runs"), "key", "content"
    )


def test_array_or_object_in_string_field_becomes_null(spark, tmp_path):
    records = [
        {"id": 1, "flow": {"uuid": [1]}, "exit_type": {"a": 1}},
        {"id": 2, "flow": {"uuid": "[1]"}, "exit_type": 7},
    ]
    runs_df = page_loads.scan_run_pages(
        spark, write_landing_tables(tmp_path, api_pages=[make_page(1, "runs", records)])
    )
    assert collect_sorted_rows(runs_df, "id", "flow_uuid", "exit_type") == [
        (1, None, None),
        (2, "[1]", "7"),
    ]


def test_loads_latest_message_version_and_quarantines_invalid_records(
    spark, tmp_path, out
):
    pages = [
        make_page(
            2,
            "messages",
            [make_raw_message(1, "sent"), make_raw_message(1, "delivered")],
        ),
        make_page(
            1,
            "messages",
            [make_raw_message(1, "queued"), make_raw_message(2, "sent", contact=None)],
        ),
    ]
    messages_df = page_loads.scan_message_pages(
        spark, write_landing_tables(tmp_path / "in", api_pages=pages), str(out)
    )

    assert collect_sorted_rows(messages_df, "id", "contact_uuid", "status") == [
        (1, "ana", "delivered")
    ]
    [stored_record] = read_parquet_records(out / "loaded_messages.parquet")
    assert stored_record["contact"]["uuid"] == "ana"
    [rejected_record] = read_parquet_records(out / "quarantine" / "messages")
    assert (
        rejected_record["problem"],
        json.loads(rejected_record["content"])["id"],
    ) == ("no usable contact", 2)


EXISTING_TABLES = {
    "flow_runs": [make_run(1, "A"), make_run(2, "A", modified_on=at(99))],
    "flow_definitions": [make_flow_definition()],
    "messages": [message(7, folder="inbox"), message(8)],
    "contacts": [contact("ana"), contact("eva", modified_on=at(99))],
}
GROUP_MEMBERSHIP_UPDATE = {"modified_on": time(1), "groups": [{"name": "PREGNANT"}]}
PAGES = [
    make_page(
        1, "runs", [make_raw_run(1, "AB"), make_raw_run(2, "ABC"), make_raw_run(3, "")]
    ),
    make_page(
        2,
        "messages",
        [make_raw_message(8, "sent"), make_raw_message(9, "wired", created_on="?")],
    ),
    make_page(
        3,
        "contacts",
        [
            GROUP_MEMBERSHIP_UPDATE | {"uuid": "ana"},
            GROUP_MEMBERSHIP_UPDATE | {"uuid": "eva"},
        ],
    ),
    make_page(4, "runs", [make_raw_run(1, "ABC", exit_type="completed")]),
    make_page(5, "messages", [make_raw_message(8, "failed")]),
    make_page(6, "contacts", "<html>"),
]
