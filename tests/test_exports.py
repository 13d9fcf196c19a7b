"""Tests for the files written by the export jobs. The malformed pages are synthetic."""

import json
import logging

import pytest

from flowlytics.analytics.answers import flow_results_wide
from flowlytics.plans import page_loads, step_exports
from flowlytics.plans.refresh import refresh_datasets
from flowlytics.sources.schemas import STEP_SCHEMA
from flowlytics.sources.tables import read_table
from tests.support import (
    at,
    contact,
    read_csv_records,
    make_flow_definition,
    write_landing_tables,
    message,
    make_page,
    read_parquet_records,
    collect_sorted_rows,
    make_run,
)

PROMPT = ' Di "sí",\r\no no '
SPECIAL_CHARS_NAME = 'Aviso 2/3: "cita", mañana*'


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_landing_tables(
        tmp_path_factory.mktemp("exports"),
        flow_runs=[
            make_run(1, "AQ", {"q": ("Q", None), "Q": ("Q", None)}, modified_on=at(10)),
            make_run(2, "BA", modified_on=at(20)),
            make_run(3, "Q", {"q": ("Q", 0)}, flow="other", modified_on=at(30)),
        ],
        flow_definitions=[make_flow_definition(A=PROMPT)],
        flows=[
            {
                "seq": 1,
                "listing": "stored",
                "uuid": "known",
                "name": SPECIAL_CHARS_NAME,
            },
            {"seq": 2, "listing": "stored", "uuid": "other", "name": "other"},
            {"seq": 3, "listing": "live", "uuid": "other", "name": "live only"},
        ],
        contacts=[
            contact(
                "ana",
                "5500000001",
                ["PREGNANT", "Muerte"],
                fields={"k": "1", "x" * 26: "2"},
            ),
            contact("eva", groups=["T1"], fields={"K": "3"}, modified_on=at(5)),
        ],
        messages=[
            message(1, 0, "in", folder="inbox", text=" a,\nb "),
            message(2, 9, "in", folder="inbox"),
            *[message(3, 9, status="failed", folder="failed")] * 2,
            message(4, 9, who="eva", status="errored"),
        ],
    )


def test_step_export_matches_schema_and_preserves_text(spark, data_dir, out):
    step_exports.run_steps(spark, data_dir, str(out))
    records = read_csv_records(out / "steps.csv")

    assert [list(record) for record in records] == [STEP_SCHEMA.names] * 5
    first_step = next(
        record for record in records if (record["id"], record["node"]) == ("1", "A")
    )
    assert (first_step["text"], first_step["time"]) == (
        PROMPT,
        "2016-05-06T12:00:01.000000Z",
    )


def test_adjacent_windows_are_disjoint_and_overwrite_previous_export(
    spark, data_dir, out
):
    def export_and_read_ids(**bounds):
        step_exports.export_runs_window(spark, data_dir, str(out), **bounds)
        return {record["id"] for record in read_csv_records(out / "steps.csv")}

    assert export_and_read_ids() == {"1", "2", "3"}
    assert export_and_read_ids(before=at(20)) == {"1"}
    assert export_and_read_ids(after=at(20).replace(tzinfo=None)) == {"2", "3"}
    assert export_and_read_ids(after=at(99)) == set()
    assert (
        next((out / "steps.csv").glob("*.csv")).read_text()
        == ",".join(STEP_SCHEMA.names) + "\n"
    )


def test_unbounded_window_exports_runs_from_all_years(spark, tmp_path):
    runs = [
        make_run(year, modified_on=at(0).replace(year=year))
        for year in (2015, 2016, 2017)
    ]
    steps_df = step_exports.export_runs_window(
        spark, write_landing_tables(tmp_path, flow_runs=runs)
    )
    assert collect_sorted_rows(steps_df, "id") == [(2015,), (2016,), (2017,)]


def test_timed_step_export_preserves_fractional_seconds(spark, tmp_path, out):
    runs = [make_run(1, "AQ", {"q": ("Q", 1.000001)}), make_run(2)]
    data_dir = write_landing_tables(
        tmp_path / "in",
        flow_runs=runs,
        flow_definitions=[make_flow_definition(A=PROMPT)],
    )
    timed_steps_df = step_exports.export_timed_steps(spark, data_dir, str(out))

    assert collect_sorted_rows(
        timed_steps_df, "id", "order", "text", "step_time", "run_time"
    ) == [
        (1, 1, PROMPT, 0.000001, 0.000001),
        (1, 2, None, None, 0.000001),
        (2, None, None, None, None),
    ]
    assert list(read_csv_records(out / "timed_steps.csv")[0]) == [
        *STEP_SCHEMA.names,
        "step_time",
        "run_time",
    ]
    assert [folder.name for folder in out.iterdir()] == ["timed_steps.csv"]


def test_printable_steps_are_written_in_plain_ascii(spark, tmp_path, out):
    non_ascii_contact = {"uuid": "ana", "name": "Peña, 'la güera'😀"}
    runs = [make_run(1, "AQ", {"¿sí;no?…": ("Q", 2)}, contact=non_ascii_contact)]
    data_dir = write_landing_tables(
        tmp_path / "in",
        flow_runs=runs,
        flow_definitions=[make_flow_definition(A=PROMPT)],
    )
    step_exports.printable_steps(spark, data_dir, str(out))

    columns = ("contact_name", "label", "category", "text")
    records = read_csv_records(out / "printable_steps.csv")
    assert [[row[name] for name in columns] for row in records] == [
        ["Pe a la g era ", "0", "", " Di s o no "],
        ["Pe a la g era ", " s no?", "Si", ""],
    ]


def test_exports_each_flow_to_separate_dataset(spark, data_dir, out):
    steps_df = step_exports.export_flow(
        spark, data_dir, str(out), flow_name=SPECIAL_CHARS_NAME
    )
    step_exports.export_flow(spark, data_dir, str(out), flow_name="other")

    assert set(collect_sorted_rows(steps_df, "id")) == {(1,), (2,)}
    assert sorted(
        len(read_csv_records(folder)) for folder in (out / "flow_steps").iterdir()
    ) == [1, 4]


def test_unknown_flow_is_logged_and_writes_no_output(spark, data_dir, out, caplog):
    steps_df = step_exports.export_flow(
        spark, data_dir, str(out), flow_name="live only"
    )
    assert (steps_df.columns, steps_df.count(), out.exists()) == (
        STEP_SCHEMA.names,
        0,
        False,
    )
    assert "live only" in caplog.text


def test_sorted_export_is_ordered_by_time_across_files(spark, data_dir, out):
    step_exports.sort_by_time(spark, data_dir, str(out))
    order = [
        record["id"] + record["node"]
        for record in read_csv_records(out / "steps_by_time.csv")
    ]
    assert order == ["1Q", "3Q", "1A", "2B", "2A"]


def test_labels_differing_in_case_pivot_to_separate_columns(spark, data_dir, out):
    flow_results_wide(spark, data_dir, str(out), flow_name="other", labels=["q", "Q"])
    [record] = read_csv_records(out / "flow_results" / "other.csv")
    assert (record["q_value"], record["Q_value"]) == ("si", "")


def test_page_load_preserves_nested_fields_and_quarantines_invalid_records(
    spark, tmp_path, out
):
    record = {"id": 1, "path": [{"node": "A"}], "values": {"q": {"value": "si"}}}
    pages = [
        make_page(1, "runs", [7, {"id": "2"}, record]),
        make_page(2, "runs", '{"results": [{"id"'),
    ]
    page_loads.scan_run_pages(
        spark, write_landing_tables(tmp_path, api_pages=pages), str(out)
    )

    [loaded] = read_parquet_records(out / "loaded_runs.parquet")
    assert (loaded["position"], loaded["path"][0]["node"]) == (2, "A")
    assert dict(loaded["values"])["q"]["value"] == "si"
    quarantined = read_parquet_records(out / "quarantine" / "runs")
    assert {
        (row["position"], row["problem"], row["content"]) for row in quarantined
    } == {
        (0, "not a JSON object", "7"),
        (1, "no usable id", '{"id":"2"}'),
        (None, "unreadable page", '{"results": [{"id"'),
    }


def test_loads_runs_from_json_lines(spark, tmp_path, out):
    (tmp_path / "runs.jsonl").write_text(
        json.dumps({"id": 1, "path": [{}]}) + '\n\n{"id": 2\n'
    )
    runs_df = page_loads.scan_run_pages(
        spark, "unused", str(out), lines=str(tmp_path / "runs.jsonl")
    )
    assert collect_sorted_rows(runs_df, "id", "visits") == [(1, 1)]
    assert [
        row["content"] for row in read_parquet_records(out / "quarantine" / "runs")
    ] == ['{"id": 2']


def test_downloaded_contact_replaces_placeholder_with_same_urn(spark, tmp_path):
    record = {
        "uuid": "ana",
        "urns": ["tel:+521"],
        "modified_on": "2016-05-06T12:00:00.000000Z",
    }
    placeholders = [contact(None, "1"), contact(None, "2")]
    data_dir = write_landing_tables(
        tmp_path, contacts=placeholders, api_pages=[make_page(1, "contacts", [record])]
    )
    merged_df = page_loads.merge_contact_pages(spark, data_dir)
    assert collect_sorted_rows(merged_df, "uuid", "first_urn") == [
        (None, "tel:+522"),
        ("ana", "tel:+521"),
    ]


def test_contact_page_merge_is_idempotent(spark, tmp_path):
    modified_on = "2016-05-06T12:00:00.000000Z"
    updates = [
        {"uuid": uuid, "modified_on": modified_on, "fields": {"k": "new"}}
        for uuid in ("ana", "zoe")
    ]
    existing = [contact("ana", "5500000001"), contact("eva")]
    folder = write_landing_tables(
        tmp_path, contacts=existing, api_pages=[make_page(1, "contacts", updates)]
    )

    def merge_and_read_snapshot():
        page_loads.merge_contact_pages(spark, folder, folder)
        return read_table(spark, folder, "contacts")

    first_snapshot_df = merge_and_read_snapshot()
    new_fields = [("k", "new")]
    assert collect_sorted_rows(first_snapshot_df, "uuid", "fields") == [
        ("ana", new_fields),
        ("eva", None),
        ("zoe", new_fields),
    ]
    assert collect_sorted_rows(merge_and_read_snapshot()) == collect_sorted_rows(
        first_snapshot_df
    )
