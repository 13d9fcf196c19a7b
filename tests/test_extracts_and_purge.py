"""Tests for named message extracts and purging deleted contacts. All contact data is synthetic."""

import pytest

from flowlytics.plans.message_extracts import route_message_extracts
from flowlytics.plans.purge import purge_deleted_contacts
from flowlytics.sources.schemas import FLAT_MESSAGE_SCHEMA
from flowlytics.sources.tables import read_table
from tests.support import (
    at,
    contact,
    read_csv_records,
    list_paths,
    write_landing_tables,
    message,
    collect_sorted_rows,
    make_run,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    request_urns = ["tel:+521", "tel:+521", "tel:+522", "old", "", None]
    return write_landing_tables(
        tmp_path_factory.mktemp("extracts"),
        messages=[
            *[message(1, 0, text="si, no", broadcast=7, sent_on=at(1))] * 2,
            message(2, 5, text="si no", who="eva"),
            message(3, 9, "in", text="Si", who="stranger"),
            message(4, 9, who=None),
        ],
        flow_runs=[
            make_run(1, "A"),
            make_run(1, "AB", modified_on=at(99)),
            make_run(2, "B", contact={}),
        ],
        change_requests=[
            {"request_id": id, "urn": urn} for id, urn in enumerate(request_urns)
        ],
        contacts=[
            contact("ana", urns=["tel:+521", "tel:+522", ""]),
            contact("eva", urns=["old"]),
        ],
        contacts_later=[contact("eva"), contact("ana again", "2")],
    )


@pytest.mark.parametrize(
    ("wanted", "ids"),
    [
        ({}, [1, 2, 3, 4]),
        ({"text": "si, no"}, [1]),
        ({"text": ["si", "Si ", "si%", None]}, []),
        ({"contact": ["eva", "stranger"], "direction": "out"}, [2]),
        ({"broadcast": 7}, [1]),
        ({"created_on": {"after": at(5), "before": "2016-05-06T12:00:09"}}, [2]),
        ({"created_on": "2016-05-06T06:00:09-06:00"}, [3, 4]),
        ({"sent_on": {}}, [1]),
    ],
)
def test_filters_match_exact_values_and_time_ranges(spark, data_dir, wanted, ids):
    result_df = route_message_extracts(spark, data_dir, extracts={"007": wanted})
    assert collect_sorted_rows(result_df, "extract_name", "id") == [
        ("007", id) for id in ids
    ]


def test_each_extract_overwrites_only_its_own_partition(spark, data_dir, out):
    extracts = {"all": {}, "../ñ": {"direction": "in"}}
    result_df = route_message_extracts(spark, data_dir, str(out), extracts=extracts)
    assert collect_sorted_rows(result_df.where("id = 3"), "extract_name") == [
        ("../ñ",),
        ("all",),
    ]
    [other_partition] = (out / "extracts").glob("extract=..*")
    paths_before = list_paths(other_partition)

    route_message_extracts(spark, data_dir, str(out), extracts={"all": {"status": []}})
    [header_only_file] = (out / "extracts" / "extract=all").glob("*.csv")
    assert header_only_file.read_text() == ",".join(FLAT_MESSAGE_SCHEMA.names) + "\n"
    assert list_paths(other_partition) == paths_before and [
        row["text"] for row in read_csv_records(other_partition)
    ] == ["Si"]


def test_routes_hundreds_of_extracts_in_one_call(spark, data_dir):
    extracts = {f"message {id}": {"id": id} for id in range(300)}
    result_df = route_message_extracts(spark, data_dir, extracts=extracts)
    assert collect_sorted_rows(result_df, "extract_name", "id") == [
        (f"message {id}", id) for id in range(1, 5)
    ]


@pytest.mark.parametrize(
    "wanted",
    [{"colour": "red"}, {"text": {"after": "a"}}, {"sent_on": {"until": "2016-01-01"}}],
)
def test_rejects_invalid_filter_without_writing_output(spark, data_dir, out, wanted):
    with pytest.raises(ValueError, match=next(iter(wanted))):
        route_message_extracts(
            spark, data_dir, str(out), extracts={"fine": {}, "bad": wanted}
        )
    assert not out.exists()


def test_purge_removes_only_records_of_deleted_contacts(spark, data_dir, tmp_path, out):
    expected_retained = [("change_requests", 4), ("flow_runs", 1), ("messages", 3)]
    expected_erased = [
        ("change_requests", "tel:+521", 2),
        ("flow_runs", "ana", 2),
        ("messages", "ana", 2),
    ]
    write_landing_tables(out, contacts=[contact("ana", "1")])

    for _ in range(2):
        audit_df = purge_deleted_contacts(spark, data_dir, str(out))
        assert (
            collect_sorted_rows(
                audit_df.where("outcome = 'kept'"), "dataset", "row_count"
            )
            == expected_retained
        )
        assert (
            collect_sorted_rows(audit_df.where("outcome = 'erased'").drop("outcome"))
            == expected_erased
        )
    for name, condition in {"messages": "id > 1", "flow_runs": "id = 2"}.items():
        expected_df = read_table(spark, data_dir, name).where(condition)
        assert collect_sorted_rows(
            read_table(spark, str(out), name)
        ) == collect_sorted_rows(expected_df)

    rerun_audit_df = purge_deleted_contacts(spark, str(out), str(tmp_path / "again"))
    assert (
        collect_sorted_rows(rerun_audit_df, "dataset", "row_count") == expected_retained
    )


def test_purge_rejects_overwriting_input_directory(spark, data_dir):
    with pytest.raises(ValueError, match="another folder"):
        purge_deleted_contacts(spark, data_dir, f"file:{data_dir}/")
