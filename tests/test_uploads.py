"""Tests for cumulative uploads and outbox reconciliation. All personal data is synthetic."""

import json

import pytest

from flowlytics.plain_sql import plain_sql
from flowlytics.plans import roster_jobs, user_files
from flowlytics.plans.outbox_jobs import accumulate_uploads, settle_outbox
from flowlytics.plans.pending_enrolments import complete_enrolments
from flowlytics.sinks.uploads import UploadLog
from flowlytics.sources.tables import ContactSnapshots
from tests.support import (
    contact,
    list_paths,
    write_landing_tables,
    payloads,
    collect_sorted_rows,
    run_sql,
    stopping_before,
)

HEADER = (
    "phone,rp_name,rp_ispregnant,date,rp_duedate,ext_clues,"
    "rp_isaux_decl,rp_isvocal_decl,rp_isbeneficiary,rp_apptdate"
)


@pytest.fixture
def saved(tmp_path):
    """Return a function that writes lines to a temporary file and returns its path."""

    def write_file(name: str, *lines: str) -> str:
        (tmp_path / name).write_text("\n".join(lines))
        return str(tmp_path / name)

    return write_file


@pytest.fixture
def data_dir(tmp_path):
    flows = [{"seq": 1, "listing": "stored", "uuid": "f", "name": "hola"}]
    return write_landing_tables(
        tmp_path / "in",
        contacts=[contact("ana", "1"), contact("eva", "2")],
        flows=flows,
    )


def queued(spark, out, after: int = 0) -> list[tuple]:
    rows = UploadLog(spark, str(out)).payloads(after).collect()
    return [(row["upload_no"], json.loads(row["payload"])) for row in rows]


def test_same_day_worksheets_accumulate_and_reupload_is_idempotent(
    spark, tmp_path, data_dir, out, saved
):
    morning_csv = saved("am.csv", HEADER, "1,Anna,1,06/05/2016", "8,,1,06/05/2016")
    evening_csv = saved("pm.csv", HEADER, "1,Ana,,06/05/2016", "9,,1,06/05/2016")
    requests_df = accumulate_uploads(
        spark, data_dir, str(out), enrol=[morning_csv, evening_csv]
    )
    assert collect_sorted_rows(requests_df.where("target != 'rp_datemodified'")) == [
        (1, "add", "ana", "PREGNANT", None, False),
        (1, "set", "tel:+521", "rp_ispregnant", "1", False),
        (1, "set", "tel:+521", "rp_name", "Anna", True),
        (1, "set", "tel:+528", "rp_ispregnant", "1", False),
        (2, "set", "tel:+521", "rp_name", "Ana", False),
        (2, "set", "tel:+529", "rp_ispregnant", "1", False),
    ]
    snapshot_df = ContactSnapshots(spark, data_dir, str(out)).newest()
    assert collect_sorted_rows(snapshot_df.where("uuid = 'ana'"), "fields.rp_name") == [
        ("Ana",)
    ]

    # The upload is still a duplicate even though another of its rows now matches a contact.
    paths_before = list_paths(out)
    write_landing_tables(
        tmp_path / "in",
        contacts=[contact("ana", "1"), contact("zoe", "8"), contact("ida", "9")],
    )
    assert (
        roster_jobs.enrol_roster(
            spark, data_dir, str(out), worksheet=morning_csv
        ).count()
        == 2
    )
    assert list_paths(out) == paths_before

    completed_df = complete_enrolments(spark, data_dir, str(out), download=data_dir)
    assert collect_sorted_rows(completed_df, "contact_uuid") == [("ida",), ("zoe",)]


def test_uploads_are_queued_in_order_and_deduplicated_by_rows_options_and_label(
    spark, out, saved
):
    def upload(age: int, **options) -> None:
        csv_path = saved("ages.csv", "phone,age", f"tel:1,{age}")
        requests_df = user_files.update_fields_from_csv(
            spark, "unused", str(out), file=csv_path, **options
        )
        assert requests_df.count() == 1

    for age in (30, 31, 30):
        upload(age)
    upload(30, fields=["age"])
    upload(30, label="corrected again")

    expected_fields = [
        {"rp_age": "30"},
        {"rp_age": "31"},
        {"age": "30"},
        {"rp_age": "30"},
    ]
    assert [
        (upload_no, body["fields"]) for upload_no, body in queued(spark, out)
    ] == list(enumerate(expected_fields, 1))
    assert [upload_no for upload_no, _ in queued(spark, out, after=3)] == [4]


def test_interrupted_upload_is_committed_only_after_resubmission(
    spark, data_dir, out, saved
):
    def move_contact(urn: str, **actions) -> None:
        csv_path = saved("list.csv", "phone", urn)
        user_files.move_contacts_from_csv(
            spark, data_dir, str(out), file=csv_path, **actions
        )

    with stopping_before("outbox/uploads"):
        move_contact("tel:+521", add=["T1"], start=["hola"])
    assert queued(spark, out) == []

    move_contact("tel:+521", remove=["T1"])
    move_contact("tel:+521", add=["T1"], start=["hola"])
    assert collect_sorted_rows(UploadLog(spark, str(out)).requests().drop("value")) == [
        (1, "remove", "ana", "T1", True),
        (2, "add", "ana", "T1", False),
        (2, "start", "ana", "f", False),
    ]
    assert (
        len(payloads(out / "outbox" / "move_contacts_from_csv" / "flow_requests")) == 1
    )


def test_reconciliation_records_outcomes_and_retries_each_failure_once(
    spark, tmp_path, data_dir, out, saved
):
    def update_fields(*lines: str) -> None:
        options = {
            "file": saved("f.csv", "phone,a,B", *lines),
            "fields": ["a", "B"],
            "stamp": "x",
        }
        user_files.update_fields_from_csv(spark, data_dir, str(out), **options)

    def reconcile() -> list[tuple]:
        return collect_sorted_rows(
            settle_outbox(spark, "unused", str(out), download=download_dir)
        )

    def read_retries(table: str) -> list[dict]:
        return sorted(payloads(out / "outbox" / "settlements" / table), key=str)

    update_fields("tel:+521,old,", "tel:+522,1,2", "shared,1,2", "gone,1,")
    update_fields("tel:+521,1,")
    contacts_csv = saved("list.csv", "phone", "tel:+521", "tel:+522")
    actions = {"add": ["T3"], "remove": ["T1"], "start": ["hola"]}
    user_files.move_contacts_from_csv(
        spark, data_dir, str(out), file=contacts_csv, **actions
    )
    later_contacts = [
        contact(
            "ana", groups=["T3", "T3"], urns=["shared", "tel:+521"], fields={"a": "1"}
        ),
        contact("eva", "2", ["T1", "t3"], fields={"a": "1 ", "B": None}),
        contact("zoe", urns=["shared", "shared"], fields={"a": "1", "B": "2"}),
    ]
    download_dir = write_landing_tables(tmp_path / "later", contacts=later_contacts)
    queued_before = queued(spark, out)

    with stopping_before("settlements/receipts"):
        reconcile()
    assert reconcile() == [
        (1, "set", "gone", None, "no_contact", None),
        (1, "set", "shared", None, "failed", "B"),
        (1, "set", "tel:+521", None, "superseded", None),
        (1, "set", "tel:+522", None, "failed", "B,a"),
        (2, "set", "tel:+521", None, "applied", None),
        (3, "add", "ana", "T3", "applied", None),
        (3, "add", "eva", "T3", "failed", None),
        (3, "remove", "ana", "T1", "applied", None),
        (3, "remove", "eva", "T1", "failed", None),
        (3, "start", "ana", "f", "sent", None),
        (3, "start", "eva", "f", "sent", None),
    ]
    paths_before = list_paths(out)
    assert (
        len(reconcile()) == 11
        and list_paths(out) == paths_before
        and queued(spark, out) == queued_before
    )

    update_fields("tel:+521,,9")
    assert reconcile()[-1] == (4, "set", "tel:+521", None, "failed", "B")
    assert read_retries("field_requests") == [
        {"urns": ["shared"], "fields": {"B": "2"}},
        {"urns": ["tel:+521"], "fields": {"B": "9"}},
        {"urns": ["tel:+522"], "fields": {"B": "2", "a": "1"}},
    ]
    assert read_retries("group_requests") == [
        {"contacts": ["eva"], "action": "add", "group": "T3"},
        {"contacts": ["eva"], "action": "remove", "group": "T1"},
    ]


def test_worksheet_reconciliation_matches_reference_sql(spark, awkward_dir, out):
    accumulate_uploads(spark, awkward_dir, str(out))
    sql = f"WITH sent AS ({plain_sql('accumulate_uploads')}) FROM ({plain_sql('request_outcomes')})"
    expected = collect_sorted_rows(run_sql(awkward_dir, sql))
    assert len({row[4] for row in expected}) >= 4
    assert collect_sorted_rows(settle_outbox(spark, awkward_dir, str(out))) == expected


def test_reconciling_empty_outbox_returns_no_rows(spark, empty_dir, out):
    assert collect_sorted_rows(settle_outbox(spark, empty_dir, str(out))) == []
