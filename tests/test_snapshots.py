"""Tests for contact snapshots and pending enrolments across downloads, using synthetic data."""

import pyarrow.parquet as pq
import pytest

from flowlytics.analytics.contacts import contact_engagement
from flowlytics.plans import roster_jobs
from flowlytics.plans.pending_enrolments import complete_enrolments
from flowlytics.sinks.outbox import Outbox
from flowlytics.sources.tables import ContactSnapshots, read_table
from flowlytics.streaming.changes import stream_enrolment
from tests.support import (
    make_arrow_table,
    contact,
    write_landing_tables,
    payloads,
    collect_sorted_rows,
)

CLINICS = [{"clues": "C1", "cl_treatmentarm": "3"}]
ROSTER = [
    {
        "row_id": 1,
        "sheet": "enrol",
        "phone": "1",
        "date": "06/05/2016",
        "rp_name": "Ana",
    },
    {
        "row_id": 2,
        "sheet": "enrol",
        "phone": "8",
        "date": "06/05/2016",
        "rp_ispregnant": "1",
    },
    {
        "row_id": 3,
        "sheet": "enrol",
        "phone": "1",
        "date": "07/05/2016",
        "rp_ispregnant": "1",
    },
    {
        "row_id": 4,
        "sheet": "enrol",
        "phone": "9",
        "date": "07/05/2016",
        "rp_ispregnant": "1",
    },
    {"row_id": 5, "sheet": "arms", "phone": "1", "ext_folio": "07"},
    {"row_id": 6, "sheet": "arms", "phone": "8", "ext_clues": "C1"},
]


@pytest.fixture
def data_dir(tmp_path):
    contacts = [contact("ana", "1")]
    return write_landing_tables(
        tmp_path / "in", contacts=contacts, roster_rows=ROSTER, clinics=CLINICS
    )


def replace_table(data_dir: str, name: str, rows: list[dict]) -> None:
    pq.write_table(make_arrow_table(name, rows), f"{data_dir}/{name}.parquet")


def read_group_requests(out) -> list[tuple]:
    requests = payloads(out / "outbox" / "complete_enrolments" / "group_requests")
    return sorted((request["group"], *request["contacts"]) for request in requests)


def test_each_job_builds_on_previous_snapshot(spark, data_dir, out):
    for day in ("06/05/2016", "07/05/2016"):
        roster_jobs.enrol_roster(spark, data_dir, str(out), day=day)
    roster_jobs.assign_arms(spark, data_dir, str(out), day="08/05/2016")

    latest_rows = collect_sorted_rows(
        ContactSnapshots(spark, data_dir, str(out)).newest(), "phone", "fields"
    )
    base_fields = {"rp_ispregnant": "1", "rp_datemodified": "08/05/2016"}
    assert {phone: dict(fields) for phone, fields in latest_rows} == {
        "+521": base_fields | {"rp_name": "Ana", "ext_folio": "07"},
        "+528": base_fields | {"ext_clues": "C1", "ext_cl_treatmentarm": "3"},
        "+529": base_fields | {"rp_datemodified": "07/05/2016"},
    }
    assert len(latest_rows) == 3


def test_analytics_read_patched_contacts_and_exclude_null_uuids(spark, data_dir):
    roster_jobs.enrol_roster(spark, data_dir, data_dir)
    assert collect_sorted_rows(
        read_table(spark, data_dir, "contacts"), "fields.rp_name"
    ) == [("Ana",)]
    assert collect_sorted_rows(contact_engagement(spark, data_dir), "contact_uuid") == [
        ("ana",)
    ]


def test_new_download_supersedes_snapshots(spark, data_dir):
    roster_jobs.enrol_roster(spark, data_dir, data_dir)
    replace_table(data_dir, "contacts", [contact("ana", "1"), contact("zoe", "8")])
    contacts_df = read_table(spark, data_dir, "contacts")
    assert collect_sorted_rows(contacts_df, "uuid", "fields") == [
        ("ana", None),
        ("zoe", None),
    ]

    roster_jobs.assign_arms(spark, data_dir, data_dir)
    contacts_df = read_table(spark, data_dir, "contacts")
    assert collect_sorted_rows(contacts_df, "uuid", "fields.ext_clues") == [
        ("ana", None),
        ("zoe", "C1"),
    ]


def test_pending_rows_emit_group_requests_once_when_resolved(spark, data_dir, out):
    def run_completion(*new_contacts: dict) -> list[tuple]:
        replace_table(
            data_dir, "contacts_later", [contact("other ana", "1"), *new_contacts]
        )
        return collect_sorted_rows(complete_enrolments(spark, data_dir, str(out)))

    zoe = contact("zoe", "8")
    eva = contact("eva", "9")
    assert run_completion(zoe) == [("PREGNANT", "zoe", 2, 0), ("T3", "zoe", 6, 0)]
    assert run_completion(zoe) == []
    replace_table(data_dir, "roster_rows", [])
    assert run_completion(zoe, eva) == [("PREGNANT", "eva", 4, 0)]

    assert read_group_requests(out) == [
        ("PREGNANT", "eva"),
        ("PREGNANT", "zoe"),
        ("T3", "zoe"),
    ]
    assert not (out / "outbox" / "complete_enrolments" / "field_requests").exists()


def test_rerun_after_outbox_failure_writes_requests_exactly_once(
    spark, data_dir, out, monkeypatch
):
    def simulate_failure(*_):
        raise InterruptedError

    replace_table(data_dir, "contacts_later", [contact("eva", "9")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Outbox, "change_groups", simulate_failure)
        complete_enrolments(spark, data_dir, str(out))

    assert collect_sorted_rows(complete_enrolments(spark, data_dir, str(out))) == [
        ("PREGNANT", "eva", 4, 0)
    ]
    assert read_group_requests(out) == [("PREGNANT", "eva")]


def test_unmatched_rows_from_roster_jobs_are_treated_as_pending(spark, data_dir, out):
    stream_enrolment(spark, data_dir, str(out))
    roster_jobs.assign_arms(spark, data_dir, str(out))
    replace_table(data_dir, "contacts", [contact("ana", "1"), contact("zoe", "8")])

    complete_enrolments(spark, data_dir, str(out), download=data_dir)
    assert read_group_requests(out) == [("PREGNANT", "zoe"), ("T3", "zoe")]
