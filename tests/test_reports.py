"""Tests for reports against hand-computed results. All personal data is synthetic."""

from datetime import date

from flowlytics.analytics.delivery import broadcast_outcomes
from flowlytics.analytics.downloads import contact_snapshot_changes, unapplied_changes
from flowlytics.analytics.roster_checks import enrolment_funnel
from tests.support import (
    at,
    contact,
    write_landing_tables,
    message,
    collect_sorted_rows,
    make_run,
)

SECONDS_PER_DAY = 86_400


def test_funnel_counts_each_phone_by_first_date_and_stages_reached(spark, tmp_path):
    entries = [(phone, "06/05/2016") for phone in "1234"]
    entries += [("1", "07/05/2016"), ("5", "ayer"), (" ", "06/05/2016")]
    roster = [
        {"row_id": row_id, "sheet": "enrol", "phone": phone, "date": day}
        for row_id, (phone, day) in enumerate(entries)
    ]
    contacts = [
        contact("ana", "1"),
        contact("twin", "1"),
        contact("eva", "2"),
        contact("zoe", "3"),
    ]
    runs = [make_run(1, responded=True), make_run(2, contact={"uuid": "eva"})]
    data_dir = write_landing_tables(
        tmp_path, roster_rows=roster, contacts=contacts, flow_runs=runs
    )

    expected = [(None, 1, 0, 0, 0), (date(2016, 5, 6), 4, 3, 2, 1)]
    assert collect_sorted_rows(enrolment_funnel(spark, data_dir)) == expected


def test_broadcast_outcomes_count_first_replies_within_one_day(spark, tmp_path):
    sent = [
        message(id, 0, who=uuid, broadcast=7)
        for id, uuid in enumerate(["ana", "eva", "zoe"])
    ]
    sent += [
        message(3, 5, who="max", broadcast=7, status="failed"),
        message(4, 0, who="lea"),
    ]
    reply_times = [
        ("ana", 100),
        ("ana", 200),
        ("eva", SECONDS_PER_DAY),
        ("zoe", SECONDS_PER_DAY + 1),
        ("lea", 1),
    ]
    replies = [
        message(id, second, "in", uuid)
        for id, (uuid, second) in enumerate(reply_times, 10)
    ]

    outcomes_df = broadcast_outcomes(
        spark, write_landing_tables(tmp_path, messages=sent * 2 + replies)
    )
    assert collect_sorted_rows(outcomes_df) == [
        (7, at(0), 4, 1, 2, (100 + SECONDS_PER_DAY) / 2)
    ]


def test_snapshot_diff_reports_only_differing_values(spark, tmp_path):
    old = [
        contact("ana", "1", ["T1", "ALL"], fields={"k": "1", "same": "x", "gone": ""})
    ]
    new = [
        contact(
            "ana",
            "1",
            ["ALL", "T2", "ALL"],
            fields={"same": "x", "k": "2", "gone": None},
        )
    ]
    tables = {
        "contacts": [*old, contact("eva")],
        "contacts_later": [*new, contact("zoe")],
    }
    data_dir = write_landing_tables(tmp_path, **tables)

    assert collect_sorted_rows(contact_snapshot_changes(spark, data_dir)) == [
        ("ana", "field", "gone", "", None, "changed"),
        ("ana", "field", "k", "1", "2", "changed"),
        ("ana", "group", "T1", "true", None, "changed"),
        ("ana", "group", "T2", None, "true", "changed"),
        ("eva", "attribute", "blocked", "false", None, "deleted"),
        ("eva", "attribute", "stopped", "false", None, "deleted"),
        ("zoe", "attribute", "blocked", None, "false", "created"),
        ("zoe", "attribute", "stopped", None, "false", "created"),
    ]
    assert (
        collect_sorted_rows(
            contact_snapshot_changes(spark, data_dir, download=data_dir)
        )
        == []
    )


def test_unapplied_changes_exclude_applied_and_superseded_requests(spark, tmp_path):
    request_rows = [
        ("first", "set", "k", "overruled"),
        ("second", "set", "k", "2"),
        ("first", "set", "same", "x"),
        ("first", "add", "T2", None),
        ("first", "remove", "T1", None),
        ("second", "add", "T1", None),
    ]
    columns = ("request_id", "urn", "action", "target", "new_value")
    requests = [
        dict(zip(columns, (id, *row), strict=True))
        for id, row in enumerate(request_rows)
    ]
    fields = {"k": "1", "same": "x"}
    later_contacts = [
        contact("ana", groups=["T1"], urns=["first", "second"], fields=fields)
    ]
    unapplied_df = unapplied_changes(
        spark,
        write_landing_tables(
            tmp_path, change_requests=requests, contacts_later=later_contacts
        ),
    )

    assert collect_sorted_rows(
        unapplied_df, "request_id", "contact_uuid", "found_value", "problem"
    ) == [
        (1, "ana", "1", "field_differs"),
        (3, "ana", None, "not_added"),
        (4, "ana", None, "not_removed"),
        (5, None, None, "no_contact"),
    ]
