"""Tests for catalogues, lookups and reports on small synthetic inputs with hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from flowlytics.analytics import (
    answers,
    contacts,
    delivery,
    flows,
    quality,
    runs,
    study,
)
from flowlytics.analytics.roster_checks import (
    convert_dates,
    near_phone_matches,
    roster_drift,
)
from flowlytics.plans import change_jobs, page_loads, step_exports
from tests.support import (
    at,
    contact,
    make_flow_definition,
    write_landing_tables,
    message,
    make_page,
    collect_sorted_rows,
    make_run,
)

SECONDS_PER_DAY = 86_400
APRIL, MAY = date(2016, 4, 1), date(2016, 5, 1)

# The last instant of April in local time.
END_OF_APRIL = datetime(2016, 5, 1, 5, 59, 59, 999_999, tzinfo=UTC)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects its sorted rows."""
    return lambda job, **tables: collect_sorted_rows(
        job(spark, write_landing_tables(tmp_path, **tables))
    )


def add_sequential_ids(id_column: str, *rows: dict) -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]


def make_contact_run(contact_uuid: str | None, run_id: int, **columns) -> dict:
    return make_run(run_id, contact={"uuid": contact_uuid}, **columns)


def test_export_groups_keeps_entire_latest_record_per_group(result):
    pages = [
        make_page(
            2,
            "groups",
            [{"uuid": "a", "count": 1}, {"uuid": "a", "name": "T1"}, {"name": "x"}],
        ),
        make_page(
            1,
            "groups",
            [{"uuid": "a", "query": "q"}, {"uuid": "b", "name": "T1", "count": 3}],
        ),
        make_page(3, "groups", '{"results": [{"uuid": "cut off"}]'),
        make_page(4, "runs", [{"uuid": "elsewhere"}]),
    ]
    actual = result(page_loads.export_groups, api_pages=pages)
    assert actual == [("a", "T1", None, None), ("b", "T1", None, 3)]


def test_flow_nodes_use_latest_definition_and_first_action_set(result):
    latest = make_flow_definition(
        A='{"spa": "s\\u00ed"}', B="espacio", C='{"spa": 1}'
    ) | {"fetch_no": 2}
    latest["flows"][0]["action_sets"] += [
        {"uuid": "A", "actions": [{"type": "save"}]},
        {"uuid": "D"},
    ]
    assert result(
        step_exports.flow_nodes,
        flow_definitions=[latest, make_flow_definition(Z="gone")],
    ) == [
        ("known", "A", "reply", "sí"),
        ("known", "B", "reply", "espacio"),
        ("known", "C", "reply", '{"spa": 1}'),
        ("known", "D", None, None),
    ]


def test_unresponded_runs_use_responded_flag_of_latest_version(result):
    versions = [
        make_run(1, "A"),
        make_run(1, "A", responded=True, modified_on=at(61)),
        make_run(3),
        make_run(3),
    ]
    versions += [
        make_run(2, "BA", {"q": ("B", 9)}, responded=False, exit_type="expired")
    ]
    assert result(runs.unresponded_runs, flow_runs=versions) == [
        (2, "known", "known", "ana", at(0), "expired", "A"),
        (3, "known", "known", "ana", at(0), None, None),
    ]


def test_request_resolves_to_all_contacts_with_matching_first_urn(result):
    contact_rows = [
        contact("a", urns=["x", "y"]),
        contact("b", urns=["x"]),
        contact("c", urns=[""]),
    ]
    requests = add_sequential_ids(
        "request_id", {"urn": "x", "action": "set"}, {"urn": "y"}, {"urn": ""}, {}
    )
    assert result(
        change_jobs.resolve_by_urn, contacts=contact_rows, change_requests=requests
    ) == [
        (1, "a", "x", "set", ""),
        (1, "b", "x", "set", ""),
        (2, "", "y", "", ""),
        (3, "", "", "", ""),
        (4, "", "", "", ""),
    ]


def test_audit_counts_duplicate_records_but_deduplicates_group_members(result):
    enrol_rows = ({"sheet": "enrol", "date": day} for day in (None, "", " 6/5"))
    assert result(
        quality.audit_counts,
        messages=[message(1)] * 2,
        contacts=[contact("a", groups=["T1", "T1", "t1"])],
        roster_rows=add_sequential_ids(
            "row_id", *enrol_rows, {"sheet": "arms", "date": "x"}
        ),
    ) == [
        ("group_members", "T1", 1),
        ("group_members", "t1", 1),
        ("records", "contacts", 1),
        ("records", "flow_runs", 0),
        ("records", "messages", 2),
        ("to_update", "", 2),
        ("to_update", " 6/5", 1),
    ]


def test_converts_only_valid_dates_in_expected_format(result):
    rows = add_sequential_ids(
        "row_id",
        {
            "sheet": "enrol",
            "date": "6/5/2016",
            "rp_duedate": "31/02/2016",
            "rp_apptdate": "",
        },
        {
            "sheet": "x",
            "date": "06/05/16",
            "rp_duedate": "1/1/1899",
            "rp_apptdate": "6/5/2016 ",
        },
    )
    valid, *invalid = result(convert_dates, roster_rows=rows)
    assert valid == (
        1,
        "date",
        "6/5/2016",
        date(2016, 5, 6),
        "06-05-2016",
        at(-21_600),
        at(64_800),
    )
    assert [row[3:] for row in invalid] == [(None,) * 4] * 4


def test_flow_completion_uses_latest_versions_and_exact_median(result):
    versions = [
        make_run(1),
        make_run(1, exit_type="completed", exited_on=at(1), modified_on=at(61)),
        make_run(2, exit_type="completed", exited_on=at(4)),
        make_contact_run("eva", 3, exit_type="completed"),
        make_contact_run(None, 4, responded=True, modified_on=at(61))
        | {"flow": {"uuid": "known"}},
    ]
    actual = result(flows.flow_completion, flow_runs=versions)
    assert actual == [("known", None, 4, 2, 1, 3, 0, 0, 1, 0.75, 2.5)]


def test_questions_are_ranked_by_mistake_count_including_overlaps(result):
    versions = [
        make_run(
            1, "QEQEQP", {"a": ("Q", 5), "b": ("Q", 5), "c": ("P", 6), "off": ("Z", 7)}
        ),
        make_run(2, "QPEP", {"a": ("Q", 1)}),
    ]
    assert result(answers.question_mistakes, flow_runs=versions) == [
        ("known", "P", 1, 0, 0, 0, 0.0, 2),
        ("known", "Q", 2, 1, 2, 2, 1.0, 1),
    ]


def test_answer_distribution_includes_unvisited_nodes_and_null_categories(result):
    versions = [make_run(id, answers={"q": ("Z", 1)}) for id in (1, 1, 2, 3)]
    versions += [make_run(4, values={"q": {}})]
    assert result(answers.answer_distribution, flow_runs=versions) == [
        ("known", "q", None, 1, 1, 0.25),
        ("known", "q", "Si", 3, 1, 0.75),
    ]


def test_transitions_skip_null_nodes_and_timings_ignore_negative_durations(result):
    visits = [("A", 9), ("B", 5), (None, 6), ("A", None), ("A", 7)]
    malformed_run = make_run(2) | {
        "path": [{"node": node, "time": at(second)} for node, second in visits]
    }
    assert result(
        flows.node_transitions, flow_runs=[make_run(1, "ABAB"), malformed_run]
    ) == [
        ("known", "A", "A", 1, 1, 0.25, None),
        ("known", "A", "B", 3, 2, 0.75, 1.0),
        ("known", "B", "A", 1, 1, 1.0, 1.0),
    ]


def test_version_history_counts_duplicates_and_allows_negative_visit_deltas(result):
    versions = [
        make_run(1, "ABC"),
        make_run(1, "ABC"),
        make_run(1, "A", modified_on=at(70), exit_type="expired"),
    ]
    assert result(runs.run_version_history, flow_runs=versions) == [
        (1, at(60), 1, at(70), 2, None, 3, 3),
        (1, at(70), 2, None, 1, "expired", 1, -2),
    ]


def test_retention_uses_local_months_starting_at_cohort_month(result):
    contact_rows = [contact(uuid, created_on=END_OF_APRIL) for uuid in "ab"] + [
        contact("c")
    ]
    activity = [("a", at(0)), ("a", at(1)), ("c", END_OF_APRIL), ("stranger", at(0))]
    versions = [
        make_contact_run(uuid, id, responded=True, created_on=time)
        for id, (uuid, time) in enumerate(activity)
    ]
    versions += [make_contact_run("b", 9)]
    actual = result(
        contacts.cohort_retention, contacts=contact_rows, flow_runs=versions
    )
    assert actual == [(APRIL, 1, 1, 2, 0.5)]


def test_arm_outcomes_aggregate_by_clinic_and_exclude_multi_arm_clinics(result):
    clinic_arms = [
        ("a ", "1"),
        ("a", "0"),
        ("b", "1"),
        ("c", "2"),
        ("d", "2"),
        ("d", "3"),
    ]
    assert result(
        study.arm_outcomes,
        clinics=[{"clues": code, "cl_treatmentarm": arm} for code, arm in clinic_arms],
        contacts=[contact(code, fields={"ext_clues": code}) for code in "abcd"],
        flow_runs=[
            make_contact_run(uuid, id, responded=uuid == "a")
            for id, uuid in enumerate("aabbcd")
        ],
    ) == [("1", 2, 2, 4, 0.5, 0.5), ("2", 1, 1, 1, 0.0, None)]


def test_roster_drift_compares_last_valid_value_with_stored_value(result):
    first = {
        "phone": "1",
        "rp_name": "Old",
        "rp_duedate": "1/9/2016",
        "ext_clues": "C1",
    }
    second = {"phone": " 1", "rp_name": "Ana", "rp_duedate": "a punto", "ext_clues": ""}
    assert result(
        roster_drift,
        roster_rows=add_sequential_ids(
            "row_id", *(row | {"sheet": "enrol"} for row in (first, second))
        ),
        contacts=[contact("a", "1", fields={"rp_name": "ana", "ext_clues": "C1"})],
    ) == [("a", "rp_duedate", 1, "1/9/2016", None), ("a", "rp_name", 2, "Ana", "ana")]


def test_near_phone_matches_require_edit_distance_one_and_exclude_transpositions(
    result,
):
    raw_phones = [
        "55 1234 567",
        "55123456788",
        "5512345679",
        "5512345687",
        "5512345678",
        "551234567x",
    ]
    rows = add_sequential_ids(
        "row_id", *({"sheet": "arms", "phone": phone} for phone in raw_phones)
    )
    actual = result(
        near_phone_matches, roster_rows=rows, contacts=[contact("a", "5512345678")]
    )
    assert actual == [
        (id, "a", raw_phones[id - 1].replace(" ", ""), "5512345678") for id in (1, 2, 3)
    ]


def test_training_summary_deduplicates_reports_and_ignores_invalid_counts(result):
    valid_report = {
        "clues": " C1",
        "se_hizo": "1 ",
        "num_asistentes": "8",
        "num_altas": "2",
    }
    malformed_report = {
        "clues": "C1",
        "problemas_senal": "1",
        "num_altas": "dos",
        "num_celulares": "1234567",
    }
    reports = (
        row | {"sheet": "south"}
        for row in (valid_report, valid_report, malformed_report, {"clues": "c1"}, {})
    )
    assert result(
        study.clinic_training_summary,
        field_reports=add_sequential_ids("row_id", *reports),
        contacts=[contact("a", fields={"ext_clues": "C1"})],
    ) == [("C1", 2, 1, 1, 8, 2, 0, 0.25, 1), ("c1", 1, 0, 0, 0, 0, 0, None, 0)]


def test_counts_distinct_records_per_orphan_reference(result):
    assert result(
        quality.orphan_references,
        flow_runs=[
            make_run(1, "A", {"a": ("Z", 1), "b": ("Z", 2)}),
            make_contact_run("x", 2, flow="new"),
        ],
        messages=[
            message(1, who="x"),
            message(1, who="x"),
            message(2),
            message(3, who=None),
        ],
        contacts=[contact("ana")],
        flows=[{"seq": 1, "listing": "live", "uuid": "known"}],
        flow_definitions=[make_flow_definition()],
    ) == [
        ("answer_off_path", "Z", 1),
        ("message_contact", "x", 1),
        ("run_contact", "x", 1),
        ("undefined_flow", "new", 1),
        ("unlisted_flow", "known", 1),
        ("unlisted_flow", "new", 1),
    ]


def test_delivery_counts_distinct_messages_by_group_and_local_month(result):
    messages = [message(1, status="errored")] * 2 + [
        message(2, status=None),
        message(3, 0, "in"),
    ]
    messages += [message(4, created_on=END_OF_APRIL), message(5, who="stranger")]
    members = [contact("ana", groups=["T1", "T1"])]
    actual = result(delivery.delivery_by_group, messages=messages, contacts=members)
    assert actual == [("T1", APRIL, 1, 0, 0, 0.0), ("T1", MAY, 2, 1, 1, 0.5)]


def test_only_successful_send_resets_consecutive_failures(result):
    statuses = ["failed", "wired", "failed", "queued", "errored", None, "failed"]
    messages = [
        message(id, id // 3, status=status) for id, status in enumerate(statuses)
    ]
    messages += [message(id, who="eva", status="failed") for id in (8, 8, 9)]
    assert result(delivery.unreachable_contacts, messages=messages) == [
        ("ana", 3, at(0), at(0))
    ]


def test_reply_matches_most_recent_non_failed_prompt(result):
    messages = [
        message(1, 0, "in"),
        message(2, 0, status=None),
        message(3, 1, status="failed"),
    ]
    messages += [message(4, 1.5, "in"), message(5, 9 * SECONDS_PER_DAY, "in")]
    assert result(delivery.reply_latency, messages=messages * 2) == [
        (1, "ana", None, None, None),
        (4, "ana", 2, 1.5, True),
        (5, "ana", 2, 9.0 * SECONDS_PER_DAY, False),
    ]


def test_identity_clusters_link_shared_addresses_transitively_and_ignore_blanks(result):
    contact_rows = [
        contact("c", phone="+1"),
        contact("b", urns=["tel:+1", "x"]),
        contact("Z", urns=["x", ""]),
        contact("d", urns=["X", ""], phone=""),
    ]
    actual = result(contacts.contact_identity_clusters, contacts=contact_rows)
    assert actual == [("Z", "Z", 3), ("b", "Z", 3), ("c", "Z", 3), ("d", "d", 1)]
