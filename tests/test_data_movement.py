"""Tests for shuffle volume when tables with wide rows are too large to broadcast.

All data is synthetic. Names and message texts are random hex strings to defeat shuffle compression.
"""

import re
from functools import partial
from pathlib import Path
from random import Random

import pytest

from flowlytics.analytics.flows import transitions
from flowlytics.operators import screening
from flowlytics.operators.versions import first_in_place, first_per_key
from flowlytics.plain_sql import plain_sql
from flowlytics.plans.group_exports import export_by_group
from flowlytics.plans.purge import purge_deleted_contacts
from flowlytics.plans.refresh import refresh_from_pages
from flowlytics.plans.step_exports import sort_by_time
from flowlytics.plans.step_loads import compact_step_log
from flowlytics.session import temporary_settings
from flowlytics.sources.schemas import STEP_SCHEMA
from flowlytics.streaming.runs import ingest_runs
from tests.support import (
    at,
    contact,
    read_csv_records,
    make_flow_definition,
    make_df,
    write_landing_tables,
    message,
    collect_sorted_rows,
    make_run,
    run_sql,
)

SECONDS_PER_DAY = 86_400
PEOPLE, WIDTH = 4000, 2000
TABLE_BYTES = PEOPLE * WIDTH


def generate_random_hex(seed: int, length: int = WIDTH) -> str:
    return Random(seed).randbytes(length // 2).hex()


def uuid(person: int) -> str:
    return generate_random_hex(person, 32)


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write a run and a message per contact, with some duplicates, updates and deleted contacts."""

    def make_run_version(id: int, offset_days: int = 0) -> dict:
        contact_ref = {"uuid": uuid(id), "name": generate_random_hex(id)}
        modified_on = at((id % 3 + offset_days) * SECONDS_PER_DAY + id)
        return make_run(id, "A", contact=contact_ref, modified_on=modified_on)

    ids = range(PEOPLE)
    duplicate_ids = range(0, PEOPLE, 100)
    contacts = [contact(uuid(id), groups=["ALL", "T1" if id else "T2"]) for id in ids]
    return write_landing_tables(
        tmp_path_factory.mktemp("wide"),
        flow_runs=[
            *map(make_run_version, [*ids, *duplicate_ids]),
            *(make_run_version(id + 1, 1) for id in duplicate_ids),
        ],
        flow_definitions=[make_flow_definition(A="hola")],
        messages=[
            message(id, id, who=uuid(id), text=generate_random_hex(id))
            for id in [*ids, *duplicate_ids]
        ],
        contacts=contacts,
        contacts_later=[record for id, record in enumerate(contacts) if id % 100 != 2],
    )


def measure_shuffle(spark, job, threshold: str = "10k") -> tuple[float, list[tuple]]:
    """Run a job and return its shuffle size as a multiple of ``TABLE_BYTES``, and its rows."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in block_manager.localDirsString()
            for file in Path(local_dir).glob("*/*.data")
        }

    files_before = list_shuffle_files()
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        rows = collect_sorted_rows(job())
    return sum(map(size_of, list_shuffle_files() - files_before)) / TABLE_BYTES, rows


def size_of(file: Path) -> int:
    try:
        return file.stat().st_size
    except FileNotFoundError:
        return 0


@pytest.mark.parametrize("words", [1, 16, 2**19])
def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch, words):
    monkeypatch.setattr(screening, "_WORDS", words)
    df = spark.range(600).selectExpr("nullif(id % 400, 7) AS key", "id")
    excluded_keys_df = spark.range(300).selectExpr("int(nullif(id % 150, 7)) AS key")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unmatched_rows = collect_sorted_rows(
            screening.bloom_anti_join(df, excluded_keys_df, ["key"])
        )
        deduplicated_rows = collect_sorted_rows(first_in_place(df, ["key"], "id"))
    assert unmatched_rows == collect_sorted_rows(
        df.join(excluded_keys_df, "key", "anti")
    )
    assert deduplicated_rows == collect_sorted_rows(first_per_key(df, ["key"], "id"))


def test_compaction_shuffles_steps_once_and_compresses_output(spark, wide_dir, out):
    ingest_runs(spark, wide_dir, str(out))
    shuffle_ratio, steps = measure_shuffle(
        spark, lambda: compact_step_log(spark, str(out)).select(*STEP_SCHEMA.names)
    )
    assert shuffle_ratio < 1.4
    assert sum(map(size_of, out.glob("step_log/*/*/*.parquet"))) < 0.7 * TABLE_BYTES
    assert steps == collect_sorted_rows(run_sql(wide_dir, plain_sql("run_steps")))


def test_refresh_from_pages_shuffles_runs_once_and_no_unique_messages(
    spark, wide_dir, out
):
    shuffle_ratio, records = measure_shuffle(
        spark, partial(refresh_from_pages, spark, wide_dir, str(out))
    )
    assert shuffle_ratio < 1.7
    for dataset in ("runs", "messages"):
        counts = sorted((int(row[1]), row[-1]) for row in records if row[0] == dataset)
        assert counts == [(id, 1) for id in range(PEOPLE)]


def test_purge_does_not_shuffle_retained_rows(spark, wide_dir, out):
    purge = partial(purge_deleted_contacts, spark, wide_dir, str(out))
    shuffle_ratio, audit_rows = measure_shuffle(spark, purge, threshold="-1")
    assert shuffle_ratio < 0.3
    for name in ("flow_runs", "messages"):
        expected_erased = sorted(
            (name, uuid(id), "erased", 1) for id in range(2, PEOPLE, 100)
        )
        retained_count = run_sql(wide_dir, f"SELECT id FROM {name}").num_rows - len(
            expected_erased
        )
        assert [row for row in audit_rows if row[0] == name] == [
            (name, None, "kept", retained_count),
            *expected_erased,
        ]


def test_ingest_shuffles_runs_once_without_shuffling_current_steps(
    spark, wide_dir, out
):
    shuffle_ratio, steps = measure_shuffle(
        spark, partial(ingest_runs, spark, wide_dir, str(out))
    )
    assert shuffle_ratio < 1.4
    assert steps == collect_sorted_rows(run_sql(wide_dir, plain_sql("run_steps")))


def test_sort_by_time_shuffles_steps_once(spark, wide_dir, out):
    shuffle_ratio, positions = measure_shuffle(
        spark, partial(sort_by_time, spark, wide_dir, str(out))
    )
    assert shuffle_ratio < 1.4
    assert positions == collect_sorted_rows(
        run_sql(wide_dir, plain_sql("sort_by_time"))
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_sorted_steps_include_prompts_with_or_without_broadcast(
    spark, wide_dir, out, threshold
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        sort_by_time(spark, wide_dir, str(out))
    steps = read_csv_records(out / "steps_by_time.csv")
    assert list(steps[0]) == STEP_SCHEMA.names and {step["text"] for step in steps} == {
        "hola"
    }
    assert [int(step["id"]) for step in steps] == list(range(PEOPLE))


def test_transitions_count_distinct_runs_without_grouping_by_run_id(spark, capsys):
    runs = [
        make_run(1, "ABABAAA"),
        make_run(2, "AB"),
        make_run(3),
        make_run(4, "A"),
        make_run(5) | {"path": None},
    ]
    transitions_df = transitions(make_df(spark, "flow_runs", runs))
    transitions_df.explain()
    assert not re.search(r"keys=\[[^]]*\bid#", capsys.readouterr().out)
    assert collect_sorted_rows(
        transitions_df, "from_node", "to_node", "moves", "runs"
    ) == [
        ("A", "A", 2, 1),
        ("A", "B", 3, 2),
        ("B", "A", 2, 1),
    ]


def test_group_export_does_not_reshuffle_messages_per_large_group(spark, wide_dir, out):
    shuffle_ratio, rows = measure_shuffle(
        spark, partial(export_by_group, spark, wide_dir, str(out))
    )
    assert shuffle_ratio < 1.4 and len(rows) == 2 * PEOPLE
    for group, member_ids in {
        "ALL": range(PEOPLE),
        "T1": range(1, PEOPLE),
        "T2": [0],
    }.items():
        messages = read_csv_records(out / "group_messages" / f"group={group}")
        members = read_csv_records(out / "group_contacts" / f"group={group}")
        assert sorted(int(row["id"]) for row in messages) == list(member_ids)
        assert sorted(row["uuid"] for row in members) == sorted(map(uuid, member_ids))
