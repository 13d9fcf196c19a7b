"""Tests for file readers and writers. All names and phone numbers are synthetic."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlytics import storage
from flowlytics.sinks.batch_tables import BatchTable, AggregateTable, UpsertTable
from flowlytics.sinks.files import (
    replace_csv,
    overwrite_csv_partitions,
    replace_parquet,
    safe_folder_name,
)
from flowlytics.sources.schemas import LONG, STRING, record
from flowlytics.sources.sheets import read_clinics, read_string_csv, read_worksheets
from flowlytics.sources.tables import read_table
from flowlytics.storage import (
    estimated_bytes,
    materialize,
    scratch_table,
    shared_folder,
)
from tests.support import (
    at,
    read_csv_records,
    list_paths,
    sort_rows,
    collect_sorted_rows,
)

CELL_STRATEGY = (
    st.none() | st.text('",\\\r\n #\t\0ñ😀a', max_size=5) | st.text(max_size=5)
)
CSV_FRAGMENTS = ["a", "ñ", " ", ",", '"', "\n", "\r\n", "\rx"]
PAIR_SCHEMA = record(key=STRING, n=LONG)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(st.tuples(CELL_STRATEGY, CELL_STRATEGY), min_size=60, max_size=120)
)
def test_csv_export_round_trips_arbitrary_text(spark, tmp_path_factory, rows):
    path = tmp_path_factory.mktemp("csv") / "table.csv"
    written_df = replace_csv(
        spark.createDataFrame(rows, "a string, b string"), str(path)
    )

    assert collect_sorted_rows(written_df) == sort_rows(rows)
    csv_rows = [(record["a"], record["b"]) for record in read_csv_records(path)]
    assert sorted(csv_rows) == sorted((a or "", b or "") for a, b in rows)


def test_empty_export_overwrites_existing_data_and_keeps_header(spark, out):
    replace_csv(spark.range(5), str(out))
    replace_csv(spark.range(5).where("id > 9"), str(out))
    assert [file.read_text() for file in out.glob("*.csv")] == ["id\n"]


@pytest.mark.parametrize(
    "replace",
    [
        replace_csv,
        replace_parquet,
        lambda df, path: overwrite_csv_partitions(df, path, "id", ["7"]),
    ],
)
def test_failed_write_leaves_existing_export_unchanged(spark, tmp_path, out, replace):
    replace(spark.range(5).selectExpr("'old' AS age", "id"), str(out))
    original_paths = list_paths(tmp_path)

    failing_df = spark.range(9).selectExpr(
        "if(id < 8, 'new', raise_error('stop')) AS age", "id"
    )
    with pytest.raises(Exception, match="stop"):
        replace(failing_df.coalesce(1), str(out))
    assert list_paths(tmp_path) == original_paths


def test_failed_directory_swap_is_rolled_back(spark, out, monkeypatch):
    replace_csv(spark.range(1), str(out))
    original_move = storage._move

    def fail_staged_move(file_system, source, target):
        if "_staged" in str(source):
            raise InterruptedError
        original_move(file_system, source, target)

    monkeypatch.setattr(storage, "_move", fail_staged_move)
    with pytest.raises(InterruptedError):
        replace_csv(spark.range(5, 6), str(out))
    assert read_csv_records(out) == [{"id": "0"}]


def test_export_can_overwrite_its_source_and_archives_previous_version(
    spark, tmp_path, out
):
    previous_df = replace_csv(spark.range(1), str(out))
    assert collect_sorted_rows(
        replace_csv(previous_df.selectExpr("id + 1 AS id"), f"{out}/")
    ) == [(1,)]
    [archived_path] = tmp_path.glob("_retired/*/out")
    assert read_csv_records(archived_path) == [{"id": "0"}]


def test_safe_folder_name_escapes_path_traversal_and_hidden_prefixes():
    assert [safe_folder_name(name) for name in ("a/b", "..", "_x", "a%2Fb")] == [
        "a%2Fb",
        "%2E.",
        "%5Fx",
        "a%252Fb",
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_latin_1_cells_as_strings(spark, tmp_path, line_end):
    lines = [
        "id,name,unused",
        '007," Peña ""la güera""\\,\nRuiz\xa0",1',
        "NA, NA,",
        ",,",
        "",
    ]
    (tmp_path / "people.csv").write_bytes(line_end.join(lines).encode("latin-1"))
    df = read_string_csv(spark, str(tmp_path / "people.csv"), ["name", "id"])
    assert collect_sorted_rows(df) == [
        ("", ""),
        ("NA", ""),
        ('Peña "la güera"\\,\nRuiz', "007"),
    ]


def test_preserves_multiline_cells_with_lf_and_crlf_line_endings(spark, tmp_path):
    for name, line_end in {"unix": "\n", "dos 100%": "\r\n"}.items():
        lines = ["note,id", '"x\r\ny",1', '"x\ny\rz",2', ""]
        (tmp_path / f"{name}.csv").write_bytes(line_end.join(lines).encode())
    df = read_string_csv(spark, str(tmp_path))
    assert (
        collect_sorted_rows(df, "id", "note")
        == [("1", "x\r\ny")] * 2 + [("2", "x\ny\rz")] * 2
    )


@pytest.mark.parametrize(("first", "appended"), [("\r\n", "\n"), ("\n", "\r\n")])
def test_reads_rows_appended_with_different_line_ending(
    spark, tmp_path, first, appended
):
    rows = [(f"{i:05}", "Peña") for i in range(10_050)]
    line_ends = [first] * 10_001 + [appended] * 50
    lines = (
        ",".join(row) + end
        for row, end in zip([("id", "name"), *rows], line_ends, strict=True)
    )
    (tmp_path / "people.csv").write_bytes("".join(lines).encode("latin-1"))
    assert (
        collect_sorted_rows(
            read_string_csv(spark, str(tmp_path / "people.csv"), ["id", "name"])
        )
        == rows
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(
            st.lists(
                st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=3).map("".join),
                max_size=3,
            ),
            st.sampled_from(["\n", "\r\n"]),
            st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ),
        min_size=150,
        max_size=200,
    )
)
def test_reads_worksheets_with_mixed_line_endings_and_short_rows(
    spark, tmp_path_factory, rows
):
    path = tmp_path_factory.mktemp("mixed") / "sheet.csv"
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        for cells, line_end, quoting in [("abc", *rows[0][1:]), *rows]:
            csv.writer(csv_file, lineterminator=line_end, quoting=quoting).writerow(
                cells
            )
    expected = [(*cells, "", "")[:3] for cells, *_ in rows if cells]
    actual = collect_sorted_rows(
        read_worksheets(spark, [str(path)]), "row_id", "a", "b", "c"
    )
    assert [row[1:] for row in actual] == expected


def test_reads_cr_and_crlf_files_together(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,name\r1,Ana\r2,"E\nva"\r')
    (tmp_path / "b.csv").write_bytes(b"id,name,\r\n3,NA,\r\n")
    df = read_string_csv(spark, str(tmp_path), ["id", "name"])
    assert collect_sorted_rows(df) == [("1", "Ana"), ("2", "E\nva"), ("3", "")]


def test_read_worksheets_ignores_empty_file_and_skips_initial_spaces(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"")
    (tmp_path / "b.csv").write_bytes(b'id, "name"\r\n1, "A\r\nna"\r\n2, \r\n3, Eva \n')
    paths = [str(tmp_path / name) for name in ("a.csv", "b.csv")]
    sheets_df = read_worksheets(spark, paths, skip_initial_space=True)
    assert collect_sorted_rows(sheets_df, "id", "name") == [
        ("1", "A\r\nna"),
        ("2", ""),
        ("3", "Eva "),
    ]


def test_rejects_csv_missing_required_column(spark, tmp_path):
    (tmp_path / "people.csv").write_text("id\n1\n")
    with pytest.raises(ValueError, match="phone"):
        read_string_csv(spark, str(tmp_path / "people.csv"), ["id", "phone"])


def test_clinic_header_is_case_insensitive(spark, tmp_path):
    (tmp_path / "clinics.csv").write_text("CLUES,cl_treatmentArm\n C1 ,2\n")
    assert collect_sorted_rows(
        read_clinics(spark, "unused", str(tmp_path / "clinics.csv"))
    ) == [("C1", "2")]


def test_unions_worksheets_by_name_in_input_order(spark, tmp_path):
    (tmp_path / "z.csv").write_text("No.,who\n02, Ana\n01,NA\n", encoding="utf-8-sig")
    (tmp_path / "a.csv").write_text("place,No.\nsur,03\n")
    sheets_df = read_worksheets(
        spark, [str(tmp_path / "z.csv"), str(tmp_path / "a.csv")]
    )

    assert sheets_df.columns == ["row_id", "No.", "who", "place"]
    assert collect_sorted_rows(sheets_df) == [
        (1, "02", " Ana", ""),
        (2, "01", "NA", ""),
        (3, "03", "", "sur"),
    ]


def test_read_table_supports_json_lines(spark, tmp_path):
    raw_message = {
        "id": 1,
        "contact": {"uuid": "ana"},
        "created_on": "2016-05-06T12:00:00.000000Z",
    }
    (tmp_path / "messages.json").write_text(json.dumps(raw_message))
    messages_df = read_table(spark, str(tmp_path), "messages")

    assert collect_sorted_rows(
        messages_df, "id", "contact.uuid", "created_on", "urn"
    ) == [(1, "ana", at(0), None)]
    with pytest.raises(FileNotFoundError, match="contacts"):
        read_table(spark, str(tmp_path), "contacts")


def test_uncommitted_batch_is_ignored_and_rewritten(spark, out):
    table = BatchTable(spark, str(out), PAIR_SCHEMA)
    table.write(spark.createDataFrame([("kept", 0)], PAIR_SCHEMA))
    table.write(spark.createDataFrame([("half written", 1)], PAIR_SCHEMA))
    (out / "batch=1" / "_SUCCESS").unlink()
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.newest())
        == [("kept", 0)]
    )

    assert table.write(spark.createDataFrame([("again", 1)], PAIR_SCHEMA)) == 1
    assert collect_sorted_rows(table.read()) == [("again", 1), ("kept", 0)]


def test_rejects_overwriting_earlier_batches_after_checkpoint_loss(spark, out):
    table = BatchTable(spark, str(out), PAIR_SCHEMA)
    df = spark.createDataFrame([("a", 0)], PAIR_SCHEMA)
    table.write(df, 0)
    table.write(df, 1)
    with pytest.raises(ValueError, match="lost its checkpoint"):
        table.write(df, 0)


def test_upserts_are_idempotent_and_compacted(spark, out):
    table = UpsertTable(spark, str(out), PAIR_SCHEMA, ["key"], fold_every=2)
    changes = [
        [("a", 0), ("a", 1), (None, 0), ("z", 0)],
        [("a", 1)],
        [(None, 2)],
        [],
        [("b", 4)],
    ]
    changes += [[("b", 5)], [("c", 6)]]
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        table.upsert(spark.createDataFrame(changes[batch_id], PAIR_SCHEMA), batch_id)

    assert collect_sorted_rows(table.current()) == [
        (None, 2),
        ("a", 1),
        ("b", 5),
        ("c", 6),
        ("z", 0),
    ]
    assert collect_sorted_rows(table.current(before=2)) == [
        (None, 0),
        ("a", 1),
        ("z", 0),
    ]
    partitions = {file.split("/")[-2] for file in table.current().inputFiles()}
    assert partitions == {"batch=3", "batch=5", "batch=6"}


def test_aggregates_count_each_batch_once_across_replays_and_compaction(spark, out):
    table = AggregateTable(
        spark,
        str(out),
        PAIR_SCHEMA,
        ["key"],
        fold_every=2,
        totals=[F.sum("n").alias("n")],
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.upsert(
            spark.createDataFrame([("a", 1), (None, batch_id)], PAIR_SCHEMA), batch_id
        )
    assert collect_sorted_rows(table.current()) == [(None, 10), ("a", 5)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///x/"}, sparkContext=spark_context
    )
    assert shared_folder(configured_spark) == "hdfs:///x"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_size_estimates_stay_bounded_over_many_checkpoints(spark):
    df = spark.range(3)
    for _ in range(9):
        df = materialize(df.join(df, "id"))
    assert estimated_bytes(df) < 1e100 and df.count() == 3


def test_scratch_table_is_deleted_on_context_exit(spark):
    with scratch_table(spark.range(3)) as scratch_df:
        scratch_dir = Path(scratch_df.inputFiles()[0].removeprefix("file:")).parent
        assert scratch_dir.exists() and scratch_df.count() == 3
    assert not scratch_dir.exists() and scratch_dir.parent.exists()
