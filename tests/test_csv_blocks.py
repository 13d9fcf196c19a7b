"""Tests that block-based CSV reads match a sequential parse. All data is synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from flowlytics.sources.csv_blocks import read_cells

SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
CSV_FRAGMENTS = ["ñ", "a", " ", ",", ',"', '"', "\n", "\r\n", "\r"]


@pytest.fixture
def splitting(spark):
    """Return a session with 300-byte file splits and three records per Arrow batch."""
    session = spark.newSession()
    session.conf.set(SPLIT_SIZE_SETTING, "300")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    return session


def collect_in_file_order(df) -> list[tuple]:
    return [row[:-1] for row in sorted(df.collect(), key=lambda row: row["_origin"])]


def read(session, folder, text: str, encoding: str = "UTF-8", **options):
    (folder / "sheet.csv").write_bytes(text.encode(encoding))
    return read_cells(session, str(folder / "sheet.csv"), encoding, **options)


@pytest.mark.parametrize("skips", [False, True])
@pytest.mark.parametrize("seed", range(2))
def test_random_quotes_and_line_endings_match_sequential_parse(
    splitting, tmp_path, seed, skips
):
    fragments = random.Random(seed).choices(CSV_FRAGMENTS, k=4000)
    text = "\r\n\na,b,c\r" + "".join(fragments) + 'x"x'
    rows = filter(
        None, csv.reader(io.StringIO(text, newline=""), skipinitialspace=skips)
    )
    expected = [(*row, None, None)[:3] for row in rows][1:]

    df = read(splitting, tmp_path, text, skip_initial_space=skips)
    assert len(expected) > 300 and collect_in_file_order(df) == expected


def test_quoted_field_with_embedded_rows_can_span_blocks(splitting, tmp_path):
    note = "1,2\r\n\n" * 300
    df = read(
        splitting, tmp_path, f'id,note\n1,"{note}"\r2,"{note}\r"\r\n3,5" tall\n4,"\r"'
    )
    assert collect_in_file_order(df) == [
        ("1", note),
        ("2", f"{note}\r"),
        ("3", '5" tall'),
        ("4", "\r"),
    ]


def test_reads_single_file_in_parallel_without_shuffle(splitting, tmp_path):
    df = read(splitting, tmp_path, "id\n" + "".join(f'"{i:04}"\n' for i in range(400)))
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    assert df.select(F.spark_partition_id()).distinct().count() >= 9
    assert collect_in_file_order(df) == [(f"{i:04}",) for i in range(400)]


def test_block_boundaries_are_stable_when_split_size_changes(splitting, tmp_path):
    df = read(splitting, tmp_path, "note\n" + '"a\nb\nc\nd"\n' * 100)
    splitting.conf.set(SPLIT_SIZE_SETTING, "173")
    assert collect_in_file_order(df) == [("a\nb\nc\nd",)] * 100


def test_unions_files_in_directory_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"id,name\n1,Ana,beyond the header\n")
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"NAME,age,id\r\nEva,30,2\r\nZoe\r\n")
    )
    (tmp_path / "c.csv").write_bytes(b"\r\n")
    (tmp_path / "d.csv").write_bytes(b"id")
    df = read_cells(spark, str(tmp_path), "UTF-8")

    assert df.columns == ["id", "name", "age", "_origin"]
    assert collect_in_file_order(df) == [
        ("1", "Ana", None),
        ("2", "Eva", "30"),
        (None, "Zoe", None),
    ]


@pytest.mark.parametrize("encoding", ["UTF-16", "windows-1252"])
def test_handles_irregular_headers_large_fields_and_non_utf8_encodings(
    spark, tmp_path, encoding
):
    df = read(spark, tmp_path, f'a,,A\r\n"€\n",{"x" * 200_000},\n', encoding)
    assert df.columns == ["a0", "_c1", "A2", "_origin"]
    assert collect_in_file_order(df) == [("€\n", "x" * 200_000, "")]


@pytest.mark.parametrize("rows", [1, 200])
def test_rejects_unterminated_quote(splitting, tmp_path, rows):
    with pytest.raises(ValueError, match="never closed"):
        read(splitting, tmp_path, 'id,name\n1,"Ana\n' + "2,Eva\n" * rows)
