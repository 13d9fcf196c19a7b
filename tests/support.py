"""Helpers for building test tables and comparing results. All contact data is synthetic."""

import csv
import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from flowlytics.sinks.batch_tables import BatchTable
from flowlytics.sources.schemas import TABLE_SCHEMAS

START = datetime(2016, 5, 6, 12, tzinfo=UTC)


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START`` (noon UTC on the enrolment drive day)."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_run(
    id: int,
    path: str = "",
    answers: dict | None = None,
    flow: str = "known",
    **overrides,
):
    """Build a run that visits one node per character of ``path``, at seconds 1, 2, 3 and so on.

    ``answers`` maps each label to a (node, offset in seconds) pair.
    """
    return {
        "id": id,
        "flow": {"uuid": flow, "name": flow},
        "contact": {"uuid": "ana", "name": "Ana"},
        "responded": bool(answers),
        "created_on": at(0),
        "modified_on": at(60),
        "path": [
            {"node": node, "time": at(second)} for second, node in enumerate(path, 1)
        ],
        "values": {
            label: {"node": node, "time": at(second), "value": "si", "category": "Si"}
            for label, (node, second) in (answers or {}).items()
        },
        **overrides,
    }


def make_flow_definition(flow: str = "known", **prompts: str | None):
    """Build an API response that defines one flow, with a reply action at each named node."""
    action_sets = [
        {"uuid": node, "actions": [{"type": "reply", "msg": text}]}
        for node, text in prompts.items()
    ]
    flows = [{"metadata": {"uuid": flow}, "action_sets": action_sets}]
    return {"fetch_no": 1, "requested_uuid": flow, "flows": flows}


def message(
    id: int, seconds: float = 0, direction: str = "out", who: str = "ana", **overrides
):
    """Build a message record, by default delivered if outgoing and handled if incoming."""
    return {
        "id": id,
        "contact": {"uuid": who},
        "direction": direction,
        "status": "delivered" if direction == "out" else "handled",
        "created_on": at(seconds),
        **overrides,
    }


def contact(
    uuid: str, number: str | None = None, groups: Sequence[str] = (), **overrides
):
    """Build a contact record, with a phone number and matching URN if ``number`` is given."""
    return {
        "uuid": uuid,
        "phone": number and f"+52{number}",
        "urns": [f"tel:+52{number}"] if number else [],
        "groups": [{"uuid": f"group-{name}", "name": name} for name in groups],
        "blocked": False,
        "stopped": False,
        "created_on": at(0),
        "modified_on": at(0),
        **overrides,
    }


def make_page(page_id: int, endpoint: str, results: list | str | None):
    """Build an API page record from a list of results or a raw response body."""
    body = (
        json.dumps({"next": None, "results": results})
        if isinstance(results, list)
        else results
    )
    return {
        "page_id": page_id,
        "endpoint": endpoint,
        "fetched_at": at(page_id),
        "body": body,
    }


def make_arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of landing table ``name``; missing columns are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the schema of landing table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, records))


def write_landing_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all landing tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(
    result: DataFrame | pa.Table, *columns: Column | str
) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, sorted with nulls first."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in result.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows, ignoring float values because they may differ by rounding error."""

    def sort_key(row: tuple) -> list:
        values = (
            str(value) if isinstance(value, list | dict) else value for value in row
        )
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in values
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal and in the same order, within floating-point tolerance."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the landing tables."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def read_csv_records(folder: Path) -> list[dict]:
    """Read a CSV dataset without Spark, in filename order."""
    records = []
    for file in sorted(folder.glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as stream:
            records += csv.DictReader(stream)
    return records


def read_parquet_records(folder: Path) -> list[dict]:
    """Read a Parquet table without Spark."""
    return pq.read_table(folder).to_pylist()


def payloads(folder: Path) -> list[dict]:
    """Return the parsed JSON request payloads from an outbox table."""
    return [json.loads(request["payload"]) for request in read_parquet_records(folder)]


def list_paths(folder: Path) -> set[Path]:
    """List all paths under ``folder`` recursively, to check whether a job wrote anything."""
    return set(folder.rglob("*"))


def corrupt_files(*files: Path) -> None:
    """Zero out files while preserving size and timestamps, to verify that no job reads them."""
    for file in files:
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


@contextmanager
def stopping_before(table: str) -> Iterator[None]:
    """Simulate a job failure just before a write to the table whose path ends with ``table``."""
    original_write = BatchTable.write

    def write_or_raise(self, *args, **kwargs):
        if self.path.endswith(table):
            raise InterruptedError
        return original_write(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "write", write_or_raise)
        yield
