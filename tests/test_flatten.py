"""Tests for flattening nested tables and JSON records. The malformed pages are synthetic."""

import json

import pytest
from flowlytics.plain_sql import plain_sql
from flowlytics.plans.page_loads import export_page_records, flatten_nested
from tests.support import (
    read_csv_records,
    sort_rows,
    write_landing_tables,
    make_page,
    collect_sorted_rows,
    run_sql,
)

RECORDS = {
    '{"a": 1, "c": [3, 2, [1, 2, 3]]}': {"a": "1", "c_0": "3", "c_1": "2"},
    '{"p": {"q": {"r": 7}}, "c": [3, {"k": [8]}]}': {
        "p_q_r": "7",
        "c_0": "3",
        "c_1_k_0": "8",
    },
    '{"c": [[1], 5]}': {"c_1": "5"},
    '{"a": {}, "b": [], "c": null}': {"c": None},
    '{"a": {"b": 1}, "a_b": 2}': {"a_b": "2"},
    '{"a": {"b": 1}, "a_b": 2, "a": {"b": 3}}': {"a_b": "3"},
    '{"a_b": 2, "a": {"b": null}}': {"a_b": None},
    '{"x": 1.50, "y": -1E3, "z": true}': {"x": "1.50", "y": "-1E3", "z": "true"},
    '{"A.\\u00f1": "{\\"a\\": 1}", "cut": "\\ud83d"}': {"A.ñ": '{"a": 1}', "cut": "?"},
    '{"k": ' * 400 + "0" + "}" * 400: {"_".join("k" * 400): "0"},
    '{"a": NaN}': {},
    '[{"a": 1}]': {},
}


def flatten_recursively(value, path=()):
    """Yield flattened (column name, value) pairs, as a recursive reference implementation."""
    if isinstance(value, dict):
        for key, child in value.items():
            yield from flatten_recursively(child, (*path, key))
    elif isinstance(value, list):
        for index, child in enumerate(value):
            if not isinstance(child, list):
                yield from flatten_recursively(child, (*path, str(index)))
    else:
        yield "_".join(path), (
            json.dumps(value) if isinstance(value, int | float) else value
        )


def filled(cells) -> dict:
    return {name: value for name, value in cells if value}


def test_flattens_arbitrary_records_to_key_value_pairs(spark, tmp_path):
    pages = [
        make_page(n, "runs", f'{{"results": [0, {record}]}}')
        for n, record in enumerate(RECORDS)
    ]
    expected = [
        (n, 1, *cell)
        for n, cells in enumerate(RECORDS.values())
        for cell in cells.items()
    ]
    assert collect_sorted_rows(
        flatten_nested(spark, write_landing_tables(tmp_path, api_pages=pages))
    ) == sort_rows(expected)


@pytest.mark.parametrize("endpoint", ["contacts", "messages"])
def test_wide_export_contains_all_endpoint_fields(spark, awkward_dir, out, endpoint):
    export_page_records(spark, awkward_dir, str(out), endpoint=endpoint)
    exported_records = {
        (int(row.pop("landed_page_id")), int(row.pop("landed_position"))): filled(
            row.items()
        )
        for row in read_csv_records(out / "endpoints" / f"{endpoint}.csv")
    }
    assert exported_records == {
        (row["page_id"], row["position"]): filled(
            flatten_recursively(json.loads(row["record"]))
        )
        for row in run_sql(awkward_dir, plain_sql("page_records")).to_pylist()
        if row["endpoint"] == endpoint
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_flatten_nested_matches_recursive_reference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (row["page_id"], row["position"], *cell)
        for row in run_sql(data_dir, plain_sql("page_records")).to_pylist()
        for cell in dict(flatten_recursively(json.loads(row["record"]))).items()
    ]
    assert collect_sorted_rows(flatten_nested(spark, data_dir)) == sort_rows(expected)
