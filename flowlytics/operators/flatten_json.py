"""Flatten JSON records with an unknown schema into maps of column name to value.

This is done in Python because Spark's JSON functions rewrite numbers, reorder keys and can't
recurse. Pages are independent, so they stream through Arrow batches without a shuffle.
"""

import sys
from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from flowlytics.functions.json_texts import page_results

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_PER_BATCH = 50_000


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Return one ``(page_id, position, cells)`` row per record of each parseable page.

    ``cells`` is a map with keys built as in ``flatten``; duplicate keys keep the last value.
    Numbers and booleans keep their original text, and JSON null becomes a null value.
    """
    schema = "page_id long, position int, cells map<string, string>"
    return pages.select("page_id", "body").dropna().mapInArrow(_flatten_batches, schema)


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, cell_count = [], 0
    for batch in batches:
        for page_id, body in zip(
            batch["page_id"].to_pylist(), batch["body"], strict=True
        ):
            for position, record in enumerate(page_results(body.as_py()) or ()):
                if isinstance(record, tuple):
                    records.append(
                        (page_id, position, cells := _flatten_record(record))
                    )
                    cell_count += len(cells) + 1
            if cell_count >= _CELLS_PER_BATCH:
                yield _to_record_batch(records)
                records, cell_count = [], 0
    if records:
        yield _to_record_batch(records)


def _flatten_record(record: tuple) -> dict[str, str | None]:
    """Flatten a record in document order, using an explicit stack to support any nesting depth."""
    cells, prefix = {}, ""
    stack = [(0, iter(record), False)]
    while stack:
        prefix_length, entries, in_list = stack[-1]
        prefix = prefix[:prefix_length]
        for key, value in entries:
            if value is None or isinstance(value, str):
                cells[f"{prefix}{key}"] = value
            elif isinstance(value, bool):
                cells[f"{prefix}{key}"] = "true" if value else "false"
            elif (is_object := isinstance(value, tuple)) or not in_list:
                prefix = f"{prefix}{key}_"
                children = iter(value) if is_object else enumerate(value)
                stack.append((len(prefix), children, not is_object))
                break
        else:
            stack.pop()
    return cells


def _to_record_batch(records: list[tuple[int, int, dict]]) -> pa.RecordBatch:
    page_ids, positions, cells = zip(*records, strict=True)
    return pa.record_batch(
        {
            "page_id": pa.array(page_ids, pa.int64()),
            "position": pa.array(positions, pa.int32()),
            "cells": pa.MapArray.from_arrays(
                list(accumulate(map(len, cells), initial=0)),
                _to_string_array(list(chain.from_iterable(cells))),
                _to_string_array(list(chain.from_iterable(map(dict.values, cells)))),
            ),
        }
    )


def _to_string_array(values: list[str | None]) -> pa.Array:
    """Build an Arrow string array. Lone surrogates from truncated emoji become '?', as in Spark."""
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:
        return pa.array(
            [value and value.encode(errors="replace").decode() for value in values]
        )
