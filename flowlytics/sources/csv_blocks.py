"""Parallel reader for CSV files with multiline fields.

Spark reads a multiline CSV file in a single task and assumes one line separator throughout. This
module reads it as plain text instead, in *blocks* of the session's input split size. A task can't
know whether its block starts inside a quoted field, so a first pass computes each block's final
quote state for both cases, and these states are chained from the start of each file. A second pass
then parses all blocks in parallel. Only the fragments of rows that span a block boundary are
shuffled for reassembly.

Each row may end in LF, CRLF or a bare CR. Files are split only at line feeds, so a file without
any is still read by a single task, as are gzip-compressed and UTF-16 files.
"""

import csv
import io
import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowlytics.storage import with_fixed_plan

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# The file path and starting byte offset of an input split.
Block = tuple[str, int]

_BLOCK_SUMMARY_SCHEMA = "file string, start long, header array<string>, ends_inside array<boolean>, closes boolean"
_FRAGMENT_SCHEMA = "file string, owner long, start long, text string"
_ROW_SCHEMA = "file string, start long, piece long, row long, cells array<string>"

# Segment index of the row reassembled at the end of a block. Sorts after the block's other segments.
_LAST_PIECE = 2**62


@dataclass(frozen=True)
class _CsvDialect:
    """Comma-delimited fields. A quote opens a field only at its start and is escaped by doubling."""

    encoding: str
    skip_initial_space: bool

    def blocks(self, batches: Batches) -> Iterator[tuple[Block, Iterator[str]]]:
        """Yield each of a task's blocks with its decoded text, in newline-terminated chunks."""
        for block, group in groupby(_split_into_blocks(batches), itemgetter(0)):
            yield block, (
                chunk.decode(self.encoding, "replace") + "\n" for _, chunk in group
            )

    def end_of_rows(self, chunk: str, starts_in_quotes: bool) -> int:
        """Return the offset just past the chunk's last row terminator, or 0 if there is none."""
        field_pattern = (
            " *+" * self.skip_initial_space
            + r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,\r\n]*+'
        )
        rows_pattern = rf'(?:[^"]*[\r\n]|{field_pattern}(?:,{field_pattern})*+[\r\n])*+'
        return max(
            re.match(rows_pattern, '"' * starts_in_quotes + chunk).end()
            - starts_in_quotes,
            0,
        )

    def pieces(
        self, chunks: Iterable[str], in_quotes: bool
    ) -> Iterator[tuple[str, bool]]:
        """Split a block's text into segments at row boundaries. Only the last may be unterminated."""
        buffer = []
        for chunk in chunks:
            if end := self.end_of_rows(chunk, in_quotes):
                if (segment := "".join([*buffer, chunk[:end]])).strip("\r\n"):
                    yield segment, True
                buffer = []
            buffer.append(chunk[end:])
            in_quotes = end < len(chunk)
        if in_quotes:
            yield "".join(buffer), False

    def rows(self, segment: str) -> Iterator[list[str]]:
        """Parse a segment into rows of fields, skipping empty lines."""
        csv.field_size_limit(max(csv.field_size_limit(), len(segment)))
        lines = io.StringIO(segment, newline="")
        return filter(None, csv.reader(lines, skipinitialspace=self.skip_initial_space))

    def outlines(self, batches: Batches) -> Batches:
        """Summarize the quote state of each block (the first pass).

        ``ends_inside`` holds whether the block ends inside a quoted field when it starts outside
        one and inside one, respectively. ``closes`` is true if a row ends in the block in the
        latter case. Only a file's first block has a ``header``.
        """
        for (file, start), chunks in self.blocks(batches):
            header, quote_states, closes_row = [], [False, True], False
            if start == 0:
                for segment, is_terminated in self.pieces(chunks, False):
                    header = header or (
                        next(self.rows(segment)) if is_terminated else []
                    )
                    quote_states[0] = not is_terminated
            for chunk in chunks:
                end_offsets = {
                    state: self.end_of_rows(chunk, state) for state in set(quote_states)
                }
                closes_row = closes_row or end_offsets[quote_states[1]] > 0
                quote_states = [
                    end_offsets[state] < len(chunk) for state in quote_states
                ]
            yield pa.record_batch(
                {
                    "file": [file],
                    "start": [start],
                    "header": pa.array([header], pa.list_(pa.string())),
                    "ends_inside": [quote_states],
                    "closes": [closes_row],
                }
            )


@dataclass(frozen=True)
class _BlockReader:
    """The second-pass parser. Its mappings hold only special cases, at most one entry per block.

    ``owners`` maps a block that starts inside a quoted field to the offset of the block where that
    row began. ``places`` holds the column indices of files whose header differs from the merged one.
    """

    dialect: _CsvDialect
    owners: Mapping[Block, int]
    places: Mapping[str, Sequence[int]]

    def uncut_rows(self, batches: Batches) -> Batches:
        for block, chunks in self.dialect.blocks(batches):
            for segment_index, (text, owner) in enumerate(self._owned(block, chunks)):
                if owner is None:
                    yield self._parsed(*block, segment_index, text)

    def scraps(self, batches: Batches) -> Batches:
        for (file, start), chunks in self.dialect.blocks(batches):
            for text, owner in self._owned((file, start), chunks):
                if owner is not None:
                    fragment = {
                        "file": file,
                        "owner": owner,
                        "start": start,
                        "text": text,
                    }
                    yield pa.RecordBatch.from_pylist([fragment])

    def mended_rows(self, batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield self._parsed(row["file"], row["owner"], _LAST_PIECE, row["text"])

    def _owned(
        self, block: Block, chunks: Iterator[str]
    ) -> Iterator[tuple[str, int | None]]:
        """Yield each segment with its owner block's offset, or None if it needs no reassembly."""
        owner = self.owners.get(block)
        for text, is_terminated in self.dialect.pieces(chunks, owner is not None):
            yield text, block[1] if owner is None and not is_terminated else owner
            owner = None

    def _parsed(
        self, file: str, start: int, segment_index: int, text: str
    ) -> pa.RecordBatch:
        rows = self.dialect.rows(text)
        if start == segment_index == 0:
            next(rows)
        if column_indices := self.places.get(file):
            rows = (
                [row[i] if 0 <= i < len(row) else None for i in column_indices]
                for row in rows
            )
        cells = pa.array(rows, pa.list_(pa.string()))
        origin = {"file": file, "start": start, "piece": segment_index}
        origin_cols = {
            name: pa.repeat(value, len(cells)) for name, value in origin.items()
        }
        return pa.record_batch(
            origin_cols | {"row": np.arange(len(cells)), "cells": cells}
        )


def read_cells(
    spark: SparkSession, path: str, encoding: str, skip_initial_space: bool = False
) -> DataFrame:
    """Read a CSV file or directory as string columns, with an ``_origin`` sort key for row order.

    Each file has its own header, and columns are matched by name. Fields missing from a row or file
    are null, fields beyond the header are dropped, and empty files are skipped. An unclosed quote
    raises ValueError, since it would consume all subsequent rows.
    """
    is_wide_encoding = b"\n".decode(encoding, "ignore") != "\n"
    # Both passes must see the same blocks, even if the cluster scales up between them.
    lines_df = with_fixed_plan(
        spark.read.text(path, wholetext=is_wide_encoding, lineSep="\n").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS start",
            "binary(value)",
        )
    )
    dialect = _CsvDialect(encoding, skip_initial_space)
    summaries = sorted(
        lines_df.mapInArrow(dialect.outlines, _BLOCK_SUMMARY_SCHEMA).collect()
    )
    names, indices_by_file = _align_headers(
        {row.file: row.header for row in summaries if row.header}
    )
    reader = _BlockReader(dialect, _find_block_owners(summaries), indices_by_file)

    rows_df = lines_df.mapInArrow(reader.uncut_rows, _ROW_SCHEMA)
    if reader.owners:
        sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "text")))[
            "text"
        ]
        files, starts = map(set, zip(*reader.owners, strict=True))
        block_filter = F.col("file").isin(files) & F.col("start").isin(
            {*starts, *reader.owners.values()}
        )
        fragments = (
            lines_df.where(block_filter)
            .mapInArrow(reader.scraps, _FRAGMENT_SCHEMA)
            .groupBy("file", "owner")
        )
        reassembled_df = fragments.agg(F.array_join(sorted_fragments, "").alias("text"))
        rows_df = rows_df.union(
            reassembled_df.mapInArrow(reader.mended_rows, _ROW_SCHEMA)
        )
    columns = (F.get("cells", i).alias(name) for i, name in enumerate(names))
    return rows_df.select(
        *columns, F.struct("file", "start", "piece", "row").alias("_origin")
    )


def _split_into_blocks(batches: Batches) -> Iterator[tuple[Block, bytes]]:
    for files, starts, lines in (batch.columns for batch in batches if len(batch)):
        is_boundary = pc.or_(
            *(pc.not_equal(column[1:], column[:-1]) for column in (files, starts))
        )
        for first, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(lines)]):
            [chunk] = pc.binary_join(
                pa.ListArray.from_arrays([first, end], lines), b"\n"
            )
            yield (files[first].as_py(), starts[first].as_py()), chunk.as_py()


def _find_block_owners(summaries: Sequence[Row]) -> dict[Block, int]:
    """Map each block that starts inside a quoted field to the block offset where that row began."""
    owners = {}
    for file, (first, *rest) in groupby(summaries, itemgetter("file")):
        owner = first.start
        in_quotes = first.ends_inside[False]
        for block in rest:
            if in_quotes:
                owners[file, block.start] = owner
            if block.closes or not in_quotes:
                owner = block.start
            in_quotes = block.ends_inside[in_quotes]
        if in_quotes:
            raise ValueError(
                f"{file} has a quote after byte {owner} that is never closed."
            )
        if rest and not first.header:
            raise ValueError(
                f"{file} has no whole header in its first {rest[0].start} bytes."
            )
    return owners


def _align_headers(
    headers: Mapping[str, list[str]],
) -> tuple[list[str], dict[str, list[int]]]:
    """Return the merged column names and their indices (-1 if missing) in each file that differs."""
    names_by_header = {
        header: _column_names(header) for header in map(tuple, headers.values())
    }
    canonical_names = {}
    for name in (name for names in names_by_header.values() for name in names):
        canonical_names.setdefault(name.lower(), name)
    indices_by_header = {}
    for header, names in names_by_header.items():
        if list(
            index_by_name := {name.lower(): i for i, name in enumerate(names)}
        ) != list(canonical_names):
            indices_by_header[header] = [
                index_by_name.get(name, -1) for name in canonical_names
            ]
    indices_by_file = {
        file: indices_by_header.get(tuple(header)) for file, header in headers.items()
    }
    return list(canonical_names.values()), {
        file: indices for file, indices in indices_by_file.items() if indices
    }


def _column_names(header: Sequence[str]) -> list[str]:
    """Disambiguate empty or duplicate column names by position, as Spark's CSV reader does."""
    name_counts = Counter(name.lower() for name in header)
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(header)
    ]
