"""Readers for manually edited CSV files and worksheets. Cells are strings to preserve ids and phones.

These files are often assembled from several systems, so one file may mix LF, CRLF and CR line
endings. Line breaks inside quoted cells are preserved.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.text import clean_cell, empty_if_null, quoted_column
from flowlytics.operators.ordering import number_rows
from flowlytics.sources.csv_blocks import read_cells
from flowlytics.sources.tables import read_table

LATIN_1 = "ISO-8859-1"

# The path to a worksheet saved as CSV, or a DataFrame with a ``row_id`` ordering column.
Worksheet = str | DataFrame


def clean_cells(
    df: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` (all by default) as trimmed strings, replacing missing values with ''.

    Columns in ``keep`` pass through unchanged. Raises ValueError if any of ``columns`` is missing.
    """
    columns = df.columns if columns is None else columns
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(f"The file lacks the columns {missing}; it has {df.columns}")
    cleaned_columns = (
        clean_cell(quoted_column(name).cast("string")).alias(name) for name in columns
    )
    return df.select(*keep, *cleaned_columns)


def read_string_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    encoding: str = LATIN_1,
) -> DataFrame:
    """Read ``columns`` from a statistics package's CSV export and apply ``clean_cells``."""
    return clean_cells(read_cells(spark, path, encoding).drop("_origin"), columns)


def read_clean_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str],
    file: str | None = None,
) -> DataFrame:
    """Read and clean ``columns`` from a Latin-1 CSV ``file``, defaulting to landed table ``name``."""
    if file:
        return read_string_csv(spark, file, columns)
    return clean_cells(read_table(spark, data_dir, name), columns)


def read_clinics(
    spark: SparkSession, data_dir: str, file: str | None = None
) -> DataFrame:
    """Read and clean the clinic codes and study arms. Column headers are case-insensitive."""
    clinics = (
        read_cells(spark, file, LATIN_1)
        if file
        else read_table(spark, data_dir, "clinics")
    )
    return clean_cells(
        clinics.toDF(*map(str.lower, clinics.columns)), ["clues", "cl_treatmentarm"]
    )


def read_worksheets(
    spark: SparkSession,
    paths: Sequence[str],
    encoding: str = "UTF-8",
    skip_initial_space: bool = False,
) -> DataFrame:
    """Read CSV worksheets and union them by column name, filling missing cells with ''.

    Cells are not trimmed. ``row_id`` numbers the rows across all sheets in the order of ``paths``.
    Set ``skip_initial_space`` for files that have a space after each comma.
    """
    sheets = (read_cells(spark, path, encoding, skip_initial_space) for path in paths)
    combined = _union_by_name(
        [sheet.withColumn("_sheet", F.lit(i)) for i, sheet in enumerate(sheets)]
    )
    data_columns = [
        name for name in combined.columns if name not in ("_sheet", "_origin", "row_id")
    ]
    return number_rows(combined, [], ["_sheet", "_origin"], "row_id").select(
        "row_id",
        *(empty_if_null(quoted_column(name)).alias(name) for name in data_columns),
    )


def read_roster(
    spark: SparkSession, data_dir: str, sheet: str, worksheet: Worksheet | None = None
) -> DataFrame:
    """Read ``worksheet`` if given, otherwise the landed roster rows for ``sheet``."""
    if isinstance(worksheet, DataFrame):
        return worksheet
    if worksheet:
        return read_worksheets(spark, [worksheet])
    return read_table(spark, data_dir, "roster_rows").where(F.col("sheet") == sheet)


def _union_by_name(sheets: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sheets)
