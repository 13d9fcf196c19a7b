"""Datasets stored as directories of CSV or Parquet files.

The ``replace_*`` writers return a lazy read of their output. New data is staged next to the dataset
and promoted only once complete, so a failed or interrupted job leaves the old dataset readable.
"""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from itertools import accumulate
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from flowlytics.functions.arrays import string_array
from flowlytics.session import temporary_settings
from flowlytics.storage import copy_folder, list_folder, staging_folder, promote_staged

# Without the second option, Spark's parser treats a NUL next to a quote as an escape and drops it.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Null is written as an empty field and '' as a quoted empty field.
_CSV_DIALECT = {
    **QUOTE_ESCAPE_OPTIONS,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# The reader also parses "" as null unless nullValue is overridden. U+FFFF is a noncharacter.
_NULL_SENTINEL = "\uffff null \uffff"


def write_csv(
    rows: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()
) -> None:
    """Write ``rows`` as CSV to a new directory, or to an existing one if ``mode`` is 'append'."""
    writer = rows.write.mode(mode).options(
        **_CSV_DIALECT, timestampFormat=_CSV_TIME_FORMAT
    )
    with temporary_settings(
        rows.sparkSession, _case_sensitivity_settings(rows.columns)
    ):
        writer.partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``write_csv`` output, preserving nulls, empty strings, whitespace and line breaks.

    Without a ``schema``, column names come from the header and all columns are strings.
    """
    reader = _csv_reader(spark)
    if schema is None:
        return reader.csv(
            path, maxColumns=_read_header_text(spark, path).count(",") + 2
        )
    names = schema.names
    if _case_sensitivity_settings(names):
        schema = StructType(
            [StructField(f"_{i}", f.dataType) for i, f in enumerate(schema)]
        )
    return reader.csv(path, schema, maxColumns=len(names) + 1).toDF(*names)


def read_csv_partitions(
    spark: SparkSession, path: str, schema: StructType, values: Iterable[str]
) -> DataFrame:
    """Read the partitions for the given ``values`` of the last column, without listing others."""
    partition_paths = [f"{path}/{schema.names[-1]}={value}" for value in values]
    return (
        _csv_reader(spark)
        .option("basePath", path)
        .csv(partition_paths, schema, maxColumns=len(schema))
    )


def replace_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV dataset at ``path``. The header is written even if there are no rows."""
    with staging_folder(rows.sparkSession, path) as staging_dir:
        write_csv(rows, staging_dir)
        promote_staged(rows.sparkSession, staging_dir, path)
    return read_csv(rows.sparkSession, path, rows.schema)


def overwrite_csv_partitions(
    rows: DataFrame,
    path: str,
    partition_col: str,
    values: Iterable[str],
    is_gathered: bool = False,
) -> None:
    """Overwrite the partitions present in ``rows``, leaving the others unchanged.

    Partitions listed in ``values`` that receive no rows are overwritten with a header-only file.
    Rows are rebalanced to avoid small files. Set ``is_gathered`` to skip that shuffle when they are
    already clustered by ``partition_col``.
    """
    spark = rows.sparkSession
    with staging_folder(spark, path) as staging_dir:
        clustered_df = rows if is_gathered else rows.hint("rebalance", partition_col)
        write_csv(clustered_df, staging_dir, partition_by=[partition_col])
        written_dirs = {
            name
            for name in list_folder(spark, staging_dir)
            if name.startswith(f"{partition_col}=")
        }
        if (
            empty_dirs := {f"{partition_col}={value}" for value in values}
            - written_dirs
        ):
            write_csv(rows.drop(partition_col).limit(0), f"{staging_dir}/header")
            copy_folder(
                spark,
                f"{staging_dir}/header",
                (f"{staging_dir}/{name}" for name in empty_dirs),
            )
        promote_staged(spark, staging_dir, path, sorted(written_dirs | empty_dirs))


def small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the input split size for partitioned writes fed directly by a scan.

    Each task sorts its rows by partition before writing, and small splits keep it from spilling.
    """
    return temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"})


def replace_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path``."""
    with staging_folder(rows.sparkSession, path) as staging_dir:
        rows.write.parquet(staging_dir)
        promote_staged(rows.sparkSession, staging_dir, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def safe_folder_name(name: str) -> str:
    """Percent-encode a directory name so it can't cause path traversal or be treated as hidden."""
    escaped = quote(name, safe="")
    if escaped.startswith((".", "_")):
        return f"%{ord(escaped[0]):02X}{escaped[1:]}"
    return escaped


def part_name(text: Column | str) -> Column:
    """Encode a string as a short ASCII partition value that needs no further escaping by Spark."""
    encoded = F.translate(
        F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")), "%", "~"
    )
    shortened = F.concat(F.left(encoded, F.lit(100)), F.lit("~~"), F.md5(encoded))
    return F.when(F.length(encoded).between(1, 150), encoded).otherwise(shortened)


def partition_names(spark: SparkSession, values: Iterable[str]) -> list[str]:
    """Return the ``part_name`` encoding of each value."""
    return (
        spark.range(1).select(F.transform(string_array(values), part_name)).first()[0]
    )


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_CSV_DIALECT, multiLine=True, nullValue=_NULL_SENTINEL)


def _read_header_text(spark: SparkSession, path: str) -> str:
    """Return an export's raw header: the text up to the first unquoted line feed."""
    lines_df, limit = spark.read.text(path, lineSep="\n"), 1
    while True:
        lines = [row["value"] for row in lines_df.take(limit)]
        quote_counts = accumulate(line.count('"') for line in lines)
        header_end = next(
            (i for i, count in enumerate(quote_counts) if count % 2 == 0), len(lines)
        )
        if header_end < limit:
            return "\n".join(lines[: header_end + 1])
        limit *= 8


def _case_sensitivity_settings(names: Sequence[str]) -> dict[str, str]:
    """Return settings that enable case sensitivity if column names collide when lowercased.

    Field keys and labels may differ only by case, which Spark otherwise treats as duplicate columns.
    """
    has_collision = len({name.lower() for name in names}) < len(names)
    return {"spark.sql.caseSensitive": "true"} if has_collision else {}
