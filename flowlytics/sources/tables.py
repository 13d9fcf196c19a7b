"""Batch and streaming readers for the landed tables in a data directory."""

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlytics.sinks.batch_tables import BatchTable, empty_dataframe
from flowlytics.sources.schemas import CONTACT_SCHEMA, TABLE_SCHEMAS
from flowlytics.storage import exists, is_file

FORMATS = ("parquet", "json", "orc")

# Config key that limits the bytes per micro-batch when a stream processes a backlog.
BATCH_BYTES_SETTING = "spark.flowlytics.bytesPerBatch"
DEFAULT_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema.

    The source is the file or directory ``name.parquet``, ``name.json`` (JSON Lines) or ``name.orc``.
    For contacts, the result includes updates published to the same directory since the download
    and excludes contacts that have no uuid yet.
    """
    if name == "contacts":
        return ContactSnapshots(spark, data_dir).newest().where(F.isnotnull("uuid"))
    return _read_landed(spark, data_dir, name)


def table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the files and directories that ``read_table`` depends on."""
    landed_path = f"{data_dir}/{name}.{_detect_format(spark, data_dir, name)}"
    snapshots_path = f"{data_dir}/{name}.snapshots"
    return (
        [landed_path, snapshots_path]
        if exists(spark, snapshots_path)
        else [landed_path]
    )


def read_files(
    spark: SparkSession, data_dir: str, name: str, files: Sequence[str]
) -> DataFrame:
    """Read only the given files of table ``name``, escaping glob characters in their paths."""
    if not files:
        return empty_dataframe(spark, TABLE_SCHEMAS[name])
    escaped_paths = [re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", file) for file in files]
    return _read_landed(spark, data_dir, name, escaped_paths)


def read_download(spark: SparkSession, download_dir: str) -> DataFrame:
    """Read the raw contacts in ``download_dir``, ignoring any published snapshots."""
    return _read_landed(spark, download_dir, "contacts")


def read_later_contacts(
    spark: SparkSession, data_dir: str, download_dir: str | None
) -> DataFrame:
    """Read the contacts in ``download_dir`` if given, otherwise the ``contacts_later`` table."""
    if download_dir:
        return read_download(spark, download_dir)
    return _read_landed(spark, data_dir, "contacts_later")


class ContactSnapshots:
    """The contacts downloaded to ``data_dir`` and the snapshots that jobs publish to ``out_dir``.

    Each snapshot builds on the previous one. Snapshots are partitioned by a fingerprint of the
    downloaded files, so a new download supersedes them all while leaving them readable.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self._spark = spark
        self._data_dir = data_dir
        self._out_dir = out_dir or data_dir

    def newest(self) -> DataFrame:
        """Return the latest state of all contacts. Those created by a field update have no uuid yet."""
        for base_dir in dict.fromkeys([self._out_dir, self._data_dir]):
            if exists(self._spark, f"{base_dir}/contacts.snapshots"):
                snapshots = self._versions(base_dir, CONTACT_SCHEMA)
                if snapshots.batches():
                    return snapshots.newest()
        return self._downloaded.select(*CONTACT_SCHEMA.names)

    def publish(self, contacts: DataFrame) -> DataFrame:
        """Write the next snapshot atomically and read it back, including any extra columns."""
        snapshots = self._versions(self._out_dir, contacts.schema)
        return snapshots.read([snapshots.write(contacts)])

    def _versions(self, base_dir: str, schema: StructType) -> BatchTable:
        path = f"{base_dir}/contacts.snapshots/download={self._fingerprint}"
        return BatchTable(self._spark, path, schema)

    @cached_property
    def _downloaded(self) -> DataFrame:
        return read_download(self._spark, self._data_dir)

    @cached_property
    def _fingerprint(self) -> str:
        """Hash the metadata of the files actually read, in case a new download lands mid-job."""
        files = self._downloaded.select(
            "_metadata.file_name",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        ).distinct()
        return (
            files.agg(F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()[0]
            or "empty"
        )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` as a streaming file source."""
    file_format = _detect_format(spark, data_dir, name)
    path = f"{data_dir}/{name}.{file_format}"
    if is_file(spark, path):
        # The file source treats a plain path as a directory, so match a single file with a glob.
        path = f"{data_dir}/{name}.{{{file_format}}}"
    return (
        spark.readStream.format(file_format)
        .schema(TABLE_SCHEMAS[name])
        .option("mode", "FAILFAST")
        .option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
        )
        # By default, Spark skips files that are over a week older than the latest one.
        .option("maxFileAge", "36500d")
        .load(path)
        .select(*TABLE_SCHEMAS[name].names)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan of only a few files before expensive per-row processing.

    Such a scan may run as a single task because a Parquet row group can't be split. A table with at
    least one file per core is returned unchanged to avoid shuffling large inputs.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # A micro-batch doesn't expose its input files, so fall back to its partition count.
    num_splits = len(df.inputFiles()) or df.rdd.getNumPartitions()
    return df.repartition(num_cores) if num_splits < num_cores else df


def _read_landed(
    spark: SparkSession, data_dir: str, name: str, paths: list[str] | None = None
) -> DataFrame:
    file_format = _detect_format(spark, data_dir, name)
    reader = (
        spark.read.format(file_format)
        .schema(TABLE_SCHEMAS[name])
        .option("mode", "FAILFAST")
    )
    return reader.load(paths or f"{data_dir}/{name}.{file_format}").select(
        *TABLE_SCHEMAS[name].names
    )


def _detect_format(spark: SparkSession, data_dir: str, name: str) -> str:
    for file_format in FORMATS:
        if exists(spark, f"{data_dir}/{name}.{file_format}"):
            return file_format
    raise FileNotFoundError(f"{data_dir} has no table {name} as {', '.join(FORMATS)}")
