"""Utilities for durable shared storage, checkpointing and Hadoop file system access.

A dataset is replaced by staging the new version next to it and swapping the two with renames. The
old version is archived in ``_retired`` rather than deleted, so the swap can be rolled back.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from flowlytics.session import is_local, temporary_settings

ARCHIVE_FOLDER = "_retired"

_MAX_ESTIMATED_BYTES = 1e100
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can reach, from ``spark.checkpoint.dir``.

    Only a local session, which has a single machine, falls back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowlytics-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path on shared storage."""
    return out_dir or f"{shared_folder(spark)}/flowlytics-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, frees_shuffles: bool = False) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint, truncating the lineage.

    With ``frees_shuffles``, Spark deletes the upstream shuffle files immediately instead of waiting
    for garbage collection.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    if frees_shuffles:
        # A DataFrame captures this setting when it is created.
        with temporary_settings(rows.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
            rows = rows.select("*")
    checkpointed = rows.checkpoint()
    if estimated_bytes(checkpointed) < _MAX_ESTIMATED_BYTES:
        return checkpointed
    # A checkpoint keeps its plan's size estimate, and each join multiplies its inputs' estimates. In
    # a loop the numbers grow until planning takes longer than execution, so drop the statistics.
    return with_fixed_plan(checkpointed)


def with_fixed_plan(rows: DataFrame) -> DataFrame:
    """Pin the current plan of ``rows`` so later jobs get the same splits. Persists no data."""
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def estimated_bytes(rows: DataFrame) -> float:
    """Return Spark's size estimate for ``rows``, based on file sizes, without running a job."""
    return float(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary Parquet table on shared storage, deleting it on exit.

    Unlike a checkpoint, the table supports column pruning.
    """
    spark = rows.sparkSession
    scratch_dir = output_folder(spark, None)
    try:
        rows.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            scratch_dir, compression="zstd"
        )
        yield spark.read.schema(rows.schema).parquet(scratch_dir)
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def staging_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique hidden staging path next to ``path``, deleting anything left there on exit."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    staged = f"{file_system.makeQualified(hadoop_path).getParent()}/_staged-{uuid.uuid4().hex}"
    try:
        yield staged
    finally:
        file_system.delete(_resolve_hadoop_path(spark, staged)[1], True)


def promote_staged(
    spark: SparkSession, staged: str, path: str, parts: Iterable[str] = ("",)
) -> None:
    """Replace the dataset at ``path``, or only the given partitions, with the ``staged`` version.

    Each directory is never partially visible, but is briefly absent between two renames. If the
    second rename fails, the first is rolled back.
    """
    file_system, live_root = _resolve_hadoop_path(spark, path)
    staged_root = _resolve_hadoop_path(spark, staged)[1]
    archive_root = _new_archive_path(file_system, live_root)
    for part in parts:
        source, live, archive = (
            root.suffix(f"/{part}") for root in (staged_root, live_root, archive_root)
        )
        if live_existed := file_system.exists(live):
            _move(file_system, live, archive)
        try:
            _move(file_system, source, live)
        except BaseException:
            if live_existed:
                _move(file_system, archive, live)
            raise


def archive_partitions(spark: SparkSession, path: str, parts: Iterable[str]) -> None:
    """Move the given partitions of the dataset at ``path`` to ``_retired``."""
    file_system, live_root = _resolve_hadoop_path(spark, path)
    archive_root = _new_archive_path(file_system, live_root)
    for part in parts:
        _move(
            file_system, live_root.suffix(f"/{part}"), archive_root.suffix(f"/{part}")
        )


def copy_folder(spark: SparkSession, path: str, copies: Iterable[str]) -> None:
    """Copy a very small directory to each new path in ``copies`` without running a Spark job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    for target in copies:
        copy(
            file_system,
            hadoop_path,
            *_resolve_hadoop_path(spark, target),
            False,
            file_system.getConf(),
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_same_path(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    resolved = (_resolve_hadoop_path(spark, path) for path in (one, other))
    return (
        len(
            {
                str(file_system.makeQualified(hadoop_path))
                for file_system, hadoop_path in resolved
            }
        )
        == 1
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, which must exist, is a file rather than a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """List the names of a directory's direct children, or return [] if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _new_archive_path(file_system, dataset_path):
    """Return a unique archive path next to the dataset: ``_retired/<timestamp>-<id>/<name>``."""
    archive_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    return file_system.makeQualified(dataset_path).suffix(
        f"/../{ARCHIVE_FOLDER}/{archive_id}/{dataset_path.getName()}"
    )


def _move(file_system, source, target) -> None:
    file_system.mkdirs(target.getParent())
    if not file_system.rename(source, target):
        raise OSError(f"Could not move {source} to {target}")
