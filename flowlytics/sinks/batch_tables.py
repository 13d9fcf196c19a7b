"""Parquet tables written as one numbered directory per batch.

A ``batch=N`` directory is visible to readers only once its success marker exists, and rewriting a
batch replaces it. An interrupted job therefore leaves the table unchanged, and replaying a
micro-batch is idempotent. Earlier batches are immutable.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flowlytics.functions.dates import DAY, period_number
from flowlytics.operators.skew import join_null_safe
from flowlytics.storage import exists, list_folder, archive_partitions

_BATCH_PREFIX = "batch="

# Tables with this column are partitioned by it, so a batch reads only the partitions it touches.
PARTITION_COLUMN = "part"

_IDS_PER_PARTITION = 2**20
_NUM_ID_PARTITIONS = 1024


def week_partition(timestamp: Column | str) -> Column:
    """Return the weekly partition value for a timestamp."""
    return period_number(timestamp, 7 * DAY).alias(PARTITION_COLUMN)


def id_partition(id_col: str) -> Column:
    """Return the range partition for a sequential ID. Ranges wrap to cap the partition count."""
    return F.pmod(
        F.floor(F.col(id_col) / _IDS_PER_PARTITION), F.lit(_NUM_ID_PARTITIONS)
    ).alias(PARTITION_COLUMN)


def lookup_rows(table_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Semi-join ``table_df`` to ``lookup_df`` on all lookup columns, which must include ``part``.

    The distinct partition values are collected to the driver and used for partition pruning.
    """
    partitions = [
        row[PARTITION_COLUMN]
        for row in lookup_df.select(PARTITION_COLUMN).distinct().collect()
    ]
    keys = lookup_df.distinct()
    return join_null_safe(
        table_df.where(F.col(PARTITION_COLUMN).isin(partitions)),
        keys,
        keys.columns,
        "semi",
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).where(F.lit(False))


@dataclass(frozen=True)
class BatchTable:
    """A table whose batches are either incremental appends (``read``) or snapshots (``newest``)."""

    spark: SparkSession
    path: str
    schema: StructType

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = [
            name
            for name in list_folder(self.spark, self.path)
            if name.startswith(_BATCH_PREFIX)
        ]
        batch_ids = sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in names)
        # Batches are written sequentially, so only the last can be uncommitted.
        if batch_ids and not exists(
            self.spark, f"{self._folder(batch_ids[-1])}/_SUCCESS"
        ):
            batch_ids.pop()
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def write(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> int:
        """Write ``rows`` as the given batch (the next one by default) and return its ID."""
        latest_id = max(self.batches(), default=-1)
        if batch_id is None:
            batch_id = latest_id + 1
        elif batch_id < latest_id:
            raise ValueError(
                f"{self.path} already has batch {latest_id}, so a stream that is at batch {batch_id} has"
                " lost its checkpoint. Start it again with a new output folder."
            )
        if exists(self.spark, self._folder(batch_id)):
            archive_partitions(self.spark, self.path, [f"{_BATCH_PREFIX}{batch_id}"])
        (
            rows.select(*self.schema.names)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*partition_by)
            .parquet(self._folder(batch_id), compression=compression)
        )
        return batch_id

    def write_row(self, **values: object) -> int:
        """Write a single row, such as a commit record, as the next batch."""
        columns = (
            F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in self.schema
        )
        return self.write(self.spark.range(1, numPartitions=1).select(*columns))

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` ID column."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not batch_ids:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids)).select(*schema.names)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(
            self.batches() if batch_ids is None else batch_ids
        ).drop("batch")

    def newest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch."""
        return self.read(self.batches(before)[-1:])

    def retire_before(self, batch_id: int) -> None:
        """Archive earlier batches to ``_retired``. The given batch must supersede them all."""
        archive_partitions(
            self.spark,
            self.path,
            [f"{_BATCH_PREFIX}{old_id}" for old_id in self.batches(batch_id)],
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch_id}"


@dataclass(frozen=True)
class UpsertTable(BatchTable):
    """A merge-on-read table where a batch's rows replace all earlier rows with the same ``keys``.

    A batch writes only the keys that changed. Every 16th batch also compacts the previous 15, every
    256th the previous 255, and so on. Both the number of directories merged on read and the number
    of rewrites per row therefore grow logarithmically with the batch count.
    """

    keys: Sequence[str]
    fold_every: int = 16

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert the changes from a micro-batch. Batch IDs must be written in order, with no gaps."""
        ids_to_compact = [
            old_id
            for old_id in self._live(batch_id - 1)
            if old_id > batch_id - self._span(batch_id)
        ]
        if ids_to_compact:
            versioned_df = changes.withColumn("batch", F.lit(batch_id))
            changes = self._merge(
                self.read_numbered(ids_to_compact).unionByName(versioned_df)
            )
        if PARTITION_COLUMN in self.schema.names:
            self.write(
                changes.hint("rebalance", PARTITION_COLUMN),
                batch_id,
                partition_by=[PARTITION_COLUMN],
            )
        else:
            self.write(changes, batch_id)

    def current(
        self, before: int | None = None, about: DataFrame | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot ``before`` a given batch.

        ``about`` is an optional filter with ``part`` and a subset of the key columns. Only its
        partitions are read, and only matching rows are merged.
        """
        active_ids = self._live(max(self.batches(before), default=-1))
        df = self.read_numbered(active_ids)
        if active_ids and about is not None:
            df = lookup_rows(df, about)
        return (self._merge(df) if len(active_ids) > 1 else df).select(
            *self.schema.names
        )

    def _span(self, batch_id: int) -> int:
        """Return the number of batches compacted into this batch's directory, including itself."""
        span = 1
        while (batch_id + 1) % (span * self.fold_every) == 0:
            span *= self.fold_every
        return span

    def _live(self, latest_id: int) -> list[int]:
        """Return the batch IDs needed to reconstruct the table as of ``latest_id``."""
        return (
            []
            if latest_id < 0
            else [*self._live(latest_id - self._span(latest_id)), latest_id]
        )

    def _merge(self, versioned_df: DataFrame) -> DataFrame:
        recency_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        )
        return (
            versioned_df.withColumn("_age", recency_rank)
            .where(F.col("_age") == 1)
            .drop("_age", "batch")
        )


@dataclass(frozen=True)
class AggregateTable(UpsertTable):
    """A table of partial aggregates, merged per key using the ``totals`` expressions.

    Each batch writes only its own counts and reads no earlier data unless it triggers a compaction.
    """

    totals: Sequence[Column] = ()

    def _merge(self, versioned_df: DataFrame) -> DataFrame:
        return versioned_df.groupBy(*self.keys).agg(*self.totals)
