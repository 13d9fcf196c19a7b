"""Helpers for running checkpointed streaming queries that can be stopped and resumed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowlytics.session import is_local, temporary_settings

# State is never evicted, so use RocksDB to keep it off the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's new or updated rows and id.

    On restart, Spark replays an unfinished batch with the same id, so ``write_batch`` must be
    idempotent. The query stops after processing all available data unless ``every`` sets a trigger
    interval. State is stored in RocksDB unless the session configures its own state store.
    """
    spark = df.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.foreachBatch(write_batch).outputMode("update").trigger(**trigger)
    )
    with temporary_settings(spark, _get_state_store_defaults(spark)):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate, stopping them all if one fails or the wait is interrupted."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default state store settings, overridden by any values set on the session."""
    defaults = dict(_ROCKSDB_STATE_CONFIG)
    if is_local(spark):
        # Each shuffle partition opens its own state store, and 200 is excessive on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {name: spark.conf.get(name, value) for name, value in defaults.items()}
