"""Streaming ingestion of landed API response pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.text import empty_if_null
from flowlytics.session import run_concurrently
from flowlytics.sinks.batch_tables import BatchTable
from flowlytics.sources.pages import (
    UNREADABLE_PAGE,
    RecordDecoder,
    quarantined,
    unpack_pages,
)
from flowlytics.sources.schemas import INT, LONG, STRING, record
from flowlytics.sources.tables import ensure_parallelism, stream_table
from flowlytics.storage import cached, output_folder
from flowlytics.streaming.runner import await_streams, start_stream

MISSING_KEY_REASON = "no id or uuid"

_RECORD_SCHEMA = record(
    page_id=LONG, position=INT, key=STRING, content=STRING, endpoint=STRING
)
_QUARANTINE_SCHEMA = record(
    page_id=LONG, endpoint=STRING, position=INT, problem=STRING, content=STRING
)


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Parse incoming pages into records partitioned by endpoint, quarantining invalid data.

    Records are stored as raw JSON keyed by id or uuid, so new fields and endpoints are preserved.
    Read them with ``read_endpoint_records``. Returns cumulative page and record counts per endpoint.
    """
    output_root = output_folder(spark, out_dir)
    records = _records_table(spark, output_root)
    quarantine = BatchTable(
        spark, f"{output_root}/quarantine/pages", _QUARANTINE_SCHEMA
    )
    page_counts = BatchTable(
        spark, f"{output_root}/page_receipts", record(endpoint=STRING, pages=LONG)
    )

    def write_batch(pages: DataFrame, batch_id: int) -> None:
        batch_counts = pages.groupBy("endpoint").agg(F.count("*").alias("pages"))
        with cached(_extract_keyed_records(ensure_parallelism(pages))) as entries:
            valid_records = entries.where(F.col("problem").isNull())
            run_concurrently(
                spark,
                partial(
                    records.write, valid_records, batch_id, partition_by=["endpoint"]
                ),
                partial(quarantine.write, quarantined(entries), batch_id),
                partial(page_counts.write, batch_counts, batch_id),
            )

    page_stream = stream_table(spark, data_dir, "api_pages")
    await_streams(
        start_stream(
            page_stream, write_batch, f"{output_root}/checkpoints/records", every
        )
    )
    return _summarize_ingest(page_counts.read(), records.read(), quarantine.read())


def read_endpoint_records(
    spark: SparkSession, out_dir: str, endpoint: str
) -> DataFrame:
    """Read the records for one endpoint. Partition pruning skips all other endpoints."""
    return _records_table(spark, out_dir).read().where(F.col("endpoint") == endpoint)


def _records_table(spark: SparkSession, output_root: str) -> BatchTable:
    return BatchTable(spark, f"{output_root}/records", _RECORD_SCHEMA)


def _extract_keyed_records(pages: DataFrame) -> DataFrame:
    key_decoder = RecordDecoder(
        record(id=STRING, uuid=STRING),
        lambda ids: F.struct(F.coalesce(ids["id"], ids["uuid"]).alias("key")),
        lambda decoded: F.when(decoded["key"].isNull(), MISSING_KEY_REASON),
        keeps_text=True,
    )
    return unpack_pages(pages, key_decoder).select("*", "record.key").drop("record")


def _summarize_ingest(
    page_counts: DataFrame, records: DataFrame, quarantine: DataFrame
) -> DataFrame:
    page_totals = page_counts.groupBy("endpoint").agg(F.sum("pages").alias("pages"))
    # An empty string can't be stored as a partition value, so that endpoint is read back as null.
    record_totals = records.groupBy(empty_if_null("endpoint").alias("endpoint")).agg(
        F.count("*").alias("records"), F.count_distinct("key").alias("distinct_keys")
    )
    quarantine_totals = quarantine.groupBy("endpoint").agg(
        F.count_if(F.col("problem") == UNREADABLE_PAGE).alias("bad_pages"),
        F.count_if(F.col("problem") == MISSING_KEY_REASON).alias("rejected"),
    )
    return (
        page_totals.join(record_totals, "endpoint", "left")
        .join(quarantine_totals, "endpoint", "left")
        .select(
            "endpoint", "pages", "bad_pages", "records", "rejected", "distinct_keys"
        )
        .fillna(0)
    )
