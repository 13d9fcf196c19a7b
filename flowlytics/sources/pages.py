"""Readers for landed API responses: JSON bodies of the form ``{"next": ..., "results": [...]}``.

Unpacking is lossless. Invalid entries keep their raw text and are tagged with a ``problem`` so that
jobs can quarantine them.

Spark parses each page once, directly into records, and a second time only if their raw text is
needed. Only bodies that Spark rejects fall back to Python. Most of those are malformed, but some
are just unusual or exceed the limits of Spark's parser, and their records are loaded normally.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from flowlytics.functions.json_texts import (
    line_record,
    page_results,
    parse_records_fallback,
)
from flowlytics.functions.json_values import (
    allow_duplicate_keys,
    parse_object,
    from_json_strict,
    cast_record,
    to_variant_schema,
)
from flowlytics.sources.schemas import STRING_ARRAY, record
from flowlytics.sources.tables import ensure_parallelism, read_table

UNREADABLE_PAGE = "unreadable page"
NOT_AN_OBJECT = "not a JSON object"


@dataclass(frozen=True)
class RecordDecoder:
    """Decoding rules for a JSON object: parse as ``shape``, convert with ``read``, then validate.

    ``problem_of`` returns null for a valid record, whose raw text is kept only with ``keeps_text``.
    """

    shape: StructType
    read: Callable[[Column], Column]
    problem_of: Callable[[Column], Column]
    keeps_text: bool = False


def typed_record_decoder(
    schema: StructType, required_fields: Sequence[str]
) -> RecordDecoder:
    """Build a decoder that casts records to ``schema`` and flags nulls in ``required_fields``."""

    def validate_record(typed_record: Column) -> Column:
        return F.coalesce(
            *(
                F.when(typed_record[name].isNull(), f"no usable {name}")
                for name in required_fields
            )
        )

    return RecordDecoder(
        to_variant_schema(schema),
        lambda parsed: cast_record(parsed, schema),
        validate_record,
    )


def read_pages(
    spark: SparkSession, data_dir: str, endpoint: str | None = None
) -> DataFrame:
    """Read the landed API pages, optionally filtered to one endpoint."""
    pages = read_table(spark, data_dir, "api_pages")
    return ensure_parallelism(
        pages if endpoint is None else pages.where(F.col("endpoint") == endpoint)
    )


def read_entries(
    spark: SparkSession,
    data_dir: str,
    endpoint: str,
    decoder: RecordDecoder,
    jsonl_path: str | None = None,
) -> DataFrame:
    """Read an endpoint's entries from its landed pages, or from JSON Lines files at ``jsonl_path``."""
    if not jsonl_path:
        return unpack_pages(read_pages(spark, data_dir, endpoint), decoder)
    lines_df = spark.read.text(jsonl_path).toDF("body").where(F.trim("body") != "")
    parsed = F.array_compact(F.array(parse_object(F.col("body"), decoder.shape)))
    page_cols = {
        "page_id": F.lit(None).cast("long"),
        "endpoint": F.lit(endpoint),
        "parsed": parsed,
    }
    parsed_or_null = F.when(F.size("parsed") > 0, F.col("parsed"))
    parsed_df = lines_df.withColumns(page_cols).withColumn("parsed", parsed_or_null)
    entries = _unpack_entries(
        parsed_df, F.array("body"), line_record, NOT_AN_OBJECT, decoder
    )
    return entries.withColumn("position", F.lit(None).cast("int"))


def unpack_pages(pages: DataFrame, decoder: RecordDecoder) -> DataFrame:
    """Explode each page's results into rows of ``position``, ``record``, ``problem``, ``content``.

    An unparseable page produces one row with a null position and the entire body as its content.
    """
    body = F.col("body")
    parsed = parse_object(body, record(results=ArrayType(decoder.shape)))["results"]
    raw_records = from_json_strict(body, record(results=STRING_ARRAY))["results"]
    parsed_df = pages.withColumn("parsed", parsed)
    return _unpack_entries(
        parsed_df, raw_records, page_results, UNREADABLE_PAGE, decoder
    )


def select_valid_records(entries: DataFrame) -> DataFrame:
    """Return the page ID, position and typed columns of the valid entries."""
    return entries.where(F.col("problem").isNull()).select(
        "page_id", "position", "record.*"
    )


def quarantined(entries: DataFrame) -> DataFrame:
    """Return the invalid entries with their raw text."""
    return entries.where(F.col("problem").isNotNull()).select(
        "page_id", "endpoint", "position", "problem", "content"
    )


def _unpack_entries(
    parsed_df: DataFrame,
    raw_records: Column,
    extract_records: Callable,
    parse_error: str,
    decoder: RecordDecoder,
) -> DataFrame:
    """Explode the objects ``parsed`` from each ``body``, falling back to Python if Spark failed."""
    allow_duplicate_keys(parsed_df.sparkSession)
    fallback_records = parse_records_fallback(
        F.when(F.isnull("parsed"), F.col("body")), extract_records
    )
    reparsed = F.transform(
        "rescued.plain", lambda text: from_json_strict(text, decoder.shape)
    )

    def decode_record(parsed: Column) -> Column:
        return F.when(parsed.isNotNull(), decoder.read(parsed))

    def validate_record(decoded: Column) -> Column:
        return F.when(decoded.isNull(), NOT_AN_OBJECT).otherwise(
            decoder.problem_of(decoded)
        )

    keep_raw_text = F.lit(decoder.keeps_text)
    is_readable = F.isnotnull("records")
    needs_raw_text = keep_raw_text | (F.size(F.array_compact("problems")) > 0)
    contents = F.coalesce(
        "rescued.content", F.when(needs_raw_text, raw_records), F.array()
    )
    array_cols = {
        "record": F.coalesce("records", F.array()),
        "problem": F.coalesce("problems", F.lit([parse_error])),
        "content": F.when(is_readable, contents).otherwise(F.array("body")),
    }
    zipped = F.arrays_zip(*(column.alias(name) for name, column in array_cols.items()))
    return (
        parsed_df.withColumn("rescued", fallback_records)
        .withColumn(
            "records", F.transform(F.coalesce("parsed", reparsed), decode_record)
        )
        .withColumn("problems", F.transform("records", validate_record))
        .select(
            "*",
            is_readable.alias("is_readable"),
            F.posexplode(zipped).alias("at", "entry"),
        )
        .select(
            "page_id",
            "endpoint",
            F.expr("if(is_readable, at, NULL) AS position"),
            "entry.*",
        )
        .withColumn(
            "content", F.when(keep_raw_text | F.isnotnull("problem"), F.col("content"))
        )
    )
