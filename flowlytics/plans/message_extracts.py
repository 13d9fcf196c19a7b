"""Export multiple filtered message extracts in a single scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.arrays import true_condition_names, string_array
from flowlytics.functions.filters import Filter, build_filter_condition
from flowlytics.operators.flatten import flatten
from flowlytics.plans.entity_exports import scrubbed_once
from flowlytics.programme import PREDEFINED_EXTRACTS
from flowlytics.sinks.files import (
    partition_names,
    read_csv_partitions,
    overwrite_csv_partitions,
)
from flowlytics.sources.schemas import FLAT_MESSAGE_SCHEMA
from flowlytics.sources.tables import read_table
from flowlytics.storage import output_folder


def route_message_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    extracts: Mapping[str, Filter] = PREDEFINED_EXTRACTS,
) -> DataFrame:
    """Export any number of named message extracts, each to its own partition.

    ``extracts`` maps each name to a filter on the message export columns, such as
    ``{"status": ["failed", "errored"], "created_on": {"after": "2016-05-06"}}``. Filters are
    applied before the text is scrubbed, and an empty filter matches all messages. Messages are
    scanned once regardless of the number of extracts. Each extract overwrites only its own
    partition of the ``extracts`` folder, with a header-only file if nothing matches.

    Returns all extracts, read back from the output, with their ``extract_name``.
    """
    if not extracts:
        raise ValueError("Name at least one extract")
    partitions = partition_names(spark, extracts)
    conditions = [
        build_filter_condition(FLAT_MESSAGE_SCHEMA, spec) for spec in extracts.values()
    ]
    routed = (
        flatten(read_table(spark, data_dir, "messages"))
        .where(_any_of(conditions))
        .withColumn(
            "extract",
            true_condition_names(dict(zip(partitions, conditions, strict=True))),
        )
    )
    exploded = scrubbed_once(routed).withColumn("extract", F.explode("extract"))

    path = f"{output_folder(spark, out_dir)}/extracts"
    overwrite_csv_partitions(exploded, path, "extract", partitions)
    extract_name = F.map_from_arrays(string_array(partitions), string_array(extracts))[
        F.col("extract")
    ]
    written = read_csv_partitions(spark, path, exploded.schema, partitions)
    return written.select(
        extract_name.alias("extract_name"), *FLAT_MESSAGE_SCHEMA.names
    )


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR into a predicate that can be pushed down to the scan.

    The expression tree is balanced so that it stays shallow for any number of conditions.
    """
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )
