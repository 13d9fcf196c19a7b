"""Export contacts and their messages, partitioned by contact group."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.arrays import string_array
from flowlytics.functions.dates import in_time_range
from flowlytics.functions.filters import Filter, build_filter_condition
from flowlytics.operators.flatten import flat_columns, flatten, select_wide
from flowlytics.operators.membership import group_names
from flowlytics.operators.skew import join_salted
from flowlytics.plans.entity_exports import scrubbed_once
from flowlytics.programme import MAX_COLUMN_NAME_LENGTH
from flowlytics.sinks.files import (
    part_name,
    partition_names,
    overwrite_csv_partitions,
    small_input_splits,
)
from flowlytics.sources.schemas import FLAT_MESSAGE_SCHEMA
from flowlytics.sources.tables import read_table
from flowlytics.storage import list_folder, materialize, output_folder

# Together these select the messages sent since the start of the enrolment drive's year.
STUDY_YEAR_START = datetime(2016, 1, 1, tzinfo=UTC)
SENT_MESSAGE_FILTER = {"direction": ["out"], "status": ["sent", "delivered"]}

_PARTITION_COLUMN = "group"

# Groups with at least this share of memberships fill a file in every task, so skip rebalancing.
_LARGE_GROUP_FRACTION = 0.02


def export_by_group(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    groups: Sequence[str] = (),
    after: datetime | None = None,
    before: datetime | None = None,
    where: Filter | None = None,
) -> DataFrame:
    """Export each group's contacts and their messages, with optional message filters.

    ``where`` maps message export columns to a value or list of values to match exactly. It is
    combined with the bounds on ``created_on``; omitted filters have no effect. Overwrites the
    selected groups' partitions in ``group_contacts`` and ``group_messages``. Returns one row per
    member and message, or a single row for a member with no messages.
    """
    folder = output_folder(spark, out_dir)
    messages = flatten(read_table(spark, data_dir, "messages")).where(
        build_filter_condition(FLAT_MESSAGE_SCHEMA, where)
    )
    scrubbed = scrubbed_once(messages.where(in_time_range("created_on", after, before)))

    selected_groups = (
        F.array_intersect(group_names(), string_array(groups))
        if groups
        else group_names()
    )
    contacts = read_table(spark, data_dir, "contacts").where(
        F.size(selected_groups) > 0
    )
    members = contacts.withColumn("group_name", F.explode(selected_groups))
    phones = members.select("group_name", F.col("uuid").alias("contact_uuid"), "phone")
    joined = materialize(
        join_salted(phones, scrubbed, ["contact_uuid"], "left", split_right_by="id")
    )

    contact_columns = flat_columns(
        contacts, as_text=True, longest_name=MAX_COLUMN_NAME_LENGTH
    )
    partition_col = part_name("group_name").alias(_PARTITION_COLUMN)
    is_large = F.col("group_name").isin(_find_large_groups(members))

    def rebalance_small_groups(df: DataFrame) -> DataFrame:
        return df.where(is_large).union(
            df.where(~is_large).hint("rebalance", "group_name")
        )

    group_contacts = select_wide(
        rebalance_small_groups(members),
        contact_columns | {_PARTITION_COLUMN: partition_col},
    )
    group_messages = rebalance_small_groups(joined.dropna(subset="id")).select(
        *scrubbed.columns, partition_col
    )

    # A group with no remaining members or messages keeps a header-only partition.
    members_path = f"{folder}/group_contacts"
    selected_partitions = partition_names(spark, groups) if groups else None
    with small_input_splits(spark):
        for df, path in (
            (group_contacts, members_path),
            (group_messages, f"{folder}/group_messages"),
        ):
            partitions = selected_partitions or _list_partition_values(
                spark, members_path
            )
            overwrite_csv_partitions(
                df, path, _PARTITION_COLUMN, partitions, is_gathered=True
            )
    return joined.select(
        *phones.columns, *scrubbed.drop("contact_uuid", "contact_name").columns
    )


def export_sent_by_group(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every group's contacts and the messages sent to them since 2016."""
    return export_by_group(
        spark, data_dir, out_dir, after=STUDY_YEAR_START, where=SENT_MESSAGE_FILTER
    )


def _find_large_groups(members: DataFrame) -> list[str]:
    """Collect the names of the large groups to the driver. The threshold allows at most 50."""
    group_sizes = members.groupBy("group_name").count()
    large_groups = group_sizes.where(
        F.col("count") >= _LARGE_GROUP_FRACTION * members.count()
    )
    return [row["group_name"] for row in large_groups.collect()]


def _list_partition_values(spark: SparkSession, path: str) -> list[str]:
    names = list_folder(spark, path)
    return [
        name.removeprefix(f"{_PARTITION_COLUMN}=")
        for name in names
        if name.startswith(f"{_PARTITION_COLUMN}=")
    ]
