"""Data quality checks: completeness, validity, referential integrity and schema drift."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from flowlytics.functions.dates import parse_typed_date
from flowlytics.functions.json_texts import page_results, parse_records_fallback
from flowlytics.functions.json_values import (
    allow_duplicate_keys,
    json_type,
    members,
    parse_object,
)
from flowlytics.functions.text import empty_if_null, matches, null_if_empty
from flowlytics.operators.definitions import get_defined_flows
from flowlytics.operators.membership import explode_memberships
from flowlytics.operators.versions import distinct_messages, latest_runs
from flowlytics.sources.pages import read_pages
from flowlytics.sources.schemas import record
from flowlytics.sources.sheets import read_roster
from flowlytics.sources.tables import read_table


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per table, roster rows to update per day and contacts per group."""

    def count_by(df: DataFrame, measure: str, group_col: Column) -> DataFrame:
        counts = df.groupBy(group_col.alias("subject")).count()
        return counts.select(F.lit(measure), "subject", "count")

    dfs = [
        read_table(spark, data_dir, name).select(
            F.lit("records"), F.lit(name), F.count("*")
        )
        for name in ("flow_runs", "messages", "contacts")
    ]
    memberships = explode_memberships(read_table(spark, data_dir, "contacts"))
    dfs.append(
        count_by(
            read_roster(spark, data_dir, "enrol"), "to_update", empty_if_null("date")
        )
    )
    dfs.append(count_by(memberships, "group_members", F.col("group_name")))
    return reduce(lambda acc, df: acc.union(df), dfs).toDF("measure", "subject", "n")


def profile_fields(contacts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the fill rate and invalid count for each field key in use or in the catalogue.

    Each distinct value is validated once, regardless of how many contacts have it.
    """
    violations = {
        "numeric": ~matches("value", r"-?[0-9]+(\.[0-9]+)?"),
        "datetime": parse_typed_date("value").isNull(),
    }
    filled_count = F.when(F.col("value").isNotNull(), F.col("count"))
    field_stats = (
        contacts.select(F.explode("fields"))
        .groupBy("key", null_if_empty("value").alias("value"))
        .count()
        .groupBy("key")
        .agg(
            F.sum(filled_count).alias("filled"),
            F.count("value").alias("distinct_values"),
            *(
                F.sum(F.when(cond, filled_count)).alias(dtype)
                for dtype, cond in violations.items()
            ),
        )
    )
    invalid_counts = (
        F.when(F.col("value_type") == dtype, F.col(dtype)) for dtype in violations
    )
    profiles = field_stats.join(catalogue, "key", "full").fillna(0)
    return profiles.select(
        F.col("key").alias("field_key"),
        "value_type",
        "filled",
        "distinct_values",
        F.try_divide("filled", contacts.select(F.count("*")).scalar()).alias(
            "fill_rate"
        ),
        F.coalesce(*invalid_counts, F.lit(0)).alias("invalid"),
    )


def field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every contact field against its declared type in the catalogue."""
    catalogue = read_table(spark, data_dir, "contact_fields")
    return profile_fields(read_table(spark, data_dir, "contacts"), catalogue)


def find_dangling_references(
    run_versions: DataFrame,
    messages: DataFrame,
    contacts: DataFrame,
    flows: DataFrame,
    definitions: DataFrame,
) -> DataFrame:
    """Count the runs or messages with a dangling reference, per ``problem`` and ``uuid``.

    References and known uuids are unioned and compared in a single aggregation to avoid a join.
    """
    answered_nodes = F.array_distinct(F.map_values("values")["node"])
    off_path_nodes = F.coalesce(
        F.array_except(answered_nodes, "path.node"), answered_nodes
    )
    run_refs = _explode_uuids_by_problem(
        latest_runs(
            run_versions, "flow_uuid", "contact_uuid", off_path_nodes.alias("off_path")
        ),
        run_contact=F.array("contact_uuid"),
        unlisted_flow=F.array("flow_uuid"),
        undefined_flow=F.array("flow_uuid"),
        answer_off_path=F.col("off_path"),
    )
    message_refs = _explode_uuids_by_problem(
        distinct_messages(messages, "contact_uuid"),
        message_contact=F.array("contact_uuid"),
    )
    stored_flows = flows.where(F.col("listing") == "stored")
    known_uuids = (
        _explode_uuids_by_problem(
            contacts, run_contact=F.array("uuid"), message_contact=F.array("uuid")
        )
        .union(_explode_uuids_by_problem(stored_flows, unlisted_flow=F.array("uuid")))
        .union(
            _explode_uuids_by_problem(
                get_defined_flows(definitions), undefined_flow=F.array("flow_uuid")
            )
        )
    )
    references = run_refs.union(message_refs).withColumn("is_use", F.lit(True))
    return (
        references.union(known_uuids.withColumn("is_use", F.lit(False)))
        .dropna()
        .groupBy("problem", "uuid")
        .agg(F.count("*").alias("records"), F.bool_and("is_use").alias("is_unknown"))
        .where("is_unknown")
        .drop("is_unknown")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List references to unknown contacts and flows, and answers that the step log would omit."""
    table_names = ("flow_runs", "messages", "contacts", "flows", "flow_definitions")
    return find_dangling_references(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def profile_record_schemas(pages: DataFrame) -> DataFrame:
    """Return record counts and first/last seen times per endpoint, top-level key and JSON type."""
    allow_duplicate_keys(pages.sparkSession)
    group_cols = ["endpoint", "record_key", "json_type"]
    parsed = parse_object(F.col("body"), record(results=ArrayType(VariantType())))[
        "results"
    ]
    fallback = parse_records_fallback(
        F.when(F.isnull("parsed"), F.col("body")), page_results
    )
    field_types = F.transform(
        "parsed",
        lambda rec: F.transform_values(members(rec), lambda _, value: json_type(value)),
    )
    counts = (
        pages.withColumn("parsed", parsed)
        .withColumn("rescued", fallback)
        .withColumn("types", F.explode(F.coalesce(field_types, "rescued.types")))
        .where(F.isnotnull("types"))
        .select("*", F.posexplode_outer("types").alias("at", "record_key", "json_type"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("as_first_key"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    # Each record has exactly one first key (null if empty), so their sum is the total record count.
    share = F.col("records") / F.sum("as_first_key").over(
        Window.partitionBy("endpoint")
    )
    shares = counts.select(
        *group_cols, "records", share.alias("share"), "first_seen", "last_seen"
    )
    return shares.dropna(subset="record_key")


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in API records: which keys occur with which types, and since when."""
    return profile_record_schemas(read_pages(spark, data_dir))


def _explode_uuids_by_problem(df: DataFrame, **uuid_arrays: Column) -> DataFrame:
    """Explode each array into ``(problem, uuid)`` rows, using its keyword name as the problem."""
    uuid_map = F.map_from_arrays(
        F.lit(list(uuid_arrays)), F.array(*uuid_arrays.values())
    )
    uuids_by_problem = df.select(F.explode(uuid_map).alias("problem", "uuids"))
    return uuids_by_problem.select("problem", F.explode("uuids").alias("uuid"))
