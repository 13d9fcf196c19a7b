"""Incrementally refresh all analyst datasets from the source tables or raw API pages.

Both refresh jobs track the files they have processed. They read only new run files, and rewrite
an export only if a source table has changed or the export was modified since the last refresh.
"""

from collections.abc import Iterable
from functools import partial, reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.operators.versions import deduplicate_versions
from flowlytics.plans import entity_exports
from flowlytics.plans.entity_exports import (
    failures_in_groups,
    flat_messages,
    write_contacts,
)
from flowlytics.plans.page_loads import deduplicate_by_arrival, upsert_contacts
from flowlytics.session import run_concurrently, shuffle_partitions
from flowlytics.sinks.batch_tables import BatchTable
from flowlytics.sinks.files import read_csv, replace_csv
from flowlytics.sinks.step_log import StepLog
from flowlytics.sources.arrivals import Arrivals
from flowlytics.sources.pages import (
    typed_record_decoder,
    quarantined,
    unpack_pages,
    select_valid_records,
)
from flowlytics.sources.schemas import (
    CONTACT_SCHEMA,
    FLAT_MESSAGE_SCHEMA,
    INT,
    LONG,
    MESSAGE_SCHEMA,
    RUN_SCHEMA,
    STRING,
    record,
)
from flowlytics.sources.tables import ensure_parallelism, read_table
from flowlytics.storage import list_folder, materialize, output_folder

# Datasets that are fully overwritten: name -> (export job, relative path, source tables).
_EXPORTS = {
    "flows": (entity_exports.export_flows, "flows.csv", {"flows"}),
    "inbox": (entity_exports.export_inbox, "folders/inbox.csv", {"messages"}),
    "messages": (entity_exports.export_messages, "messages.csv", {"messages"}),
    "failed_messages": (
        entity_exports.failed_messages,
        "failed_messages.csv",
        {"messages", "contacts"},
    ),
    "contacts": (entity_exports.export_contacts, "contacts.csv", {"contacts"}),
}
_TABLES = ("flow_runs", "flows", "messages", "contacts")

# Source API endpoints: name -> (record schema, required fields).
_ENDPOINTS = {
    "runs": (RUN_SCHEMA, ["id", "modified_on"]),
    "messages": (MESSAGE_SCHEMA, ["id", "created_on"]),
    "contacts": (CONTACT_SCHEMA, ["uuid", "modified_on"]),
}


def refresh_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    skip_refresh: bool = False,
) -> DataFrame:
    """Append to the step log and rebuild the flow, inbox, message, failure and contact exports.

    Every stage is idempotent, so an interrupted refresh can be rerun to completion. Returns the
    row count of each dataset. With ``skip_refresh``, only the counts are computed.
    """
    folder = output_folder(spark, out_dir)
    step_log = StepLog(spark, folder)
    if not skip_refresh:
        arrivals = Arrivals(spark, data_dir, _TABLES, f"{folder}/loaded/tables")
        stale_exports = _find_stale_exports(spark, folder, arrivals)
        actions = [
            partial(_EXPORTS[name][0], spark, data_dir, folder)
            for name in stale_exports
        ]
        if arrivals.have_changed("flow_runs"):
            runs = deduplicate_versions(arrivals.new_rows("flow_runs"))
            definitions = read_table(spark, data_dir, "flow_definitions")
            actions.insert(0, partial(step_log.extend, runs, definitions))
        if actions:
            run_concurrently(spark, *actions)
            arrivals.accept(exports=_export_fingerprints(spark, folder))

    exports = {
        name: _read_export(spark, _export_path(folder, name)) for name in _EXPORTS
    }
    return _union_by_name(
        df.select(F.lit(name).alias("dataset"), F.count("*").alias("row_count"))
        for name, df in {"runs": step_log.current(), **exports}.items()
    )


def refresh_from_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new API pages of runs, messages and contacts and refresh all datasets.

    Each page is parsed once, by the first call that finds it. An incoming record replaces the
    stored one unless the stored one was modified later, so duplicate and out-of-order pages are
    safe, and an interrupted refresh can be rerun to completion. Returns each dataset's records,
    read back from the output, with their source page IDs.
    """
    folder = output_folder(spark, out_dir)
    step_log = StepLog(spark, folder)
    arrivals = Arrivals(
        spark, data_dir, [*_TABLES, "api_pages"], f"{folder}/loaded/with_pages"
    )
    manifest = BatchTable(
        spark, f"{folder}/loaded/pages", record(page_id=LONG, endpoint=STRING)
    )
    if arrivals.have_changed("flow_runs", "api_pages"):
        _load_new_pages(
            arrivals.new_rows("flow_runs"), data_dir, folder, step_log, manifest
        )
    batch_ids = manifest.batches()
    unexported_pages = manifest.read(
        batch_ids[arrivals.notes.get("loads", 0) :]
    ).select("endpoint")
    changed_endpoints = [
        row["endpoint"] for row in unexported_pages.distinct().collect()
    ]
    stale_exports = _find_stale_exports(spark, folder, arrivals, changed_endpoints)

    def read_base_and_updates(name: str) -> list[DataFrame]:
        return [
            read_table(spark, data_dir, name),
            _loaded_table(spark, folder, name).read(batch_ids),
        ]

    messages = deduplicate_by_arrival(
        _union_by_name(read_base_and_updates("messages")), ["id"]
    )
    contacts = upsert_contacts(*read_base_and_updates("contacts"))
    if "messages" in stale_exports:
        messages = materialize(messages)
    if "contacts" in stale_exports:
        contacts = materialize(contacts)
    message_records = messages.select(*MESSAGE_SCHEMA.names)
    message_datasets = {
        "messages": message_records,
        "inbox": message_records.where(F.col("folder") == "inbox"),
        "failed_messages": failures_in_groups(message_records, contacts),
    }
    writers = {
        name: partial(replace_csv, flat_messages(df), _export_path(folder, name))
        for name, df in message_datasets.items()
    }
    writers["flows"] = partial(entity_exports.export_flows, spark, data_dir, folder)
    writers["contacts"] = partial(
        write_contacts, contacts.select(*CONTACT_SCHEMA.names), folder
    )
    if stale_exports or arrivals.have_changed():
        run_concurrently(spark, *(writers[name] for name in stale_exports))
        arrivals.accept(
            exports=_export_fingerprints(spark, folder), loads=len(batch_ids)
        )

    contacts_export = read_csv(spark, _export_path(folder, "contacts"))
    message_exports = (
        read_csv(spark, _export_path(folder, name), FLAT_MESSAGE_SCHEMA).withColumn(
            "dataset", F.lit(name)
        )
        for name in message_datasets
    )
    steps = step_log.current().withColumn("dataset", F.lit("runs"))
    contact_keys = contacts_export.selectExpr(
        "uuid", "uuid AS contact_uuid", "'contacts' AS dataset"
    )
    return _union_by_name(
        [
            _build_record_lineage(
                steps, "id", F.col("exit_type"), step_log.current_pages()
            ),
            _build_record_lineage(
                _union_by_name(message_exports), "id", F.col("status"), messages
            ),
            _build_record_lineage(contact_keys, "uuid", F.lit(None), contacts),
        ]
    )


def _find_stale_exports(
    spark: SparkSession,
    folder: str,
    arrivals: Arrivals,
    changed_endpoints: Iterable[str] = (),
) -> list[str]:
    changed_sources = {*filter(arrivals.have_changed, _TABLES), *changed_endpoints}
    saved_fingerprints = arrivals.notes.get("exports", {})
    current_fingerprints = _export_fingerprints(spark, folder)
    return [
        name
        for name, (_, _, tables) in _EXPORTS.items()
        if tables & changed_sources
        or saved_fingerprints.get(name) != current_fingerprints[name]
    ]


def _export_fingerprints(spark: SparkSession, folder: str) -> dict[str, str]:
    """Hash each export's file names. Spark generates new names on every write."""
    listings = {
        name: sorted(list_folder(spark, _export_path(folder, name)))
        for name in _EXPORTS
    }
    return {
        name: sha256(repr(files).encode()).hexdigest()
        for name, files in listings.items()
    }


def _export_path(folder: str, name: str) -> str:
    return f"{folder}/{_EXPORTS[name][1]}"


def _load_new_pages(
    runs: DataFrame, data_dir: str, folder: str, step_log: StepLog, manifest: BatchTable
) -> None:
    """Ingest pages not yet in the manifest, and append their runs and ``runs`` to the step log.

    The manifest is written last, so an interrupted load is retried with the same batch ID.
    """
    spark = runs.sparkSession
    batch_id = len(manifest.batches())
    pages = read_table(spark, data_dir, "api_pages").where(
        F.col("endpoint").isin(*_ENDPOINTS)
    )
    new_page_ids = materialize(
        pages.drop("body").join(manifest.read(), "page_id", "anti")
    )
    [min_page_id] = new_page_ids.agg(F.min("page_id")).first()
    definitions = read_table(spark, data_dir, "flow_definitions")
    if min_page_id is None:
        step_log.extend(deduplicate_versions(runs), definitions)
        return

    # The lower bound on page_id lets the scan skip the bodies of old pages.
    new_pages = pages.where(F.col("page_id") >= min_page_id).join(
        new_page_ids, "page_id", "semi"
    )
    decoded = {}
    for endpoint, (schema, required_fields) in _ENDPOINTS.items():
        endpoint_pages = ensure_parallelism(
            new_pages.where(F.col("endpoint") == endpoint)
        )
        decoded[endpoint] = materialize(
            unpack_pages(endpoint_pages, typed_record_decoder(schema, required_fields))
        )
    versions = deduplicate_by_arrival(
        _union_by_name([runs, select_valid_records(decoded["runs"])]),
        ["id", "modified_on"],
    )
    invalid_records = _union_by_name(map(quarantined, decoded.values()))
    quarantine = BatchTable(
        spark, f"{folder}/quarantine/loaded_pages", invalid_records.schema
    )
    run_concurrently(
        spark,
        partial(step_log.extend, versions, definitions),
        partial(quarantine.write, invalid_records, batch_id),
        *(
            partial(
                _loaded_table(spark, folder, name).write,
                select_valid_records(decoded[name]),
                batch_id,
            )
            for name in ("messages", "contacts")
        ),
    )
    manifest.write(new_page_ids, batch_id)


def _loaded_table(spark: SparkSession, folder: str, endpoint: str) -> BatchTable:
    fields = {field.name: field.dataType for field in _ENDPOINTS[endpoint][0]}
    schema = record(page_id=LONG, position=INT, **fields)
    return BatchTable(spark, f"{folder}/loaded/{endpoint}", schema)


def _build_record_lineage(
    output_df: DataFrame, key: str, state: Column, source_df: DataFrame
) -> DataFrame:
    """Count output rows per dataset and record, and join the page ID from ``source_df``."""
    records = output_df.select("dataset", key, "contact_uuid", state.alias("state"))
    # Repartition by key so the aggregation and join share one shuffle. Set the partition count
    # explicitly: these rows compress so well that AQE would coalesce them into too few tasks.
    partitioned = records.repartition(shuffle_partitions(output_df.sparkSession), key)
    row_counts = partitioned.groupBy(*records.columns).count()
    return row_counts.join(source_df.select(key, "page_id"), key, "left").select(
        "dataset",
        F.col(key).cast("string").alias("record_key"),
        "page_id",
        "contact_uuid",
        "state",
        F.col("count").alias("row_count"),
    )


def _read_export(spark: SparkSession, path: str) -> DataFrame:
    has_files = any(name.endswith(".csv") for name in list_folder(spark, path))
    return read_csv(spark, path) if has_files else spark.range(0)


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
