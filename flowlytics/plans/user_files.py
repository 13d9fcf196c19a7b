"""Ad hoc bulk updates from any list with a ``phone`` column of URNs.

``file`` is a CSV file or a saved worksheet, and defaults to the ingested ``ages`` sheet. Set
``skip_initial_space`` for files with a space after each comma. Each call adds one upload to the
outbox. Rerunning with the same rows and options adds nothing unless a new ``label`` is given.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.text import is_non_empty
from flowlytics.operators.lookups import find_flow_uuid, match_by_urn
from flowlytics.operators.patches import FieldColumns, field_keys, build_field_patches
from flowlytics.programme import AGE_FIELDS, ALL_PARTICIPANTS_GROUP
from flowlytics.session import run_concurrently
from flowlytics.sinks.outbox import Outbox
from flowlytics.sinks.uploads import UploadLog, publish_cohort
from flowlytics.sources.sheets import (
    LATIN_1,
    Worksheet,
    clean_cells,
    read_roster,
    read_worksheets,
)
from flowlytics.sources.tables import read_table
from flowlytics.storage import output_folder


def update_fields_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file: Worksheet | None = None,
    label: str | None = None,
    encoding: str = LATIN_1,
    skip_initial_space: bool = False,
    fields: FieldColumns = AGE_FIELDS,
    stamp: str | None = None,
) -> DataFrame:
    """Convert a list of URNs and values into contact field updates, one per row in row order.

    ``fields`` lists the columns to upload, or maps them to field keys. ``stamp`` is a date to
    record with every update.
    """
    field_mapping = field_keys(fields)
    urn_rows = _read_urn_list(
        spark, data_dir, file, encoding, skip_initial_space, field_mapping
    )
    patches = build_field_patches(
        urn_rows, field_mapping, F.lit(stamp) if stamp else None
    )

    def write_upload(outbox: Outbox) -> None:
        run_concurrently(
            spark,
            lambda: outbox.update_fields(
                patches.where(is_non_empty("urn")).orderBy("row_id")
            ),
            lambda: outbox.set_aside(patches, F.when(~is_non_empty("urn"), "no phone")),
        )

    upload_log = UploadLog(spark, output_folder(spark, out_dir))
    outbox = upload_log.submit(
        "update_fields_from_csv", patches, write_upload, label=label
    )
    schema = patches.withColumn("payload", F.lit("")).schema
    requests = spark.read.schema(schema).parquet(outbox.path("field_requests"))
    field_columns = (
        F.try_element_at("fields", F.lit(key)).alias(key)
        for key in field_mapping.values()
    )
    return requests.select("row_id", "urn", *field_columns, "payload")


def move_contacts_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file: Worksheet | None = None,
    label: str | None = None,
    encoding: str = LATIN_1,
    skip_initial_space: bool = False,
    add: Sequence[str] = (),
    remove: Sequence[str] = (),
    start: Sequence[str] = (),
) -> DataFrame:
    """Change group memberships or start flows for the contacts in a list of URNs.

    Rows are matched on each contact's first URN. Returns one row per contact and action.
    """
    if conflicting_groups := set(add) & set(remove):
        raise ValueError(
            f"Can't both add to and remove from {sorted(conflicting_groups)}"
        )
    if not (add or remove or start):
        raise ValueError("Name a group to add to or remove from, or a flow to start")
    urn_rows = _read_urn_list(spark, data_dir, file, encoding, skip_initial_space)
    return publish_cohort(
        match_by_urn(urn_rows, read_table(spark, data_dir, "contacts"), "row_id").drop(
            "urn"
        ),
        dict.fromkeys(add, "add") | dict.fromkeys(remove, "remove"),
        [find_flow_uuid(read_table(spark, data_dir, "flows"), name) for name in start],
        UploadLog(spark, output_folder(spark, out_dir)),
        "move_contacts_from_csv",
        label,
    )


def add_participants_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file: str | None = None,
) -> DataFrame:
    """Add the contacts in a list of URNs to the group of all participants."""
    return move_contacts_from_csv(
        spark, data_dir, out_dir, file=file, add=[ALL_PARTICIPANTS_GROUP]
    )


def _read_urn_list(
    spark: SparkSession,
    data_dir: str,
    file: Worksheet | None,
    encoding: str,
    skip_initial_space: bool,
    columns: Iterable[str] = (),
) -> DataFrame:
    if isinstance(file, str):
        sheet = read_worksheets(spark, [file], encoding, skip_initial_space)
    else:
        sheet = read_roster(spark, data_dir, "ages", file)
    cleaned_sheet = clean_cells(sheet, sorted({"phone", *columns}), keep=["row_id"])
    return cleaned_sheet.withColumn("urn", F.col("phone"))
