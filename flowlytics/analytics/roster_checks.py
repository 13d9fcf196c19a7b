"""Data quality checks for manually entered rosters, before and after upload."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.arrays import true_condition_names
from flowlytics.functions.dates import day_start, parse_typed_date
from flowlytics.functions.phones import strip_prefix, normalize_phone, typed_number
from flowlytics.functions.text import is_non_empty, matches
from flowlytics.operators.rosters import clear_date_remarks
from flowlytics.operators.skew import join_lookup, join_salted
from flowlytics.operators.versions import first_per_key, latest_runs
from flowlytics.programme import (
    COUNTRY_PREFIX,
    DATE_FIELDS,
    ENROLMENT_FIELDS,
    FLAG_FIELDS,
)
from flowlytics.session import run_concurrently
from flowlytics.sinks.files import replace_parquet
from flowlytics.sources.sheets import read_clinics, read_roster
from flowlytics.sources.tables import read_table
from flowlytics.storage import materialize, output_folder

# Sheets whose phone numbers are entered as ten digits, without a country code.
NATIONAL_SHEETS = ("enrol", "arms", "recover")


def validate_roster(
    roster: DataFrame, contacts: DataFrame, clinics: DataFrame
) -> DataFrame:
    """Add a ``problems`` array of failed checks to each roster row, empty for valid rows."""
    digits = typed_number("phone")
    is_well_formed = matches(digits, "[0-9]{10}")
    rows = roster.withColumn("number", F.when(is_well_formed, normalize_phone("phone")))
    contact_counts = contacts.groupBy(F.col("phone").alias("number")).agg(
        F.count("*").alias("holders")
    )
    phone_stats = (
        rows.dropna(subset="number")
        .groupBy("number", "sheet")
        .agg(F.min("row_id").alias("first_row"))
        .join(contact_counts, "number", "left")
    )
    clinic_lookup = clinics.select(
        F.col("clues").alias("ext_clues"), F.lit(True).alias("is_listed")
    )
    enriched = join_salted(
        rows, phone_stats, ["number", "sheet"], "left", split_left_by="row_id"
    )
    error_conditions = {
        "no_phone": digits.isNull(),
        "bad_phone": ~is_well_formed,
        "unknown_contact": is_well_formed & F.col("holders").isNull(),
        "shared_phone": F.col("holders") > 1,
        "repeated_phone": F.col("first_row") < F.col("row_id"),
        "unknown_clinic": is_non_empty("ext_clues") & F.col("is_listed").isNull(),
        "bad_flag": F.exists(
            F.array(*FLAG_FIELDS), lambda flag: ~flag.isin("", "0", "1")
        ),
    }
    return join_lookup(enriched, clinic_lookup.distinct(), ["ext_clues"]).select(
        *roster.columns, true_condition_names(error_conditions).alias("problems")
    )


def roster_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the rosters before upload and return one row per validation error.

    Overwrites ``sound_rows.parquet`` and ``faulty_rows.parquet``.
    """
    folder = output_folder(spark, out_dir)
    contacts = read_table(spark, data_dir, "contacts")
    roster = _read_national_roster(spark, data_dir)
    validated = materialize(
        validate_roster(roster, contacts, read_clinics(spark, data_dir))
    )
    is_valid = F.size("problems") == 0
    valid_rows = validated.where(is_valid).drop("problems")
    _, invalid_rows = run_concurrently(
        spark,
        partial(replace_parquet, valid_rows, f"{folder}/sound_rows.parquet"),
        partial(
            replace_parquet, validated.where(~is_valid), f"{folder}/faulty_rows.parquet"
        ),
    )
    return invalid_rows.select(
        "row_id", F.explode("problems").alias("problem"), "sheet"
    )


def find_field_mismatches(roster: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return contact fields whose stored value differs from the latest enrolment roster value."""
    roster_fields = [name for name in ENROLMENT_FIELDS if name != "ext_cl_treatmentarm"]
    roster_values = (
        clear_date_remarks(roster)
        .withColumn("phone", normalize_phone("phone"))
        .unpivot(["phone", "row_id"], roster_fields, "field_key", "roster_value")
        .where(is_non_empty("phone") & is_non_empty("roster_value"))
    )
    latest_values = first_per_key(
        roster_values, ["phone", "field_key"], F.desc("row_id")
    )
    contact_fields = contacts.select(
        F.col("uuid").alias("contact_uuid"), "phone", "fields"
    )
    return (
        join_salted(
            contact_fields, latest_values, ["phone"], split_left_by="contact_uuid"
        )
        .withColumn("stored_value", F.try_element_at("fields", "field_key"))
        .where(~F.col("roster_value").eqNullSafe(F.col("stored_value")))
        .select("contact_uuid", "field_key", "row_id", "roster_value", "stored_value")
    )


def roster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List enrolment roster values that were never synced to contacts or have since changed."""
    contacts = read_table(spark, data_dir, "contacts")
    return find_field_mismatches(read_roster(spark, data_dir, "enrol"), contacts)


def fuzzy_match_phones(roster: DataFrame, contacts: DataFrame) -> DataFrame:
    """Match roster rows with an unknown phone number to contacts at edit distance 1.

    Distinct numbers are joined on blocking keys built from single-character deletions. Every joined
    pair is a true match, so no pairwise comparison or candidate filtering is needed.
    """
    rows = roster.select("row_id", typed_number("phone").alias("typed_number"))
    rows = rows.where(matches("typed_number", "[0-9]{9,11}"))
    contact_phones = contacts.select(
        F.col("uuid").alias("contact_uuid"),
        strip_prefix(F.col("phone"), COUNTRY_PREFIX).alias("contact_number"),
    ).where(F.length("contact_number").between(8, 12))

    input_col = F.col("typed_number")
    known_col = F.col("contact_number")
    known_numbers = contact_phones.select(known_col).distinct()
    unmatched_numbers = (
        rows.select(input_col)
        .distinct()
        .join(known_numbers, input_col == known_col, "anti")
    )
    known_keys = F.array_append(
        _map_positions(
            known_col, lambda pos: _blocking_key(pos, _delete_char_at(known_col, pos))
        ),
        _blocking_key(F.lit(0), known_col),
    )
    substitution_keys = _map_positions(
        input_col, lambda pos: _blocking_key(pos, _delete_char_at(input_col, pos))
    )
    insertion_keys = _map_positions(
        input_col, lambda pos: _blocking_key(F.lit(0), _delete_char_at(input_col, pos))
    )
    deletion_keys = _map_positions(
        input_col, lambda pos: _blocking_key(pos, input_col), beyond_end=1
    )
    # Force a sort-merge join: the planner doesn't know that each number explodes into dozens of
    # keys, and might broadcast them.
    pairs = (
        unmatched_numbers.select(
            input_col,
            F.inline(F.concat(substitution_keys, insertion_keys, deletion_keys)),
        )
        .join(
            known_numbers.select(known_col, F.inline(known_keys)).hint("merge"),
            ["gap", "rest"],
        )
        .select(input_col, known_col)
        .distinct()
    )
    suggestions = join_salted(
        contact_phones, pairs, ["contact_number"], split_left_by="contact_uuid"
    )
    return rows.join(suggestions, "typed_number").select(
        "row_id", "contact_uuid", input_col, known_col
    )


def near_phone_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest contacts for roster rows whose phone number is one edit from a known number."""
    contacts = read_table(spark, data_dir, "contacts")
    return fuzzy_match_phones(_read_national_roster(spark, data_dir), contacts)


def enrolment_progress_by_day(
    roster: DataFrame, contacts: DataFrame, run_versions: DataFrame
) -> DataFrame:
    """Count phone numbers at each funnel stage, grouped by first entry date.

    The stages are: entered, matched to a contact, started a run and responded. Both sides are
    aggregated to one row per phone number before the join. Numbers with no valid entry date are
    grouped under a null date.
    """
    runs = latest_runs(run_versions, F.col("contact.uuid"), "responded")
    by_contact = runs.groupBy("uuid").agg(F.bool_or("responded").alias("responded"))
    by_phone = (
        contacts.join(by_contact, "uuid", "left")
        .groupBy("phone")
        .agg(F.count("*").alias("holders"), F.bool_or("responded").alias("responded"))
    )
    return (
        roster.groupBy(normalize_phone("phone").alias("phone"))
        .agg(F.min(parse_typed_date("date")).alias("entered_on"))
        .dropna(subset="phone")
        .join(by_phone, "phone", "left")
        .groupBy("entered_on")
        .agg(
            F.count("*").alias("phones"),
            F.count("holders").alias("known"),
            F.count("responded").alias("started"),
            F.count_if("responded").alias("responded"),
        )
    )


def enrolment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily enrolment funnel from roster entry to first response, to show drop-off."""
    tables = (read_table(spark, data_dir, name) for name in ("contacts", "flow_runs"))
    return enrolment_progress_by_day(read_roster(spark, data_dir, "enrol"), *tables)


def parse_roster_dates(roster: DataFrame) -> DataFrame:
    """Return one row per non-empty date cell, with its date and local day bounds if valid."""
    cells = roster.unpivot("row_id", ["date", *DATE_FIELDS], "column_name", "cell")
    return (
        cells.where(is_non_empty("cell"))
        .withColumn("parsed", parse_typed_date("cell"))
        .withColumn("dashed", F.date_format("parsed", "dd-MM-yyyy"))
        .withColumn("day_start", day_start("parsed"))
        .withColumn("day_end", day_start(F.date_add("parsed", 1)))
    )


def convert_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and reformat manually entered roster dates, adding each local day's UTC bounds."""
    return parse_roster_dates(read_table(spark, data_dir, "roster_rows"))


def _read_national_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roster_rows").where(
        F.col("sheet").isin(*NATIONAL_SHEETS)
    )


def _blocking_key(deleted_pos: Column, remainder: Column) -> Column:
    """Build a join key from a deleted position (0 for none) and the remaining characters."""
    return F.struct(deleted_pos.alias("gap"), remainder.alias("rest"))


def _delete_char_at(number: Column, pos: Column) -> Column:
    return F.overlay(number, F.lit(""), pos, 1)


def _map_positions(
    number: Column, key_func: Callable[[Column], Column], beyond_end: int = 0
) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(number) + beyond_end), key_func)
