"""Daily reporting: the trainers' field report and the follow-up list of new contacts to call."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.dates import (
    format_server_time,
    parse_day_argument,
    parse_typed_date,
)
from flowlytics.functions.text import fold_accents, is_non_empty
from flowlytics.programme import DAY_START_HOUR, ENROLMENT_DAY
from flowlytics.session import run_concurrently
from flowlytics.sinks.batch_tables import BatchTable
from flowlytics.sinks.files import (
    read_csv,
    replace_csv,
    overwrite_csv_partitions,
    replace_parquet,
    write_csv,
)
from flowlytics.sources.schemas import TABLE_SCHEMAS
from flowlytics.sources.sheets import read_clean_table, read_worksheets
from flowlytics.sources.tables import read_table
from flowlytics.storage import exists, materialize, output_folder

# Maps worksheet column names to report column names. Unlisted columns are not renamed.
REPORT_COLUMN_RENAMES = {
    "numero": "report_no",
    "se_hizo": "capacitacion",
    "por_que_no": "capacitacion_why",
    "empezo_alta": "cap_mialta_started",
    "empezo_prueba": "cap_miprueba_started",
    "problemas_senal": "cap_connect_pbs",
    "se_resolvio": "cap_connect_pbs_resolved",
    "que_hicieron": "connect_pbs_nres_action",
    "num_asistentes": "attendance",
    "num_vocales": "attendance_vocaux",
    "num_altas": "mialta_finished",
    "num_altas_vocales": "mialta_vocaux",
    "num_celulares": "phones_delivered",
}

# Free-text columns in which accents and $ would break typesetting.
TYPESET_COLUMNS = ("nombre_de_clinica", "connect_pbs_nres_action", "observaciones")

# Column order of the follow-up list: alphabetical, but with the phone first and the uuid last.
FOLLOW_UP_COLUMNS = (
    "phone",
    "date",
    "fields_rp_apptdate",
    "fields_rp_duedate",
    "fields_rp_isaux_decl",
    "fields_rp_isbeneficiary",
    "fields_rp_ispregnant",
    "fields_rp_isvocal_decl",
    "fields_rp_name",
    "contact",
)


def field_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: str = ENROLMENT_DAY,
    worksheets: Sequence[str] = (),
    names: Mapping[str, str] = REPORT_COLUMN_RENAMES,
) -> DataFrame:
    """Merge one day's training sessions from the regional sheets into one report.

    Reads the landed sheets, or the CSV files in ``worksheets``, and overwrites
    ``field_report.csv``. ``names`` maps worksheet headers to report column names.
    """
    sheets = _read_field_reports(spark, data_dir, worksheets)
    report = build_sessions_report(sheets, [parse_day_argument(day)], names)
    return replace_csv(report, f"{output_folder(spark, out_dir)}/field_report.csv")


def missing_contacts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: str = ENROLMENT_DAY,
    contacts_file: str | None = None,
    include_day_start: bool = False,
) -> DataFrame:
    """List a day's new contacts who have a phone but lack a due date or appointment date.

    Reads the processed contacts, or the Latin-1 CSV ``contacts_file``, and appends the matches to
    ``follow_up.csv`` unless it already contains that day. A contact created exactly on a day
    boundary is excluded from both days, unless ``include_day_start`` makes the start inclusive.
    """
    contacts = _read_processed_contacts(spark, data_dir, contacts_file)
    incomplete = find_incomplete_contacts(
        contacts, [parse_day_argument(day)], include_day_start
    )
    return _extend_follow_up(incomplete, output_folder(spark, out_dir))


def daily_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: str = "01/05/2016",
    last_day: str = "31/05/2016",
    worksheets: Sequence[str] = (),
    contacts_file: str | None = None,
    include_day_start: bool = False,
) -> DataFrame:
    """Write the field report and append to the follow-up list for every day in a date range.

    All days are processed together. Each day's report overwrites its own partition of
    ``field_reports_by_day``, with a header-only file if it has no sessions. A rerun never appends a
    day twice, even if its rows have changed. Returns the report and follow-up row counts per day.
    """
    start_date = parse_day_argument(first_day)
    end_date = parse_day_argument(last_day)
    if end_date < start_date:
        raise ValueError(
            f"The period ends on {last_day}, before it starts on {first_day}"
        )
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    folder = output_folder(spark, out_dir)

    sessions = build_sessions_report(
        _read_field_reports(spark, data_dir, worksheets), days
    )
    reports = sessions.withColumn("report_date", parse_typed_date("fecha"))
    contacts = _read_processed_contacts(spark, data_dir, contacts_file)
    incomplete = find_incomplete_contacts(contacts, days, include_day_start)

    def write_reports() -> None:
        report_dates = {
            row["report_date"]
            for row in reports.select("report_date").distinct().collect()
        }
        empty_days = (day.isoformat() for day in days if day not in report_dates)
        overwrite_csv_partitions(
            reports, f"{folder}/field_reports_by_day", "report_date", empty_days
        )

    _, follow_ups = run_concurrently(
        spark, write_reports, lambda: _extend_follow_up(incomplete, folder)
    )

    calendar = spark.range(len(days)).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int"))
    )
    row_counts = (
        calendar.select("*", F.lit(0), F.lit(0))
        .union(reports.select("report_date", F.lit(1), F.lit(0)))
        .union(follow_ups.select(parse_typed_date("date"), F.lit(0), F.lit(1)))
        .toDF("report_date", "field_rows", "missing_rows")
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("field_rows", "missing_rows"))
    return row_counts.groupBy("report_date").agg(*sum_exprs)


def process_contacts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive processed contacts from the stored contacts, for use when the upstream file is late.

    Overwrites ``derived/processed_contacts.parquet``; ``derived`` can then be the ``data_dir`` of
    ``missing_contacts``. A due or appointment date counts only if it parses as a valid date.
    """

    def get_field(key: str) -> Column:
        return F.try_element_at("fields", F.lit(key))

    def has_date(key: str) -> Column:
        return F.when(parse_typed_date(get_field(key)).isNull(), "0").otherwise("1")

    columns = TABLE_SCHEMAS["processed_contacts"].names
    formatted_created_on = F.regexp_replace(
        format_server_time(F.col("created_on")), "...Z$", "Z"
    )
    column_exprs = {
        "contact": F.col("uuid"),
        "contact_created_on": formatted_created_on,
        "has_duedate": has_date("rp_duedate"),
        "has_apptdate": has_date("rp_apptdate"),
        **{
            name: get_field(name.removeprefix("fields_"))
            for name in columns
            if "fields_" in name
        },
    }
    processed = (
        read_table(spark, data_dir, "contacts")
        .withColumns(column_exprs)
        .select(*columns)
    )
    path = f"{output_folder(spark, out_dir)}/derived/processed_contacts.parquet"
    return replace_parquet(processed, path)


def build_sessions_report(
    sheets: DataFrame,
    days: Sequence[date],
    renames: Mapping[str, str] = REPORT_COLUMN_RENAMES,
) -> DataFrame:
    """Return the sessions whose ``fecha`` exactly matches one of ``days`` in DD/MM/YYYY format."""
    return (
        sheets.withColumnsRenamed(dict(renames))
        .where(F.col("fecha").isin(*map(_format_sheet_date, days)))
        .fillna("")
        .withColumns({name: fold_accents(name) for name in TYPESET_COLUMNS})
    )


def find_incomplete_contacts(
    contacts: DataFrame, days: Sequence[date], include_day_start: bool = False
) -> DataFrame:
    """Return follow-up rows for cleaned, processed contacts created on the consecutive ``days``."""
    is_missing_date = (F.col("has_duedate") == "0") | (F.col("has_apptdate") == "0")
    return (
        contacts.where(is_missing_date & is_non_empty("phone"))
        .withColumn(
            "date",
            _day_from_timestamp_string(
                F.col("contact_created_on"), days, include_day_start
            ),
        )
        .dropna(subset="date")
        .select(*FOLLOW_UP_COLUMNS)
    )


def _day_from_timestamp_string(
    timestamp: Column, days: Sequence[date], include_day_start: bool
) -> Column:
    """Return the day in ``days`` that contains the timestamp string, or null.

    Upstream timestamps come in several formats, so they are compared as strings without parsing.
    """
    day_after = days[-1] + timedelta(days=1)
    boundaries = [
        f"{day.isoformat()}T{DAY_START_HOUR:02}:00:00.000Z"
        for day in (*days, day_after)
    ]
    day_number = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary <= timestamp)
    )
    excluded_boundaries = boundaries[-1:] if include_day_start else boundaries
    return F.when(
        timestamp.between(boundaries[0], boundaries[-1])
        & ~timestamp.isin(excluded_boundaries),
        F.get(F.lit(list(map(_format_sheet_date, days))), day_number - 1),
    )


def _extend_follow_up(follow_ups: DataFrame, folder: str) -> DataFrame:
    """Append the days missing from the follow-up list, and return ``follow_ups``.

    Each day is first committed atomically to ``follow_up_days``. The list is populated from that
    table, so an interrupted append resumes with its original rows.
    """
    spark = follow_ups.sparkSession
    path = f"{folder}/follow_up.csv"
    follow_ups = materialize(follow_ups)
    committed = BatchTable(spark, f"{folder}/follow_up_days", follow_ups.schema)
    # Each collect returns only one row per day.
    days, committed_days = (
        {row["date"] for row in df.select("date").distinct().collect()}
        for df in (follow_ups, committed.read())
    )
    if days - committed_days:
        committed.write(follow_ups.where(F.col("date").isin(days - committed_days)))
    if days:
        rows_to_append = committed.read().where(F.col("date").isin(days))
        if exists(spark, path):
            rows_to_append = materialize(
                rows_to_append.exceptAll(read_csv(spark, path, follow_ups.schema))
            )
        if not rows_to_append.isEmpty():
            write_csv(rows_to_append.hint("rebalance"), path, mode="append")
    return follow_ups


def _read_field_reports(
    spark: SparkSession, data_dir: str, worksheets: Sequence[str]
) -> DataFrame:
    if worksheets:
        return read_worksheets(spark, worksheets)
    return read_table(spark, data_dir, "field_reports").drop("sheet")


def _read_processed_contacts(
    spark: SparkSession, data_dir: str, file: str | None
) -> DataFrame:
    columns = TABLE_SCHEMAS["processed_contacts"].names
    return read_clean_table(spark, data_dir, "processed_contacts", columns, file)


def _format_sheet_date(day: date) -> str:
    return day.strftime("%d/%m/%Y")
