"""Tests for the daily reports and the follow-up list. All contact data is synthetic."""

import pytest

from flowlytics.plans import daily
from flowlytics.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    at,
    contact,
    read_csv_records,
    list_paths,
    write_landing_tables,
    collect_sorted_rows,
)


def make_processed_contact(name: str, created_on: str) -> dict:
    return {
        "contact": name,
        "phone": "+52",
        "has_duedate": "0",
        "contact_created_on": created_on,
    }


def test_follow_up_list_is_append_only_and_idempotent(spark, tmp_path, out):
    contacts = [
        make_processed_contact("on the border", "2016-05-06T06:00:00.000Z"),
        *[make_processed_contact("listed twice", "2016-05-07T05:59:59.999Z")] * 2,
        make_processed_contact("next day", "2016-05-07T06:00:00.001Z"),
    ]
    reports = [{"row_id": 1, "fecha": "07/05/2016", "observaciones": "Señal"}]
    data_dir = write_landing_tables(
        tmp_path / "in", processed_contacts=contacts, field_reports=reports
    )
    date_range = {"first_day": "05/05/2016", "last_day": "07/05/2016"}

    daily.missing_contacts(spark, data_dir, str(out), day="01/01/2016")
    assert not out.exists()
    daily.missing_contacts(spark, data_dir, str(out), day="06/05/2016")
    counts_df = daily.daily_reports(spark, data_dir, str(out), **date_range)
    assert [row[1:] for row in collect_sorted_rows(counts_df)] == [
        (0, 0),
        (0, 2),
        (1, 1),
    ]

    paths_before = list_paths(out / "follow_up.csv")
    daily.daily_reports(spark, data_dir, str(out), **date_range)
    assert list_paths(out / "follow_up.csv") == paths_before
    follow_ups = sorted(
        (row["date"], row["contact"]) for row in read_csv_records(out / "follow_up.csv")
    )
    assert follow_ups == [
        *[("06/05/2016", "listed twice")] * 2,
        ("07/05/2016", "next day"),
    ]
    [report] = read_csv_records(out / "field_reports_by_day" / "report_date=2016-05-07")
    assert report["observaciones"] == "Senal"


def test_rerun_with_changed_input_skips_appended_days_and_clears_stale_reports(
    spark, tmp_path, out
):
    def run_daily_reports(name: str, report_date: str) -> None:
        contacts = [
            make_processed_contact("ana", "2016-05-07") | {"fields_rp_name": name}
        ]
        reports = [{"row_id": 1, "fecha": report_date}]
        data_dir = write_landing_tables(
            tmp_path / "in", processed_contacts=contacts, field_reports=reports
        )
        date_range = {"first_day": "06/05/2016", "last_day": "07/05/2016"}
        daily.daily_reports(spark, data_dir, str(out), **date_range)

    run_daily_reports("Ana", "06/05/2016")
    run_daily_reports("Ana Ruiz", "07/05/2016")

    assert [
        row["fields_rp_name"] for row in read_csv_records(out / "follow_up.csv")
    ] == ["Ana"]
    may_6_partition, may_7_partition = sorted(
        (out / "field_reports_by_day").glob("report_date=*")
    )
    [report] = read_csv_records(may_7_partition)
    assert [file.read_text() for file in may_6_partition.glob("*.csv")] == [
        ",".join(report) + "\n"
    ]


def test_interrupted_append_recovers_with_original_rows(spark, tmp_path, out):
    def run_missing_contacts(*names: str) -> None:
        contacts = [make_processed_contact(name, "2016-05-07") for name in names]
        daily.missing_contacts(
            spark,
            write_landing_tables(tmp_path / "in", processed_contacts=contacts),
            str(out),
        )

    run_missing_contacts("ana", "ana")
    for part_file in (out / "follow_up.csv").glob("*.csv"):
        part_file.unlink()
    run_missing_contacts("eva")
    assert [row["contact"] for row in read_csv_records(out / "follow_up.csv")] == [
        "ana",
        "ana",
    ]


def test_processed_contacts_flag_only_valid_dates_and_feed_follow_up_list(
    spark, tmp_path, out
):
    dates = {"rp_duedate": "1/9/2016", "rp_apptdate": "02/06/2016"}
    ana = contact(
        "ana", "1", created_on=at(0.123456), fields=dates | {"rp_name": "Ana"}
    )
    eva = contact("eva", "2", fields=dates | {"rp_duedate": "31/09/2016"})
    processed_df = daily.process_contacts(
        spark, write_landing_tables(tmp_path / "in", contacts=[ana, eva]), str(out)
    )

    columns = (
        "contact",
        "contact_created_on",
        "has_duedate",
        "has_apptdate",
        "fields_rp_name",
    )
    assert collect_sorted_rows(processed_df, *columns) == [
        ("ana", "2016-05-06T12:00:00.123Z", "1", "1", "Ana"),
        ("eva", "2016-05-06T12:00:00.000Z", "0", "1", None),
    ]
    assert collect_sorted_rows(
        daily.missing_contacts(spark, str(out / "derived")), "phone"
    ) == [("+522",)]


def test_include_day_start_keeps_day_end_exclusive(spark, tmp_path):
    contacts = [
        make_processed_contact(day, f"2016-05-{day}T06:00:00.000Z")
        for day in ("06", "07")
    ]
    data_dir = write_landing_tables(tmp_path, processed_contacts=contacts)
    follow_up_df = daily.missing_contacts(
        spark, data_dir, day="06/05/2016", include_day_start=True
    )
    assert collect_sorted_rows(follow_up_df, "contact", "date") == [
        ("06", "06/05/2016")
    ]


def test_follow_up_columns_are_sorted_with_first_and_last_swapped():
    first, *middle, last = sorted(daily.FOLLOW_UP_COLUMNS)
    assert daily.FOLLOW_UP_COLUMNS == (last, *middle, first)


def test_reads_processed_contacts_from_latin_1_csv(spark, tmp_path):
    row = make_processed_contact("ana", "2016-05-07") | {
        "fields_rp_name": " Peña",
        "fields_rp_duedate": "NA",
    }
    columns = TABLE_SCHEMAS["processed_contacts"].names
    file = tmp_path / "contacts.csv"
    file.write_text(
        f"{','.join(columns)}\n{','.join(row.get(c, '') for c in columns)}\n", "latin-1"
    )
    follow_up_df = daily.missing_contacts(spark, "unused", contacts_file=str(file))
    assert collect_sorted_rows(follow_up_df, "fields_rp_name", "fields_rp_duedate") == [
        ("Peña", "")
    ]


def test_unions_regional_worksheets_by_column_name(spark, tmp_path, out):
    south = tmp_path / "south.csv"
    centre = tmp_path / "centre.csv"
    south.write_text(
        "fecha,iniciales,que_hicieron\n06/05/2016,ÁB,Llamó\n6/5/2016,CD,\n", "utf-8"
    )
    centre.write_text(
        "observaciones,nombre_de_clinica,fecha\n$5,Él,06/05/2016\n", "utf-8"
    )
    daily.field_report(spark, "unused", str(out), worksheets=[str(south), str(centre)])

    rows = [
        list(record.values())[2:]
        for record in read_csv_records(out / "field_report.csv")
    ]
    assert rows == [["ÁB", "Llamo", "", ""], ["", "", "5", "el"]]


@pytest.mark.parametrize("first_day", ["31/02/2016", "2016-05-01", "01/06/2016"])
def test_rejects_invalid_date_range(spark, first_day):
    with pytest.raises(ValueError, match=first_day):
        daily.daily_reports(spark, "unused", first_day=first_day, last_day="31/05/2016")
