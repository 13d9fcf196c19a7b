"""Tests for exports partitioned by contact group. All contacts are synthetic."""

import pytest

from flowlytics.plans.group_exports import export_by_group
from tests.support import (
    at,
    contact,
    read_csv_records,
    write_landing_tables,
    message,
    collect_sorted_rows,
)


@pytest.fixture
def data_dir(tmp_path):
    return write_landing_tables(
        tmp_path / "in",
        contacts=[
            contact("ana", "1", ["T1", "T1", "Bebé/*"]),
            contact("eva", "2", ["T2", ""]),
        ],
        messages=[
            *[message(1, 0, text="a;b", broadcast=7)] * 2,
            message(2, 5, status="failed", broadcast=7),
            message(3, 5, "in"),
            message(4, 5, who="eva"),
            message(5, 5, who="stranger"),
        ],
    )


def read_exported_values(output_dir, dataset: str, column: str) -> dict[str, list[str]]:
    partition_dirs = (output_dir / dataset).glob("group=*")
    return {
        path.name[6:20]: sorted(row[column] for row in read_csv_records(path))
        for path in partition_dirs
    }


def test_overwrites_only_selected_group_partitions(spark, data_dir, out):
    export_by_group(spark, data_dir, str(out))
    unselected_groups = {"Beb~C3~A9~2F~2": ["1", "2", "3"], "~~d41d8cd98f00": ["4"]}
    assert read_exported_values(out, "group_messages", "id") == unselected_groups | {
        "T1": ["1", "2", "3"],
        "T2": ["4"],
    }
    assert read_exported_values(out, "group_contacts", "urns_0")["T1"] == ["tel:+521"]

    exported_df = export_by_group(
        spark, data_dir, str(out), groups=["T1", "T2", "T9"], before=at(1)
    )
    actual = collect_sorted_rows(exported_df, "group_name", "phone", "text")
    assert actual == [("T1", "+521", "ab"), ("T2", "+522", None)]
    assert read_exported_values(out, "group_messages", "id") == unselected_groups | {
        "T1": ["1"],
        "T2": [],
        "T9": [],
    }
    [header_only_file] = (out / "group_messages" / "group=T2").glob("*.csv")
    assert header_only_file.read_text().startswith("id,broadcast,contact_uuid")


@pytest.mark.parametrize("statuses", [["delivered", "failed"], ("delivered", "failed")])
def test_rows_must_match_all_filters(spark, data_dir, statuses):
    filters = {"status": statuses, "broadcast": 7, "contact_uuid": "ana"}
    exported_df = export_by_group(
        spark, data_dir, groups=["T1"], after=at(1), where=filters
    )
    assert collect_sorted_rows(exported_df, "id") == [(2,)]


def test_pipe_in_filter_value_is_matched_literally(spark, tmp_path):
    messages = [message(1, text="si|no"), message(2, text="si")]
    data_dir = write_landing_tables(
        tmp_path / "bar", contacts=[contact("ana", groups=["T1"])], messages=messages
    )
    assert collect_sorted_rows(
        export_by_group(spark, data_dir, where={"text": "si|no"}), "id"
    ) == [(1,)]


def test_rejects_filter_on_unknown_column(spark, data_dir, out):
    with pytest.raises(ValueError, match="colour"):
        export_by_group(spark, data_dir, str(out), where={"colour": "red"})
    assert not out.exists()
