"""Tests for incremental refreshes. All personal data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from flowlytics.plans.refresh import refresh_datasets, refresh_from_pages
from flowlytics.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    make_arrow_table,
    at,
    contact,
    read_csv_records,
    make_flow_definition,
    list_paths,
    message,
    make_page,
    make_run,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def landing(tmp_path):
    """Create a landing directory with one subdirectory per table and an initial batch."""
    for name in TABLE_SCHEMAS:
        (tmp_path / "in" / f"{name}.parquet").mkdir(parents=True)
    write_landing_batch(
        tmp_path / "in",
        "first",
        flow_definitions=[make_flow_definition()],
        flow_runs=[
            make_run(1, "AB"),
            make_run(2, "A", modified_on=at(SECONDS_PER_DAY)),
        ],
        messages=[
            *[message(1, status="failed")] * 2,
            message(2, SECONDS_PER_DAY, "in", folder="inbox", text="a;b"),
            message(3, SECONDS_PER_DAY, who="eva", status="errored"),
        ],
        contacts=[contact("ana", groups=["PREGNANT"]), contact("eva")],
    )
    return tmp_path / "in"


def write_landing_batch(
    landing_dir: Path, batch_name: str, **tables: list[dict]
) -> None:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rows),
            landing_dir / f"{name}.parquet" / f"{batch_name}.parquet",
        )


def read_ids_by_day(out, dataset: str) -> dict[int, str]:
    partition_dirs = (out / "by_day" / dataset).glob("day=*")
    return {
        int(p.name[-2:]): "".join(sorted(r["id"] for r in read_csv_records(p)))
        for p in partition_dirs
    }


def test_rerun_exports_pages_loaded_before_failure(spark, landing, out):
    refresh_from_pages(spark, str(landing), str(out))
    new_message = {"id": 9, "created_on": "2016-05-06T12:00:00Z"}
    write_landing_batch(
        landing, "second", api_pages=[make_page(1, "messages", [new_message])]
    )
    contact_paths = list_paths(out / "contacts.csv")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("flowlytics.plans.refresh.replace_csv", None)
        refresh_from_pages(spark, str(landing), str(out))
    refresh_from_pages(spark, str(landing), str(out))
    assert sorted(row["id"] for row in read_csv_records(out / "messages.csv")) == [
        "1",
        "2",
        "3",
        "9",
    ]
    assert list_paths(out / "contacts.csv") == contact_paths
