"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from flowlytics import cli


def options(*args: str) -> dict:
    return vars(cli.build_parser().parse_args(args))


def test_parses_filters_as_lists_and_extracts_as_json():
    parsed = options(
        "export_by_group", "in", "--where", "status=sent|failed", "broadcast=7"
    )
    assert parsed["where"] == {"status": ["sent", "failed"], "broadcast": ["7"]}
    parsed = options(
        "route_message_extracts", "in", "--extracts", "all={}", 'a={"text": "=|"}'
    )
    assert parsed["extracts"] == {"all": {}, "a": {"text": "=|"}}


def test_help_and_readme_list_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.find_jobs() if name not in help_text] == []
    assert [name for name in cli.find_jobs() if f"`{name}`" not in readme] == []
