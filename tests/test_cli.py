"""Test the command-line interface."""

import csv
from pathlib import Path

import pytest

from buycast.cli import build_parser, main, run
from buycast.jobs import JOBS


def read_exported_rows(export_dir):
    files = Path(export_dir).glob("*.csv")
    return [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_help_and_readme_list_all_jobs():
    help_text = build_parser().format_help()
    readme = Path(__file__).parent.parent.joinpath("README.md").read_text()
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []


@pytest.mark.usefixtures("spark")
def test_accepts_settings_as_flags_and_exports_results(odd_dir, output_dir, tmp_path):
    export_dir = str(tmp_path / "export")
    args = ["build_supervised_set", "--data", odd_dir, "--output", output_dir]
    args += [
        "--first-label-day",
        "2024-12-17",
        "--export",
        export_dir,
        "--format",
        "csv",
    ]
    main(args)
    assert {row["label_day"] for row in read_exported_rows(export_dir)} == {
        "2024-12-17"
    }
    with pytest.raises(Exception, match="already exists"):
        main(args)


@pytest.mark.usefixtures("spark")
def test_accepts_job_specific_options_as_flags(odd_dir, capsys):
    main(
        ["crawler_limit_sweep", "--data", odd_dir, "--browse-limits", "49999", "777777"]
    )
    stdout = capsys.readouterr().out
    assert stdout.count("49999|") == stdout.count("777777|") == 3
