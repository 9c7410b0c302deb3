"""Test the command-line interface."""

import pytest

from colophon.cli import main
from colophon.jobs import discover_jobs
from colophon.sources.versioned import VersionedTable


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_report_is_printed_and_written_under_job_name(spark, data, tmp_path, capsys):
    main(
        [
            "top_area_authors",
            "--input",
            data["tiny"],
            "--output",
            str(tmp_path),
            "--k",
            "3",
        ]
    )
    rows = VersionedTable(spark, f"{tmp_path}/top_area_authors").read().collect()
    assert len(rows) == 3 and rows[0].author in capsys.readouterr().out


def test_structured_arguments_are_parsed_as_json(spark, data, tmp_path):
    rule = '{"Art": ["Forum"]}'
    main(
        [
            "assign_area",
            "--input",
            data["awkward"],
            "--output",
            str(tmp_path),
            "--rule",
            rule,
        ]
    )
    output_df = VersionedTable(spark, f"{tmp_path}/inproceedings").read()
    assert {row.area for row in output_df.collect()} == {"Art", "Unknown"}
