"""Tests for the command-line interface."""

import pytest

from ledgerloom.catalog import get_all_jobs
from ledgerloom.cli import build_parser, main
from ledgerloom.storage.versions import read_published


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(job_name in help_words for job_name in get_all_jobs())


def test_option_types_match_job_parameters():
    parser = build_parser()
    screen_args = parser.parse_args(
        ["pool_screen", "data", "--size", "3", "--min-volume", "5e5"]
    )
    assert (screen_args.size, screen_args.min_volume) == (3, 500_000.0)
    flows_args = parser.parse_args(["wallet_flows", "data", "--tokens", "0xa", "0xb"])
    assert flows_args.tokens == ["0xa", "0xb"] and not hasattr(flows_args, "freq")


def test_report_end_date_is_optional():
    parser = build_parser()
    assert parser.parse_args(["pool_tvl", "data"]).end is None
    assert (
        parser.parse_args(["pool_tvl", "data", "--end", "2024-01-31"]).end
        == "2024-01-31"
    )


def test_job_publishes_result(spark, awkward_dir, tmp_path):
    main(
        [
            "active_addresses",
            awkward_dir,
            "--end",
            "2024-02-04",
            "--freq",
            "m",
            "--network",
            "north",
            "--token",
            "0xA1",
            "--output",
            str(tmp_path),
        ]
    )
    assert read_published(spark, str(tmp_path)).count() == 3
