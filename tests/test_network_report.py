"""End-to-end tests for the daily network report, from source tables through the store to the CSV export."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from ledgerloom.catalog import load_sql_statements
from ledgerloom.ingest.jobs import network_report_export
from ledgerloom.ingest.network_report import daily_activity
from ledgerloom.storage.versions import get_current_version_path, list_stale_versions
from tests.support import (
    assert_matches_sql,
    assert_rows_approx_equal,
    at,
    land,
    unreadable,
)

SPECIAL_CHARS_NETWORK = ' a,"b"\r\nü'
NEW_YEAR_ROW = ("net", date(2024, 1, 1), 2, 2, 0, 10.0, 2.0)


@pytest.fixture
def feeds(tmp_path) -> str:
    # These transfers and swaps are synthetic test data.
    swap_transfer = {
        "tx_hash": "swapped",
        "amount_usd": 5.0,
        "origin_from_address": "ada",
        "origin_to_address": "bo",
    }
    transfers = [
        *[swap_transfer] * 2,
        {"tx_hash": "plain", "amount_usd": 2.0, "origin_from_address": "bo"},
        {"amount_usd": 100.0},
        {"tx_hash": "old", "block_timestamp": datetime(1999, 1, 1)},
        {"tx_hash": "future", "block_timestamp": datetime(2200, 1, 1)},
        swap_transfer | {"network": SPECIAL_CHARS_NETWORK},
    ]
    land(tmp_path / "feeds", "token_transfers", transfers)
    land(
        tmp_path / "feeds",
        "dex_swaps",
        [{"tx_hash": "swapped", "swap_id": "s", "block_timestamp": at(day=2)}],
    )
    return str(tmp_path / "feeds")


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_exported_report_matches_sql(spark, request, configure, tables):
    configure({"spark.sql.session.timeZone": "Pacific/Chatham"})
    data_dir = request.getfixturevalue(tables)
    report_df = network_report_export(spark, data_dir).drop("csv_file")
    assert_matches_sql(
        report_df, load_sql_statements()["daily_network_activity"], data_dir
    )


def test_report_excludes_future_rows_and_supersedes_previous_export(
    spark, feeds, tmp_path
):
    export_dir = tmp_path / "export"
    report_df = network_report_export(spark, feeds, export_dir=str(export_dir))
    expected = [
        NEW_YEAR_ROW,
        ("net", date(1999, 1, 1), 1, 0, 0, 0.0, 0.0),
        ("net", date(2024, 1, 2), 1, 0, 1, 0.0, 0.0),
        (SPECIAL_CHARS_NETWORK, date(2024, 1, 1), 1, 2, 0, 0.0, 5.0),
    ]
    assert_rows_approx_equal(report_df.drop("csv_file"), expected)
    for row in report_df.collect():
        assert row.csv_file.endswith(".csv")
        with open(export_dir / row.csv_file, encoding="utf-8", newline="") as file:
            assert (row.network, str(row.day)) in [
                (record["network"], record["day"]) for record in csv.DictReader(file)
            ]

    rerun_df = network_report_export(
        spark,
        feeds,
        "net",
        "2024-01-01",
        "2024-01-01 12:00",
        export_dir=str(export_dir),
    )
    assert_rows_approx_equal(rerun_df.drop("csv_file"), [NEW_YEAR_ROW])
    assert (
        len(list(Path(get_current_version_path(spark, export_dir)).rglob("*.csv")))
        == len(list_stale_versions(spark, export_dir))
        == 1
    )


def test_report_prunes_other_networks_and_earlier_transfer_partitions(
    spark, feeds, tmp_path
):
    store_dir = tmp_path / "store"
    network_report_export(spark, feeds, store_dir=str(store_dir))
    stored_files = list(store_dir.rglob("*.parquet"))
    pruned_files = [
        file
        for file in stored_files
        if "chain=net" not in file.parts or "day=1999-01-01" in file.parts
    ]
    assert len(pruned_files) == 2
    with unreadable(pruned_files):
        assert_rows_approx_equal(
            daily_activity(
                spark, str(store_dir), "net", "2024-01-01", "2024-01-01 12:00"
            ),
            [NEW_YEAR_ROW],
        )
