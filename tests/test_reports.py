"""Test that requested reports match standalone reports and that invalid requests are stored with a rejection reason."""

from datetime import datetime

from ledgerloom.functions.periods import Span
from ledgerloom.onchain import pools
from ledgerloom.reports import answers, jobs
from ledgerloom.sources.tables import read_tables
from ledgerloom.storage.versions import read_published
from tests.support import as_tuples, assert_rows_approx_equal, at, table


def test_rejected_requests_are_stored_with_raw_values(spark, awkward_dir, tmp_path):
    validated_df = jobs.request_validation(spark, awkward_dir, str(tmp_path))
    rejected_df = read_published(spark, str(tmp_path))
    assert_rows_approx_equal(
        rejected_df.select("request_id", "reason"),
        as_tuples(validated_df.filter("status != 'ok'").select("request_id", "status")),
    )
    assert not rejected_df.filter("freq = ' d'").isEmpty()


def test_requests_for_same_pool_use_their_own_start_dates(spark, awkward_dir):
    swaps_df, *source_dfs = read_tables(
        spark,
        awkward_dir,
        "dex_swaps",
        "current_balances",
        "balance_deltas",
        "prices_hourly",
    )
    start_dates = ["2023-12-01 00:00:00", "2024-01-06 12:00:00"]
    request = {"report": "pool_tvl", "network": "north", "address": "0xC1", "freq": "D"}
    requests_df = table(
        spark,
        "report_requests",
        [
            request | {"request_id": n, "start_date": start}
            for n, start in enumerate(start_dates)
        ],
    )
    expected = [
        (request_id, *row[2:])
        for request_id, start in enumerate(start_dates)
        for row in as_tuples(
            pools.pool_tvl(
                swaps_df,
                *source_dfs,
                Span.between(start, "2024-02-01", "d"),
                "north",
                "0xc1"
            )
        )
    ]
    assert expected
    assert_rows_approx_equal(
        answers.pool_tvl(requests_df, *source_dfs, end="2024-02-01"), expected
    )


def test_multi_decade_request_returns_every_hour(spark):
    request = {
        "request_id": 1,
        "report": "dex_stats",
        "address": "a",
        "start_date": "1960-01-01 00:00:00",
    }
    stats_df = answers.dex_stats(
        table(spark, "report_requests", [request]),
        table(spark, "dex_swaps", []),
        end=at(),
    )
    expected_hours = (at() - datetime(1960, 1, 1)).days * 24 + 1
    assert as_tuples(
        stats_df.selectExpr("count(DISTINCT dt)", "min(dt)", "max(dt)")
    ) == [(expected_hours, datetime(1960, 1, 1), at())]
