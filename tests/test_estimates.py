"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from ledgerloom.catalog import get_package_jobs
from ledgerloom.estimates import addresses, jobs
from tests.support import (
    as_tuples,
    assert_rows_approx_equal,
    at,
    expected_rows,
    land,
    table,
)


def assert_mostly_close(errors_and_exact_values):
    assert all(
        error <= max(0.15 * exact, 3) for error, exact in errors_and_exact_values
    )
    assert sum(
        error <= max(0.05 * exact, 2) for error, exact in errors_and_exact_values
    ) >= 0.99 * len(errors_and_exact_values)


@pytest.fixture(scope="module")
def crowd(spark):
    """Return transfers that exceed sketch capacity: token ``a`` has signers 0 to 99,999 and ``b`` has 60,000 to 159,999."""
    return spark.range(0, 200_000, numPartitions=8).selectExpr(
        "'net' AS network",
        "if(id < 100000, 'a', 'b') AS contract_address",
        "string(if(id < 100000, id, id - 40000)) AS origin_from_address",
        """CASE WHEN id % 3 = 0 THEN '70000' WHEN id % 90 = 1 THEN '70001' WHEN id % 210 = 2 THEN '70002' END
            AS origin_to_address""",
        "timestamp_seconds(1704067200 + id % 5 * 86400) AS block_timestamp",
    )


def test_active_address_estimates_are_within_tolerance(spark, data_dir):
    exact = {
        row[:-1]: row[-1] for row in expected_rows("exact_active_addresses", data_dir)
    }
    estimated = as_tuples(jobs.approx_active_addresses(spark, data_dir))
    assert sorted(row[:-1] for row in estimated) == sorted(exact)
    assert all(row[-1] == 0 for row in estimated if exact[row[:-1]] == 0)
    assert_mostly_close(
        [(abs(row[-1] - exact[row[:-1]]), exact[row[:-1]]) for row in estimated]
    )


def test_stored_sketches_merge_late_rows_and_are_queryable_without_source_data(
    spark, empty_dir, tmp_path
):
    store_dir = str(tmp_path / "store")
    for load_day, signers in [(1, "ab"), (9, "bc")]:
        rows = [
            {
                "contract_address": "t",
                "origin_from_address": signer,
                "inserted_at": at(day=load_day),
            }
            for signer in signers
        ]
        land(tmp_path, "token_transfers", rows)
        jobs.approx_active_addresses(spark, str(tmp_path), store_dir=store_dir)
    assert_rows_approx_equal(
        jobs.approx_active_addresses(spark, empty_dir, "m", store_dir),
        [("m", "net", "t", at(), 3)],
    )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(crowd):
    sketches_df = addresses.daily_sketches(crowd)
    assert sketches_df.selectExpr("max(length(sketch))").first()[0] < 17_000
    weekly_estimates = addresses.estimate_active_addresses(sketches_df, "w").collect()
    assert [row.active_estimate for row in weekly_estimates] == pytest.approx(
        [100_000] * 2, rel=0.05
    )


def test_shared_user_estimates_are_within_tolerance(spark, data_dir):
    exact = {row[:3]: row[3:] for row in expected_rows("exact_shared_users", data_dir)}
    estimated = {
        row[:3]: row[3:] for row in as_tuples(jobs.approx_shared_users(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        0 <= intersection_size <= union_size
        for union_size, intersection_size in estimated.values()
    )
    errors = [
        (abs(estimate - exact_value), exact[pair][0])
        for pair in exact
        for estimate, exact_value in zip(estimated[pair], exact[pair])
    ]
    assert_mostly_close(errors)


def test_shared_user_estimates_are_within_tolerance_at_high_cardinality(spark, crowd):
    pair = addresses.estimate_shared_users(
        table(spark, "dex_swaps", [{"token_in": "b", "token_out": "a"}]), crowd
    ).first()
    assert (pair.union_estimate, pair.shared_estimate) == pytest.approx(
        (160_000, 40_000), abs=0.05 * 160_000
    )


def test_finds_all_heavy_hitters(spark, data_dir):
    estimated = {
        row[:2]: row[2:]
        for row in as_tuples(jobs.approx_busiest_addresses(spark, data_dir))
    }
    for network, address, appearances, total in expected_rows(
        "exact_appearances", data_dir
    ):
        if (network, address) in estimated:
            assert appearances >= 0.004 * total
            assert estimated.pop((network, address)) == (
                pytest.approx(appearances, abs=0.001 * total),
                total,
            )
        else:
            assert appearances < 0.005 * total
    assert not estimated


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(crowd):
    estimated = {
        row.address: row.appearances_estimate
        for row in addresses.find_frequent_addresses(crowd.coalesce(2)).collect()
    }
    assert estimated == pytest.approx({"70000": 66_669, "70001": 2_225}, abs=269)


def test_order_size_quantiles_are_within_rank_error(spark, data_dir):
    exact = {row[:3]: row[3] for row in expected_rows("sorted_order_sizes", data_dir)}
    for *group_key, num_orders, p50, p90, p99 in as_tuples(
        jobs.approx_order_size_quantiles(spark, data_dir)
    ):
        sizes = exact.pop(tuple(group_key))
        assert num_orders == len(sizes) and p50 <= p90 <= p99
        for quantile, size in [(0.5, p50), (0.9, p90), (0.99, p99)]:
            ranks = range(bisect_left(sizes, size) + 1, bisect_right(sizes, size) + 1)
            assert any(
                abs(rank - quantile * num_orders) <= 0.01 * num_orders + 1
                for rank in ranks
            )
    assert not exact


@pytest.mark.parametrize("job", get_package_jobs("estimates").values())
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
