"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.catalog import get_all_jobs, get_package_jobs
from ledgerloom.onchain import jobs
from ledgerloom.onchain.flows import without_swaps
from ledgerloom.onchain.pools import join_opening_prices
from ledgerloom.operators.joins import fan_out_join, lookup
from ledgerloom.operators.ranking import in_order

SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def largest_task_share(df: DataFrame) -> float:
    by_partition = df.selectExpr(
        "spark_partition_id() AS task", "hash(*) AS content"
    ).groupBy("task")
    row_counts = [
        row["count(1)"]
        for row in by_partition.agg({"*": "count", "content": "max"}).collect()
    ]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("package", ["onchain", "reports", "offchain", "estimates"])
def test_plans_avoid_cross_joins_forced_broadcasts_python_udfs_and_single_partitions(
    spark, awkward_dir, plan_of, configure, package
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for name, job in get_package_jobs(package).items():
        flagged_operators = set(
            re.findall(
                "Cartesian|NestedLoop|Broadcast|Python|SinglePartition",
                plan_of(job(spark, awkward_dir)),
            )
        )
        # token_decimals is the only exception: it aggregates the mapped network names in a single partition.
        assert flagged_operators == (
            {"SinglePartition"} if name == "token_decimals" else set()
        ), name


@pytest.mark.parametrize(
    "job, column",
    [
        (jobs.token_dex_stats, "token_in"),
        (jobs.active_addresses, "contract_address"),
        (jobs.transactions_over_time, "contract_address"),
    ],
)
def test_single_token_report_uses_one_scan_with_pushed_filters(
    spark, awkward_dir, plan_of, job, column
):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)\], ReadSchema",
        plan_of(job(spark, awkward_dir, network="north", token="0xA1")),
    )
    for predicate in [
        "EqualTo(network,north)",
        f"EqualTo({column},0xa1)",
        "LessThan(block_timestamp",
    ]:
        assert predicate in pushed_filters


def test_single_pool_report_pushes_address_filter_to_every_scan(
    spark, awkward_dir, plan_of
):
    plan = plan_of(jobs.pool_tvl(spark, awkward_dir, network="north", pool="0xC1"))
    scans = re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan)
    assert scans and all(
        re.search(r"(EqualTo|In)\((user|token)_address", pushed_filters)
        for pushed_filters in scans
    )


@pytest.mark.parametrize(
    "report", ["dex_stats", "token_activity", "token_prices", "pool_tvl"]
)
def test_requested_reports_push_time_filter_to_every_fact_scan(
    spark, awkward_dir, plan_of, report
):
    plan = plan_of(get_all_jobs()[f"requested_{report}"](spark, awkward_dir))
    scans = re.findall(
        r"FileScan parquet \[[^]]*(?:block_timestamp|price_hour).*PushedFilters: \[(.*?)\], Read",
        plan,
    )
    assert scans and all(
        re.search(r"GreaterThanOrEqual\((block_timestamp|price_hour)", pushed_filters)
        for pushed_filters in scans
    )


def test_pool_turnover_does_not_rescan_swaps_or_balances(spark, awkward_dir):
    input_files = jobs.pool_turnover(spark, awkward_dir).inputFiles()
    assert not any(
        "dex_swaps" in file or "balance_deltas" in file for file in input_files
    )


def test_weekly_price_join_splits_skewed_token(spark, configure):
    configure(SMALL_CLUSTER_CONF)
    key_exprs = ["string(id % 1) AS network", "string(id % 1) AS symbol", "'w' AS freq"]
    period_exprs = [
        f"2818L AS {name}" for name in ("since", "until", "first_period", "last_period")
    ]
    balance_intervals_df = spark.range(3000).selectExpr(
        *key_exprs,
        *period_exprs,
        "string(id) AS user_address",
        "array('a') AS contracts",
        "1D AS current_bal",
    )
    prices_df = spark.range(1).selectExpr(
        *key_exprs,
        "'a' AS token_address",
        "TIMESTAMP '2024-01-01' AS price_hour",
        "1D AS price",
    )
    assert (
        largest_task_share(join_opening_prices(balance_intervals_df, prices_df)) < 0.2
    )


def test_scans_prune_unused_columns(spark, awkward_dir, plan_of):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        re.sub(r"#\d+L?", "", plan_of(jobs.active_addresses(spark, awkward_dir))),
    )
    key_columns = "network,block_timestamp,contract_address"
    assert sorted(scans) == [
        key_columns,
        f"{key_columns},origin_from_address,origin_to_address",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "pool_screen",
        "pool_yield_history",
        "paged_result_rows",
        "coin_markets",
        "stablecoin_volume_total",
        "macro_revisions",
    ],
)
def test_json_response_bodies_are_parsed_once(spark, awkward_dir, plan_of, name):
    result_df = get_all_jobs()[name](spark, awkward_dir)
    result_df.collect()
    assert plan_of(result_df).count("from_json(") == 1


@pytest.mark.parametrize(
    "name, tables",
    [("pool_tvl", 4), ("token_market_beta", 1), ("result_schema_union", 1)],
)
def test_reused_intermediate_result_is_computed_once(
    spark, awkward_dir, plan_of, name, tables
):
    result_df = get_all_jobs()[name](spark, awkward_dir)
    result_df.collect()
    assert plan_of(result_df).count("FileScan") == tables


def test_top_holdings_applies_window_group_limit_before_shuffle(
    spark, awkward_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(jobs.top_holdings(spark, awkward_dir))
    )


def test_lookup_splits_skewed_key_when_joining_to_aggregate(spark, configure):
    configure(SMALL_CLUSTER_CONF)
    facts_df = spark.range(0, 90_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    assert (
        largest_task_share(lookup(facts_df, facts_df.groupBy("key").count(), ["key"]))
        < 0.1
    )


def test_swap_exclusion_splits_skewed_transaction(spark, configure):
    configure(SMALL_CLUSTER_CONF)
    transfers_df = spark.range(0, 90_000, numPartitions=12).selectExpr(
        "string(id % 1) AS network",
        "string(if(id % 3 = 0, 0, id)) AS tx_hash",
        "sin(id) AS amount_usd",
    )
    assert (
        largest_task_share(
            without_swaps(transfers_df, transfers_df.filter("endswith(tx_hash, '7')"))
        )
        < 0.1
    )


def test_fan_out_join_distributes_skewed_key_across_partitions(spark, configure):
    configure(SMALL_CLUSTER_CONF)
    df = spark.range(200).selectExpr("id % 2 AS key", "id AS period")
    subscribers_df = spark.range(3000).selectExpr(
        "id DIV 2999 AS key", "id AS subscriber"
    )
    assert largest_task_share(fan_out_join(df, subscribers_df, ["key"])) < 0.15


def test_sort_distributes_identical_rows_across_partitions(spark, configure):
    configure(SMALL_CLUSTER_CONF)
    sorted_df = in_order(
        spark.range(0, 9000, numPartitions=12).selectExpr("id % 3 AS year"),
        F.desc("year"),
    )
    assert largest_task_share(sorted_df) < 0.15
    assert [row.year for row in sorted_df.collect()] == [2] * 3000 + [1] * 3000 + [
        0
    ] * 3000
