"""Jobs return the same results from a store as from plain files, and prune unneeded partitions and row groups."""

import inspect
import re
from pathlib import Path
from statistics import multimode

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.catalog import get_all_jobs, get_package_jobs, load_sql_statements
from ledgerloom.defaults import END
from ledgerloom.functions.periods import Span, TimeRange
from ledgerloom.ingest.jobs import (
    adhoc_sql_run,
    network_report_export,
    network_tables_load,
)
from ledgerloom.ingest.networks import store_by_network
from ledgerloom.onchain import jobs
from ledgerloom.onchain.flows import without_swaps
from ledgerloom.sources.schemas import CHAIN_SCHEMAS
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.storage.network_store import NetworkStore
from ledgerloom.storage.versions import get_current_version_path
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_rows_approx_equal,
    at,
    land,
    run_duckdb,
    count_scanned_rows,
    started_jobs,
    table,
    unreadable,
)

JOBS, SQL = get_all_jobs(), load_sql_statements()
NETWORK_JOBS = [
    name
    for name, job in JOBS.items()
    if name in SQL and "network" in inspect.signature(job).parameters
]
# Maps each address parameter to the result columns that may contain that address.
ADDRESS_COLUMNS_BY_ROLE = {
    "token": ["token_address", "contract_address", "base_token", "quote_token"],
    "wallet": ["wallet", "user_address"],
    "pool": ["pool_address"],
    "trader": ["trader"],
}
ADDRESS_JOB_CASES = [
    (name, role)
    for name in NETWORK_JOBS
    for role in ADDRESS_COLUMNS_BY_ROLE
    if role in inspect.signature(JOBS[name]).parameters
]
REQUEST_JOBS = [name for name in JOBS if name.startswith("requested_")]
SOURCE_TABLES = ["token_transfers", "dex_swaps"]
WEEK = {"start": "2024-01-03 12:00:00", "end": "2024-01-09 00:00:00", "freq": "d"}


def list_out_of_range_files(
    store_dir: str, **days_by_network: tuple[str, str]
) -> list[Path]:
    """List the store's files that belong to other networks or fall outside a network's inclusive date range."""

    def is_in_range(file: Path) -> bool:
        partition_values = dict(part.split("=") for part in file.parts if "=" in part)
        first_day, last_day = days_by_network.get(partition_values["chain"], ("9", "0"))
        return first_day <= partition_values.get("day", first_day) <= last_day

    files = [
        file
        for file in Path(store_dir).glob("v*/*/chain=*/**/*.parquet")
        if not is_in_range(file)
    ]
    assert files
    return files


@pytest.fixture(scope="module")
def store(spark, awkward_dir, tmp_path_factory) -> str:
    store_dir = tmp_path_factory.mktemp("store")
    store_by_network(spark, awkward_dir, str(store_dir))
    for name in ("ordered_swaps", "report_requests"):
        land(store_dir, name, pq.read_table(f"{awkward_dir}/{name}.parquet"))
    return str(store_dir)


@pytest.fixture(scope="module")
def bucketed(spark, own_catalog, awkward_dir, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("bucketed") / "o'clock store")
    store_by_network(spark, awkward_dir, store_dir, SOURCE_TABLES, buckets=3)
    return store_dir


def test_all_onchain_jobs_accept_network_parameter():
    assert all(
        "network" in inspect.signature(job).parameters
        for job in get_package_jobs("onchain").values()
    )


def test_all_rows_are_stored_unchanged(spark, awkward_dir, store, bucketed):
    for store_dir, names in [(store, CHAIN_SCHEMAS), (bucketed, SOURCE_TABLES)]:
        for name in names:
            assert_matches_sql(
                read_table(spark, store_dir, name), f"FROM {name}", awkward_dir
            )


@pytest.mark.parametrize("buckets", [0, 2])
def test_date_partitioned_write_scans_source_once(
    spark, own_catalog, tmp_path, buckets
):
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda swap_id: rows_read.add(1) or swap_id, "string"
    ).asNondeterministic()
    swaps = table(
        spark,
        "dex_swaps",
        [{"swap_id": str(day), "block_timestamp": at(day=day)} for day in range(1, 6)],
    )
    NetworkStore(spark, str(tmp_path), buckets).write(
        "dex_swaps", swaps.withColumn("swap_id", counting_udf("swap_id"))
    )
    assert rows_read.value == 5


def test_skewed_partition_is_split_into_sorted_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    for batch in range(4):
        tokens = ["0xbusy" if i % 2 else f"0xa{i * 7 % 50}" for i in range(1000)]
        transfers = [
            {"contract_address": token, "tx_hash": f"{batch}-{i}"}
            for i, token in enumerate(tokens)
        ]
        land(tmp_path, "token_transfers", transfers)
    store_by_network(spark, str(tmp_path), str(tmp_path / "store"), ["token_transfers"])
    tokens_per_file = [
        pq.ParquetFile(file).read()["contract_address"].to_pylist()
        for file in tmp_path.glob("store/**/*.parquet")
    ]
    assert sum(map(len, tokens_per_file)) == 4000 and all(
        tokens == sorted(tokens) for tokens in tokens_per_file
    )
    assert max(tokens.count("0xbusy") for tokens in tokens_per_file) <= 1000


def test_null_keys_and_duplicate_rows_are_stored_and_counted(spark, tmp_path):
    for name in CHAIN_SCHEMAS:
        time_col = "price_hour" if name == "prices_hourly" else "block_timestamp"
        rows = [
            {time_col: at()},
            {time_col: None},
            {time_col: at(), "network": None},
            {time_col: at(), "network": ""},
        ]
        for _ in range(2):
            land(
                tmp_path,
                name,
                [{}, {"network": None}] if name == "current_balances" else rows,
            )
    assert_matches_sql(
        network_tables_load(spark, str(tmp_path)), SQL["network_tables_load"], tmp_path
    )


@pytest.mark.parametrize("name", NETWORK_JOBS)
def test_network_filter_prunes_other_networks(spark, awkward_dir, store, name):
    north_sql = (
        f"FROM ({SQL[name].strip().removesuffix(';')}\n) WHERE network = 'north'"
    )
    with unreadable(list_out_of_range_files(store, north=("0", "9"))):
        assert_matches_sql(
            JOBS[name](spark, store, network="north"), north_sql, awkward_dir
        )


@pytest.mark.parametrize("name, role", ADDRESS_JOB_CASES)
def test_address_filter_returns_matching_rows_of_full_report(
    spark, awkward_dir, sample_dir, store, name, role
):
    # The edge-case dataset contains no depegs or airdrops, so those jobs use the sample dataset.
    plain_dir, job_dir = (
        (sample_dir, sample_dir)
        if name in ("stablecoin_depegs", "airdrop_outcomes")
        else (awkward_dir, store)
    )
    unfiltered_sql = f"FROM ({SQL[name].strip().removesuffix(';')}\n)"
    full_report = run_duckdb(unfiltered_sql, plain_dir)
    columns = [
        column
        for column in ADDRESS_COLUMNS_BY_ROLE[role]
        if column in full_report.column_names
    ]
    address = min(multimode(full_report[columns[0]].drop_null().to_pylist()))
    filtered_df = JOBS[name](
        spark, job_dir, **{role: iter([address.upper(), "0xUnknown"])}
    )
    assert_matches_sql(
        filtered_df,
        f"{unfiltered_sql} WHERE '{address}' IN ({', '.join(columns)})",
        plain_dir,
    )


def test_empty_address_list_returns_no_rows(spark, store):
    assert_rows_approx_equal(jobs.token_daily_summary(spark, store, token=[]), [])
    assert_rows_approx_equal(jobs.wallet_returns(spark, store, wallet=[]), [])


@pytest.mark.parametrize("network", ["süd/2", "", "nowhere"])
def test_network_filter_handles_special_empty_and_unknown_names(
    spark, awkward_dir, store, bucketed, network
):
    for data_dir in (awkward_dir, store, bucketed):
        swaps = read_table(spark, data_dir, "dex_swaps", network)
        assert_matches_sql(
            swaps, f"FROM dex_swaps WHERE network = '{network}'", awkward_dir
        )


@pytest.mark.parametrize(
    "job, arguments, days",
    [
        (jobs.token_dex_stats, WEEK | {"token": "0xA1"}, ("2024-01-03", "2024-01-09")),
        (
            jobs.token_dex_stats,
            WEEK | {"token": "0xA1", "freq": "w"},
            ("2024-01-01", "2024-01-14"),
        ),
        (
            jobs.active_addresses,
            WEEK | {"token": ["0xa1", "0xd70"], "freq": "h"},
            ("2024-01-03", "2024-01-09"),
        ),
        (
            jobs.transactions_over_time,
            WEEK | {"token": "0xa2", "freq": "m"},
            ("2024-01-01", "2024-01-31"),
        ),
        (jobs.pool_tvl, WEEK | {"pool": "0xC1"}, ("2024-01-03", "2024-01-09")),
        (
            jobs.token_prices,
            {"start": "2024-01-10 05:00:00", "frequencies": ["d", "w"]},
            ("2024-01-08", "9"),
        ),
    ],
)
def test_address_query_prunes_days_outside_requested_periods(
    spark, awkward_dir, store, configure, job, arguments, days
):
    configure({"spark.sql.session.timeZone": "Pacific/Chatham"})
    expected = as_tuples(job(spark, awkward_dir, network="north", **arguments))
    assert expected
    with unreadable(list_out_of_range_files(store, north=days)):
        assert_rows_approx_equal(
            job(spark, store, network="north", **arguments), expected
        )


@pytest.mark.parametrize("network", ["north", None])
@pytest.mark.parametrize(
    "times, first, last",
    [
        (
            Span.between("2024-01-03 12:00:00", "2024-01-04 23:00:00").times(),
            "2024-01-03",
            "2024-01-04",
        ),
        (Span.between("2024-01-03", "2024-01-05", "w").history(), "0", "2024-01-07"),
        (TimeRange(since="TIMESTAMP '2024-01-08 23:59:59Z'"), "2024-01-08", "9"),
        (Span.between("1999-01-01", "1999-01-02").times(), "1999-01-01", "1999-01-02"),
    ],
)
def test_file_listing_skips_days_outside_time_range(
    spark, awkward_dir, store, configure, network, times, first, last
):
    configure({"spark.sql.session.timeZone": "Pacific/Chatham"})
    all_files = read_table(spark, store, "dex_swaps", network).inputFiles()
    store_df, plain_df = (
        read_table(spark, data_dir, "dex_swaps", network, times)
        for data_dir in (store, awkward_dir)
    )
    assert set(store_df.inputFiles()) == {
        file for file in all_files if first <= re.search("day=([^/]*)", file)[1] <= last
    }
    assert len(store_df.inputFiles()) < len(all_files)
    assert_rows_approx_equal(store_df, as_tuples(plain_df))


def test_listing_one_week_of_long_history_starts_no_spark_job(spark, tmp_path):
    land(
        tmp_path,
        "dex_swaps",
        [{"swap_id": str(day), "block_timestamp": at(day=day)} for day in range(1, 61)],
    )
    store_by_network(spark, str(tmp_path), str(tmp_path / "store"), ["dex_swaps"])
    with started_jobs(spark) as planning_jobs:
        week_df = read_table(
            spark,
            str(tmp_path / "store"),
            "dex_swaps",
            "net",
            Span.between(**WEEK).times(),
        )
    assert not planning_jobs
    assert_rows_approx_equal(
        week_df.select("swap_id"), [(str(day),) for day in range(3, 10)]
    )


def test_adhoc_sql_and_daily_report_prune_other_networks(spark, awkward_dir, store):
    report_sql = f"FROM ({SQL['daily_network_activity']}\n) WHERE network = 'north'"
    with unreadable(list_out_of_range_files(store, north=("0", "9"))):
        swaps = adhoc_sql_run(spark, store, "SELECT * FROM north_dex_swaps", ["north"])
        assert_matches_sql(swaps, "FROM dex_swaps WHERE network = 'north'", awkward_dir)
        assert_matches_sql(
            network_report_export(spark, store, "north").drop("csv_file"),
            report_sql,
            awkward_dir,
        )


@pytest.mark.parametrize("name", REQUEST_JOBS)
def test_request_jobs_on_store_match_reference_sql(spark, awkward_dir, store, name):
    assert_matches_sql(JOBS[name](spark, store), SQL[name], awkward_dir)


@pytest.mark.parametrize("name", REQUEST_JOBS)
def test_request_jobs_prune_unrequested_networks_and_days(
    spark, awkward_dir, store, tmp_path, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    addresses = {
        "dex_stats": "0xa1",
        "transactions": "0xa1",
        "pool_tvl": "0xc1",
        "wallet_flows": "0xb1",
    }
    start_dates = {"north": "2024-01-03 12:00:00", "island": "2024-01-08 00:00:00"}
    common_fields = {"freq": "d", "token_addresses": ["0xa1", "0xa2"]}
    requests = [
        common_fields
        | {
            "report": report,
            "address": address,
            "network": network,
            "start_date": start,
        }
        for report, address in [*addresses.items(), ("token_prices", None)]
        for network, start in start_dates.items()
    ]
    land(
        tmp_path,
        "report_requests",
        [request | {"request_id": i} for i, request in enumerate(requests)],
    )
    accepts_end = "end" in inspect.signature(JOBS[name]).parameters
    arguments, last_day = (
        ({"end": "2024-01-09"}, "2024-01-09") if accepts_end else ({}, "9")
    )
    days_by_network = {
        network: ("0" if "flows" in name else start[:10], last_day)
        for network, start in start_dates.items()
    }

    expected = as_tuples(
        JOBS[name](spark, str(tmp_path), chain_dir=awkward_dir, **arguments)
    )
    assert expected
    with unreadable(list_out_of_range_files(store, **days_by_network)):
        assert_rows_approx_equal(
            JOBS[name](spark, str(tmp_path), chain_dir=store, **arguments), expected
        )


def test_empty_request_table_reads_no_store_files(spark, empty_dir, store):
    with unreadable(list_out_of_range_files(store)):
        assert_rows_approx_equal(
            JOBS["requested_dex_stats"](spark, empty_dir, chain_dir=store), []
        )


@pytest.mark.parametrize("name", sorted(set(REQUEST_JOBS) - {"requested_pool_tvl"}))
def test_request_planning_starts_no_spark_job(
    spark, awkward_dir, store, configure, name
):
    # Raise the threshold so Spark does not launch a job to list the store's many partition directories.
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"})
    with started_jobs(spark) as planning_jobs:
        results = [JOBS[name](spark, data_dir) for data_dir in (awkward_dir, store)]
    with started_jobs(spark) as execution_jobs:
        results[0].first()
    assert execution_jobs and not planning_jobs


@pytest.fixture(scope="module")
def crowded_day(spark, tmp_path_factory) -> tuple[str, str]:
    """Return source and store paths with 40,000 synthetic rows per table, all on one day, across 400 unsorted tokens."""
    source_dir = tmp_path_factory.mktemp("crowded")
    seed_rows = [
        (i, f"0xa{i * 7 % 400}", f"0xb{i * 11 % 30_011}") for i in range(40_000)
    ]
    transfers = [
        {
            "tx_hash": f"0xf{i}",
            "contract_address": token,
            "from_address": wallet,
            "to_address": f"{wallet}1",
        }
        for i, token, wallet in seed_rows
    ]
    land(
        source_dir,
        "token_transfers",
        [transfer | {"amount_usd": 1.0} for transfer in transfers],
    )
    sides = [("token_in", "token_out"), ("token_out", "token_in")]
    swaps = [
        dict(zip(sides[i // 400 % 2], (token, "0xe"))) | {"swap_id": str(i)}
        for i, token, _ in seed_rows
    ]
    land(source_dir, "dex_swaps", swaps)
    land(
        source_dir,
        "prices_hourly",
        [
            {"token_address": row[1], "price_hour": at(), "price": row[0]}
            for row in seed_rows
        ],
    )
    store_by_network(
        spark,
        str(source_dir),
        str(source_dir / "store"),
        [*SOURCE_TABLES, "prices_hourly"],
        row_group_bytes=16 << 10,
    )
    return str(source_dir), str(source_dir / "store")


@pytest.mark.parametrize(
    "job, table_name, arguments",
    [
        (jobs.token_dex_stats, "dex_swaps", {"token": "0xA123"}),
        (jobs.active_addresses, "token_transfers", {"token": "0xA123"}),
        (jobs.token_prices, "prices_hourly", {"tokens": ["0xA123", "0xA7"]}),
        (jobs.wallet_flows, "token_transfers", {"wallet": "0xB2001"}),
        (jobs.wallet_net_flows, "token_transfers", {"wallet": "0xB2001"}),
        (jobs.token_daily_summary, "dex_swaps", {"token": "0xA123"}),
        (jobs.exact_token_volume, "token_transfers", {"token": "0xA123"}),
        (jobs.token_volatility, "prices_hourly", {"token": "0xA123"}),
    ],
)
def test_address_filter_prunes_row_groups(
    spark, crowded_day, configure, job, table_name, arguments
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1"}
    )
    plain_df, store_df = (
        job(spark, data_dir, network="net", **arguments) for data_dir in crowded_day
    )
    assert count_scanned_rows(plain_df, table_name) == 40_000
    assert 0 < count_scanned_rows(store_df, table_name) < 6000
    assert_rows_approx_equal(store_df, as_tuples(plain_df))


def test_bucketed_transfers_and_swaps_join_without_shuffle(
    spark, awkward_dir, bucketed, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for network in (None, "north"):
        non_swap_df = without_swaps(
            *read_tables(spark, bucketed, *SOURCE_TABLES, network=network)
        )
        assert_rows_approx_equal(
            non_swap_df,
            as_tuples(
                without_swaps(
                    *read_tables(spark, awkward_dir, *SOURCE_TABLES, network=network)
                )
            ),
        )
        assert (
            "Exchange" not in plan_of(non_swap_df)
            and plan_of(non_swap_df).count("Bucketed: true") == 2
        )


@pytest.mark.parametrize(
    "name", ["wallet_flows", "wallet_net_flows", "swap_exclusion_audit"]
)
def test_bucketed_tables_are_registered_when_missing_from_catalog(
    spark, awkward_dir, bucketed, configure, plan_of, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for catalog_table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {catalog_table.name}")
    result = JOBS[name](spark, bucketed)
    assert_matches_sql(result, SQL[name], awkward_dir)
    assert not re.search(r"Exchange hashpartitioning\(.*tx_hash", plan_of(result))


def test_empty_tables_can_be_bucketed(spark, empty_dir, tmp_path):
    assert_rows_approx_equal(
        network_tables_load(spark, empty_dir, str(tmp_path), buckets=2), []
    )
    assert_rows_approx_equal(
        jobs.wallet_flows(spark, str(tmp_path), strict_nulls=True), []
    )


def test_load_is_skipped_unless_files_or_options_change(spark, tmp_path):
    def load(**options) -> str:
        store_by_network(
            spark, str(tmp_path), str(tmp_path / "store"), ["dex_swaps"], **options
        )
        return get_current_version_path(spark, str(tmp_path / "store"))

    land(tmp_path, "dex_swaps", [{"swap_id": "first"}])
    versions = [load(), load()]
    land(tmp_path, "dex_swaps", [{"swap_id": "second"}])
    versions += [load(), load(buckets=2)]
    assert versions[0] == versions[1] and len(set(versions)) == 3
    assert_rows_approx_equal(
        read_table(spark, str(tmp_path / "store"), "dex_swaps").select("swap_id"),
        [("first",), ("second",)],
    )


def test_warns_only_when_end_is_omitted(spark, empty_dir, caplog):
    for end in (None, str(END)):
        jobs.token_dex_stats(spark, empty_dir, end=end)
    assert not caplog.messages
    jobs.token_dex_stats(spark, empty_dir)
    assert "stops at 2024-02-04" in caplog.text
