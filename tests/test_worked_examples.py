"""Small test cases with hand-calculated expected results. All rows and response bodies are synthetic."""

import math
from datetime import date

import pytest

from ledgerloom.functions.periods import Span
from ledgerloom.offchain import coins, macro, markets, quality, yields
from ledgerloom.onchain import holdings, overviews, pools, prices, risk, trading
from ledgerloom.onchain.keys import ZERO_ADDRESS
from ledgerloom.reports import answers
from tests.support import assert_rows_approx_equal, at, response, table

NEW_YEAR_EPOCH_SECONDS = 1_704_067_200
DAY_1, DAY_2, DAY_3 = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def chain_map(spark):
    pairs = [("eth", "main"), ("eth-old", "main"), ("arb-one", "arb")]
    return table(
        spark,
        "chain_map",
        [{"platform": platform, "network": network} for platform, network in pairs],
    )


def swap(
    token_in: str | None,
    amount_in: float | None,
    token_out: str | None,
    amount_out: float | None,
    **columns: object,
) -> dict:
    return {
        "swap_id": "s",
        "token_in": token_in,
        "amount_in": amount_in,
        "token_out": token_out,
        "amount_out": amount_out,
    } | columns


def make_close_prices_df(spark, **prices_by_token: list):
    rows = [
        {
            "token_address": token,
            "symbol": token.upper(),
            "price_hour": at(day=day),
            "price": price,
        }
        for token, daily_prices in prices_by_token.items()
        for day, price in enumerate(daily_prices, 1)
    ]
    return table(spark, "prices_hourly", rows)


def make_requests_df(spark, report: str, *rows: dict):
    defaults = {"report": report, "freq": "d"}
    return table(
        spark,
        "report_requests",
        [
            defaults | {"request_id": request_id} | row
            for request_id, row in enumerate(rows, 1)
        ],
    )


def test_pool_screen_ranks_latest_records_that_pass_filters(spark):
    def make_pool(name, apy_change, volume=2e6, stablecoin=True):
        return {
            "pool": name,
            "apyPct7D": apy_change,
            "volumeUsd7d": volume,
            "stablecoin": stablecoin,
        }

    records = [
        make_pool("b", 1),
        make_pool("a", 1),
        make_pool("c", None),
        make_pool("d", 9),
        make_pool("d", 0.5),
        make_pool("e", 9, 1e6),
    ]
    pools_response = response(
        "pools",
        "all",
        {"data": [*records, make_pool("f", 9, stablecoin=None), make_pool(None, 9)]},
    )
    result_df = yields.pool_screen(
        table(spark, "yield_responses", [pools_response, pools_response])
    )
    assert_rows_approx_equal(
        result_df.select("rank", "pool", "apy_pct_7d"),
        [(1, "a", 1.0), (2, "b", 1.0), (3, "d", 0.5), (4, "c", None)],
    )


def test_token_contracts_uses_last_platform_per_network(spark, chain_map):
    responses = [
        response("coin", "x", {"id": "x", "platforms": {"eth": "0xSTALE"}}),
        response(
            "coin",
            "x",
            {
                "id": "x",
                "platforms": {
                    "eth-old": "0xA",
                    "eth": None,
                    "arb-one": "0xB",
                    "ETH": "0xC",
                },
            },
        ),
        response("coin", "x", {"platforms": {"eth": "0xNOID"}}),
        response("coin", "y", {"id": "y", "platforms": {}}),
    ]
    result_df = coins.token_contracts(
        table(spark, "market_responses", responses), chain_map
    )
    assert_rows_approx_equal(result_df, [("x", "main", None), ("x", "arb", "0xB")])


def test_token_decimals_uses_default_only_when_field_is_missing(spark, chain_map):
    platforms_by_coin = {
        "stated": {
            "eth": {"decimal_place": 8},
            "eth-old": {"decimal_place": 18},
            "arb-one": {},
        },
        "null": {"eth": {"decimal_place": None}},
        "unmapped": {"other": {"decimal_place": 9}},
        "bare": {},
    }
    responses = [
        response("coin", coin_id, {"id": coin_id, "detail_platforms": platforms})
        for coin_id, platforms in platforms_by_coin.items()
    ]
    assert_rows_approx_equal(
        coins.token_decimals(table(spark, "market_responses", responses), chain_map),
        [
            ("stated", "main", 18),
            ("stated", "arb", 6),
            ("null", "main", None),
            ("bare", "main", 6),
            ("bare", "arb", 6),
        ],
    )


def test_token_spot_price_uses_only_latest_successful_response(spark):
    responses = [
        response("spot", "0xAB", {"0xab": {"usd": 1}}),
        response("spot", "0xab", {"0xAb": {"eur": 7, "usd": 2}}),
        response("spot", "0xab", {"0xab": {"usd": 3}}, http_status=429),
        response("spot", "0xc", {"0xc": {"usd": 4}}),
        response("spot", "0xc", {}),
        response("spot", "0xd", "<html>"),
    ]
    result_df = markets.token_spot_price(
        table(spark, "market_responses", responses)
    ).drop("platform", "quote_currency")
    assert_rows_approx_equal(
        result_df, [("0xab", 2.0, at()), ("0xc", None, at()), ("0xd", None, None)]
    )


def test_coin_price_history_filters_to_requested_range_and_keeps_latest_per_timestamp(
    spark,
):
    start_ms = 1000 * NEW_YEAR_EPOCH_SECONDS
    request_params = {
        "from_ts": NEW_YEAR_EPOCH_SECONDS,
        "to_ts": NEW_YEAR_EPOCH_SECONDS + 1,
    }
    responses = [
        response(
            "range",
            "x",
            {
                "prices": [
                    [start_ms - 1, 1],
                    [start_ms, 2],
                    [start_ms + 1000, 3],
                    [start_ms + 1001, 4],
                ]
            },
            request=request_params,
        ),
        response(
            "range", "x", {"prices": [[start_ms, 5], [start_ms, None], [None, 6]]}
        ),
    ]
    result_df = markets.coin_price_history(table(spark, "market_responses", responses))
    assert_rows_approx_equal(
        result_df, [("x", "usd", at(), None), ("x", "usd", at("00:00:01"), 3.0)]
    )


def test_coin_list_and_asset_platforms_keep_latest_record_per_id(spark, chain_map):
    responses = [
        response(
            "list",
            "all",
            [
                {"id": "x", "name": "Old", "platforms": {"eth": "0x1"}},
                {"id": "gone", "symbol": "g"},
            ],
        ),
        response(
            "list",
            "all",
            [{"id": "x", "platforms": {"": "0xA", "arb-one": None}}, {"name": "no id"}],
        ),
        response(
            "platforms",
            "all",
            [
                {"id": "eth", "name": "Old"},
                {"id": "eth", "chain_identifier": 2**60},
                {"id": "ETH"},
            ],
        ),
    ]
    responses_df = table(spark, "market_responses", responses)
    expected_coins = [
        ("x", "", "0xA", None, None),
        ("x", "arb-one", None, None, None),
        ("gone", None, None, "g", None),
    ]
    assert_rows_approx_equal(coins.coin_list(responses_df), expected_coins)
    assert_rows_approx_equal(
        coins.asset_platforms(responses_df, chain_map),
        [("eth", None, 2**60, "main"), ("ETH", None, None, None)],
    )


def test_macro_observations_filters_by_date_only_when_both_bounds_are_set(spark):
    body = {
        "observations": [
            {"date": day}
            for day in ("2024-01-01", "2024-01-02", "2024-01-02", "2024-02-30")
        ]
    }
    responses = [
        response(
            "observations",
            "both",
            body,
            request={"start_date": DAY_2, "end_date": date(2024, 12, 31)},
        ),
        response("observations", "lone", body, request={"start_date": DAY_2}),
    ]
    result_df = macro.macro_observations(
        table(spark, "macro_responses", responses)
    ).select("series", "position")
    assert_rows_approx_equal(
        result_df,
        [("both", 1), ("both", 2), *(("lone", position) for position in range(4))],
    )


def test_download_resumes_at_first_page_when_no_page_is_valid(spark):
    invalid_pages_df = table(
        spark,
        "market_responses",
        [response("markets", "all", [{}], page=page) for page in (None, 0)],
    )
    result_df = quality.download_resume_points(
        table(spark, "query_responses", []), invalid_pages_df
    )
    assert_rows_approx_equal(result_df, [("markets", 1, "missing_page", 1, 0, 0)])


def test_token_net_volume_counts_routed_volume_only_within_a_transaction(spark):
    route = [swap("a", 1.0, "b", 10.0), swap("b", 8.0, "c", None)]
    swaps_df = table(
        spark,
        "dex_swaps",
        [row | {"tx_hash": tx_hash} for tx_hash in ("t", None) for row in route],
    )
    result_df = trading.token_net_volume(swaps_df).drop("network", "day")
    assert_rows_approx_equal(
        result_df, [("a", 0.0, 2.0, 0.0), ("b", 12.0, 8.0, 8.0), ("c", 0.0, 0.0, 0.0)]
    )


def test_trader_markouts_treats_zero_output_as_loss_and_counts_all_swaps(spark):
    rows = [
        swap("a", 5.0, "b", 0.0),
        swap("a", 0.0, "b", 1.0),
        swap("a", None, "b", 7.0),
        swap("a", 1.0, None, 1.0),
    ]
    swaps_df = table(
        spark, "dex_swaps", [row | {"origin_from_address": "w"} for row in rows]
    )
    assert_rows_approx_equal(
        trading.trader_markouts(
            swaps_df, make_close_prices_df(spark, a=[1.0, 2.0, 9.0], b=[3.0])
        ),
        [("net", "w", 4, 2, 3.0, 10.0, -7.0)],
    )


def test_pair_candles_normalizes_prices_across_swap_directions(spark):
    rows = [
        swap("a", 1.0, "b", 2.0, tx_hash="1"),
        swap("b", 12.0, "a", 3.0, tx_hash="2"),
        swap("a", 1.0, "b", 3.0),
    ]
    candles_df = trading.pair_candles(
        table(spark, "dex_swaps", [*rows, swap("a", 0.0, "b", 9.0)])
    )
    assert_rows_approx_equal(
        candles_df, [("net", "a", "b", at(), 2.0, 4.0, 2.0, 3.0, 5.0, 17.0, 3.4, 3)]
    )


def test_token_supply_changes_uses_corrected_amount_of_reingested_mint(spark):
    mint = {
        "tx_hash": "t",
        "contract_address": "a",
        "from_address": ZERO_ADDRESS,
        "amount": 100.0,
    }
    burn = {
        "contract_address": "a",
        "to_address": ZERO_ADDRESS,
        "amount": 1.0,
        "block_timestamp": at(day=2),
    }
    transfers_df = table(
        spark,
        "token_transfers",
        [mint, mint | {"amount": 101.0, "inserted_at": at(day=3)}, burn, burn],
    )
    result_df = overviews.token_supply_changes(transfers_df)
    assert_rows_approx_equal(
        result_df,
        [("net", "a", DAY_1, 101.0, 0.0, 101.0), ("net", "a", DAY_2, 0.0, 1.0, 100.0)],
    )


def test_price_spikes_requires_no_minimum_sample_size(spark):
    price_rows = [
        {"token_address": "a", "price_hour": at(time_of_day), "price": price}
        for time_of_day, price in [("01:00", 1.0), ("02:00", 9.0)]
    ]
    assert_rows_approx_equal(
        prices.price_spikes(table(spark, "prices_hourly", price_rows)),
        [("net", "a", at("01:00"), 1.0, 5.0, 0.2)],
    )


def test_impermanent_loss_and_volatility_when_price_quadruples_and_reverts(spark):
    prices_df = make_close_prices_df(
        spark, a=[1.0, 4.0, 1.0, None], b=[2.0, 2.0, 2.0, 2.0]
    )
    swaps_df = table(
        spark, "dex_swaps", [swap("a", 1.0, "b", 1.0), swap("b", 1.0, "a", 1.0)]
    )
    assert_rows_approx_equal(
        risk.impermanent_loss(swaps_df, prices_df),
        [("net", "a", "b", DAY_1, DAY_3, 0.0, 0.2)],
    )
    expected_volatility = math.log(4) * math.sqrt(2 * 365)
    assert_rows_approx_equal(
        risk.token_volatility(prices_df),
        [
            ("net", "a", 3, 2, expected_volatility, 0.75, 1.0),
            ("net", "b", 4, 3, 0.0, 0.0, 1.0),
        ],
    )


def test_correlation_and_beta_when_one_token_has_triple_the_log_returns(spark):
    prices_df = make_close_prices_df(
        spark, a=[1.0, 2.0, 1.0, 4.0], b=[1.0, 8.0, 1.0, 64.0]
    )
    swaps_df = table(
        spark, "dex_swaps", [swap("a", 1.0, "b", 1.0), swap("a", 1.0, "c", 1.0)]
    )
    assert_rows_approx_equal(
        risk.pair_return_correlation(swaps_df, prices_df),
        [("net", "a", "b", 3, 1.0), ("net", "a", "c", 0, None)],
    )
    assert_rows_approx_equal(
        risk.token_market_beta(prices_df, 3),
        [("net", "a", 3, 0.0, 0.5, 1.0), ("net", "b", 3, 0.0, 1.5, 1.0)],
    )


def test_pool_turnover_uses_as_of_balance_and_price(spark):
    swaps_df = table(
        spark,
        "dex_swaps",
        [swap("a", 5.0, "b", 1.0, block_timestamp=at(day=day)) for day in (1, 3, 3)],
    )
    balance_row = {
        "user_address": "pool",
        "contract_address": "a",
        "current_bal": 40.0,
        "block_timestamp": at(day=2),
    }
    result_df = pools.pool_turnover(
        swaps_df,
        table(spark, "balance_deltas", [balance_row]),
        make_close_prices_df(spark, a=[1.0, 2.0]),
    )
    assert_rows_approx_equal(
        result_df.drop("network", "pool_address"),
        [(DAY_1, 1, 5.0, None, None), (DAY_3, 2, 20.0, 80.0, 0.25)],
    )


def test_dex_stats_returns_full_periods_even_past_end_date(spark):
    swaps_df = table(
        spark,
        "dex_swaps",
        [
            swap("b", 1.0, "a", 2.0, block_timestamp=at(day=day))
            for day in (0, 1, 7, 7, 40)
        ],
    )
    requests_df = make_requests_df(
        spark,
        "dex_stats",
        {"address": "A", "start_date": "2024-01-03 12:00:00", "freq": "W"},
        {"address": "a", "start_date": "2024-02-09 12:00:00"},
        {"address": "a", "start_date": "soon"},
    )
    result_df = answers.dex_stats(requests_df, swaps_df, end="2024-01-04").select(
        "request_id", "dt", "buying_volume"
    )
    assert_rows_approx_equal(result_df, [(1, at(), 6.0), (2, at(day=40), 2.0)])


def test_pool_tvl_ignores_balances_before_request_start(spark):
    balance_row = {
        "user_address": "pool",
        "contract_address": "a",
        "symbol": "A",
        "current_bal": 10.0,
    }
    requests_df = make_requests_df(
        spark,
        "pool_tvl",
        *(
            {"address": "POOL", "start_date": f"2024-01-0{day} 00:00:00"}
            for day in (1, 2, 3)
        ),
    )
    result_df = answers.pool_tvl(
        requests_df,
        table(spark, "current_balances", [balance_row | {"usd_value_now": 1.0}]),
        table(
            spark, "balance_deltas", [balance_row, balance_row | {"current_bal": 20.0}]
        ),
        make_close_prices_df(spark, a=[2.0, 3.0, 4.0]),
        end="2024-01-02",
    )
    expected = [
        (1, at(), 15.0, 30.0),
        (1, at(day=2), 15.0, 45.0),
        (2, at(day=2), None, None),
    ]
    assert_rows_approx_equal(
        result_df.select("request_id", "dt", "current_bal", "total_tvl"), expected
    )


def test_token_activity_counts_senders_and_receivers_and_zero_fills_inactive_days(
    spark,
):
    transfer = {
        "contract_address": "a",
        "tx_hash": "t1",
        "origin_from_address": "ada",
        "origin_to_address": "bo",
    }
    overrides = [
        {"tx_hash": None, "origin_from_address": "bo", "origin_to_address": None},
        {"network": "far", "tx_hash": "t2"},
    ]
    transfers_df = table(
        spark,
        "token_transfers",
        [transfer, transfer, *(transfer | override for override in overrides)],
    )
    requests_df = make_requests_df(
        spark,
        "active_addresses",
        {"address": "A", "start_date": "2024-01-01 18:00:00"},
        {
            "address": "a ",
            "start_date": "2024-01-01 18:00:00",
            "report": "transactions",
            "freq": "m",
        },
        {"address": "a", "start_date": "2024-02-30 00:00:00"},
    )
    assert_rows_approx_equal(
        answers.token_activity(requests_df, transfers_df, end="2024-01-02"),
        [(1, at(), 2, 1), (1, at(day=2), 0, 0), (2, at(), 0, 0)],
    )


def test_token_prices_aggregates_tokens_with_same_symbol(spark):
    quotes = [
        ("a", "S", 0, 99.0),
        ("a", "S", 1, 3.0),
        ("a", "S", 1, 3.0),
        ("b", "S", 1, 0.0),
        ("c", "S", 1, 99.0),
        ("b", None, 2, None),
    ]
    rows = [
        {
            "token_address": token,
            "symbol": symbol,
            "price_hour": at(day=day),
            "price": price,
        }
        for token, symbol, day, price in quotes
    ]
    token_lists = (["A", "a", None, "b"], [], None)
    requests_df = make_requests_df(
        spark,
        "token_prices",
        *(
            {"token_addresses": tokens, "start_date": "2024-01-01 18:00:00"}
            for tokens in token_lists
        ),
    )
    result_df = answers.token_prices(requests_df, table(spark, "prices_hourly", rows))
    assert_rows_approx_equal(
        result_df, [(1, at(), "S", 2.0), (1, at(day=2), None, None)]
    )


def make_transfer(
    tx_hash: str | None,
    sender: str,
    receiver: str,
    amount_usd: float | None,
    day: int = 1,
) -> dict:
    addresses = {"from_address": sender, "to_address": receiver}
    return addresses | {
        "tx_hash": tx_hash,
        "contract_address": "a",
        "amount_usd": amount_usd,
        "block_timestamp": at("10:00", day),
    }


def test_wallet_flows_keeps_duplicates_and_both_legs_of_self_transfer(spark):
    included_rows = [
        make_transfer("t1", "bo", "ada", 5.0),
        make_transfer("t1", "bo", "ada", 5.0),
        make_transfer("t2", "ada", "ada", 2.0),
    ]
    excluded_rows = [
        make_transfer("trade", "bo", "ada", 9.0),
        make_transfer(None, "bo", "ada", 9.0),
        make_transfer("t3", "bo", "ada", None),
    ]
    result_df = answers.wallet_flows(
        make_requests_df(
            spark,
            "wallet_flows",
            *(
                {"address": "ADA", "token_addresses": tokens}
                for tokens in (["A", "a"], ["b"])
            ),
        ),
        table(spark, "token_transfers", included_rows + excluded_rows),
        table(
            spark,
            "dex_swaps",
            [
                {"tx_hash": "trade"},
                {"tx_hash": None},
                {"tx_hash": "t1", "network": "far"},
            ],
        ),
    )
    expected_flows = [
        (5.0, "inflow"),
        (5.0, "inflow"),
        (2.0, "inflow"),
        (-2.0, "outflow"),
    ]
    assert_rows_approx_equal(
        result_df.drop("symbol"), [(1, at(), *flow) for flow in expected_flows]
    )


def test_wallet_returns_adjusts_for_deposits_and_withdrawals_but_not_swaps(spark):
    balance_rows = [
        {
            "user_address": "ada",
            "contract_address": "a",
            "block_timestamp": at("10:00", day),
            "current_bal": balance,
        }
        for day, balance in [(1, 10.0), (2, 14.0), (2, 15.0), (3, 5.0), (3, None)]
    ]
    transfer_rows = [
        *[make_transfer("t1", "bo", "ada", 2.5, 2)] * 2,
        make_transfer("trade", "bo", "ada", 9.0, 2),
        make_transfer("t2", "ada", "bo", 20.0, 3),
    ]
    result_df = holdings.wallet_returns(
        table(spark, "balance_deltas", balance_rows),
        make_close_prices_df(spark, a=[1.0, 2.0, 0.0]),
        table(spark, "token_transfers", transfer_rows),
        table(spark, "dex_swaps", [{"tx_hash": "trade"}]),
        Span.between("2024-01-01", "2024-01-03", "d"),
    )
    expected = [
        (DAY_1, 10.0, 0.0, 0.0, None),
        (DAY_2, 30.0, 5.0, 0.0, 2.0),
        (DAY_3, 10.0, 0.0, 20.0, 1.0),
    ]
    assert_rows_approx_equal(result_df.drop("network", "user_address"), expected)


def test_coin_holdings_values_latest_balances_when_positive(spark, chain_map):
    def make_coin_response(coin_id, platforms, **fields):
        return response(
            "coin", coin_id, {"id": coin_id, "platforms": platforms} | fields
        )

    responses = [
        make_coin_response(
            "gem",
            {"eth": "0xb", "eth-old": "0xA", "arb-one": "0xa"},
            market_data={"current_price": {"usd": 2}},
        ),
        make_coin_response("twin", {"eth": "0xa", "arb-one": ""}),
        make_coin_response("ghost", {"eth": "0xc"}, market_data=None),
    ]
    balance_rows = [
        *[
            ("main", "ada", 1, 9.0),
            ("main", "ada", 2, 3.0),
            ("main", "ada", 2, 1.0),
            ("main", "ada", 3, None),
        ],
        *[
            ("main", "bo", 1, 5.0),
            ("main", "bo", 2, 0.0),
            ("arb", "bo", 1, 1.0),
            ("arb", "bo", 1, 1.0),
        ],
    ]
    columns = (
        "contract_address",
        "network",
        "user_address",
        "block_number",
        "current_bal",
    )
    balances_df = table(
        spark,
        "current_balances",
        [dict(zip(columns, ("0xa", *row))) for row in balance_rows],
    )
    expected = [
        ("gem", "main", "0xa", 1, 3.0, 6.0, 0.75),
        ("gem", "arb", "0xa", 1, 1.0, 2.0, 0.25),
        ("twin", "main", "0xa", 1, 3.0, 3.0, 1.0),
        ("ghost", "main", "0xc", 0, 0.0, None, None),
    ]
    assert_rows_approx_equal(
        coins.coin_holdings(
            table(spark, "market_responses", responses), chain_map, balances_df
        ),
        expected,
    )
