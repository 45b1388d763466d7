"""Tests for off-chain jobs against hand-computed results. All response bodies are synthetic."""

from datetime import date

from tests.support import assert_rows_approx_equal, at, response

NEW_YEAR_EPOCH_SECONDS = 1_704_067_200
CHAIN_MAP = [
    {"platform": name, "network": network}
    for name, network in [("eth", "net"), ("old", "net"), ("arb", "two")]
]


def day(number: int) -> date:
    return at(day=number).date()


def chart(pool: str, *points: tuple[object, float | None]) -> dict:
    return response(
        "chart",
        pool,
        {"data": [{"timestamp": str(time), "apy": apy} for time, apy in points]},
    )


def make_pools_response(*pools: tuple[str, float | None]) -> dict:
    default_fields = {"stablecoin": True, "volumeUsd7d": 2e6, "apy": 4.0}
    return response(
        "pools",
        "all",
        {
            "data": [
                default_fields | {"pool": pool, "apyPct7D": apy_change}
                for pool, apy_change in pools
            ]
        },
    )


def observations(series: str, *values: tuple[object, str], **columns: object) -> dict:
    body = {
        "observations": [
            {"date": str(obs_date), "value": value} for obs_date, value in values
        ]
    }
    return response("observations", series, body, **columns)


def test_vault_history_follows_only_forward_pagination_links(run):
    def make_page(
        page_num: int, next_page: int | None, *points: tuple, **columns: object
    ) -> dict:
        data = [
            {"timestamp": seconds and NEW_YEAR_EPOCH_SECONDS + seconds, "apy": apy}
            for seconds, apy in points
        ]
        request = {"network": "net", "from_ts": NEW_YEAR_EPOCH_SECONDS + 60}
        return response(
            "vault",
            "0xAB",
            {"data": data, "next_page": next_page},
            page=page_num,
            request=request,
            **columns,
        )

    pages = [
        make_page(0, 1, (60, 9.0)),
        make_page(0, 2, (59, 9.0), (None, 9.0), (60, 1.0), (60, 1.0)),
        make_page(1, 2, (60, 9.0)),
    ]
    pages += [make_page(2, 1, (120, None)), make_page(3, None, (60, 9.0))]
    failed_call_pages = [
        make_page(0, 1, (60, 9.0), call_id=2, http_status=500),
        make_page(1, None, (60, 9.0), call_id=2),
    ]
    expected = [
        (0, 2, at("00:01"), 1.0),
        (0, 3, at("00:01"), 1.0),
        (2, 0, at("00:02"), None),
    ]
    actual = run("vault_yield_history", yield_responses=pages + failed_call_pages)
    assert_rows_approx_equal(
        actual, [(1, *row[:2], "net", "0xab", *row[2:]) for row in expected]
    )


def test_price_defaults_to_one_only_when_key_is_missing(run):
    def make_coin(coin_id: str, **fields: object) -> dict:
        return response("coin", coin_id, {"id": coin_id} | fields)

    def make_priced_coin(coin_id: str, **prices: float | None) -> dict:
        return make_coin(coin_id, market_data={"current_price": prices})

    coins = [
        make_priced_coin("one", usd=1),
        make_priced_coin("null", usd=None),
        make_coin("no-data", market_data=None),
        make_priced_coin("upper", USD=5),
    ]
    coins += [
        make_priced_coin("dropped", usd=7),
        make_coin("dropped"),
        make_priced_coin("kept", usd=7),
        make_coin("kept", id=None),
    ]
    expected = [
        ("one", 1.0, False),
        ("null", None, False),
        ("no-data", None, False),
        ("upper", 1.0, True),
    ]
    assert_rows_approx_equal(
        run("token_usd_price", market_responses=coins),
        [*expected, ("dropped", 1.0, True), ("kept", 7.0, False)],
    )


def test_screened_pool_without_history_is_not_replaced(run):
    pools = make_pools_response(
        ("f", 99.0),
        ("b", 2.0),
        ("a", 2.0),
        ("c", 1.0),
        ("d", 1.0),
        ("e", 0.0),
        ("f", None),
    )
    charts = [chart("f", (day(1), 9.0)), chart("b", (day(1), 9.0))]
    charts.append(
        chart("b", ("2024-01-01T02:00:00+02:00", 3.0), ("junk", None), (day(1), 3.0))
    )
    actual = run("screened_pool_yields", yield_responses=[pools, *charts])
    assert_rows_approx_equal(
        actual,
        [(2, "b", 0, at(), 3.0), (2, "b", 1, None, None), (2, "b", 2, at(), 3.0)],
    )


def test_backtest_uses_seven_day_forward_window(run):
    history = chart(
        "b",
        (day(1), 99.0),
        (day(2), 1.0),
        (day(2), 1.0),
        (day(3), None),
        (day(8), 7.0),
        (day(9), 99.0),
    )
    actual = run(
        "pool_screen_backtest",
        yield_responses=[make_pools_response(("b", 1.0), ("a", 1.0)), history],
    )
    assert_rows_approx_equal(
        actual, [(day(1), 1, "a", 4.0, 0, None), (day(1), 2, "b", 4.0, 3, 3.0)]
    )


def test_missing_days_do_not_extend_rolling_window(run):
    points = [(1, 1.0), (1, 1.0), (1, 4.0), (2, None), (7, 4.0), (8, 6.0), (31, 8.0)]
    actual = run(
        "pool_apy_rolling",
        yield_responses=[chart("p", *((day(day_num), apy) for day_num, apy in points))],
    )
    expected = [(1, 2.0, 2.0, 2.0, 2.0, 2.0, 1), (7, 4.0, 3.0, 3.0, 2.0, 4.0, 2)]
    expected += [(8, 6.0, 5.0, 4.0, 2.0, 6.0, 3), (31, 8.0, 8.0, 6.0, 4.0, 8.0, 3)]
    assert_rows_approx_equal(
        actual, [("p", day(day_num), *metrics) for day_num, *metrics in expected]
    )


def test_yield_spread_uses_latest_parseable_rate(run):
    rates = observations(
        "BILL3M", (day(2), "9"), (day(2), " 4.5e0 "), (day(3), "."), (day(9), "1")
    )
    history = chart("p", (day(1), 5.0), (day(4), 6.0), (day(4), 6.0), (day(4), None))
    actual = run(
        "yield_spread",
        yield_responses=[history],
        macro_responses=[rates, observations("OTHER", (day(1), "2"))],
    )
    assert_rows_approx_equal(
        actual,
        [("p", day(1), 5.0, None, None, None), ("p", day(4), 6.0, day(2), 4.5, 1.5)],
    )


def test_number_format_change_is_not_counted_as_revision(run):
    fetches = [["9", "4.50"], ["4.5e0"], ["5"], ["."], ["4.5"], ["4.5"]]
    responses = [
        observations(
            "s",
            (day(2), "1"),
            ("2024-02-30", "1"),
            *((day(1), value) for value in values),
            fetched_at=at(day=n),
        )
        for n, values in enumerate(fetches, 1)
    ]
    expected = [
        ("s", day(1), 4.5, 4.5, 5, 2, at(day=5)),
        ("s", day(2), 1.0, 1.0, 6, 0, None),
    ]
    assert_rows_approx_equal(
        run("macro_revisions", macro_responses=responses), expected
    )


def test_price_sources_are_compared_only_on_overlapping_days(run):
    points = [
        [NEW_YEAR_EPOCH_SECONDS * 1000, price] for price in (2, 2, 8, 0, None)
    ] + [[(NEW_YEAR_EPOCH_SECONDS + 86_400) * 1000, 5]]
    responses = [
        response(
            "coin",
            "c",
            {
                "id": "c",
                "platforms": {"old": "0xOLD", "eth": "0xAB", "unmapped": "0xAB"},
            },
        ),
        response("range", "c", {"prices": points}),
        response(
            "range",
            "c",
            {"prices": [[NEW_YEAR_EPOCH_SECONDS * 1000, 99]]},
            request={"quote_currency": "eur"},
        ),
    ]
    quotes = [("0xab", 1.0), ("0xab", 3.0), ("0xab", 0.0), ("0xold", 50.0)]
    prices = [
        {"token_address": token, "price_hour": at(), "price": price}
        for token, price in quotes
    ]
    actual = run(
        "price_source_gap",
        market_responses=responses,
        chain_map=CHAIN_MAP,
        prices_hourly=prices,
    )
    assert_rows_approx_equal(actual, [("c", "net", day(1), "0xab", 4.0, 2.0, 2.0)])


def test_dilution_counts_coin_once_per_network_at_full_value(run):
    platforms_by_coin = {
        "a": {"eth": "0x1", "old": "0x1", "arb": ""},
        "b": {"eth": "0x2", "arb": "0x2"},
        "c": {"eth": "0x3"},
    }
    valuations = [("a", 99, 99), ("a", 1, 4), ("b", 5, None), ("c", 3, 4)]
    responses = [
        response(
            "list",
            "all",
            [
                {"id": coin, "platforms": platforms}
                for coin, platforms in platforms_by_coin.items()
            ],
        ),
        response(
            "markets",
            "all",
            [
                {"id": coin, "market_cap": cap, "fdv": fdv}
                for coin, cap, fdv in valuations
            ],
            page=7,
        ),
    ]
    actual = run("network_dilution", market_responses=responses, chain_map=CHAIN_MAP)
    assert_rows_approx_equal(
        actual, [("net", 3, 2, 4.0, 8.0, 0.5), ("two", 1, 0, None, None, None)]
    )


def test_volume_total_stops_at_first_missing_page(run):
    def make_page(run_id: str, page_num: int, *volumes: float | None) -> dict:
        return response(
            "run",
            run_id,
            {"result": {"rows": [{"stablecoin_volume": v} for v in volumes]}},
            page=page_num,
        )

    pages = [
        make_page("r", 1, 99.0),
        make_page("r", 1, 2.0, 2.0),
        make_page("r", 2, None, 0.5),
        make_page("r", 4, 99.0),
        make_page("late", 2, 9.0),
    ]
    assert_rows_approx_equal(
        run("stablecoin_volume_total", query_responses=pages),
        [("r", 4, 1, 4.5), ("late", 0, 0, 0.0)],
    )


def test_first_non_pending_poll_determines_run_outcome(run):
    pending, denied = (
        {"error": {"message": message}}
        for message in ("Query NOT YET COMPLETED", "denied")
    )
    completed = {"result": {"rows": []}}
    bodies_by_run = {
        "ok": [pending, completed, denied],
        "no": [denied, completed],
        "html": ["<p>"],
        "slow": [pending] * 10 + [completed],
    }
    polls = [
        response("run", run_id, body, page=1, fetched_at=at(f"00:{minute:02d}"))
        for run_id, bodies in (bodies_by_run | {"open": [pending] * 2}).items()
        for minute, body in enumerate(bodies)
    ]
    expected = [
        ("ok", "completed", 2, 60, None),
        ("no", "failed", 1, 0, "denied"),
        ("html", "failed", 1, 0, None),
    ]
    expected += [("slow", "timed_out", 10, 540, None), ("open", "pending", 2, 60, None)]
    assert_rows_approx_equal(run("query_run_outcomes", query_responses=polls), expected)


def test_result_schema_is_merged_across_fetches(run):
    fetches = [
        [{"a": 1, "A": "1", "n": None}, {"a": 2.5, "deep": []}],
        [{"a": None, "A": True, "deep": {}}],
    ]
    actual = run(
        "result_schema_union",
        query_responses=[
            response("saved", "7", {"result": {"rows": rows}}) for rows in fetches
        ],
    )
    expected = [
        ("a", "number", 2, 1, 0),
        ("A", "mixed", 2, 0, 1),
        ("n", "null", 0, 1, 2),
        ("deep", "nested", 2, 0, 1),
    ]
    assert_rows_approx_equal(actual.drop("query_num"), expected)
