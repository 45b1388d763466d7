"""Test the graph jobs against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from ledgerloom.graphs import jobs
from ledgerloom.graphs.clusters import address_clusters
from ledgerloom.graphs.implied_prices import implied_prices
from ledgerloom.graphs.rank import flow_rank
from ledgerloom.graphs.tracing import trace_funds
from tests.support import (
    as_tuples,
    assert_rows_approx_equal,
    at,
    expected_rows,
    make_df,
    run_duckdb,
    table,
)

FLOW_SCHEMA = "network string, from_address string, to_address string, block_timestamp timestamp, amount_usd double"


def expected_clusters(flows):
    neighbours = defaultdict(set)
    for network, sender, receiver, *_ in flows:
        neighbours[network, sender].add((network, receiver))
        neighbours[network, receiver].add((network, sender))
    unvisited, rows = set(neighbours), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component.extend(neighbours[node] & unvisited)
            unvisited -= neighbours[node]
        cluster_id = min(component)[1]
        rows += [(*node, cluster_id, len(component)) for node in component]
    return rows


def expected_ranks(flows, iterations=20):
    rows = []
    for network in {flow[0] for flow in flows}:
        edges = [
            (sender, receiver, usd)
            for flow_network, sender, receiver, _, usd in flows
            if flow_network == network
        ]
        nodes = {address for edge in edges for address in edge[:2]}
        outflow = Counter()
        for sender, _, usd in edges:
            outflow[sender] += usd
        scores = dict.fromkeys(nodes, 1 / len(nodes))
        for _ in range(iterations):
            contributions = dict.fromkeys(
                nodes, sum(scores[node] for node in nodes - outflow.keys()) / len(nodes)
            )
            for sender, receiver, usd in edges:
                contributions[receiver] += scores[sender] * usd / outflow[sender]
            scores = {
                node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
            }
        rows += [(network, *node_score) for node_score in scores.items()]
    return rows


def expected_traces(flows, sources):
    """Replay flows in time order and return the earliest arrival and minimum hop count per reached address."""
    arrivals = defaultdict(list, {source: [(datetime.min, 0)] for source in sources})
    for network, sender, receiver, ts, _ in sorted(flows, key=lambda flow: flow[3]):
        hop_counts = [
            hops
            for arrived_at, hops in arrivals.get((network, sender), [])
            if arrived_at < ts
        ]
        if hop_counts:
            arrivals[network, receiver].append((ts, min(hop_counts) + 1))
    return [
        (*node, *map(min, zip(*visits)))
        for node, visits in arrivals.items()
        if node not in sources
    ]


def expected_prices(data_dir):
    prices_sql = """SELECT network, price_hour::DATE, token_address, avg(price) FROM prices_hourly
        WHERE price > 0 GROUP BY ALL"""
    swaps_sql = """SELECT network, block_timestamp::DATE, token_in, amount_in, token_out, amount_out FROM dex_swaps
        WHERE token_in <> token_out AND amount_in > 0 AND amount_out > 0"""
    known_prices = {
        row[:3]: (0, row[3]) for row in as_tuples(run_duckdb(prices_sql, data_dir))
    }
    swaps = as_tuples(run_duckdb(swaps_sql, data_dir))
    swaps += [(*swap[:2], *swap[4:], *swap[2:4]) for swap in swaps]
    for hops in range(1, len(swaps) + 1):
        usd_volume, token_volume = Counter(), Counter()
        for network, day, token, amount, other_token, other_amount in swaps:
            other_hops, price = known_prices.get(
                (network, day, other_token), (None, None)
            )
            if (network, day, token) not in known_prices and other_hops == hops - 1:
                usd_volume[network, day, token] += other_amount * price
                token_volume[network, day, token] += amount
        if not usd_volume:
            break
        known_prices |= {
            key: (hops, usd_volume[key] / token_volume[key]) for key in usd_volume
        }
    return [(*key, *hops_and_price) for key, hops_and_price in known_prices.items()]


def test_clusters_match_breadth_first_search(spark, data_dir):
    assert_rows_approx_equal(
        jobs.address_clusters(spark, data_dir),
        expected_clusters(expected_rows("value_flows", data_dir)),
    )


def test_clusters_handle_long_chain_star_and_fragmented_graphs(spark):
    rng = random.Random(3)
    edges = [("a", f"chain-{i:04d}", f"chain-{i + 1:04d}") for i in range(600)]
    edges += [("a", "hub", f"leaf-{i}") for i in range(600)]
    edges += [
        (
            "b",
            f"chain-{rng.randrange(0, 900, 2):04d}",
            f"chain-{rng.randrange(1, 900, 2):04d}",
        )
        for _ in range(450)
    ]
    flows = [(*edge, at(), 1.0) for edge in edges]
    assert_rows_approx_equal(
        address_clusters(make_df(spark, FLOW_SCHEMA, flows)), expected_clusters(flows)
    )


def test_ranks_match_reference_pagerank(spark, data_dir):
    assert_rows_approx_equal(
        jobs.address_flow_rank(spark, data_dir),
        expected_ranks(expected_rows("value_flows", data_dir)),
    )


@pytest.mark.parametrize("iterations", [0, 2])
def test_dangling_node_score_is_redistributed_evenly(spark, iterations):
    flows = [
        ("a", "x", "y", at(), 3.0),
        ("a", "x", "z", at(), 1.0),
        ("b", "y", "x", at(), 1.0),
    ]
    assert_rows_approx_equal(
        flow_rank(make_df(spark, FLOW_SCHEMA, flows), iterations),
        expected_ranks(flows, iterations),
    )


def test_tracing_matches_chronological_replay(spark, data_dir):
    sources_sql = """SELECT network, lower(address) FROM report_requests
        WHERE report = 'wallet_flows' AND address IS NOT NULL"""
    sources = set(as_tuples(run_duckdb(sources_sql, data_dir)))
    assert_rows_approx_equal(
        jobs.fund_tracing(spark, data_dir),
        expected_traces(expected_rows("value_flows", data_dir), sources),
    )


def test_tracing_follows_longer_path_that_arrives_before_shortest_path(spark):
    edges = [
        ("s", "c", 9),
        ("s", "a", 1),
        ("a", "b", 2),
        ("b", "c", 3),
        ("c", "d", 4),
        ("d", "same-time", 4),
        ("d", "s", 5),
    ]
    flows_df = make_df(
        spark,
        FLOW_SCHEMA,
        [
            ("net", sender, receiver, at(day=day), 1.0)
            for sender, receiver, day in edges
        ],
    )
    traced_df = trace_funds(
        flows_df,
        make_df(
            spark,
            "address string, network string",
            [("s", "net"), ("s", "net"), ("a", "other")],
        ),
    )
    expected = [("a", 1, 1), ("b", 2, 2), ("c", 3, 1), ("d", 4, 4)]
    assert_rows_approx_equal(
        traced_df,
        [("net", address, at(day=day), hops) for address, day, hops in expected],
    )


def test_tracing_reaches_end_of_long_peel_chain(spark):
    flows = [
        ("net", f"hop-{hop}", f"hop-{hop + 1}", at() + timedelta(microseconds=hop), 1.0)
        for hop in range(25)
    ]
    traced_df = trace_funds(
        make_df(spark, FLOW_SCHEMA, flows),
        make_df(spark, "address string, network string", [("hop-0", "net")]),
    )
    assert_rows_approx_equal(traced_df, expected_traces(flows, {("net", "hop-0")}))


def test_implied_prices_match_reference(spark, data_dir):
    assert_rows_approx_equal(
        jobs.implied_token_prices(spark, data_dir), expected_prices(data_dir)
    )


def test_implied_prices_propagate_across_hops_but_not_days(spark):
    swaps = [
        {
            "token_in": f"t{hop}",
            "amount_in": 2.0,
            "token_out": f"t{hop + 1}",
            "amount_out": 1.0,
        }
        for hop in range(6)
    ]
    swaps.append(swaps[0] | {"token_out": "tomorrow", "block_timestamp": at(day=2)})
    prices_df = table(
        spark,
        "prices_hourly",
        [{"token_address": "t0", "price_hour": at(), "price": 1.0}],
    )
    expected = [("net", at().date(), f"t{hop}", hop, 2.0**hop) for hop in range(7)]
    assert_rows_approx_equal(
        implied_prices(table(spark, "dex_swaps", swaps), prices_df), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.address_clusters,
        jobs.address_flow_rank,
        jobs.fund_tracing,
        jobs.implied_token_prices,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
