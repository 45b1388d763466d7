"""Tests that the per-flow cycle search matches exhaustive cycle enumeration. All transfers here are synthetic."""

import random
from datetime import timedelta

import pytest

from ledgerloom.catalog import load_sql_statements
from ledgerloom.graphs import circles
from ledgerloom.graphs.circles import circular_transfers
from ledgerloom.sources.tables import read_tables
from tests.support import assert_matches_sql, assert_rows_approx_equal, at, land


def make_transfer(sender: str, receiver: str, hours: float, tx_hash: str = "t") -> dict:
    addresses = {
        "from_address": sender,
        "to_address": receiver,
        "contract_address": "a",
    }
    return addresses | {
        "amount": 1.0,
        "tx_hash": tx_hash,
        "block_timestamp": at() + timedelta(hours=hours),
    }


def test_shortest_and_fastest_cycles_can_differ(run):
    transfers = [
        make_transfer("a", "b", 0),
        make_transfer("a", "b", 0),
        make_transfer("b", "c", 1),
        make_transfer("c", "a", 2),
        make_transfer("b", "a", 168),
    ]
    transfers += [
        make_transfer("x", "y", 0),
        make_transfer("y", "x", 0),
        make_transfer("y", "x", 168.001),
        make_transfer("y", "x", 1, "swap"),
    ]
    result_df = run(
        "circular_transfers", token_transfers=transfers, dex_swaps=[{"tx_hash": "swap"}]
    )
    expected = [
        ("a", "b", 2, 7200),
        ("b", "c", 3, 7200),
        ("c", "a", 3, 7200),
        ("b", "a", 2, 604_800),
    ]
    assert_rows_approx_equal(
        result_df.select(
            "from_address", "to_address", "circle_length", "return_seconds"
        ),
        expected,
    )


@pytest.mark.parametrize("busy_ratio", [1, 10**9], ids=["spread", "searched"])
def test_skewed_edges_between_hubs_match_sql(spark, tmp_path, busy_ratio):
    rng, transfers = random.Random(1), []
    for pair_id in range(30):
        src_hub, dst_hub, time_scale = (
            f"one{pair_id}",
            f"other{pair_id}",
            rng.choice([1, 7, 24]),
        )
        edges = [(src_hub, dst_hub)] * 60
        for customer_id in range(rng.randrange(1, 5)):
            edges += rng.choices(
                [(dst_hub, f"c{customer_id}"), (f"c{customer_id}", src_hub)],
                k=rng.randrange(2, 8),
            )
        transfers += [
            make_transfer(*edge, time_scale * rng.randrange(60)) for edge in edges
        ]
    land(tmp_path, "token_transfers", transfers)
    land(tmp_path, "dex_swaps", [])
    result_df = circular_transfers(
        *read_tables(spark, str(tmp_path), "token_transfers", "dex_swaps"),
        busy_ratio=busy_ratio,
    )
    assert_matches_sql(result_df, load_sql_statements()["circular_transfers"], tmp_path)


def test_addresses_of_acyclic_flows_are_not_shuffled(run, shuffled_bytes):
    num_transfers, address_length = 500, 4000
    acyclic_transfers = [
        make_transfer(str(i).ljust(address_length), str(i + 1).ljust(address_length), i)
        for i in range(num_transfers)
    ]
    transfers = [
        *acyclic_transfers,
        make_transfer("a", "b", 0),
        make_transfer("b", "a", 1),
    ]
    result_df = run(
        "circular_transfers", token_transfers=transfers, dex_swaps=[{"tx_hash": "swap"}]
    )
    assert 0 < shuffled_bytes(result_df) < num_transfers * address_length / 2
    assert_rows_approx_equal(
        result_df.select("from_address", "return_seconds"), [("a", 3600), ("b", 3600)]
    )


@pytest.mark.parametrize("hashes", [2, 40])
def test_hash_collisions_do_not_cause_missed_or_spurious_cycles(
    run, tmp_path, monkeypatch, hashes
):
    monkeypatch.setattr(
        circles, "key_hash", lambda keys: f"pmod(xxhash64({', '.join(keys)}), {hashes})"
    )
    rng = random.Random(1)
    wallets = [f"w{i}" for i in range(30)]
    transfers = [
        make_transfer(
            *rng.sample(wallets, 2), rng.randrange(300), rng.choice(["t", "u", "swap"])
        )
        for _ in range(200)
    ]
    result_df = run(
        "circular_transfers", token_transfers=transfers, dex_swaps=[{"tx_hash": "swap"}]
    )
    assert_matches_sql(result_df, load_sql_statements()["circular_transfers"], tmp_path)
