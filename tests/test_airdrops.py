"""Tests that airdrop detection is exact and avoids shuffling every transfer in full. All transfers here are synthetic."""

import random
from datetime import timedelta

import pytest

from ledgerloom.catalog import load_sql_statements
from ledgerloom.onchain import airdrops
from ledgerloom.operators import joins
from tests.support import assert_matches_sql, assert_rows_approx_equal, at


def make_transfer(tx_hash: str, sender: str, receiver: str, hours: int = 0) -> dict:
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


def test_addresses_of_unrelated_transfers_are_not_shuffled(run, shuffled_bytes):
    num_transfers, address_length = 500, 1000
    transfers = [
        make_transfer(
            f"t{i}", f"s{i}".ljust(address_length), f"r{i}".ljust(address_length)
        )
        for i in range(num_transfers)
    ]
    transfers += [
        *(make_transfer("drop", "mint", receiver) for receiver in "vwxyz"),
        make_transfer("later", "v", "u", 1),
    ]
    result_df = run("airdrop_outcomes", token_transfers=transfers, dex_swaps=[])
    assert 0 < shuffled_bytes(result_df) < num_transfers * address_length / 4
    assert_rows_approx_equal(
        result_df.select("tx_hash", "new_recipients", "sold", "moved", "held"),
        [("drop", 5, 0, 1, 4)],
    )


@pytest.mark.parametrize("hashes", [3, 1 << 62], ids=["shared", "distinct"])
def test_hash_collisions_do_not_affect_results(run, tmp_path, monkeypatch, hashes):
    for module in (airdrops, joins):
        monkeypatch.setattr(
            module,
            "key_hash",
            lambda keys: f"pmod(xxhash64({', '.join(keys)}), {hashes})",
        )
    rng = random.Random(1)
    wallets = [f"w{i}" for i in range(30)]
    transfers = []
    for i in range(40):
        sender, hours = rng.choice(wallets), rng.randrange(500)
        transfers += [
            make_transfer(f"t{i}", sender, receiver, hours)
            for receiver in rng.choices(wallets, k=rng.randrange(1, 9))
        ]
    base_swap = {"token_in": "a", "amount_in": 1.0}
    swaps = [
        base_swap
        | {"origin_from_address": rng.choice(wallets), "block_timestamp": at(day=day)}
        for day in range(20)
    ]
    result_df = run("airdrop_outcomes", token_transfers=transfers, dex_swaps=swaps)
    assert_matches_sql(result_df, load_sql_statements()["airdrop_outcomes"], tmp_path)


@pytest.mark.parametrize(
    "words, most", [(1, 10_000), (1 << 20, 1010)], ids=["full", "roomy"]
)
def test_prefilter_has_no_false_negatives(spark, monkeypatch, words, most):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(10_000).selectExpr("id", "string(nullif(id DIV 2, 0)) AS key")
    retained_ids = [
        row_id
        for row_id, _ in joins.prefilter_by_keys(
            df, df.filter("id < 1000"), ["key"]
        ).collect()
    ]
    assert sorted(retained_ids)[:1000] == list(range(1000))
    assert len(retained_ids) <= most
