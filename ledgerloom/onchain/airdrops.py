"""Detect airdrops (transactions that pay a token to many addresses) and analyze what recipients did afterwards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import exprs
from ledgerloom.onchain.keys import CONTRACT_KEY
from ledgerloom.operators.events import add_next_event
from ledgerloom.operators.joins import key_hash, lookup, prefilter_by_keys
from ledgerloom.plans.scratch import ScratchSpace

MIN_RECIPIENTS = 5
OBSERVATION_WINDOW_HOURS = 168
_AIRDROP_KEY = (*CONTRACT_KEY, "tx_hash", "sender")
_RECIPIENT_KEY = (*CONTRACT_KEY, "address")


def find_airdrop_payments(
    transfers: DataFrame, min_recipients: int = MIN_RECIPIENTS
) -> DataFrame:
    """Return each recipient ``address`` with its airdrop's ``dropped_at``, ``total_amount`` and ``recipients``.

    An airdrop is all transfers of one token from one sender (or mint) within one transaction, provided they reach at
    least ``min_recipients`` other addresses. Re-ingested transfers are deduplicated, even if their USD values differ.
    """
    scratch = ScratchSpace(transfers.sparkSession, "payments")
    valid_transfers = _filter_valid_transfers(transfers).withColumnsRenamed(
        {"from_address": "sender", "to_address": "address"}
    )
    valid_transfers = valid_transfers.selectExpr(
        "*", f"{key_hash(_AIRDROP_KEY)} AS batch"
    )
    # Few transactions have enough rows to qualify, so prefilter to those before shuffling full rows to deduplicate.
    candidate_batches = scratch.save(
        valid_transfers.groupBy("batch").count().filter(f"count >= {min_recipients:d}")
    )
    payments = scratch.save(
        prefilter_by_keys(valid_transfers, candidate_batches, ["batch"])
        .drop("amount_usd", "inserted_at")
        .distinct()
        .groupBy(*_AIRDROP_KEY, "address")
        .agg(*exprs("min(block_timestamp) AS paid_at", "sum(amount) AS amount")),
        replacing=candidate_batches,
    )
    airdrops = (
        payments.groupBy(*_AIRDROP_KEY)
        .agg(
            *exprs(
                "min(paid_at) AS dropped_at",
                "sum(amount) AS total_amount",
                "count(*) AS recipients",
            )
        )
        .filter(f"recipients >= {min_recipients:d}")
    )
    return scratch.save(
        lookup(payments.select(*_AIRDROP_KEY, "address"), airdrops, _AIRDROP_KEY),
        replacing=payments,
    )


def airdrop_outcomes(
    transfers: DataFrame,
    swaps: DataFrame,
    min_recipients: int = MIN_RECIPIENTS,
    hours: int = OBSERVATION_WINDOW_HOURS,
) -> DataFrame:
    """Count each airdrop's recipients who ``sold`` the token within ``hours``, only ``moved`` it, or ``held`` it.

    ``new_recipients`` counts those who had never received the token before, and ``median_sale_seconds`` is the
    sellers' median time to first sale. Airdrops are evaluated independently, so one sale may count toward several.
    """
    payments = find_airdrop_payments(transfers, min_recipients)
    legs_sql = (
        "stack(2, 'send', from_address, 'receipt', to_address) AS (kind, address)"
    )
    events = _filter_valid_transfers(transfers).selectExpr(
        *CONTRACT_KEY, "block_timestamp AS at", legs_sql
    )
    sale_exprs = [
        "network",
        "token_in",
        "block_timestamp",
        "'sale'",
        "origin_from_address",
    ]
    events = events.union(swaps.filter("amount_in > 0").selectExpr(*sale_exprs))
    scratch = ScratchSpace(transfers.sparkSession, "airdrops")
    events = scratch.save(prefilter_by_keys(events, payments, _RECIPIENT_KEY))
    first_receipt_sql = "min(at) FILTER (WHERE kind = 'receipt')"
    last_disposal_sql = "max(at) FILTER (WHERE kind != 'receipt')"
    holders = scratch.save(
        events.groupBy(*_RECIPIENT_KEY)
        .agg(
            *exprs(
                f"{first_receipt_sql} AS first_receipt",
                f"{last_disposal_sql} AS last_act",
            )
        )
        .withColumn("holder", F.monotonically_increasing_id())
    )
    airdrop_cols = [*_AIRDROP_KEY, "dropped_at", "total_amount", "recipients"]
    flag_exprs = [
        "first_receipt >= dropped_at AS is_new",
        "(last_act > dropped_at) IS TRUE AS acts_later",
    ]
    payments = scratch.save(
        lookup(payments, holders, _RECIPIENT_KEY).selectExpr(
            *airdrop_cols, "holder", *flag_exprs
        )
    )

    # Only look up recipients with a later sale or send, using a numeric surrogate key instead of token and address.
    probes = payments.filter("acts_later").selectExpr(
        "*", "dropped_at AS at", "explode(array('sale', 'send')) AS kind"
    )
    disposals = lookup(
        events.filter("kind != 'receipt'"),
        holders.filter("last_act IS NOT NULL"),
        _RECIPIENT_KEY,
    )
    disposals = scratch.save(disposals.select("holder", "kind", "at"))
    scratch.discard(events, holders)
    within_window = f"waited <= {hours:d} * 3600000000"
    delay_aggs = [
        f"min(waited) FILTER (WHERE kind = '{kind}' AND {within_window}) AS {kind}"
        for kind in ("sale", "send")
    ]
    return (
        add_next_event(probes, disposals, ["holder", "kind"], "at", "acted_at")
        .selectExpr("*", "unix_micros(acted_at) - unix_micros(at) AS waited")
        .groupBy(*airdrop_cols, "holder", "is_new")
        .agg(*exprs(*delay_aggs))
        .unionByName(payments.filter("NOT acts_later"), allowMissingColumns=True)
        .groupBy(*airdrop_cols)
        .agg(
            *exprs(
                "count_if(is_new) AS new_recipients",
                "count(sale) AS sold",
                "count_if(sale IS NULL AND send IS NOT NULL) AS moved",
                "count_if(sale IS NULL AND send IS NULL) AS held",
                "median(sale) / 1e6 AS median_sale_seconds",
            )
        )
    )


def _filter_valid_transfers(transfers: DataFrame) -> DataFrame:
    return transfers.filter(
        "amount > 0 AND tx_hash IS NOT NULL AND from_address != to_address"
    )
